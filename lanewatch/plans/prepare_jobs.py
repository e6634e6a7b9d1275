"""Jobs that turn the raw detector feed (``lane_feed``) into clean, split readings.

Each ``*_SQL`` constant states, in DuckDB SQL over the same tables, what the job beside it
returns; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions.clock import normalize_clock
from lanewatch.operators import detect as D
from lanewatch.operators import prepare as P
from lanewatch.plans.common import START_DATE, path, persist_splits, persist_table
from lanewatch.session import stored
from lanewatch.sources.readers import read_event_rules, read_lane_feed, read_raw_csv, read_raw_readings

# -- reference SQL fragments (DuckDB) -------------------------------------------------------

# Clock text -> HH:MM:SS: first "오전|오후, white space, h:m:s" match; PM adds 12 except at
# 12, 12 AM is hour 0; out-of-range parts give NULL.
CLOCK_CTE = r"""
clock_parts AS (
  SELECT *, regexp_extract(agg_time, '(오전|오후)\s+(\d+):(\d+):(\d+)', ['m', 'h', 'mi', 's']) AS _g
  FROM lane_feed
),
clock_nums AS (
  SELECT * EXCLUDE (_g), _g.m AS _m, TRY_CAST(_g.h AS INTEGER) AS _h,
         TRY_CAST(_g.mi AS INTEGER) AS _mi, TRY_CAST(_g.s AS INTEGER) AS _s
  FROM clock_parts
),
clock_h24 AS (
  SELECT *, CASE WHEN _m = '오후' AND _h <> 12 THEN _h + 12
                 WHEN _m = '오전' AND _h = 12 THEN 0 ELSE _h END AS _h24
  FROM clock_nums
),
clock AS (
  SELECT * EXCLUDE (_m, _h, _mi, _s, _h24),
         CASE WHEN _h24 BETWEEN 0 AND 23 AND _mi BETWEEN 0 AND 59 AND _s BETWEEN 0 AND 59
              THEN printf('%02d:%02d:%02d', _h24, _mi, _s) END AS time
  FROM clock_h24
)"""

# Day numbers over the whole file order (rec_id).
DAYS_CTE = CLOCK_CTE + r""",
day_marks AS (
  SELECT *, CASE WHEN time >= '23:55:00'
                  AND substr(lead(time) OVER (ORDER BY rec_id), 1, 2) = '00' THEN 1 ELSE 0 END AS _mark
  FROM clock
),
days AS (
  SELECT * EXCLUDE (_mark),
         CAST(1 + sum(_mark) OVER (ORDER BY rec_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS day
  FROM day_marks
)"""

BAND_OF_HOUR = """CASE WHEN h BETWEEN 0 AND 7 THEN 0 WHEN h BETWEEN 8 AND 9 THEN 1
     WHEN h BETWEEN 10 AND 17 THEN 2 WHEN h BETWEEN 18 AND 19 THEN 3
     WHEN h BETWEEN 20 AND 23 THEN 4 ELSE -1 END"""

CONFORMED_CTE = DAYS_CTE + f""",
banded AS (
  SELECT *, {BAND_OF_HOUR.replace('h ', 'CAST(substr(time, 1, 2) AS INTEGER) ')} AS _band
  FROM days WHERE time IS NOT NULL
),
conformed AS (
  SELECT rec_id, node_id, acsr_id AS link_id, lane_no AS lane, day, time,
         coalesce(trf_qnty, 0.0) AS volume, coalesce(avg_spd, 0.0) AS speed,
         coalesce(ocpn_rate, 0.0) AS occupancy,
         CAST(_band = 0 AS INTEGER) AS band_0, CAST(_band = 1 AS INTEGER) AS band_1,
         CAST(_band = 2 AS INTEGER) AS band_2, CAST(_band = 3 AS INTEGER) AS band_3,
         CAST(_band = 4 AS INTEGER) AS band_4, 0 AS label
  FROM banded
)"""

DEDUPED_CTE = CONFORMED_CTE + """,
deduped AS (
  SELECT min(rec_id) AS first_rec_id, node_id, link_id, lane, day, time, volume, speed, occupancy,
         band_0, band_1, band_2, band_3, band_4, label
  FROM conformed
  GROUP BY node_id, link_id, lane, day, time, volume, speed, occupancy,
           band_0, band_1, band_2, band_3, band_4, label
)"""

SPLIT_CTE = DEDUPED_CTE + """,
positioned AS (
  SELECT *, row_number() OVER (ORDER BY first_rec_id) - 1 AS _pos, count(*) OVER () AS _n FROM deduped
),
split AS (
  SELECT * EXCLUDE (_pos, _n),
         CASE WHEN _pos < floor(_n * CAST(0.7 AS DOUBLE)) THEN 'train'
              WHEN _pos < floor(_n * CAST(0.7 AS DOUBLE)) + floor(_n * CAST(0.2 AS DOUBLE)) THEN 'validation'
              ELSE 'test' END AS split
  FROM positioned
)"""

MODEL_INPUT_CTE = DEDUPED_CTE + f""",
model_input AS (
  SELECT first_rec_id, node_id, link_id, lane,
         CAST('{START_DATE} ' || time AS TIMESTAMP) + to_days(day - 1) AS ts,
         volume, speed, occupancy,
         CAST(band_0 AS FLOAT) AS band_0, CAST(band_1 AS FLOAT) AS band_1, CAST(band_2 AS FLOAT) AS band_2,
         CAST(band_3 AS FLOAT) AS band_3, CAST(band_4 AS FLOAT) AS band_4, 0 AS label
  FROM deduped
)"""


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lane_feed(spark, path(data_dir, "lane_feed"))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_times(_feed(spark, data_dir))


# -- jobs -----------------------------------------------------------------------------------

READ_RAW_READINGS_SQL = """
SELECT rec_id AS pos, agg_time AS time_text, node_id, acsr_id AS link_id, lane_no AS lane,
       trf_qnty AS volume, avg_spd AS speed, ocpn_rate AS occupancy
FROM lane_feed"""


def read_raw_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed under canonical names, file order kept as ``pos``."""
    return read_raw_readings(spark, path(data_dir, "lane_feed"))


NORMALIZE_CLOCK_SQL = "WITH " + CLOCK_CTE + "\nSELECT rec_id, time FROM clock"


def normalize_clock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of day (``HH:MM:SS``) parsed from each reading's Korean clock text."""
    return _parsed(spark, data_dir).select("rec_id", "time")


NUMBER_DAYS_SQL = "WITH " + DAYS_CTE + "\nSELECT rec_id, time, day FROM days"


def number_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day number of every reading from midnight rollovers in file order."""
    return P.number_days(_parsed(spark, data_dir).select("rec_id", "time")).select("rec_id", "time", "day")


NUMBER_DAYS_PER_SERIES_SQL = "WITH " + CLOCK_CTE + """,
marks AS (
  SELECT *, CASE WHEN lag(time) OVER w >= '23:55:00' AND substr(time, 1, 2) = '00' THEN 1 ELSE 0 END AS _mark
  FROM clock
  WINDOW w AS (PARTITION BY node_id, acsr_id, lane_no ORDER BY rec_id)
)
SELECT rec_id, time,
       CAST(1 + sum(_mark) OVER (PARTITION BY node_id, acsr_id, lane_no ORDER BY rec_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS day
FROM marks"""


def number_days_per_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day number per lane series, rolling over at the first reading after midnight."""
    df = _parsed(spark, data_dir).select("rec_id", "node_id", "acsr_id", "lane_no", "time")
    return P.number_days_per_series(df, keys=("node_id", "acsr_id", "lane_no")).select("rec_id", "time", "day")


DROP_UNPARSED_TIMES_SQL = "WITH " + DAYS_CTE + "\nSELECT rec_id, day, time FROM days WHERE time IS NOT NULL"


def drop_unparsed_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose clock text parses, numbered before the unparsed ones are removed."""
    days = P.number_days(_parsed(spark, data_dir).select("rec_id", "time"))
    return P.drop_unparsed(days).select("rec_id", "day", "time")


QUARANTINE_UNPARSED_READINGS_SQL = "WITH " + CLOCK_CTE + """
SELECT rec_id, source_file, agg_time FROM clock WHERE time IS NULL"""


def quarantine_unparsed_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose clock text cannot be parsed, set aside with their file."""
    timed = _feed(spark, data_dir).withColumn("time", normalize_clock(F.col("agg_time")))
    bad = P.unparsed(timed).select("rec_id", "source_file", "agg_time")
    return persist_table(bad, "quarantine_unparsed_readings", "quarantined")


FILL_MISSING_MEASURES_SQL = """
SELECT rec_id, coalesce(trf_qnty, 0.0) AS volume, coalesce(avg_spd, 0.0) AS speed,
       coalesce(ocpn_rate, 0.0) AS occupancy
FROM lane_feed"""


def fill_missing_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures with missing values replaced by 0 (sensor error codes unchanged)."""
    return P.fill_measures(P.canonical_feed(_feed(spark, data_dir))).select("rec_id", *P.MEASURES)


TIME_BANDS_SQL = "WITH " + CLOCK_CTE + f""",
b AS (SELECT rec_id, CASE WHEN time IS NOT NULL THEN {BAND_OF_HOUR.replace('h ', 'CAST(substr(time, 1, 2) AS INTEGER) ')} END AS band FROM clock)
SELECT rec_id, band, CAST(band = 0 AS INTEGER) AS band_0, CAST(band = 1 AS INTEGER) AS band_1,
       CAST(band = 2 AS INTEGER) AS band_2, CAST(band = 3 AS INTEGER) AS band_3,
       CAST(band = 4 AS INTEGER) AS band_4
FROM b"""


def time_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day band of each reading and its five one-hot indicators."""
    return P.with_time_bands(_parsed(spark, data_dir)).select("rec_id", "band", *P.BAND_COLS)


CONFORM_READINGS_SQL = "WITH " + CONFORMED_CTE + "\nSELECT * FROM conformed"


def conform_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, numbered readings projected onto the fixed prepared column set."""
    df = P.canonical_feed(_feed(spark, data_dir))
    df = P.number_days(P.parse_times(df))
    df = P.with_time_bands(P.fill_measures(P.drop_unparsed(df)))
    return P.conform_columns(df)


DEDUPE_READINGS_SQL = "WITH " + DEDUPED_CTE + """
SELECT first_rec_id, node_id, link_id, lane, day, time, volume, speed, occupancy FROM deduped"""


def dedupe_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with exact repeats collapsed onto their first file position."""
    return P.clean_readings(_feed(spark, data_dir)).select(
        "first_rec_id", "node_id", "link_id", "lane", "day", "time", *P.MEASURES
    )


SPLIT_BY_POSITION_SQL = "WITH " + SPLIT_CTE + "\nSELECT first_rec_id, split FROM split"


def split_by_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test split of the clean readings by file position."""
    prepared = P.prepare_readings(_feed(spark, data_dir))
    written = persist_splits(prepared, "split_by_position", "readings")
    return written.select("first_rec_id", "split")


PREPARE_READINGS_SQL = "WITH " + SPLIT_CTE + """
SELECT node_id, link_id, lane, day, time, volume, speed, occupancy,
       band_0, band_1, band_2, band_3, band_4, label, split
FROM split"""


def prepare_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed -> clean, numbered, de-duplicated readings written per split."""
    prepared = P.prepare_readings(_feed(spark, data_dir))
    written = persist_splits(prepared, "prepare_readings", "readings")
    return written.select(*P.PREPARED_COLS, "split")


def prepare_delivered_files(spark: SparkSession, folder: str, encoding: str = "cp949") -> DataFrame:
    """Detector files as delivered -> clean readings written per split.

    ``folder`` holds CSV files with a header; they follow each other by name, and their rows as
    they stand. The files are stored as a table first, so that every later pass sees one order.
    """
    delivered = read_raw_csv(spark, folder, encoding, multi_line=True, materialize=True)
    feed = delivered.withColumnsRenamed({"pos": "rec_id", "time_text": "agg_time"})
    feed = persist_table(feed, "prepare_delivered_files", "feed")
    written = persist_splits(P.prepare_readings(feed), "prepare_delivered_files", "readings")
    return written.select(*P.PREPARED_COLS, "split")


EXTRACT_INFERENCE_READINGS_SQL = "WITH " + DEDUPED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY node_id, link_id, lane
                               ORDER BY day DESC, time DESC, first_rec_id DESC) AS _r
  FROM deduped
)
SELECT node_id, link_id, lane, day, time, volume, speed, occupancy,
       band_0, band_1, band_2, band_3, band_4, label
FROM ranked WHERE _r <= 30"""


def extract_inference_readings_job(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The latest ``n`` clean readings of each (node, link, lane), for live scoring."""
    clean = P.clean_readings(_feed(spark, data_dir), latest=n)
    latest = P.latest_readings(clean, n=n, tie_break="first_rec_id").select(*P.PREPARED_COLS)
    return persist_table(latest, "extract_inference_readings", "inference")


FEED_QUALITY_REPORT_SQL = "WITH " + CLOCK_CTE + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY agg_time, node_id, acsr_id, lane_no, trf_qnty, avg_spd, ocpn_rate
                               ORDER BY rec_id) > 1 AS _repeat
  FROM clock
)
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE time IS NULL) AS bad_time,
       count(*) FILTER (WHERE lane_no IS NULL) AS null_lane,
       count(*) FILTER (WHERE trf_qnty IS NULL OR avg_spd IS NULL OR ocpn_rate IS NULL) AS null_measure,
       count(*) FILTER (WHERE avg_spd = -1) AS speed_error,
       count(*) FILTER (WHERE _repeat) AS repeats
FROM r GROUP BY source_file"""


def feed_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, unparsable times, missing lanes/measures, error codes, repeats."""
    return P.feed_quality_report(_parsed(spark, data_dir))


READINGS_TO_MODEL_INPUT_SQL = "WITH " + MODEL_INPUT_CTE + """
SELECT first_rec_id, link_id, lane, ts, volume, speed, occupancy,
       band_0, band_1, band_2, band_3, band_4, label
FROM model_input"""


def _model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = P.clean_readings(_feed(spark, data_dir))
    return P.to_model_input(clean, START_DATE, keep=("node_id",))


def _slot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What filling the slots needs of the model input, stored."""
    columns = ("first_rec_id", *P.SERIES_KEYS, "ts", *P.MEASURES)
    return stored(_model_input(spark, data_dir).select(*columns), "slot-readings")


def readings_to_model_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings as model input with a real timestamp and float band indicators."""
    return _model_input(spark, data_dir).drop("node_id")


FILL_MISSING_SLOTS_SQL = "WITH " + MODEL_INPUT_CTE + """,
lanes AS (SELECT DISTINCT node_id, link_id, lane FROM model_input WHERE lane IS NOT NULL),
on_grid AS (
  SELECT * FROM model_input
  WHERE lane IS NOT NULL AND epoch(ts) % 300 = 0
),
span AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, min(ts) + INTERVAL 299 SECOND) AS lo,
         time_bucket(INTERVAL 5 MINUTE, max(ts)) AS hi
  FROM model_input WHERE lane IS NOT NULL
),
slots AS (SELECT unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS ts FROM span),
firsts AS (
  SELECT node_id, link_id, lane, ts, arg_min(volume, first_rec_id) AS volume,
         arg_min(speed, first_rec_id) AS speed, arg_min(occupancy, first_rec_id) AS occupancy
  FROM on_grid GROUP BY node_id, link_id, lane, ts
)
SELECT l.node_id, l.link_id, l.lane, s.ts,
       coalesce(f.volume, 0.0) AS volume, coalesce(f.speed, 0.0) AS speed,
       coalesce(f.occupancy, 0.0) AS occupancy, CASE WHEN f.ts IS NULL THEN 1 ELSE 0 END AS filled
FROM lanes l CROSS JOIN slots s
LEFT JOIN firsts f ON f.node_id = l.node_id AND f.link_id = l.link_id AND f.lane = l.lane AND f.ts = s.ts"""


def fill_missing_slots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lane gets a reading in every 5-minute slot of the span (gaps filled with 0).

    The model input is read twice (span, readings), so the columns needed are stored once.
    """
    return P.fill_missing_slots(_slot_readings(spark, data_dir))


LABEL_READINGS_FROM_RULES_SQL = "WITH " + MODEL_INPUT_CTE + f""",
t AS (SELECT first_rec_id, link_id, lane, ts,
             epoch(ts) - epoch(TIMESTAMP '{START_DATE} 00:00:00') AS _t FROM model_input)
SELECT t.first_rec_id, t.ts, CAST(coalesce(max(r.pred), 0) AS INTEGER) AS rule_label
FROM t LEFT JOIN event_rules r
  ON r.start_sec <= t._t AND t._t < r.end_sec
 AND (r.link_id IS NULL OR r.link_id = t.link_id)
 AND (r.lanes IS NULL OR coalesce(list_contains(r.lanes, t.lane), false))
GROUP BY t.first_rec_id, t.ts"""


def label_readings_from_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label 1 for every reading an incident rule covers (link, lane and time)."""
    readings = _model_input(spark, data_dir).select("first_rec_id", "link_id", "lane", "ts")
    rules = read_event_rules(spark, path(data_dir, "event_rules"))
    return D.label_from_rules(readings, rules, START_DATE).select("first_rec_id", "ts", "rule_label")


def labelled_slots(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Every lane in every slot of the span, with time-band indicators and labels from incident rules.

    ``readings`` are read several times, so they should be stored.
    """
    banded = P.fill_missing_slots(readings).withColumn("time", F.date_format("ts", "HH:mm:ss"))
    banded = P.with_time_bands(banded, dtype="float").drop("band", "time")
    return D.label_from_rules(banded, rules, START_DATE).select(
        "node_id", "link_id", "lane", "ts", *P.MEASURES, *P.BAND_COLS,
        F.col("rule_label").alias("label"), "filled",
    )


def feed_model_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input built from the detector feed: clean readings on a full 5-minute grid per
    lane (gaps filled with zeros and marked), float time-band indicators from the slot time,
    and labels from the incident rules covering each slot."""
    rules = read_event_rules(spark, path(data_dir, "event_rules"))
    return labelled_slots(_slot_readings(spark, data_dir), rules)
