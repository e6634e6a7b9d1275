"""Jobs over model-input readings (``sim_readings``): windows, labels and naive scores.

Series order is by ``date`` text; rows sharing a date are ordered by their values (NULLs
first) so that every result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators import windows as W
from lanewatch.plans.common import path, persist_table
from lanewatch.sources.readers import band_flag, read_sim_readings

RAW_ORDER = (
    "date", "vehs_all", "speedavgarith_all", "occuprate_all",
    "timeint_0", "timeint_1", "timeint_2", "timeint_3", "timeint_4", "pred",
)
ORDER_COLS = tuple(f"_o_{c}" for c in RAW_ORDER)


def model_rows(spark: SparkSession, data_dir: str, measure_type: str = "float") -> DataFrame:
    """Canonical model-input rows plus the raw columns that fix the series order."""
    raw = read_sim_readings(spark, path(data_dir, "sim_readings"))
    return raw.select(
        F.col("link_id").cast("long").alias("link_id"),
        "lane",
        F.to_timestamp_ntz(F.col("date")).alias("ts"),
        F.col("vehs_all").cast(measure_type).alias("volume"),
        F.col("speedavgarith_all").cast(measure_type).alias("speed"),
        F.col("occuprate_all").cast(measure_type).alias("occupancy"),
        *[band_flag(F.col(f"timeint_{k}")).alias(f"band_{k}") for k in range(5)],
        F.col("pred").alias("label"),
        *[F.col(c).alias(f"_o_{c}") for c in RAW_ORDER],
    )


# DuckDB: rows of sim_readings numbered in series order, float features (NULL -> NaN).
SERIES_CTE = """
series AS (
  SELECT CAST(link_id AS BIGINT) AS link_id, lane, CAST(date AS TIMESTAMP) AS ts,
         vehs_all AS volume_d, speedavgarith_all AS speed_d, occuprate_all AS occupancy_d,
         coalesce(CAST(vehs_all AS FLOAT), 'NaN'::FLOAT) AS f0,
         coalesce(CAST(speedavgarith_all AS FLOAT), 'NaN'::FLOAT) AS f1,
         coalesce(CAST(occuprate_all AS FLOAT), 'NaN'::FLOAT) AS f2,
         CASE WHEN upper(timeint_0) = 'TRUE' THEN 1.0 ELSE 0.0 END::FLOAT AS f3,
         CASE WHEN upper(timeint_1) = 'TRUE' THEN 1.0 ELSE 0.0 END::FLOAT AS f4,
         CASE WHEN coalesce(pred <> 0, true) THEN 1 ELSE 0 END AS lab,
         row_number() OVER (PARTITION BY link_id, lane ORDER BY date NULLS FIRST, vehs_all NULLS FIRST,
             speedavgarith_all NULLS FIRST, occuprate_all NULLS FIRST, timeint_0 NULLS FIRST,
             timeint_1 NULLS FIRST, timeint_2 NULLS FIRST, timeint_3 NULLS FIRST, timeint_4 NULLS FIRST,
             pred NULLS FIRST) - 1 AS i
  FROM sim_readings
),
members AS (
  SELECT *, unnest(range(CAST(greatest(0, ceil((i - 29) / 15.0)) AS BIGINT), CAST(i // 15 + 1 AS BIGINT))) AS w
  FROM series
),
full_windows AS (
  SELECT link_id, lane, w FROM members GROUP BY link_id, lane, w HAVING count(*) = 30
),
win_rows AS (
  SELECT m.* FROM members m JOIN full_windows USING (link_id, lane, w)
)"""


def _windows(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    rows = model_rows(spark, data_dir)
    return W.sliding_windows(rows, order_by=ORDER_COLS, **kw)


READ_MODEL_INPUT_SQL = """
SELECT CAST(link_id AS BIGINT) AS link_id, lane, CAST(date AS TIMESTAMP) AS ts,
       CAST(vehs_all AS FLOAT) AS volume, CAST(speedavgarith_all AS FLOAT) AS speed,
       CAST(occuprate_all AS FLOAT) AS occupancy,
       CASE WHEN upper(timeint_0) = 'TRUE' THEN 1.0 ELSE 0.0 END::FLOAT AS band_0,
       CASE WHEN upper(timeint_1) = 'TRUE' THEN 1.0 ELSE 0.0 END::FLOAT AS band_1,
       CASE WHEN upper(timeint_2) = 'TRUE' THEN 1.0 ELSE 0.0 END::FLOAT AS band_2,
       CASE WHEN upper(timeint_3) = 'TRUE' THEN 1.0 ELSE 0.0 END::FLOAT AS band_3,
       CASE WHEN upper(timeint_4) = 'TRUE' THEN 1.0 ELSE 0.0 END::FLOAT AS band_4,
       pred AS label
FROM sim_readings"""


def read_model_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-input readings under canonical names with numeric (float) features."""
    cols = ["link_id", "lane", "ts", *W.MEASURES, *[f"band_{k}" for k in range(5)], "label"]
    return model_rows(spark, data_dir).select(*cols)


def build_model_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-reading windows (stride 15) of every lane series, labelled, written as a table."""
    win = _windows(spark, data_dir)
    out = win.select("link_id", "lane", F.col("end_ts").alias("ts"), "x", "label")
    return persist_table(out, "build_model_windows", "windows")


SLIDING_WINDOWS_SQL = "WITH " + SERIES_CTE + """
SELECT link_id, lane, min(ts) FILTER (WHERE i = w * 15) AS start_ts,
       max(ts) FILTER (WHERE i = w * 15 + 29) AS end_ts, CAST(count(*) AS INTEGER) AS n_rows
FROM win_rows GROUP BY link_id, lane, w"""


def sliding_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end time of every full 30-row window (stride 15) per lane series."""
    rows = model_rows(spark, data_dir)
    return W.window_spans(rows, order_by=ORDER_COLS)


WINDOW_LABELS_SQL = "WITH " + SERIES_CTE + """
SELECT link_id, lane, max(ts) FILTER (WHERE i = w * 15 + 29) AS ts,
       max(volume_d) FILTER (WHERE i = w * 15 + 29) AS volume,
       max(speed_d) FILTER (WHERE i = w * 15 + 29) AS speed,
       max(occupancy_d) FILTER (WHERE i = w * 15 + 29) AS occupancy,
       max(lab) AS label
FROM win_rows GROUP BY link_id, lane, w"""


def window_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: the last row's time and measures, and label 1 if any row is labelled."""
    rows = model_rows(spark, data_dir, measure_type="double")
    out = W.window_labels(rows, order_by=ORDER_COLS, meta_cols=("ts", *W.MEASURES))
    return out.select("link_id", "lane", "ts", *W.MEASURES, "label")


def multi_resolution_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window subsampled at resolutions 1, 5 and 10 (every r-th step from step 0)."""
    win = _windows(spark, data_dir).select("link_id", "lane", F.col("end_ts").alias("ts"), "x")
    views = win.withColumn("resolution", F.explode(F.array(*[F.lit(r) for r in W.RESOLUTIONS])))
    return views.select(
        "link_id", "lane", "ts", "resolution",
        W.subsample(F.col("x"), F.col("resolution")).alias("x_r"),
    )


RECONSTRUCTION_ERROR_SQL = "WITH " + SERIES_CTE + """,
diffs AS (
  SELECT *, CASE WHEN i = w * 15 THEN 0.0 ELSE
      pow(CAST(f0 AS DOUBLE) - CAST(lag(f0) OVER s AS DOUBLE), 2) + pow(CAST(f1 AS DOUBLE) - CAST(lag(f1) OVER s AS DOUBLE), 2)
    + pow(CAST(f2 AS DOUBLE) - CAST(lag(f2) OVER s AS DOUBLE), 2) + pow(CAST(f3 AS DOUBLE) - CAST(lag(f3) OVER s AS DOUBLE), 2)
    + pow(CAST(f4 AS DOUBLE) - CAST(lag(f4) OVER s AS DOUBLE), 2) END AS d
  FROM win_rows
  WINDOW s AS (PARTITION BY link_id, lane, w ORDER BY i)
)
SELECT link_id, lane, max(ts) FILTER (WHERE i = w * 15 + 29) AS ts, sum(d) / 150.0 AS recon_error
FROM diffs GROUP BY link_id, lane, w"""


def _naive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    win = _windows(spark, data_dir).select("link_id", "lane", F.col("end_ts").alias("ts"), "x")
    return win.withColumn("recon", W.previous_step_reconstruction(F.col("x")))


def reconstruction_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error over all steps and the first five features, against the naive
    previous-step reconstruction."""
    scored = _naive_scores(spark, data_dir)
    return scored.select("link_id", "lane", "ts", W.reconstruction_error(F.col("recon"), F.col("x")).alias("recon_error"))


WINDOW_MEANS_SQL = "WITH " + SERIES_CTE + """
SELECT link_id, lane, max(ts) FILTER (WHERE i = w * 15 + 29) AS ts,
       (sum(CAST(f0 AS DOUBLE)) FILTER (WHERE i < w * 15 + 29) + max(CAST(f0 AS DOUBLE)) FILTER (WHERE i = w * 15)) / 30 AS avg_pred_vehs,
       (sum(CAST(f1 AS DOUBLE)) FILTER (WHERE i < w * 15 + 29) + max(CAST(f1 AS DOUBLE)) FILTER (WHERE i = w * 15)) / 30 AS avg_pred_speed,
       (sum(CAST(f2 AS DOUBLE)) FILTER (WHERE i < w * 15 + 29) + max(CAST(f2 AS DOUBLE)) FILTER (WHERE i = w * 15)) / 30 AS avg_pred_occ,
       sum(CAST(f0 AS DOUBLE)) / 30 AS avg_true_vehs,
       sum(CAST(f1 AS DOUBLE)) / 30 AS avg_true_speed,
       sum(CAST(f2 AS DOUBLE)) / 30 AS avg_true_occ
FROM win_rows GROUP BY link_id, lane, w"""


def window_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window means of each predicted and each actual measure (naive reconstruction)."""
    scored = _naive_scores(spark, data_dir)
    return scored.select("link_id", "lane", "ts", *W.window_means(F.col("recon"), F.col("x")))


SERIES_WINDOW_COUNTS_SQL = """
SELECT CAST(link_id AS BIGINT) AS link_id, lane, count(*) AS n_rows,
       CASE WHEN count(*) >= 30 THEN (count(*) - 30) // 15 + 1 ELSE 0 END AS n_windows,
       min(CAST(date AS TIMESTAMP)) AS first_ts, max(CAST(date AS TIMESTAMP)) AS last_ts
FROM sim_readings GROUP BY 1, 2"""


def series_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per lane series and the number of full windows they yield."""
    return W.series_window_counts(model_rows(spark, data_dir))


STANDARDIZE_FEATURES_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (ORDER BY link_id, lane, date NULLS FIRST, vehs_all NULLS FIRST,
             speedavgarith_all NULLS FIRST, occuprate_all NULLS FIRST, timeint_0 NULLS FIRST,
             timeint_1 NULLS FIRST, timeint_2 NULLS FIRST, timeint_3 NULLS FIRST, timeint_4 NULLS FIRST,
             pred NULLS FIRST) - 1 AS _g,
         count(*) OVER () AS _n
  FROM sim_readings
),
stats AS (
  SELECT avg(vehs_all) AS mv, stddev_pop(vehs_all) AS sv, avg(speedavgarith_all) AS ms,
         stddev_pop(speedavgarith_all) AS ss, avg(occuprate_all) AS mo, stddev_pop(occuprate_all) AS so
  FROM ordered WHERE _g < floor(_n * CAST(0.7 AS DOUBLE))
)
SELECT CAST(link_id AS BIGINT) AS link_id, lane, CAST(date AS TIMESTAMP) AS ts,
       CASE WHEN sv = 0 THEN CASE WHEN vehs_all IS NOT NULL THEN 0.0 END ELSE (vehs_all - mv) / sv END AS z_volume,
       CASE WHEN ss = 0 THEN CASE WHEN speedavgarith_all IS NOT NULL THEN 0.0 END ELSE (speedavgarith_all - ms) / ss END AS z_speed,
       CASE WHEN so = 0 THEN CASE WHEN occuprate_all IS NOT NULL THEN 0.0 END ELSE (occuprate_all - mo) / so END AS z_occupancy
FROM ordered, stats"""


def standardize_features_job(spark: SparkSession, data_dir: str, train: float = 0.7) -> DataFrame:
    """The three measures standardised by the mean and deviation of the training rows."""
    rows = model_rows(spark, data_dir, measure_type="double")
    indexed, n = W.series_order_index(rows, order_by=ORDER_COLS)
    return W.standardize(indexed, int(n * train))
