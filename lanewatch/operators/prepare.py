"""Cleaning the raw detector feed into prepared readings.

Order of steps (each is a ``DataFrame -> DataFrame`` function):
parse clock text -> number days in file order -> drop unparsed -> fill missing measures ->
time bands -> conform columns -> de-duplicate -> split by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.clock import (
    LAST_SLOT_BEFORE_MIDNIGHT,
    band_indicators,
    clock_hour,
    clock_match,
    parts_of_match,
    is_rollover,
    time_from_parts,
    time_band,
)
from lanewatch.operators.ordering import BUCKET, DEFAULT_ROWS_PER_BUCKET, GlobalOrder, values_at
from lanewatch.session import stored

SERIES_KEYS = ("node_id", "link_id", "lane")
MEASURES = ("volume", "speed", "occupancy")
BAND_COLS = tuple(f"band_{k}" for k in range(5))
# Prepared readings, in column order.
PREPARED_COLS = ("node_id", "link_id", "lane", "day", "time", *MEASURES, *BAND_COLS, "label")
# Columns that define a duplicate reading.
CONFORMED_COLS = PREPARED_COLS

SPLIT_TRAIN, SPLIT_VALIDATION, SPLIT_TEST = "train", "validation", "test"


def canonical_feed(feed: DataFrame) -> DataFrame:
    """Lane feed table under canonical names, keeping ``rec_id`` (file order)."""
    return feed.select(
        "rec_id",
        "source_file",
        "agg_time",
        "node_id",
        F.col("acsr_id").alias("link_id"),
        F.col("lane_no").alias("lane"),
        F.col("trf_qnty").alias("volume"),
        F.col("avg_spd").alias("speed"),
        F.col("ocpn_rate").alias("occupancy"),
    )


def parse_times(df: DataFrame, text_col: str = "agg_time", out: str = "time") -> DataFrame:
    """Add ``time`` (``HH:MM:SS`` or NULL) parsed from the clock text.

    The pattern is matched once per row, then split into parts, then the time is built
    from the parts. Each step is its own projection: the optimizer keeps a costly
    expression that is referenced twice in its own projection instead of inlining (and
    re-evaluating) it, so the regex runs once per row.
    """
    matched = df.withColumn("_clock_match", clock_match(F.col(text_col)))
    parts = matched.withColumn("_clock_parts", parts_of_match(F.col("_clock_match")))
    return parts.withColumn(out, time_from_parts(F.col("_clock_parts"))).drop("_clock_match", "_clock_parts")


def number_days(
    df: DataFrame,
    order_by: str = "rec_id",
    time_col: str = "time",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    parse_from: str | None = None,
) -> DataFrame:
    """Day numbers from midnight rollovers seen in file order over the whole table.

    A row is a mark when its time is 23:55 or later and the next row in file order has a
    time in hour 0. ``day`` = 1 + marks up to and including the row, so the last reading
    before midnight already carries the next day's number.

    One window pass over order buckets finds marks between neighbours inside a bucket; a
    per-bucket summary (first row starts in hour 0? last row at 23:55 or later? marks
    inside?) settles the pair across each bucket boundary and gives each bucket its offset.

    With ``parse_from`` the clock text is parsed after the rows are shuffled into their
    buckets, so parsing runs in parallel even when the input arrives in few splits; the
    shuffle is the one the window needs anyway. The rows are then stored, so that the summary
    doesn't parse them again.
    """
    # Several buckets for each core, since some tasks get more of them than others.
    spare = 4 * df.sparkSession.sparkContext.defaultParallelism if parse_from else None
    order = GlobalOrder(df, [order_by], rows_per_bucket=rows_per_bucket, min_buckets=spare)
    if parse_from:
        order.df = parse_times(order.df.repartition(max(1, order.buckets), BUCKET), parse_from, time_col)
    w = order.inner_window()
    late = F.coalesce(F.col(time_col) >= F.lit(LAST_SLOT_BEFORE_MIDNIGHT), F.lit(False))
    midnight = F.coalesce(clock_hour(F.col(time_col)) == 0, F.lit(False))
    win = (
        order.df.withColumn("_late", late.cast("int"))
        .withColumn("_midnight", midnight.cast("int"))
        .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
        .withColumn("_inner_mark", (F.col("_late") * F.coalesce(F.lead("_midnight").over(w), F.lit(0))))
        .withColumn(
            "_inner_run",
            F.sum("_inner_mark").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    )
    if parse_from:
        win = stored(win, "day-marks")
    per_bucket = win.groupBy(BUCKET).agg(
        F.min_by("_midnight", order_by).alias("_first_midnight"),
        F.max_by("_late", order_by).alias("_last_late"),
        F.sum("_inner_mark").alias("_inner_marks"),
    )
    across = Window.orderBy(BUCKET)
    per_bucket = per_bucket.withColumn(
        "_edge_mark", F.col("_last_late") * F.coalesce(F.lead("_first_midnight").over(across), F.lit(0))
    ).withColumn("_bucket_marks", F.col("_inner_marks") + F.col("_edge_mark"))
    per_bucket = order.bucket_offsets(per_bucket, "_bucket_marks", "_offset").select(BUCKET, "_edge_mark", "_offset")
    out = order.attach(win, per_bucket)
    edge = F.when(F.col("_is_last"), F.col("_edge_mark")).otherwise(F.lit(0))
    day = (F.lit(1) + F.col("_offset") + F.col("_inner_run") + edge).cast("int")
    return order.finish(
        out.withColumn("day", day).drop(
            "_late", "_midnight", "_is_last", "_inner_mark", "_inner_run", "_edge_mark", "_offset"
        )
    )


def number_days_per_series(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order_by: str = "rec_id",
    time_col: str = "time",
) -> DataFrame:
    """Day numbers per lane series, counting a rollover from the first row after midnight.

    Within one series (NULL keys form their own series), a row is a mark when the previous
    row is at 23:55 or later and this row has a time in hour 0. A series spans the feed's
    days, so each window partition stays bounded however many lanes there are.
    """
    w = Window.partitionBy(*keys).orderBy(order_by)
    mark = is_rollover(F.lag(time_col).over(w), F.col(time_col)).cast("int")
    running = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_mark", mark)
        .withColumn("day", (F.sum("_mark").over(running) + 1).cast("int"))
        .drop("_mark")
    )


def drop_unparsed(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Remove readings whose time did not parse (run after day numbering)."""
    return df.where(F.col(time_col).isNotNull())


def unparsed(df: DataFrame, time_col: str = "time") -> DataFrame:
    """The readings ``drop_unparsed`` removes, for quarantine."""
    return df.where(F.col(time_col).isNull())


def fill_measures(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """Missing measures (NULL or NaN) become 0.0; keys and sensor error codes (-1) are untouched."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in cols})


def with_time_bands(df: DataFrame, time_col: str = "time", dtype: str = "int") -> DataFrame:
    """Add ``band`` (0..4 by hour) and the five one-hot ``band_k`` columns."""
    band = time_band(clock_hour(F.col(time_col)))
    out = df.withColumn("band", band)
    return out.withColumns({f"band_{k}": c for k, c in enumerate(band_indicators(F.col("band"), dtype))})


def conform_columns(df: DataFrame, keep: Sequence[str] = ("rec_id",)) -> DataFrame:
    """Project to the prepared column set in order; an absent column becomes 0.

    ``label`` is reset to 0: labels come from incident rules later, not from the feed.
    ``keep`` columns (file position) are carried in front.
    """
    cols = [F.col(c) for c in keep if c in df.columns]
    for c in PREPARED_COLS:
        if c == "label":
            cols.append(F.lit(0).alias("label"))
        elif c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(0).alias(c))
    return df.select(*cols)


def dedupe_readings(df: DataFrame, cols: Sequence[str] = CONFORMED_COLS, pos: str = "rec_id") -> DataFrame:
    """Collapse rows equal in every conformed column (NULL equals NULL) to the first.

    A hash aggregate with partial (map-side) aggregation: repeats usually sit next to the
    original, so most collapse before the shuffle. ``first_rec_id`` is the smallest position.
    """
    return df.groupBy(*cols).agg(F.min(pos).alias("first_rec_id")).select("first_rec_id", *cols)


def split_by_position(
    df: DataFrame,
    order_by: str = "first_rec_id",
    train: float = 0.7,
    validation: float = 0.2,
) -> DataFrame:
    """First floor(n*train) rows train, next floor(n*validation) validate, the rest test.

    Products are in double precision (n = 90 gives 62/18/10). Only the two values of the unique
    column ``order_by`` where a split begins are looked up, by counting, so no row is sorted or
    moved; ``df`` should be stored, since it is read several times.
    """
    n = df.count()
    n_train = int(n * train)
    first_validation, first_test = values_at(df, order_by, [n_train, n_train + int(n * validation)])
    before = lambda value: F.lit(True) if value is None else F.col(order_by) < value
    split = (
        F.when(before(first_validation), F.lit(SPLIT_TRAIN))
        .when(before(first_test), F.lit(SPLIT_VALIDATION))
        .otherwise(F.lit(SPLIT_TEST))
    )
    return df.withColumn("split", split)


def at_latest_times(df: DataFrame, n: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The readings at the last ``n`` different times of each series, repeats included.

    Each task drops all others before rows are moved.
    """
    latest = Window.partitionBy(*keys).orderBy(F.col("day").desc(), F.col("time").desc())
    return df.withColumn("_rank", F.dense_rank().over(latest)).where(F.col("_rank") <= n).drop("_rank")


def clean_readings(
    feed: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, latest: int | None = None
) -> DataFrame:
    """Raw lane feed -> parsed, day-numbered, filled, banded, de-duplicated readings.

    ``feed`` has the names of the feed table or canonical ones. Returns ``first_rec_id`` plus the
    prepared columns. With ``latest``, only readings at so many last times of each series are cleaned
    after their days are numbered.
    """
    named = feed if "link_id" in feed.columns else canonical_feed(feed)
    df = named.select("rec_id", "agg_time", *SERIES_KEYS, *MEASURES)
    df = number_days(df, rows_per_bucket=rows_per_bucket, parse_from="agg_time")
    df = drop_unparsed(df)
    if latest is not None:
        df = at_latest_times(df, latest)
    df = fill_measures(df)
    df = with_time_bands(df)
    df = conform_columns(df)
    return dedupe_readings(df)


def prepare_readings(
    feed: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, materialize: bool = True
) -> DataFrame:
    """Clean readings with a positional 70/20/10 ``split`` (file order).

    The split looks up positions among the cleaned rows, so these are stored once (in the shared
    checkpoint folder) instead of being recomputed; looking up reads one column.
    """
    clean = clean_readings(feed, rows_per_bucket)
    return split_by_position(stored(clean, "clean-readings") if materialize else clean)


def latest_readings(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 30, tie_break: str | None = None
) -> DataFrame:
    """The last ``n`` readings per series by (day, time); shorter series are kept whole.

    A descending ``row_number() <= n`` is planned as a per-group limit, so each partition
    keeps only ``n`` rows per key before the final window. ``tie_break`` (descending)
    decides between readings at the same time.
    """
    order = [F.col("day").desc(), F.col("time").desc()]
    if tie_break:
        order.append(F.col(tie_break).desc())
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def feed_quality_report(parsed: DataFrame) -> DataFrame:
    """Per delivered file: rows, unparsable times, missing lanes and measures, sensor error
    codes (speed -1) and exact repeats.

    A repeat equals an earlier row (smaller rec_id, any file) in every delivered column but
    rec_id and file. Groups of equal rows are tiny, so the window partitions stay small.
    """
    same = ("agg_time", "node_id", "acsr_id", "lane_no", "trf_qnty", "avg_spd", "ocpn_rate")
    repeat = F.row_number().over(Window.partitionBy(*same).orderBy("rec_id")) > 1
    flagged = parsed.withColumn("_repeat", repeat)
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("time").isNull()).alias("bad_time"),
        F.count_if(F.col("lane_no").isNull()).alias("null_lane"),
        F.count_if(F.col("trf_qnty").isNull() | F.col("avg_spd").isNull() | F.col("ocpn_rate").isNull()).alias(
            "null_measure"
        ),
        F.count_if(F.col("avg_spd") == -1).alias("speed_error"),
        F.count_if("_repeat").alias("repeats"),
    )


SLOT_SECONDS = 300


def fill_missing_slots(readings: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                       slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """One row per lane and slot of the whole span; missing slots get zeros, ``filled`` = 1.

    The span runs from the first slot at or after the earliest reading to the last slot at or
    before the latest one. Readings off the slot grid are dropped; of several readings in a slot the one with the
    smallest ``first_rec_id`` wins. Only readings are moved, once, to their lane; each then spells out
    the slots up to the lane's next reading. A lane with an unknown key has no readings to match.
    """
    lanes_only = readings.where(F.col("lane").isNotNull())
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    second = (F.col("ts") - origin).cast("interval second").cast("long")
    span = lanes_only.agg(
        F.ceil(F.min(second) / slot_seconds).alias("lo"), F.floor(F.max(second) / slot_seconds).alias("hi")
    ).first()
    if span["lo"] is None or span["lo"] > span["hi"]:
        return lanes_only.select(*keys, F.lit(None).cast("timestamp_ntz").alias("ts"),
                                 *[F.lit(0.0).alias(c) for c in MEASURES], F.lit(1).alias("filled")).limit(0)
    lo, hi = F.lit(span["lo"]).cast("long"), F.lit(span["hi"]).cast("long")
    usable = second % slot_seconds == 0
    for key in keys:
        usable = usable & F.col(key).isNotNull()
    # Other readings only show that their lane exists: they stand just before the span.
    slot = F.when(usable, F.floor(second / slot_seconds).cast("long")).otherwise(lo - 1)
    placed = lanes_only.select(*keys, slot.alias("_slot"), "first_rec_id", *MEASURES).repartition(*keys)
    firsts = placed.groupBy(*keys, "_slot").agg(*[F.min_by(c, "first_rec_id").alias(c) for c in MEASURES])
    in_order = Window.partitionBy(*keys).orderBy("_slot")
    bounds = firsts.withColumns({
        "_from": F.when(F.lag("_slot").over(in_order).isNull(), lo).otherwise(F.col("_slot")),
        "_to": F.coalesce(F.lead("_slot").over(in_order) - 1, hi),
    })
    slots = F.when(F.col("_from") <= F.col("_to"), F.sequence("_from", "_to"))
    hit = F.col("_at") == F.col("_slot")
    return bounds.withColumn("_at", F.explode(slots)).select(
        *keys,
        (origin + F.make_dt_interval(secs=F.col("_at") * slot_seconds)).alias("ts"),
        *[F.coalesce(F.when(hit, F.col(c)), F.lit(0.0)).alias(c) for c in MEASURES],
        F.when(hit, F.lit(0)).otherwise(F.lit(1)).alias("filled"),
    )


def with_timestamp(df: DataFrame, start_date: str = "2024-03-04") -> DataFrame:
    """``ts`` = start_date + (day - 1) days + time of day (a TIMESTAMP_NTZ)."""
    base = F.to_timestamp_ntz(F.concat(F.lit(f"{start_date} "), F.col("time")))
    return df.withColumn("ts", F.timestamp_add("DAY", F.col("day") - 1, base))


def to_model_input(df: DataFrame, start_date: str = "2024-03-04", keep: Sequence[str] = ()) -> DataFrame:
    """Prepared readings -> model input: real timestamp, float band indicators, label 0."""
    out = with_timestamp(df, start_date)
    return out.select(
        "first_rec_id",
        *keep,
        "link_id",
        "lane",
        "ts",
        *MEASURES,
        *[F.col(b).cast("float").alias(b) for b in BAND_COLS],
        F.lit(0).alias("label"),
    )
