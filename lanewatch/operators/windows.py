"""Row-count sliding windows per lane series, and the array expressions over them.

A series is the rows of one (link_id, lane) in time order. Windows hold ``length`` rows at
start offsets 0, stride, 2*stride, ...; partial windows are dropped and time gaps ignored.

Row ``i`` (0-based) belongs to windows ``ceil((i - length + 1) / stride)`` (at least 0)
through ``i div stride`` -- at most two by default -- so each row is copied only into the
windows that contain it, then one aggregation per (series, window) builds the arrays. The
aggregation is clustered on the same keys as the numbering window, so it adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.operators.ordering import BUCKET, GlobalOrder

WINDOW_KEYS = ("link_id", "lane")
FEATURES = ("volume", "speed", "occupancy", "band_0", "band_1", "band_2", "band_3", "band_4")
MEASURES = ("volume", "speed", "occupancy")
WINDOW_LENGTH = 30
WINDOW_STRIDE = 15
RESOLUTIONS = (1, 5, 10)
SCORED_FEATURES = 5


def number_series_rows(
    df: DataFrame, keys: Sequence[str] = WINDOW_KEYS, order_by: Sequence[str] = ("ts",), name: str = "_i"
) -> DataFrame:
    """0-based row number within each series."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w) - 1)


def window_ids(i: Column, length: int = WINDOW_LENGTH, stride: int = WINDOW_STRIDE) -> Column:
    """Array of window ids containing row ``i`` (empty when none, e.g. stride > length)."""
    first = F.greatest(F.lit(0), F.ceil((i - F.lit(length - 1)) / F.lit(stride)).cast("long"))
    last = F.floor(i / F.lit(stride)).cast("long")
    # ``sequence(a, b)`` counts down when a > b, so guard the empty range.
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<long>"))


def assign_windows(
    df: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    order_by: Sequence[str] = ("ts",),
    length: int = WINDOW_LENGTH,
    stride: int = WINDOW_STRIDE,
) -> DataFrame:
    """One row per (row, window containing it) with the row's offset ``_i`` and ``window``."""
    numbered = number_series_rows(df, keys, order_by)
    return numbered.withColumn("window", F.explode(window_ids(F.col("_i"), length, stride)))


def _at_offset(stride: int, offset: int) -> Column:
    """True on the row at ``offset`` inside its window (0 = first row)."""
    return F.col("_i") == F.col("window") * stride + offset


def _value_at(c: str, stride: int, offset: int) -> Column:
    """The value of ``c`` on the row at ``offset``: one row matches, so ``max`` picks it
    (NULL stays NULL) and the aggregate stays a hash aggregate."""
    return F.max(F.when(_at_offset(stride, offset), F.col(c)))


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """``array<float>`` of the features of one row; NULL becomes NaN."""
    return F.array(*[F.coalesce(F.col(c).cast("float"), F.lit(float("nan")).cast("float")) for c in features])


def row_label(label: Column) -> Column:
    """A row counts as labelled when its label is non-zero or missing."""
    return F.coalesce(label != 0, F.lit(True)).cast("int")


def sliding_windows(
    df: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    order_by: Sequence[str] = ("ts",),
    features: Sequence[str] = FEATURES,
    length: int = WINDOW_LENGTH,
    stride: int = WINDOW_STRIDE,
    last_cols: Sequence[str] = ("ts",),
    label_col: str | None = "label",
) -> DataFrame:
    """Full windows per series: ``x`` (steps x features), first/last row and label.

    Output: keys, ``window`` (index in the series), ``start_ts`` and ``end_ts`` (the first
    and last row's ``ts``), ``n_rows``, ``x``, ``last`` (struct of ``last_cols`` of the last
    row) and ``label`` (1 when any row is labelled).
    """
    rows = assign_windows(df, keys, order_by, length, stride).withColumn("_vec", feature_vector(features))
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_vec"))), lambda s: s["_vec"]).alias("x"),
        _value_at("ts", stride, 0).alias("start_ts"),
        _value_at("ts", stride, length - 1).alias("end_ts"),
        F.struct(*[_value_at(c, stride, length - 1).alias(c) for c in last_cols]).alias("last"),
    ]
    if label_col:
        aggs.append(F.max(row_label(F.col(label_col))).alias("label"))
    out = rows.groupBy(*keys, "window").agg(*aggs)
    return out.where(F.col("n_rows") == length).withColumn("n_rows", F.col("n_rows").cast("int"))


def window_labels(
    df: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    order_by: Sequence[str] = ("ts",),
    length: int = WINDOW_LENGTH,
    stride: int = WINDOW_STRIDE,
    meta_cols: Sequence[str] = ("ts", *MEASURES),
) -> DataFrame:
    """Per window: the last row's metadata columns and the any-row label (no arrays)."""
    rows = assign_windows(df, keys, order_by, length, stride)
    out = rows.groupBy(*keys, "window").agg(
        F.count(F.lit(1)).alias("_n"),
        *[_value_at(c, stride, length - 1).alias(c) for c in meta_cols],
        F.max(row_label(F.col("label"))).alias("label"),
    )
    return out.where(F.col("_n") == length).select(*keys, "window", *meta_cols, "label")


def window_spans(
    df: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    order_by: Sequence[str] = ("ts",),
    length: int = WINDOW_LENGTH,
    stride: int = WINDOW_STRIDE,
) -> DataFrame:
    """Per full window: first and last row time and the row count (no arrays built)."""
    rows = assign_windows(df, keys, order_by, length, stride)
    out = rows.groupBy(*keys, "window").agg(
        _value_at("ts", stride, 0).alias("start_ts"),
        _value_at("ts", stride, length - 1).alias("end_ts"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
    )
    return out.where(F.col("n_rows") == length).select(*keys, "start_ts", "end_ts", "n_rows")


def series_order_index(
    df: DataFrame, keys: Sequence[str] = WINDOW_KEYS, order_by: Sequence[str] = ("ts",), name: str = "_g"
) -> tuple[DataFrame, int]:
    """Global 0-based position in (keys, order_by) order, and the row count.

    Three levels: row numbers inside each series, the rows of earlier series in the same
    bucket of series, and the rows of all earlier buckets. No task sees every series.
    """
    numbered = number_series_rows(df, keys, order_by, name="_in_series")
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    order = GlobalOrder(sizes, keys)
    before = order.inner_window().rowsBetween(Window.unboundedPreceding, -1)
    series = order.df.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    buckets = order.df.groupBy(BUCKET).agg(F.sum("_rows").alias("_rows"))
    n = buckets.agg(F.sum("_rows")).first()[0] or 0
    offsets = order.attach(series, order.bucket_offsets(buckets, "_rows", "_earlier").drop("_rows"))
    out = numbered.join(order.finish(offsets), list(keys))
    out = out.withColumn(name, F.col("_earlier") + F.col("_before") + F.col("_in_series"))
    return out.drop("_earlier", "_before", "_in_series"), n


def standardize(indexed: DataFrame, n_train: int, measures: Sequence[str] = MEASURES, pos: str = "_g") -> DataFrame:
    """z-scores of ``measures`` against mean and population deviation of rows ``pos < n_train``.

    NULL stays NULL; a zero deviation gives 0.
    """
    train = indexed.where(F.col(pos) < n_train)
    stats = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in measures], *[F.stddev_pop(c).alias(f"s_{c}") for c in measures]
    ).first()
    cols = []
    for c in measures:
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None:
            z = F.lit(None).cast("double")
        elif not std:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(mean)) / F.lit(std)
        cols.append(z.alias(f"z_{c}"))
    return indexed.select(*WINDOW_KEYS, "ts", *cols)


def series_window_counts(df: DataFrame, keys: Sequence[str] = WINDOW_KEYS,
                         length: int = WINDOW_LENGTH, stride: int = WINDOW_STRIDE) -> DataFrame:
    """Rows per series, the number of full windows they give, and the time span."""
    n = F.count(F.lit(1))
    out = df.groupBy(*keys).agg(n.alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    n_windows = F.when(F.col("n_rows") >= length, F.expr(f"(n_rows - {length}) div {stride} + 1")).otherwise(F.lit(0))
    return out.select(*keys, "n_rows", n_windows.cast("long").alias("n_windows"), "first_ts", "last_ts")


# -- array expressions over a window's ``x`` (steps x features) -------------------------

def subsample(x: Column, resolution: Column | int) -> Column:
    """Every ``resolution``-th step from step 0, unchanged (no averaging)."""
    return F.filter(x, lambda _v, i: i % resolution == 0)


def previous_step_reconstruction(x: Column) -> Column:
    """Naive reconstruction: step i predicts step i-1's features; step 0 predicts itself."""
    return F.transform(x, lambda _v, i: F.when(i == 0, x[0]).otherwise(x[i - 1]))


def reconstruction_error(recon: Column, x: Column, base_dim: int = SCORED_FEATURES) -> Column:
    """Mean over all steps and the first ``base_dim`` features of ``(recon - x)^2``.

    Computed in double precision; a NaN feature gives NaN.
    """
    per_step = F.zip_with(
        recon,
        x,
        lambda r, v: F.aggregate(
            F.zip_with(F.slice(r, 1, base_dim), F.slice(v, 1, base_dim),
                       lambda a, b: F.pow(a.cast("double") - b.cast("double"), 2)),
            F.lit(0.0),
            lambda acc, e: acc + e,
        ),
    )
    total = F.aggregate(per_step, F.lit(0.0), lambda acc, e: acc + e)
    return total / (F.size(x) * F.lit(base_dim))


def feature_mean(x: Column, k: int) -> Column:
    """Mean over steps of feature ``k`` (0-based), in double precision."""
    total = F.aggregate(x, F.lit(0.0), lambda acc, step: acc + step[k].cast("double"))
    return total / F.size(x)


def window_means(recon: Column, x: Column, n_measures: int = 3) -> list[Column]:
    """avg_pred_* and avg_true_* of the three measures."""
    names = ("vehs", "speed", "occ")[:n_measures]
    return [feature_mean(recon, k).alias(f"avg_pred_{n}") for k, n in enumerate(names)] + [
        feature_mean(x, k).alias(f"avg_true_{n}") for k, n in enumerate(names)
    ]
