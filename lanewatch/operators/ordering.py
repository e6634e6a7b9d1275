"""Global order without a single-task window.

File order, positional splits and seeded shuffles all need a row's position in a total
order. A window with no PARTITION BY would sort everything in one task, so we work in two
levels instead:

1. A sample of the order column gives contiguous *buckets* of about equally many rows; each
   bucket is one window partition of bounded size, however unevenly the values are spread.
2. Positions, neighbours and running sums are computed inside each bucket.
3. A summary with one row per bucket (count, first row, sum) gives each bucket its offset;
   it is broadcast back. Its size is the bucket count, which we chose, not the data size.

Optional ``partition_by`` keys give an independent order per key (for example one shuffle
per adaptation episode); a key's rows are spread over many buckets all the same.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_order_bucket"
DEFAULT_ROWS_PER_BUCKET = 1 << 20
#: Sampled values per bucket. A bucket of twice its share would be eight standard deviations off.
SAMPLES_PER_BUCKET = 64
#: The sample and the cuts reach the driver, so beyond this many buckets they grow instead.
MAX_BUCKETS = 1 << 15
#: Ranges counted in one pass when the value at a position is looked up.
COUNTED_RANGES = 1 << 12


def cut_points(df: DataFrame, key: str, n: int, buckets: int, seed: int = 0) -> list[int]:
    """Values that cut ``key`` into at most ``buckets`` ranges of about equally many of the ``n`` rows.

    They are quantiles of a sample. Equal values stay in one range.
    """
    if buckets < 2:
        return []
    share = min(1.0, buckets * SAMPLES_PER_BUCKET / n)
    values = df.select(F.col(key).cast("long").alias("value")).where("value is not null")
    found = sorted((values.sample(share, seed) if share < 1 else values).toArrow().column("value").to_pylist())
    return sorted({found[len(found) * i // buckets] for i in range(1, buckets)} - {found[0]}) if found else []


def range_of(value: Column, cuts: Sequence[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``value``, by binary search; 0 for NULL."""
    if not cuts:
        return F.lit(0)
    listed = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    passed = lambda low, step: F.get(listed, low + step - 1) <= value
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(passed(low, step), low + step).otherwise(low))


def values_at(df: DataFrame, key: str, positions: Sequence[int]) -> list[int | None]:
    """The values of the unique whole-number column ``key`` at 0-based ``positions`` of its order.

    Rows are only counted, never sorted or moved: each pass counts those in equal ranges of values
    and goes on inside the range that holds the position. A position past the end gives None.
    """
    ends = df.agg(F.min(key), F.max(key), F.count(key)).first()
    open_ = {i: (int(ends[0]), int(ends[1]), p) for i, p in enumerate(positions) if p < ends[2]}
    found: list[int | None] = [None] * len(positions)
    while open_:
        ranges = [
            F.expr(
                f"struct({i} as position, case when `{key}` between {low} and {high} "
                f"then (cast(`{key}` as decimal(38, 0)) - {low}) div {(high - low) // COUNTED_RANGES + 1} end as range)"
            )
            for i, (low, high, _) in open_.items()
        ]
        inside = df.select(F.inline(F.array(*ranges))).where("range is not null")
        rows = inside.groupBy("position", "range").count().collect()
        for i, (low, high, skip) in list(open_.items()):
            width = (high - low) // COUNTED_RANGES + 1
            for part, n in sorted((r["range"], r["count"]) for r in rows if r["position"] == i):
                if skip < n:
                    break
                skip -= n
            low += part * width
            open_[i] = (low, min(high, low + width - 1), skip)
            if width == 1:
                found[i] = low
                del open_[i]
    return found


class GlobalOrder:
    """Bucketing of ``df`` along ``order_by`` (first column a whole number; the rest break ties).

    ``min_buckets`` defaults to the cluster's default parallelism so that small inputs still
    spread over all cores; ``rows_per_bucket`` bounds the rows a bucket holds (at most twice as
    many, up to ``MAX_BUCKETS`` buckets) when the first order column is unique.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
        min_buckets: int | None = None,
    ):
        self.order_by = list(order_by)
        self.keys = list(partition_by)
        key = self.order_by[0]
        self.n = df.count()
        if min_buckets is None:
            min_buckets = df.sparkSession.sparkContext.defaultParallelism
        self.buckets = min(self.n, MAX_BUCKETS, max(math.ceil(self.n / rows_per_bucket), min_buckets))
        self.df = df.withColumn(BUCKET, range_of(F.col(key).cast("long"), cut_points(df, key, self.n, self.buckets)))

    # -- windows -----------------------------------------------------------------
    def _inner(self) -> Window:
        return Window.partitionBy(*self.keys, BUCKET).orderBy(*self.order_by)

    def _across(self) -> Window:
        w = Window.orderBy(BUCKET)
        return w.partitionBy(*self.keys) if self.keys else w

    def _attach(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        # One row per bucket, MAX_BUCKETS at most; with keys there is no such bound.
        return df.join(summary if self.keys else F.broadcast(summary), [*self.keys, BUCKET], "left")

    # -- operations --------------------------------------------------------------
    def inner_window(self) -> Window:
        """Window over one bucket in order (bounded size)."""
        return self._inner()

    def bucket_offsets(self, per_bucket: DataFrame, value: str, name: str) -> DataFrame:
        """Per-bucket exclusive prefix sum of ``value`` over the small per-bucket table."""
        before = self._across().rowsBetween(Window.unboundedPreceding, -1)
        return per_bucket.withColumn(name, F.coalesce(F.sum(value).over(before), F.lit(0)))

    def attach(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        """Broadcast-join a per-bucket summary (at most the chosen bucket count of rows)."""
        return self._attach(df, summary)

    def with_index(self, df: DataFrame, name: str = "_idx") -> DataFrame:
        """Add the 0-based position of each row (per ``partition_by`` key).

        Bucket sizes come from the same windowed plan. Column pruning narrows the summary's
        branch to the order and bucket columns, so its second pass over the input reads and
        shuffles only those, not whole rows.
        """
        win = df.withColumn("_bucket_rn", F.row_number().over(self._inner()))
        counts = win.groupBy(*self.keys, BUCKET).agg(F.max("_bucket_rn").alias("_bucket_rows"))
        offsets = self.bucket_offsets(counts, "_bucket_rows", "_bucket_offset").drop("_bucket_rows")
        return (
            self._attach(win, offsets)
            .withColumn(name, F.col("_bucket_offset") + F.col("_bucket_rn") - 1)
            .drop("_bucket_offset", "_bucket_rn")
        )

    def finish(self, df: DataFrame) -> DataFrame:
        """Drop the bucket column."""
        return df.drop(BUCKET)


def global_index(df: DataFrame, order_by: Sequence[str], name: str = "_idx", **kw) -> tuple[DataFrame, int]:
    """``df`` with a 0-based global position ``name``, and the row count."""
    order = GlobalOrder(df, order_by, **kw)
    return order.finish(order.with_index(order.df, name)), order.n


def tasks_for(df: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """The number of tasks that leaves each about ``rows_per_task`` rows at most, and no core idle."""
    return max(math.ceil(df.count() / rows_per_task), df.sparkSession.sparkContext.defaultParallelism)


def spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt to ``tasks`` by ``keys``, so that grouping by them moves no row again; as it is without ``tasks``."""
    return df.repartition(tasks, *keys) if tasks else df


def hash_order_key(seed: int | str, *cols: str) -> Column:
    """A seeded pseudo-random non-negative long for shuffling, stable across partitionings."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), *[F.col(c) for c in cols]), 2)
