"""Global order on uneven values: balanced buckets, exact positions, keyed permutations."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewatch.operators import drift as R
from lanewatch.operators import prepare as P
from lanewatch.operators.ordering import BUCKET, GlobalOrder, global_index, values_at

FAR = 4_000_000_000_000_000_000
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


@pytest.mark.parametrize("value", [
    "id", f"if(id = 7, {FAR}, id)", f"if(id < 50, id - {FAR}, id * id)", "if(id < 30000, id, id * 100000000)",
])
def test_no_bucket_exceeds_twice_its_limit(spark, value):
    """One record number far off, or a dense and a sparse stretch, leave the buckets balanced."""
    df = spark.range(40_000).select(F.expr(value).cast("long").alias("rec_id"))
    order = GlobalOrder(df, ["rec_id"], rows_per_bucket=1000)
    buckets = order.df.groupBy(BUCKET).agg(F.count("*"), F.min("rec_id"), F.max("rec_id")).sort(BUCKET).collect()
    assert max(b[1] for b in buckets) <= 2000 and len(buckets) == 40
    assert all(a[3] < b[2] for a, b in zip(buckets, buckets[1:]))
    indexed, n = global_index(df, ["rec_id"], rows_per_bucket=1000)
    values = [r["rec_id"] for r in indexed.sort("_idx").collect()]
    assert n == 40_000 and values == sorted(values)


@SETTINGS
@given(st.sets(st.integers(-FAR * 2, FAR * 2), max_size=40), st.lists(st.integers(0, 45), max_size=3))
def test_values_at_positions(spark, values, positions):
    df = spark.createDataFrame([(v,) for v in values], "k long")
    ordered = sorted(values)
    assert values_at(df, "k", positions) == [ordered[p] if p < len(ordered) else None for p in positions]


def test_split_moves_no_rows(spark):
    rows = spark.range(90).select(F.expr(f"if(id = 89, {FAR}, id * 3)").alias("first_rec_id"), F.lit("x").alias("text"))
    split = P.split_by_position(rows)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    assert Counter(r["split"] for r in split.collect()) == {"train": 62, "validation": 18, "test": 10}
    assert {r["split"] for r in split.sort("first_rec_id").tail(10)} == {"test"}


def test_missing_measures_become_zero(spark):
    df = spark.createDataFrame([(None, float("nan"), -1.0)], "volume double, speed double, occupancy double")
    assert P.fill_measures(df).first() == (0.0, 0.0, -1.0)


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_episode_orders_are_permutations(spark, n):
    batches = spark.range(n).select((F.col("id") * 11).alias("batch_id"))
    rows = R.sample_episodes(batches.unionByName(batches), episodes=6, seed=3).collect()
    orders = {}
    for r in rows:
        orders.setdefault(r["episode"], {})[r["step"]] = r["batch_id"]
    assert len(rows) == 6 * n and set(orders) == set(range(6))
    for order in orders.values():
        assert sorted(order) == list(range(n)) and sorted(order.values()) == [i * 11 for i in range(n)]
    if n == 1000:
        # Unrelated orders agree in about one place, and no batch keeps to one part of an episode.
        first, second = orders[0], orders[1]
        assert sum(first[s] == second[s] for s in first) < 10
        early = sum(first[s] < 5500 for s in range(500))
        assert 180 < early < 320


def test_episodes_add_no_shuffle(spark):
    """The batches are numbered by two exchanges and a broadcast; the episodes come after them."""
    batches = spark.range(100).withColumnRenamed("id", "batch_id")
    one, many = (R.sample_episodes(batches, episodes=e)._jdf.queryExecution().executedPlan().toString() for e in (1, 50))
    assert one.count("Exchange") == many.count("Exchange")
    assert many.index("explode(") < many.index("Exchange")
