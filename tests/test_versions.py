"""Versioned tables: a fixed name, atomic replacement, readable earlier results."""

import os

import pytest
from pyspark.sql import functions as F

from lanewatch.plans import window_jobs
from lanewatch.plans.common import current_table, persist_splits, persist_table
from lanewatch.session import output_dir
from lanewatch.sources import versions
from tests.conftest import data_dir


def test_each_run_replaces_the_table(spark):
    with pytest.raises(FileNotFoundError):
        current_table(spark, "versions", "numbers")
    results = [persist_table(spark.range(n), "versions", "numbers") for n in range(1, 8)]
    assert current_table(spark, "versions", "numbers").count() == 7
    # Results that were handed out stay readable until several newer ones exist; then they go.
    assert [r.count() for r in results[-versions.KEPT_VERSIONS - 1 :]] == [4, 5, 6, 7]
    folder = f"{output_dir(spark, 'versions')}/numbers"
    assert len([f for f in os.listdir(folder) if not f.endswith((".json", ".crc"))]) == versions.KEPT_VERSIONS + 1


def test_a_failed_write_changes_nothing(spark):
    persist_table(spark.range(3), "versions", "failing")
    with pytest.raises(Exception, match="stop here"):
        persist_table(spark.range(9).select(F.raise_error(F.lit("stop here")).alias("id")), "versions", "failing")
    assert current_table(spark, "versions", "failing").count() == 3


def test_only_written_splits_are_replaced(spark):
    rows = lambda n, *splits: spark.range(n).crossJoin(spark.createDataFrame([(s,) for s in splits], "split string"))
    first = persist_splits(rows(5, "train", "test"), "versions", "readings")
    persist_splits(rows(2, "test"), "versions", "readings")
    for _ in range(versions.KEPT_VERSIONS + 2):
        persist_splits(rows(3, "validation"), "versions", "readings")
    now = current_table(spark, "versions", "readings", "split")
    assert {r["split"]: r["count"] for r in now.groupBy("split").count().collect()} == {
        "train": 5, "test": 2, "validation": 3,
    }
    assert first.count() == 10 and now.columns == ["id", "split"]


def test_views_keep_every_rth_step(spark):
    views = window_jobs.multi_resolution_views_job(spark, data_dir("sf0.001")).collect()
    windows = {}
    for r in views:
        windows.setdefault((r["link_id"], r["lane"], r["ts"]), {})[r["resolution"]] = str(r["x_r"])
    whole = {(r["link_id"], r["lane"], r["ts"]): r["x_r"] for r in views if r["resolution"] == 1}
    assert whole and all(len(x) == 30 for x in whole.values())
    for key, found in windows.items():
        assert found == {n: str(whole[key][::n]) for n in (1, 5, 10)}
