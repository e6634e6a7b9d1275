"""Physical plan shape: pushdown, pruning, bucketed order, no row-at-a-time Python."""

import pytest

from lanewatch.functions.clock import normalize_clock
from lanewatch.operators import detect, prepare
from lanewatch.plans import detect_jobs, evaluate_jobs, prepare_jobs, window_jobs
from lanewatch.sources.readers import read_lane_feed
from lanewatch.testing import compare
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    prepare_jobs.normalize_clock_job, prepare_jobs.dedupe_readings_job, window_jobs.window_labels_job,
    window_jobs.reconstruction_error_job, detect_jobs.detect_incidents_job, evaluate_jobs.evaluate_detection_job,
])
def test_no_row_at_a_time_python(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_split_filter_reaches_scan(spark):
    val, _ = detect_jobs.split_scores(spark, data_dir("sf0.001"))
    text = val._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,validation)]" in text


def test_clock_job_reads_two_columns(spark):
    text = plan_of(prepare_jobs.normalize_clock_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<rec_id:bigint,agg_time:string>" in text


def test_filter_on_clock_time_does_not_repeat_the_match(spark):
    feed = read_lane_feed(spark, f"{data_dir('sf0.001')}/lane_feed.parquet")
    timed = feed.withColumn("time", normalize_clock(feed["agg_time"]))
    text = prepare.unparsed(timed).select("rec_id")._jdf.queryExecution().optimizedPlan().toString()
    # Once to see whether there is a match and once to take it.
    assert text.count("regexp_extract") == 2


def test_file_order_window_is_bucketed(spark):
    df = prepare_jobs.number_days_job(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "_order_bucket" in text


def test_results_do_not_depend_on_partition_count(spark):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = prepare_jobs.split_by_position_job(spark, folder)
        expected = a.columns, [tuple(row) for row in a.collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = prepare_jobs.split_by_position_job(spark, folder)
        assert not compare(b, expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


READING = "first_rec_id long, node_id long, link_id long, lane int, ts timestamp_ntz, volume double, speed double, occupancy double"


def _readings(spark):
    rows = [(i, 1, 2, 3, f"2024-03-04 0{i}:00:00", 5.0, 50.0, 1.0) for i in range(3)]
    text = spark.createDataFrame(rows, READING.replace("timestamp_ntz", "string"))
    return text.withColumn("ts", text["ts"].cast("timestamp_ntz"))


def test_filled_slots_are_not_shuffled(spark):
    slots = prepare.fill_missing_slots(_readings(spark))
    assert slots.count() == 25 and slots.where("filled = 0").count() == 3
    steps = plan_of(slots)
    assert "Join" not in steps and "Exchange" not in steps[: steps.index("Generate")]


def test_small_rules_reach_the_readings(spark):
    rules = spark.createDataFrame([(3000, 4000, 2, None, 1)], "start_sec long, end_sec long, link_id long, lanes array<int>, pred int")
    labelled = detect.label_from_rules(_readings(spark), rules)
    assert sorted(r["rule_label"] for r in labelled.collect()) == [0, 0, 1]
    assert "SortMergeJoin" not in plan_of(detect.label_from_rules(_readings(spark), rules))
