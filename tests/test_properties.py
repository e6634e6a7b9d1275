"""Properties over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lanewatch.operators import detect as D
from lanewatch.operators import prepare as P
from lanewatch.operators import windows as W
from lanewatch.operators.ordering import global_index

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(0, 10_000), min_size=0, max_size=300, unique=True), st.integers(1, 50))
def test_global_index_is_a_dense_order(spark, ids, rows_per_bucket):
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    indexed, n = global_index(df, ["k"], rows_per_bucket=rows_per_bucket)
    got = sorted((r.k, r._idx) for r in indexed.collect())
    assert n == len(ids)
    assert got == [(k, i) for i, k in enumerate(sorted(ids))]


@SETTINGS
@given(st.integers(0, 400))
def test_splits_partition_the_input(spark, n):
    df = spark.createDataFrame([(i * 3,) for i in range(n)], "first_rec_id long")
    out = P.split_by_position(df)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert sum(counts.values()) == n
    assert counts.get("train", 0) == int(n * 0.7) and counts.get("validation", 0) == int(n * 0.2)


@SETTINGS
@given(st.lists(st.integers(0, 120), min_size=1, max_size=5))
def test_window_count_formula(spark, lengths):
    base = dt.datetime(2024, 3, 4)
    rows = [(1, lane, base + dt.timedelta(minutes=5 * i), 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0)
            for lane, n in enumerate(lengths) for i in range(n)]
    schema = ("link_id long, lane int, ts timestamp_ntz, volume double, speed double, occupancy double, "
              "band_0 double, band_1 double, band_2 double, band_3 double, band_4 double, label int")
    if not rows:
        return
    df = spark.createDataFrame(rows, schema)
    got = {r.lane: r["count"] for r in W.window_spans(df).groupBy("lane").count().collect()}
    for lane, n in enumerate(lengths):
        assert got.get(lane, 0) == ((n - 30) // 15 + 1 if n >= 30 else 0)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.floats(0, 10, allow_nan=False), st.booleans(),
                          st.floats(0, 5), st.floats(0, 5)), min_size=1, max_size=60))
def test_validation_never_exceeds_its_thresholds(spark, rows):
    t = dt.datetime(2024, 3, 4)
    data = [(i, "validation" if val else "test", 1, lane, t, err, 0, a, a, b, b, b, a)
            for i, (lane, err, val, a, b) in enumerate(rows)]
    schema = ("window_id long, split string, link_id long, lane int, ts timestamp_ntz, recon_error double, "
              "label int, avg_pred_vehs double, avg_pred_speed double, avg_pred_occ double, "
              "avg_true_vehs double, avg_true_speed double, avg_true_occ double")
    df = spark.createDataFrame(data, schema)
    val = df.where("split = 'validation'")
    on_val = D.confirm_congestion(D.apply_thresholds(val, D.lane_thresholds(val)))
    assert on_val.where("anomaly = 1").count() == 0
    test = D.detect(val, df.where("split = 'test'"))
    assert test.where("final_anomaly > anomaly").count() == 0
    assert test.where("link_anomaly < final_anomaly").count() == 0


@SETTINGS
@given(st.lists(st.sampled_from(["23:50:00", "23:55:00", "23:59:00", "00:00:00", "00:05:00", "12:00:00", None]),
                min_size=1, max_size=80), st.integers(1, 20))
def test_day_numbers_do_not_depend_on_buckets(spark, times, rows_per_bucket):
    df = spark.createDataFrame([(i * 2, t) for i, t in enumerate(times)], "rec_id long, time string")
    a = {r.rec_id: r.day for r in P.number_days(df, rows_per_bucket=rows_per_bucket).collect()}
    marks = 0
    expected = {}
    for i, t in enumerate(times):
        nxt = times[i + 1] if i + 1 < len(times) else None
        if t is not None and t >= "23:55:00" and nxt is not None and nxt.startswith("00"):
            marks += 1
        expected[i * 2] = 1 + marks
    assert a == expected


def test_only_the_latest_times_are_cleaned(spark):
    times = ["오후 11:50:00", "오후 11:55:00", "오전 12:00:00", "오전 12:00:00", "unreadable", "오전 12:05:00"]
    rows = [(i * 10 + lane, text, 1, 2, lane, 1.0, 2.0, None)
            for i, text in enumerate(times) for lane in (1, 2)]
    feed = spark.createDataFrame(
        rows, "rec_id long, agg_time string, node_id long, link_id long, lane int, volume double, speed double, occupancy double"
    )
    found = P.clean_readings(feed, latest=2).collect()
    # The last reading before midnight counts as one of the next day.
    assert sorted((r.lane, r.time, r.first_rec_id) for r in found) == [
        (1, "00:00:00", 21), (1, "00:05:00", 51), (2, "00:05:00", 52), (2, "23:55:00", 12)
    ]
