"""Hand-worked boundary cases on small rows built here."""

import datetime as dt
import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewatch.functions.clock import clock_hour, normalize_clock, time_band
from lanewatch.operators import detect as D
from lanewatch.operators import drift as R
from lanewatch.operators import prepare as P
from lanewatch.operators import windows as W
from lanewatch.sources.readers import band_flag


def test_clock_parsing(spark):
    texts = ["오전 12:05:00", "오후 12:00:00", "2024-01-01 오후 1:5:0", "오후 13:00:00", "junk", "25:00:00",
             None, "  오전 9:40:00 ", "오후  3:10:00", "", "오전 13:00:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "rec_id long, agg_time string")
    got = {r.rec_id: r.time for r in P.parse_times(df).collect()}
    assert [got[i] for i in range(len(texts))] == [
        "00:05:00", "12:00:00", "13:05:00", None, None, None, None, "09:40:00", "15:10:00", None, "13:00:00"
    ]
    same = df.select(normalize_clock(F.col("agg_time")).alias("t")).collect()
    assert [r.t for r in same] == [got[i] for i in range(len(texts))]


def test_time_bands(spark):
    df = spark.createDataFrame([(h,) for h in (7, 8, 9, 10, 17, 18, 19, 20, 23, 0)], "h int")
    assert [r.b for r in df.select(time_band(F.col("h")).alias("b")).collect()] == [0, 1, 1, 2, 2, 3, 3, 4, 4, 0]


def test_band_flags(spark):
    df = spark.createDataFrame([("true",), ("FALSE",), ("yes",), ("1",), (None,), ("True",)], "t string")
    assert [r.f for r in df.select(band_flag(F.col("t")).alias("f")).collect()] == [1.0, 0.0, 0.0, 0.0, 0.0, 1.0]


def _times(spark, times):
    return spark.createDataFrame([(i, t) for i, t in enumerate(times)], "rec_id long, time string")


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 1 << 20])
def test_number_days_file_order(spark, rows_per_bucket):
    df = _times(spark, ["23:50:00", "23:55:00", "00:00:00", "00:05:00", None, "23:58:00", "00:10:00", "00:15:00"])
    got = P.number_days(df, rows_per_bucket=rows_per_bucket)
    days = [r.day for r in got.orderBy("rec_id").collect()]
    assert days == [1, 2, 2, 2, 2, 3, 3, 3]
    short = P.number_days(_times(spark, ["23:50:00", "00:00:00"]), rows_per_bucket=rows_per_bucket)
    assert [r.day for r in short.orderBy("rec_id").collect()] == [1, 1]


def test_number_days_per_series(spark):
    rows = [(i, 1, 1, 1, t) for i, t in enumerate(["23:50:00", "23:55:00", "00:00:00", "00:05:00"])]
    rows += [(10 + i, 1, 1, None, t) for i, t in enumerate(["23:55:00", "00:00:00"])]
    df = spark.createDataFrame(rows, "rec_id long, node_id long, link_id long, lane int, time string")
    got = {r.rec_id: r.day for r in P.number_days_per_series(df).collect()}
    assert [got[i] for i in range(4)] == [1, 1, 2, 2]
    assert [got[10], got[11]] == [1, 2]


@pytest.mark.parametrize("n,expected", [(10, (7, 2, 1)), (90, (62, 18, 10)), (1, (0, 0, 1)), (0, (0, 0, 0))])
def test_split_sizes(spark, n, expected):
    df = spark.createDataFrame([(i,) for i in range(n)], "first_rec_id long")
    out = P.split_by_position(df)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert tuple(counts.get(s, 0) for s in ("train", "validation", "test")) == expected
    if n:
        order = [r.split for r in out.orderBy("first_rec_id").collect()]
        assert order == sorted(order, key=["train", "validation", "test"].index)


def _series(spark, lengths, label_rows=()):
    rows = []
    base = dt.datetime(2024, 3, 4)
    for lane, n in enumerate(lengths):
        for i in range(n):
            rows.append((1, lane, base + dt.timedelta(minutes=5 * i), float(i), 50.0, 10.0,
                         1.0, 0.0, 0.0, 0.0, 0.0, 1 if i in label_rows else 0))
    schema = ("link_id long, lane int, ts timestamp_ntz, volume double, speed double, occupancy double, "
              "band_0 double, band_1 double, band_2 double, band_3 double, band_4 double, label int")
    return spark.createDataFrame(rows, schema)


def test_window_counts(spark):
    df = _series(spark, [29, 30, 44, 45, 60])
    counts = {r.lane: r["count"] for r in W.sliding_windows(df).groupBy("lane").count().collect()}
    assert [counts.get(k, 0) for k in range(5)] == [0, 1, 1, 2, 3]
    formula = {r.lane: r.n_windows for r in W.series_window_counts(df).collect()}
    assert [formula[k] for k in range(5)] == [0, 1, 1, 2, 3]


def test_window_labels_and_last_row(spark):
    df = _series(spark, [60], label_rows={20})
    got = W.window_labels(df).orderBy("ts").collect()
    assert [r.label for r in got] == [1, 1, 0]
    assert [r.volume for r in got] == [29.0, 44.0, 59.0]
    win = W.sliding_windows(df).orderBy("end_ts").collect()
    assert [len(r.x) for r in win] == [30, 30, 30]
    assert win[1].x[0][0] == 15.0 and win[1].x[29][0] == 44.0


def test_stride_longer_than_window(spark):
    df = _series(spark, [25])
    got = W.sliding_windows(df, length=5, stride=10).orderBy("end_ts").collect()
    assert [r.x[0][0] for r in got] == [0.0, 10.0, 20.0]


def test_latest_readings(spark):
    rows = [(1, 1, 1, 1, f"{i // 12:02d}:{(i % 12) * 5:02d}:00", i) for i in range(40)]
    rows += [(1, 2, 1, 1, f"00:{i * 5:02d}:00", 100 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "node_id long, link_id long, lane int, day int, time string, first_rec_id long")
    got = P.latest_readings(df, n=30).groupBy("link_id").agg(F.count("*").alias("n"), F.min("first_rec_id").alias("lo"))
    assert {r.link_id: (r.n, r.lo) for r in got.collect()} == {1: (30, 10), 2: (5, 100)}


def test_reconstruction_error_features(spark):
    x = [[float(k) for k in range(8)] for _ in range(30)]

    def shifted(feature):
        return [[v + (1.0 if k == feature else 0.0) for k, v in enumerate(step)] for step in x]

    df = spark.createDataFrame([(shifted(0),), (shifted(4),), (shifted(5),)], "recon array<array<float>>")
    df = df.withColumn("x", F.lit(x).cast("array<array<float>>"))
    got = [r.e for r in df.select(W.reconstruction_error(F.col("recon"), F.col("x")).alias("e")).collect()]
    assert got == pytest.approx([0.2, 0.2, 0.0])


def _scores(spark, rows):
    schema = ("window_id long, split string, link_id long, lane int, ts timestamp_ntz, recon_error double, "
              "label int, avg_pred_vehs double, avg_pred_speed double, avg_pred_occ double, "
              "avg_true_vehs double, avg_true_speed double, avg_true_occ double")
    return spark.createDataFrame(rows, schema)


def test_thresholds_unseen_lane_and_equality(spark):
    t = dt.datetime(2024, 3, 4)
    m = (0.0,) * 6
    df = _scores(spark, [
        (1, "validation", 1, 1, t, 0.1, 0) + m,
        (2, "validation", 1, 1, t, 0.4, 0) + m,
        (3, "validation", 1, 1, t, float("nan"), 0) + m,
        (4, "test", 1, 1, t, 0.4, 0) + m,
        (5, "test", 1, 1, t, 0.5, 0) + m,
        (6, "test", 9, 9, t, 9.0, 0) + m,
        (7, "test", 1, 1, t, None, 0) + m,
    ])
    val, test = df.where("split = 'validation'"), df.where("split = 'test'")
    flagged = D.apply_thresholds(test, D.lane_thresholds(val))
    got = {r.window_id: (r.threshold, r.anomaly) for r in flagged.collect()}
    assert got == {4: (0.4, 0), 5: (0.4, 1), 6: (None, 0), 7: (0.4, 0)}


def test_confirm_congestion_and_link_verdict(spark):
    t = dt.datetime(2024, 3, 4)
    df = _scores(spark, [
        (1, "test", 1, 1, t, 1.0, 0, 20.0, 50.0, 10.0, 5.0, 10.0, 80.0),
        (2, "test", 1, 2, t, 1.0, 0, 20.0, 50.0, 10.0, 5.0, 50.0, 80.0),
        (3, "test", 1, 3, t, 1.0, 0, 20.0, 50.0, 10.0, 30.0, 60.0, 5.0),
    ]).withColumn("anomaly", F.lit(1))
    confirmed = D.confirm_congestion(df)
    assert [r.final_anomaly for r in confirmed.orderBy("window_id").collect()] == [1, 0, 0]
    verdicts = D.link_verdicts(confirmed.where("window_id != 1").unionByName(
        confirmed.where("window_id = 1").withColumn("final_anomaly", F.lit(1))))
    assert [r.link_time_final_anomaly for r in verdicts.collect()] == [1]


def _cells(spark, tp, fn, fp, tn):
    rows = [(1, 1)] * tp + [(1, 0)] * fn + [(0, 1)] * fp + [(0, 0)] * tn
    return spark.createDataFrame(rows, "label int, anomaly int")


def test_loss_statistics(spark):
    log = spark.createDataFrame([(1, 0, 1.0), (2, 0, 1.5), (2, 1, 2.5), (3, 0, 3.0)], "epoch int, batch_id long, loss double")
    s = R.loss_statistics(R.epoch_losses(log)).first()
    assert s["mean"] == pytest.approx(2.0) and s["std"] == pytest.approx(0.816497, rel=1e-6)
    flat = spark.createDataFrame([(1, 0, 1.0)], "epoch int, batch_id long, loss double")
    assert R.loss_statistics(R.epoch_losses(flat)).first()["std"] == 1e-12


def test_drift_states_and_rewards(spark):
    df = spark.createDataFrame([(x,) for x in (0.5, 1.0, 4.0, 7.0)], "l double")
    assert [r.s for r in df.select(R.drift_state(F.col("l"), 1.0, 2.0).alias("s")).collect()] == [
        "NI_0", "0_1.5", "1.5_3", "3_PI"
    ]
    trials = spark.createDataFrame([(0, 0, 0, "FT_ALL", 1.0, 1.5)],
                                   "episode int, step long, batch_id long, action string, loss_before double, loss_after double")
    assert R.transition_rewards(trials, 0.0, 0.5).first().reward == pytest.approx(-1.0)
    assert R.transition_rewards(trials, 0.0, 0.5, allow_negative=False).first().reward == 0.0


def test_epsilon_schedules(spark):
    steps = spark.createDataFrame([(i,) for i in range(11)], "g long")
    exp = {r.g: r.e for r in steps.select("g", R.epsilon_expr(F.col("g"), 11).alias("e")).collect()}
    assert [round(exp[i], 6) for i in (0, 5, 10)] == [0.3, 0.105783, 0.062447]
    lin = {r.g: r.e for r in steps.select("g", R.epsilon_expr(F.col("g"), 11, "linear").alias("e")).collect()}
    assert [round(lin[i], 6) for i in (0, 5, 10)] == [0.3, 0.175, 0.05]
    with pytest.raises(ValueError):
        R.epsilon_expr(F.col("g"), 11, "cosine")


TRANSITIONS = [(0, "3_PI", "FT_ALL", 2.0, "1.5_3"), (1, "1.5_3", "FT_DEC", 1.0, "3_PI"), (2, "3_PI", "FT_ALL", -1.0, "1.5_3")]


def _transitions(spark):
    return spark.createDataFrame(TRANSITIONS, "step long, state string, action string, reward double, next_state string")


def test_q_values_sequential_and_in_rounds(spark):
    q = {(r.state, r.action): r.q for r in R.q_learning(_transitions(spark)).collect()}
    assert q[("3_PI", "FT_ALL")] == pytest.approx(0.16896)
    assert q[("1.5_3", "FT_DEC")] == pytest.approx(0.272)
    assert sum(v != 0 for v in q.values()) == 2
    chunked = {(r.state, r.action): r.q for r in R.q_learning(_transitions(spark), chunk_rows=1).collect()}
    assert chunked == pytest.approx(q)
    one = {(r.state, r.action): r.q for r in R.q_learning(_transitions(spark), round_size=3).collect()}
    assert one[("3_PI", "FT_ALL")] == pytest.approx(0.12)
    assert one[("1.5_3", "FT_DEC")] == pytest.approx(0.2)


def test_q_replay_against_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, R.STATES[rng.integers(4)], R.ACTIONS[rng.integers(4)], float(rng.normal()), R.STATES[rng.integers(4)])
            for i in range(500)]
    df = spark.createDataFrame(rows, "step long, state string, action string, reward double, next_state string")
    q = np.zeros((4, 4))
    for _, s, a, r, s2 in rows:
        i, j = R.STATES.index(s), R.ACTIONS.index(a)
        q[i, j] = 0.8 * q[i, j] + 0.2 * (r + 0.9 * q[R.STATES.index(s2)].max())
    got = R.q_array(R.q_learning(df, chunk_rows=64))
    assert np.allclose(got, q)


def test_greedy_policy_ties(spark):
    zero = R.q_frame(spark, R.zero_q())
    assert {r.state: r.action for r in R.greedy_policy(zero).collect()} == {s: "FT_NONE" for s in R.STATES}
    q = R.zero_q()
    q[0, 2] = q[0, 3] = 1.0
    assert {r.state: r.action for r in R.greedy_policy(R.q_frame(spark, q)).collect()}["NI_0"] == "FT_DEC"
    grid = R.q_table_grid(R.q_frame(spark, q)).where("state = 'NI_0'").first()
    assert (grid.FT_NONE, grid.FT_DEC, grid.FT_ALL) == (0.0, 1.0, 1.0)


def test_best_episode_ties(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 3.0), (2, 3.0)], "episode int, total_reward double")
    assert R.best_episode(df).first().episode == 1


def test_batches_and_episodes_laws(spark):
    windows = spark.createDataFrame([(i,) for i in range(100)], "window_id long")
    a = R.assign_batches(windows, seed=7)
    b = R.assign_batches(windows.repartition(5), seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = sorted(r["count"] for r in a.groupBy("batch_id").count().collect())
    assert sizes == [4, 32, 32, 32]
    assert {r.batch_id for r in a.collect()} == {0, 1, 2, 3}
    batches = spark.createDataFrame([(i,) for i in range(10)], "batch_id long")
    ep = R.sample_episodes(batches, episodes=5, budget=4, seed=1)
    per = ep.groupBy("episode").agg(F.count("*").alias("n"), F.countDistinct("batch_id").alias("d"),
                                    F.max("step").alias("top")).collect()
    assert all(r.n == 4 and r.d == 4 and r.top == 3 for r in per) and len(per) == 5
    orders = {r.episode: r.o for r in ep.groupBy("episode").agg(F.sort_array(F.collect_list(F.struct("step", "batch_id"))).alias("o")).collect()}
    assert len({tuple(tuple(x) for x in o) for o in orders.values()}) > 1


def test_rule_matching(spark):
    # made-up readings and rules for the test
    readings = spark.createDataFrame(
        [(1, 10, 1, dt.datetime(2024, 3, 4, 1, 0)), (2, 10, 2, dt.datetime(2024, 3, 4, 1, 0)),
         (3, 11, None, dt.datetime(2024, 3, 4, 1, 0)), (4, 10, 1, dt.datetime(2024, 3, 4, 2, 0))],
        "first_rec_id long, link_id long, lane int, ts timestamp_ntz")
    rules = spark.createDataFrame(
        [(0, 1, 3000, 3700, 10, [1], 1), (1, 1, 3000, 3700, None, None, 0), (2, 1, 3000, 3700, 10, [1], 1)],
        "rule_id long, day int, start_sec long, end_sec long, link_id long, lanes array<int>, pred int")
    got = {r.first_rec_id: r.rule_label for r in D.label_from_rules(readings, rules).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0}


def test_fill_missing_slots(spark):
    rows = [(1, 1, 1, 1, dt.datetime(2024, 3, 4, 0, 0), 5.0, 50.0, 1.0),
            (2, 1, 1, 1, dt.datetime(2024, 3, 4, 0, 0), 9.0, 50.0, 1.0),
            (3, 1, 1, 1, dt.datetime(2024, 3, 4, 0, 15), 6.0, 40.0, 2.0),
            (4, 1, 1, 2, dt.datetime(2024, 3, 4, 0, 7), 6.0, 40.0, 2.0)]
    df = spark.createDataFrame(rows, "first_rec_id long, node_id long, link_id long, lane int, ts timestamp_ntz, "
                                     "volume double, speed double, occupancy double")
    got = P.fill_missing_slots(df).orderBy("lane", "ts").collect()
    assert len(got) == 8
    assert [(r.volume, r.filled) for r in got[:4]] == [(5.0, 0), (0.0, 1), (0.0, 1), (6.0, 0)]
    assert all(r.filled == 1 for r in got[4:])


def test_clock_hour_helper(spark):
    df = spark.createDataFrame([("07:05:00",)], "t string")
    assert df.select(clock_hour(F.col("t"))).first()[0] == 7


def test_feed_model_input_is_a_full_labelled_grid(spark):
    import os

    from lanewatch.plans import prepare_jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = prepare_jobs.feed_model_input_job(spark, folder).cache()
    lanes = df.select("node_id", "link_id", "lane").distinct().count()
    slots = df.select("ts").distinct().count()
    assert df.count() == lanes * slots
    assert df.where("band_0 + band_1 + band_2 + band_3 + band_4 != 1").count() == 0
    labelled = prepare_jobs.label_readings_from_rules_job(spark, folder).where("rule_label = 1").count()
    assert (labelled == 0) == (df.where("label = 1").count() == 0)
    df.unpersist()
