"""Cases that small, empty or second inputs used to get wrong."""

import datetime as dt

from pyspark.sql import functions as F

from lanewatch.operators import detect as D
from lanewatch.operators import drift as R
from lanewatch.operators import prepare as P
from lanewatch.plans import drift_jobs
from lanewatch.plans.common import persist_splits, persist_table
from tests.conftest import data_dir


def test_written_results_never_mix(spark):
    large = spark.range(100).withColumn("split", F.lit("validation"))
    small = spark.range(4).withColumn("split", F.lit("test"))
    first, second = (persist_splits(rows, "mix", "readings") for rows in (large, small))
    none = persist_splits(large.where("id < 0"), "mix", "readings")
    assert (first.count(), second.count(), none.count()) == (100, 4, 0)
    tables = [persist_table(spark.range(n), "mix", "numbers") for n in (3, 5)]
    assert [t.count() for t in tables] == [3, 5]


def test_slots_between_readings_off_the_grid(spark):
    at = lambda minute: dt.datetime(2024, 3, 4, 0, minute)
    rows = [(1, 7, 8, 1, at(2), 1.0, 1.0, 1.0), (2, 7, 8, 1, at(15), 2.0, 2.0, 2.0)]
    schema = "first_rec_id long, node_id long, link_id long, lane int, ts timestamp_ntz, " + ", ".join(
        f"{m} double" for m in P.MEASURES
    )
    slots = P.fill_missing_slots(spark.createDataFrame(rows, schema))
    assert dict(slots.dtypes)["ts"] == "timestamp_ntz"
    assert sorted((r.ts.minute, r.filled) for r in slots.collect()) == [(5, 1), (10, 1), (15, 0)]


def test_seconds_do_not_follow_the_session_time_zone(spark):
    rows = spark.sql("SELECT timestamp_ntz'2024-03-11 12:00:00' AS ts")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows.select(D.seconds_since("ts", "2024-03-04")).first()[0] == 7 * 86400 + 12 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_every_window_with_an_error_counts_in_its_batch(spark):
    folder = data_dir("sf0.01")
    scores = spark.read.parquet(f"{folder}/window_scores.parquet")
    rows = scores.where("split = 'validation' and recon_error is not null").distinct().count()
    assert drift_jobs.batch_losses_job(spark, folder).agg(F.sum("n_windows")).first()[0] == rows


def test_one_learning_round_per_episode(spark):
    log = [(0, 0, "3_PI", "FT_ALL", 2.0, "1.5_3"), (0, 1, "1.5_3", "FT_DEC", 1.0, "3_PI"),
           (0, 2, "3_PI", "FT_ALL", -1.0, "1.5_3"), (1, 3, "3_PI", "FT_NONE", 0.0, "1.5_3")]
    rows = spark.createDataFrame(log, "episode int, step long, state string, action string, reward double, next_state string")
    q = R.fold_rounds(R.round_sums(rows), R.zero_q())
    cell = lambda s, a: round(float(q[R.STATES.index(s), R.ACTIONS.index(a)]), 9)
    assert (cell("3_PI", "FT_ALL"), cell("1.5_3", "FT_DEC"), cell("3_PI", "FT_NONE")) == (0.12, 0.2, 0.036)
