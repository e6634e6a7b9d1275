"""True dates, outages and reports on incidents, on readings made up for these tests."""

import datetime as dt
from lanewatch.operators import incidents as I

DAY = dt.datetime(2024, 3, 4)
FEED = ("rec_id long, source_file string, agg_time string, node_id long, link_id long, lane int, "
        "volume double, speed double, occupancy double")
READINGS = "rec_id long, node_id long, link_id long, lane int, ts timestamp_ntz, volume double, speed double, occupancy double"
RULES = "link_id long, start_sec long, end_sec long, pred int"
WINDOWS = "link_id long, lane int, ts timestamp_ntz, window_id long, final_anomaly int"


def at(hour, minute=0, day=0):
    return DAY + dt.timedelta(days=day, hours=hour, minutes=minute)


def test_alarms_are_found_missed_or_false(spark):
    windows = [(1, 1, at(10, 25), 1, 1), (1, 2, at(10, 55), 2, 1), (1, 1, at(20), 3, 0), (2, 1, at(10, 25), 4, 1)]
    hour = 3600
    rules = [(1, 10 * hour, 10 * hour + 1800, 1), (1, 10 * hour + 1800, 11 * hour, 1), (None, 19 * hour, 20 * hour, 1),
             (2, 9 * hour, 10 * hour, 0), (2, 13 * hour, 14 * hour, 1)]
    judged = I.judge_alarms(
        spark.createDataFrame(windows * 2, WINDOWS), spark.createDataFrame(rules * 2, RULES), "2024-03-04"
    )
    assert {tuple(r) for r in judged.collect()} == {
        (1, at(10), at(11), "found", 30.0),
        (1, at(19), at(20), "missed", None),
        (2, at(8), at(10, 30), "false", None),
    }


def test_impact_compares_with_other_days(spark):
    incidents = spark.createDataFrame(
        [(1, at(8), at(9)), (2, at(8), at(9))], "link_id long, start_ts timestamp_ntz, end_ts timestamp_ntz"
    )
    rows = [(0, 7, 1, 1, at(8), 10.0, 20.0, 0.0), (1, 7, 1, 1, at(8), 99.0, 99.0, 0.0), (2, 7, 1, 1, at(8, day=1), 30.0, 60.0, 0.0),
            (3, 7, 1, 1, at(8, day=2), 50.0, 40.0, 0.0), (4, 7, 1, 1, at(8, day=3), 50.0, -1.0, 0.0),
            (5, 7, 1, 1, at(9), 5.0, 5.0, 0.0), (6, 7, 1, 1, at(8, 30), 5.0, 5.0, 0.0)]
    found = I.incident_impact(incidents, spark.createDataFrame(rows, READINGS)).drop("start_ts", "end_ts").collect()
    assert {tuple(r) for r in found} == {(1, 1, 30.0, 30.0), (2, 0, None, None)}
