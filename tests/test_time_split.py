"""Detection from readings alone, on readings made up for these tests."""

import datetime as dt

from lanewatch.operators import incidents as I

START = dt.datetime(2024, 3, 4)


def test_incidents_join_when_spans_touch(spark):
    def incidents(minute):
        rows = [(7, 1, START.replace(hour=10), 1), (7, 2, START.replace(hour=12, minute=minute), 2)] * 2
        return I.merge_incidents(spark.createDataFrame(rows, "link_id long, lane int, ts timestamp_ntz, window_id long"))

    one = incidents(30).collect()
    assert [(r.start_ts.time(), r.end_ts.time(), r.lanes, r.n_windows) for r in one] == [
        (dt.time(7, 35), dt.time(12, 35), [1, 2], 2)
    ]
    assert incidents(31).count() == 2
