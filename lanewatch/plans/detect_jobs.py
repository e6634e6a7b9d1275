"""Detection jobs over scored windows (``window_scores``): thresholds, flags, verdicts.

Thresholds come from the validation windows; flags, confirmations and link verdicts are
for the test windows. Each ``*_SQL`` constant states the result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators import detect as D
from lanewatch.plans.common import START_DATE, path, persist_table
from lanewatch.sources.readers import read_event_rules, read_window_scores

# NaN errors count as missing, like NULL.
SCORES_CTE = """
scores AS (
  SELECT *, CASE WHEN isnan(recon_error) THEN NULL ELSE recon_error END AS _err FROM window_scores
)"""

THRESHOLDS_CTE = SCORES_CTE + """,
thresholds AS (
  SELECT link_id, lane, max(_err) AS threshold
  FROM scores WHERE split = 'validation' GROUP BY link_id, lane
),
flagged AS (
  SELECT s.*, t.threshold,
         CASE WHEN s._err > t.threshold THEN 1 ELSE 0 END AS anomaly
  FROM scores s LEFT JOIN thresholds t USING (link_id, lane)
  WHERE s.split = 'test'
),
confirmed AS (
  SELECT *, CASE WHEN anomaly = 1 AND avg_pred_vehs > avg_true_vehs AND avg_pred_speed > avg_true_speed
                  AND avg_pred_occ < avg_true_occ THEN 1 ELSE 0 END AS final_anomaly
  FROM flagged
)"""


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_window_scores(spark, path(data_dir, "window_scores"))


def split_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(validation rows, test rows) of the scored windows; the filter reaches the scan."""
    s = scores(spark, data_dir)
    return s.where(F.col("split") == "validation"), s.where(F.col("split") == "test")


def confirmed_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test windows with threshold, anomaly and final_anomaly."""
    val, test = split_scores(spark, data_dir)
    flagged = D.apply_thresholds(test, D.lane_thresholds(val))
    return D.confirm_congestion(flagged)


FLAG_GLOBAL_THRESHOLD_SQL = "WITH " + SCORES_CTE + """
SELECT window_id, split, recon_error, CASE WHEN _err > 0.0 THEN 1 ELSE 0 END AS anomaly
FROM scores"""


def flag_global_threshold_job(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Every window flagged when its error exceeds one global threshold."""
    return D.flag_global(scores(spark, data_dir), threshold).select("window_id", "split", "recon_error", "anomaly")


CALIBRATE_LANE_THRESHOLDS_SQL = "WITH " + THRESHOLDS_CTE + "\nSELECT link_id, lane, threshold FROM thresholds"


def calibrate_lane_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lane's threshold: its largest validation reconstruction error (table written)."""
    val, _ = split_scores(spark, data_dir)
    return persist_table(D.lane_thresholds(val), "calibrate_lane_thresholds", "thresholds")


APPLY_LANE_THRESHOLDS_SQL = "WITH " + THRESHOLDS_CTE + """
SELECT window_id, link_id, lane, ts, recon_error, threshold, anomaly FROM flagged"""


def apply_lane_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test windows with their lane threshold and the strict above-threshold flag."""
    val, test = split_scores(spark, data_dir)
    flagged = D.apply_thresholds(test, D.lane_thresholds(val))
    return flagged.select("window_id", "link_id", "lane", "ts", "recon_error", "threshold", "anomaly")


CONFIRM_CONGESTION_SQL = "WITH " + THRESHOLDS_CTE + "\nSELECT window_id, anomaly, final_anomaly FROM confirmed"


def confirm_congestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly flags kept only where the window looks like congestion."""
    return confirmed_test(spark, data_dir).select("window_id", "anomaly", "final_anomaly")


LINK_TIME_VERDICTS_SQL = "WITH " + THRESHOLDS_CTE + """
SELECT link_id, ts, max(final_anomaly) AS link_time_final_anomaly FROM confirmed GROUP BY link_id, ts"""


def link_time_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One congestion verdict per link and window end time (table written)."""
    verdicts = D.link_verdicts(confirmed_test(spark, data_dir))
    return persist_table(verdicts, "link_time_verdicts", "link_verdicts")


DETECT_INCIDENTS_SQL = "WITH " + THRESHOLDS_CTE + """
SELECT window_id, link_id, lane, ts, recon_error, label, threshold, anomaly, final_anomaly,
       max(final_anomaly) OVER (PARTITION BY link_id, ts) AS link_anomaly
FROM confirmed"""


def detect_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholds, flags, congestion confirmation and link verdicts in one run.

    Writes validation scores, test scores with thresholds and flags, the threshold table,
    the confirmed windows and the link verdicts; returns the test windows with all flags.
    """
    job = "detect_incidents"
    val, test = split_scores(spark, data_dir)
    val_stored = persist_table(val, job, "validation_scores")
    thresholds = persist_table(D.lane_thresholds(val_stored), job, "thresholds")
    flagged = D.apply_thresholds(test, thresholds)
    persist_table(flagged, job, "test_scores")
    confirmed = persist_table(D.confirm_congestion(flagged), job, "confirmed_windows")
    persist_table(D.link_verdicts(confirmed), job, "link_verdicts")
    return D.with_link_verdict(confirmed).select(
        "window_id", "link_id", "lane", "ts", "recon_error", "label", "threshold",
        "anomaly", "final_anomaly", "link_anomaly",
    )


ANOMALY_TIMELINE_SQL = "WITH " + THRESHOLDS_CTE + """
SELECT link_id, lane, ts, recon_error, threshold, label, final_anomaly FROM confirmed"""


def anomaly_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test window its error, lane threshold, label and confirmed flag."""
    return D.anomaly_timeline(confirmed_test(spark, data_dir))


WATCHLIST_TIMELINE_SQL = "WITH " + THRESHOLDS_CTE + """
SELECT link_id, lane, ts, recon_error, threshold, label, final_anomaly FROM confirmed
WHERE link_id IN (SELECT link_id FROM event_rules WHERE link_id IS NOT NULL)
ORDER BY link_id, lane, ts"""


def watchlist_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly timeline of the links named by incident rules, in time order."""
    rules = read_event_rules(spark, path(data_dir, "event_rules"))
    return D.watchlist_timeline(D.anomaly_timeline(confirmed_test(spark, data_dir)), rules)


RULE_HITS_SQL = "WITH " + THRESHOLDS_CTE + f""",
t AS (SELECT link_id, lane, final_anomaly,
             epoch(ts) - epoch(TIMESTAMP '{START_DATE} 00:00:00') AS _t FROM confirmed)
SELECT r.rule_id, r.pred, count(t._t) AS n_windows,
       count(*) FILTER (WHERE t.final_anomaly = 1) AS n_flagged,
       CASE WHEN count(*) FILTER (WHERE t.final_anomaly = 1) > 0 THEN 1 ELSE 0 END AS hit
FROM event_rules r LEFT JOIN t
  ON r.start_sec <= t._t AND t._t < r.end_sec
 AND (r.link_id IS NULL OR r.link_id = t.link_id)
 AND (r.lanes IS NULL OR coalesce(list_contains(r.lanes, t.lane), false))
GROUP BY r.rule_id, r.pred"""


def rule_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident rule: test windows under it and whether any was confirmed congestion."""
    rules = read_event_rules(spark, path(data_dir, "event_rules"))
    return D.rule_hits(confirmed_test(spark, data_dir), rules, START_DATE)
