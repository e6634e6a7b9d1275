"""Evaluation jobs: test-window flags against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators import metrics as M
from lanewatch.plans.detect_jobs import SCORES_CTE, THRESHOLDS_CTE, confirmed_test

CELLS_CTE = THRESHOLDS_CTE + """,
cells AS (
  SELECT count(*) FILTER (WHERE label = 1 AND anomaly = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND anomaly = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND anomaly = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND anomaly = 0) AS tn
  FROM confirmed
)"""

SCORES_SELECT = """tp, fp, fn, tn,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * (coalesce(tp / nullif(tp + fp, 0), 0.0) * coalesce(tp / nullif(tp + fn, 0), 0.0))
                / nullif(coalesce(tp / nullif(tp + fp, 0), 0.0) + coalesce(tp / nullif(tp + fn, 0), 0.0), 0), 0.0) AS f1"""

CONFUSION_COUNTS_SQL = "WITH " + CELLS_CTE + """
SELECT * FROM (
  SELECT 0 AS label, 0 AS flag, tn AS n FROM cells UNION ALL
  SELECT 0, 1, fp FROM cells UNION ALL
  SELECT 1, 0, fn FROM cells UNION ALL
  SELECT 1, 1, tp FROM cells)"""


def confusion_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four (label, flag) cell counts of test-window anomaly flags."""
    return M.confusion_counts(confirmed_test(spark, data_dir))


CLASS_REPORT_SQL = "WITH " + CELLS_CTE + """,
c AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
            coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
            tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS total FROM cells
),
f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1_1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f1_0,
            coalesce((tp + tn) / nullif(total, 0), 0.0) AS acc FROM c
)
SELECT name, round(precision, 4) AS precision, round(recall, 4) AS recall, round(f1, 4) AS f1, support FROM (
  SELECT '0' AS name, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f UNION ALL
  SELECT '1', p1, r1, f1_1, s1 FROM f UNION ALL
  SELECT 'accuracy', acc, acc, acc, total FROM f UNION ALL
  SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total FROM f UNION ALL
  SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(total, 0), 0.0),
         coalesce((r0 * s0 + r1 * s1) / nullif(total, 0), 0.0),
         coalesce((f1_0 * s0 + f1_1 * s1) / nullif(total, 0), 0.0), total FROM f)"""


def class_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return M.class_report(confirmed_test(spark, data_dir))


ROC_AUC_SQL = "WITH " + CELLS_CTE + """
SELECT CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS roc_auc FROM cells"""


def roc_auc_job(spark: SparkSession, data_dir: str, score: str = "anomaly") -> DataFrame:
    """ROC area of a score (default the anomaly flag; or ``recon_error``) on test windows."""
    return M.roc_auc(confirmed_test(spark, data_dir), score=score)


AVERAGE_PRECISION_SQL = "WITH " + CELLS_CTE + """,
c AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r,
             tp + fp + fn + tn AS total FROM cells)
SELECT CASE WHEN tp + fn > 0 THEN r * p + (1 - r) * ((tp + fn) / total) END AS average_precision FROM c"""


def average_precision_job(spark: SparkSession, data_dir: str, score: str = "anomaly") -> DataFrame:
    """Step-wise average precision of a score (default the anomaly flag) on test windows."""
    return M.average_precision(confirmed_test(spark, data_dir), score=score)


EVALUATE_DETECTION_SQL = "WITH " + CELLS_CTE + f""",
s AS (SELECT {SCORES_SELECT}, tp + fp + fn + tn AS total FROM cells)
SELECT tp, fp, fn, tn, precision, recall, f1,
       coalesce((tp + tn) / nullif(total, 0), 0.0) AS accuracy,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS roc_auc,
       CASE WHEN tp + fn > 0 THEN recall * precision + (1 - recall) * ((tp + fn) / total) END AS average_precision
FROM s"""


def evaluate_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1, accuracy, ROC area and AP of test flags."""
    return M.flag_summary(confirmed_test(spark, data_dir))


EVALUATE_CONFIRMED_FLAGS_SQL = "WITH " + THRESHOLDS_CTE + f""",
cells AS (
  SELECT count(*) FILTER (WHERE label = 1 AND final_anomaly = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND final_anomaly = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND final_anomaly = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND final_anomaly = 0) AS tn
  FROM confirmed
)
SELECT {SCORES_SELECT} FROM cells"""


def evaluate_confirmed_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of confirmed congestion flags on test windows."""
    return M.precision_recall_f1(confirmed_test(spark, data_dir), flag="final_anomaly")


EVALUATE_LINK_VERDICTS_SQL = "WITH " + THRESHOLDS_CTE + f""",
per_link AS (
  SELECT link_id, ts, max(final_anomaly) AS verdict, max(label) AS truth FROM confirmed GROUP BY link_id, ts
),
cells AS (
  SELECT count(*) FILTER (WHERE truth = 1 AND verdict = 1) AS tp,
         count(*) FILTER (WHERE truth = 0 AND verdict = 1) AS fp,
         count(*) FILTER (WHERE truth = 1 AND verdict = 0) AS fn,
         count(*) FILTER (WHERE truth = 0 AND verdict = 0) AS tn
  FROM per_link
)
SELECT {SCORES_SELECT} FROM cells"""


def evaluate_link_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of link verdicts against link-level labels per time."""
    per_link = confirmed_test(spark, data_dir).groupBy("link_id", "ts").agg(
        F.max("final_anomaly").alias("verdict"), F.max("label").alias("truth")
    )
    return M.precision_recall_f1(per_link, label="truth", flag="verdict")




# Rank-based ROC area (ties share their average rank) and step-wise average precision of the
# continuous reconstruction error; NaN and NULL errors are left out.
ERROR_RANKING_QUALITY_SQL = "WITH " + SCORES_CTE + """,
t AS (SELECT _err AS s, label FROM scores WHERE split = 'test' AND _err IS NOT NULL),
r AS (SELECT s, label, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS rk FROM t),
auc AS (
  SELECT CASE WHEN sum(label) > 0 AND sum(1 - label) > 0
              THEN (sum(rk) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
                   / (sum(label) * sum(1 - label)) END AS roc_auc
  FROM r
),
per AS (SELECT s, sum(label) AS pos, count(*) AS n FROM t GROUP BY s),
cum AS (SELECT s, pos, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(n) OVER (ORDER BY s DESC) AS k FROM per),
ap AS (SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * tp / k) / sum(pos) END AS average_precision FROM cum)
SELECT roc_auc, average_precision FROM auc, ap"""


def error_ranking_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area and average precision of the reconstruction error itself on test windows:
    how well the error ranks incident windows above normal ones, whatever the threshold."""
    from lanewatch.operators.detect import clean_error

    test = confirmed_test(spark, data_dir).withColumn("_err", clean_error())
    auc = M.roc_auc(test, score="_err").withColumn("_one", F.lit(1))
    ap = M.average_precision(test, score="_err").withColumn("_one", F.lit(1))
    return auc.join(ap, "_one").drop("_one")
