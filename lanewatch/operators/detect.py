"""Thresholds, flags, congestion confirmation and link roll-up over scored windows.

Scored windows carry (link_id, lane, ts, recon_error, label) and the six window means
``avg_{pred,true}_{vehs,speed,occ}``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.session import stored

LANE_KEYS = ("link_id", "lane")


def clean_error(c: str = "recon_error"):
    """NaN errors count as missing, as in pandas (Spark orders NaN above every number)."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def lane_thresholds(val_scored: DataFrame, keys: Sequence[str] = LANE_KEYS, error: str = "recon_error") -> DataFrame:
    """Threshold per lane = largest (non-NULL) validation error. Repeats do not matter.

    A partial/final hash aggregate; the result has one row per lane, so joins against it
    are broadcast at run time once adaptive execution has measured it.
    """
    return val_scored.groupBy(*keys).agg(F.max(clean_error(error)).alias("threshold"))


def flag_global(scored: DataFrame, threshold: float = 0.0, error: str = "recon_error") -> DataFrame:
    """``anomaly`` = 1 where the error is strictly above one global threshold."""
    flag = F.coalesce(clean_error(error) > F.lit(threshold), F.lit(False)).cast("int")
    return scored.withColumn("anomaly", flag)


def apply_thresholds(
    scored: DataFrame, thresholds: DataFrame, keys: Sequence[str] = LANE_KEYS, error: str = "recon_error"
) -> DataFrame:
    """Left-join each window to its lane threshold; ``anomaly`` = error > threshold.

    Equality, a missing error and an unseen lane (NULL threshold) all give 0.
    """
    joined = scored.join(thresholds, list(keys), "left")
    flag = F.coalesce(clean_error(error) > F.col("threshold"), F.lit(False)).cast("int")
    return joined.withColumn("anomaly", flag)


def confirm_congestion(flagged: DataFrame) -> DataFrame:
    """``final_anomaly`` = anomaly that looks like congestion, judged on window means.

    The model expected more flow, more speed and less occupancy than was measured
    (all strict). No row is dropped, and final_anomaly <= anomaly.
    """
    looks_congested = (
        (F.col("avg_pred_vehs") > F.col("avg_true_vehs"))
        & (F.col("avg_pred_speed") > F.col("avg_true_speed"))
        & (F.col("avg_pred_occ") < F.col("avg_true_occ"))
    )
    final = F.coalesce((F.col("anomaly") == 1) & looks_congested, F.lit(False)).cast("int")
    return flagged.withColumn("final_anomaly", final)


def link_verdicts(df: DataFrame, col: str = "final_anomaly", link: str | Sequence[str] = "link_id",
                  ts: str = "ts") -> DataFrame:
    """One verdict per (link, window end time): the largest lane flag, ``link_time_<col>``."""
    return df.groupBy(*([link] if isinstance(link, str) else link), ts).agg(F.max(col).alias(f"link_time_{col}"))


def with_link_verdict(df: DataFrame, col: str = "final_anomaly", name: str = "link_anomaly",
                      keys: Sequence[str] = ("link_id", "ts")) -> DataFrame:
    """Attach the link verdict to every lane row (a window per link and time, no join).

    Add the intersection to ``keys`` where link ids are reused between intersections.
    """
    return df.withColumn(name, F.max(col).over(Window.partitionBy(*keys)))


def detect(val_scored: DataFrame, test_scored: DataFrame, keys: Sequence[str] = LANE_KEYS) -> DataFrame:
    """Thresholds from validation, flags and confirmation on test, and the link verdict."""
    thresholds = lane_thresholds(val_scored, keys)
    flagged = apply_thresholds(test_scored, thresholds, keys)
    return with_link_verdict(confirm_congestion(flagged))


def anomaly_timeline(test_confirmed: DataFrame) -> DataFrame:
    """Per test window: error, lane threshold, label and confirmed flag (0 when absent)."""
    return test_confirmed.select(
        "link_id", "lane", "ts", "recon_error", "threshold", "label",
        F.coalesce(F.col("final_anomaly"), F.lit(0)).cast("int").alias("final_anomaly"),
    )


def watched_links(rules: DataFrame) -> DataFrame:
    """Distinct links named by incident rules; rules for all links name none."""
    return rules.where(F.col("link_id").isNotNull()).select("link_id").distinct()


def watchlist_timeline(timeline: DataFrame, rules: DataFrame) -> DataFrame:
    """The timeline of links named by incident rules, ordered by link, lane and time."""
    return timeline.join(watched_links(rules), "link_id", "left_semi").orderBy("link_id", "lane", "ts")


# -- incident rules over time -------------------------------------------------------------

RULE_BUCKET_SECONDS = 3600


def seconds_since(ts: str, start_date: str):
    """Whole seconds from ``start_date`` 00:00 to a TIMESTAMP_NTZ column."""
    start = F.lit(f"{start_date} 00:00:00").cast("timestamp_ntz")
    return (F.col(ts).cast("timestamp_ntz") - start).cast("interval second").cast("long")


def rule_buckets(rules: DataFrame, bucket_seconds: int = RULE_BUCKET_SECONDS) -> DataFrame:
    """Each rule once per time bucket its [start, end) range touches.

    Rules are short, so this stays small; it turns the interval condition into an equi-join
    on the bucket plus a residual filter, instead of a nested-loop join.
    """
    first = F.floor(F.col("start_sec") / bucket_seconds).cast("long")
    last = F.floor((F.col("end_sec") - 1) / bucket_seconds).cast("long")
    return rules.where(F.col("end_sec") > F.col("start_sec")).withColumn(
        "_tb", F.explode(F.sequence(first, last))
    )


def label_from_rules(readings: DataFrame, rules: DataFrame, start_date: str = "2024-03-04") -> DataFrame:
    """``readings`` with ``rule_label``: the largest pred of the rules covering them, 0 if none.

    Rules are collected per link and hour, and those for all links per hour, after dropping
    repeats. Each reading then looks its rules up, so the feed is neither multiplied nor grouped. The
    collected rules are stored first: their size is known then, and as long as they are small the
    readings need not be shuffled to meet them.
    """
    spans = rule_buckets(rules.select("start_sec", "end_sec", "link_id", "lanes", "pred").distinct())
    found = F.collect_list(F.struct("start_sec", "end_sec", "lanes", "pred"))
    of_link = stored(spans.where("link_id is not null").groupBy("link_id", "_tb").agg(found.alias("_of_link")), "link-rules")
    of_all = stored(spans.where("link_id is null").groupBy("_tb").agg(found.alias("_of_all")), "general-rules")

    def largest(found: str):
        covers = lambda r: (r["start_sec"] <= F.col("_t")) & (F.col("_t") < r["end_sec"]) & on_lane(r["lanes"])
        return F.array_max(F.transform(F.filter(found, covers), lambda r: r["pred"]))

    timed = readings.withColumn("_t", seconds_since("ts", start_date)).withColumn("_tb", time_bucket("_t"))
    return (
        timed.join(of_link, ["link_id", "_tb"], "left")
        .join(of_all, "_tb", "left")
        .withColumn("rule_label", F.coalesce(F.greatest(largest("_of_link"), largest("_of_all")), F.lit(0)).cast("int"))
        .select(*readings.columns, "rule_label")
    )


def time_bucket(t: str, bucket_seconds: int = RULE_BUCKET_SECONDS):
    return F.floor(F.col(t) / bucket_seconds).cast("long")


def on_lane(lanes):
    """Whether a rule's ``lanes`` (NULL = all) hold the row's lane."""
    return lanes.isNull() | F.coalesce(F.array_contains(lanes, F.col("lane")), F.lit(False))


def rule_hits(test_confirmed: DataFrame, rules: DataFrame, start_date: str = "2024-03-04") -> DataFrame:
    """Per rule: test windows ending in its range on a covered lane, how many were confirmed.

    Rules of one link meet only its windows; rules for all links meet counts per time and lane.
    """
    timed = test_confirmed.withColumn("_t", seconds_since("ts", start_date))

    def count_windows(chosen: DataFrame, keys: list[str]) -> DataFrame:
        windows = timed.groupBy(*keys, "lane", "_t").agg(
            F.count("final_anomaly").alias("n"), F.count_if(F.col("final_anomaly") == 1).alias("flagged")
        )
        spans = rule_buckets(chosen).select("rule_id", "start_sec", "end_sec", "lanes", "_tb", *keys)
        met = spans.join(windows.withColumn("_tb", time_bucket("_t")), [*keys, "_tb"])
        return met.where((F.col("start_sec") <= F.col("_t")) & (F.col("_t") < F.col("end_sec")) & on_lane(F.col("lanes")))

    of_link = count_windows(rules.where("link_id is not null"), ["link_id"]).drop("link_id")
    met = of_link.unionByName(count_windows(rules.where("link_id is null"), []))
    per_rule = met.groupBy("rule_id").agg(F.sum("n").alias("n_windows"), F.sum("flagged").alias("n_flagged"))
    return rules.select("rule_id", "pred").join(per_rule, "rule_id", "left").select(
        "rule_id",
        "pred",
        F.coalesce("n_windows", F.lit(0)).alias("n_windows"),
        F.coalesce("n_flagged", F.lit(0)).alias("n_flagged"),
        (F.coalesce("n_flagged", F.lit(0)) > 0).cast("int").alias("hit"),
    )
