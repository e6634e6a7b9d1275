"""Incidents on road links: confirmed congestion windows merged over time and counted per day.

A scored window covers the 30 five-minute readings that end with the one at its ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.operators.dated import SENSOR_ERROR, measured
from lanewatch.operators.detect import rule_buckets
from lanewatch.operators.ordering import spread

DAY_SECONDS = 86_400


def span_start() -> Column:
    return F.expr("ts - INTERVAL '145' MINUTE")


def span_end() -> Column:
    return F.expr("ts + INTERVAL '5' MINUTE")


def merge_incidents(confirmed: DataFrame) -> DataFrame:
    """One row per incident of a link: overlapping or touching spans of its confirmed windows.

    Rows are reduced to one per link and time first, so a task orders at most the time slots of
    a link. Result: link_id, start_ts, end_ts, lanes (ascending), n_windows.
    """
    times = confirmed.groupBy("link_id", "ts").agg(
        F.collect_set("lane").alias("lanes"), F.countDistinct("window_id").alias("n")
    )
    in_order = Window.partitionBy("link_id").orderBy("ts")
    starts = F.coalesce(F.lag(span_end()).over(in_order) < span_start(), F.lit(True))
    numbered = times.withColumn("starts", starts.cast("int")).withColumn("incident", F.sum("starts").over(in_order))
    return numbered.groupBy("link_id", "incident").agg(
        F.min(span_start()).alias("start_ts"),
        F.max(span_end()).alias("end_ts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("lanes")))).alias("lanes"),
        F.sum("n").alias("n_windows"),
    ).drop("incident")


def _days(start: Column, end: Column) -> Column:
    """The calendar days that a span reaches; its end doesn't belong to it."""
    return F.explode(F.sequence(start.cast("date"), (end - F.expr("INTERVAL '0.000001' SECOND")).cast("date")))


def congested_minutes(incidents: DataFrame) -> DataFrame:
    """Minutes per link and day inside ``incidents``, which don't overlap."""
    days = incidents.select("link_id", "start_ts", "end_ts", _days(F.col("start_ts"), F.col("end_ts")).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    inside = F.least("end_ts", midnight + F.expr("INTERVAL '1' DAY")) - F.greatest("start_ts", midnight)
    seconds = inside.cast("interval second").cast("decimal(18,6)").cast("double")
    return days.groupBy("link_id", "day").agg((F.sum(seconds) / 60).alias("congested_minutes"))


def rules_by_day(rules: DataFrame, start_date: str) -> DataFrame:
    """(link_id, day, rule_ids): incident rules that cover some moment of a day; null = all links."""
    days = rule_buckets(rules.where("pred = 1"), DAY_SECONDS)
    day = F.date_add(F.lit(start_date).cast("date"), F.col("_tb").cast("int"))
    return days.groupBy("link_id", day.alias("day")).agg(F.collect_list("rule_id").alias("rule_ids"))


def daily_incidents(confirmed: DataFrame, rules: DataFrame, start_date: str) -> DataFrame:
    """Per link and day that any window reaches: minutes of congestion and the rules of that day."""
    seen = confirmed.select("link_id", "ts").distinct().select("link_id", _days(span_start(), span_end()).alias("day"))
    minutes = congested_minutes(merge_incidents(confirmed.where("final_anomaly = 1")))
    ruled = rules_by_day(rules, start_date)
    own = ruled.where("link_id is not null").withColumnRenamed("rule_ids", "own")
    shared = ruled.where("link_id is null").select("day", F.col("rule_ids").alias("shared"))
    none = F.array().cast("array<bigint>")
    return (
        seen.distinct()
        .join(minutes, ["link_id", "day"], "left")
        .join(own, ["link_id", "day"], "left")
        .join(shared, "day", "left")
        .select(
            "link_id",
            "day",
            F.coalesce("congested_minutes", F.lit(0.0)).alias("congested_minutes"),
            F.array_sort(F.concat(F.coalesce("own", none), F.coalesce("shared", none))).alias("rule_ids"),
        )
    )


# -- known incidents and what alarms were worth ---------------------------------------------

SPAN = ("start_ts", "end_ts")


def merge_spans(spans: DataFrame) -> DataFrame:
    """(link_id, start_ts, end_ts): overlapping or touching spans of a link as one."""
    before = Window.partitionBy("link_id").orderBy(*SPAN).rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy("link_id").orderBy(*SPAN).rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.max("end_ts").over(before) < F.col("start_ts"), F.lit(True)).cast("int")
    numbered = spans.select("link_id", *SPAN).distinct().withColumn("_starts", starts)
    merged = numbered.withColumn("_k", F.sum("_starts").over(in_order)).groupBy("link_id", "_k")
    return merged.agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")).drop("_k")


def by_day(spans: DataFrame) -> DataFrame:
    """Each span once per calendar ``day`` that it reaches, so that spans can be joined by equal days."""
    return spans.select("*", _days(F.col("start_ts"), F.col("end_ts")).alias("day"))


def known_incidents(windows: DataFrame, rules: DataFrame, start_date: str) -> DataFrame:
    """(link_id, start_ts, end_ts): unbroken stretches that incident rules cover while a link is scored.

    Rules meet a link's scored time day by day, and the pieces are merged again afterwards.
    """
    ends = windows.where("link_id is not null").select("link_id", "ts").distinct()
    scored = by_day(merge_spans(ends.select("link_id", span_start().alias("start_ts"), span_end().alias("end_ts"))))
    at = lambda c: F.timestamp_add("SECOND", F.col(c), F.lit(f"{start_date} 00:00:00").cast("timestamp_ntz"))
    incidents = rules.where("pred = 1 and start_sec < end_sec").select(
        "link_id", at("start_sec").alias("start_ts"), at("end_sec").alias("end_ts")
    )
    ruled = by_day(merge_spans(incidents)).withColumnsRenamed({"start_ts": "_from", "end_ts": "_to"})
    of_link = scored.join(ruled.where("link_id is not null"), ["link_id", "day"])
    of_all = scored.join(ruled.where("link_id is null").drop("link_id"), "day")
    pieces = of_link.unionByName(of_all).select(
        "link_id", F.greatest("start_ts", "_from").alias("start_ts"), F.least("end_ts", "_to").alias("end_ts")
    )
    return merge_spans(pieces.where("start_ts < end_ts"))


def judge_alarms(windows: DataFrame, rules: DataFrame, start_date: str) -> DataFrame:
    """Known incidents that were ``found`` or ``missed``, and ``false`` alarms.

    The delay runs from the start of a known incident to the end of the first confirmed window that
    overlaps it, the moment when the alarm could be raised.
    """
    confirmed = windows.where("final_anomaly = 1")
    known, logged = known_incidents(windows, rules, start_date), merge_incidents(confirmed).select("link_id", *SPAN)
    alarms = confirmed.select("link_id", span_start().alias("_from"), span_end().alias("_to")).distinct()
    alarm_days = alarms.select("*", _days(F.col("_from"), F.col("_to")).alias("day"))
    overlap = (F.col("_from") < F.col("end_ts")) & (F.col("start_ts") < F.col("_to"))
    first = by_day(known).join(alarm_days, ["link_id", "day"]).where(overlap).groupBy("link_id", "start_ts")
    delay = (F.col("_first") - F.col("start_ts")).cast("interval second").cast("decimal(18,6)").cast("double") / 60
    judged = known.join(first.agg(F.min("_to").alias("_first")), ["link_id", "start_ts"], "left").select(
        "link_id", *SPAN, F.when(F.col("_first").isNull(), "missed").otherwise("found").alias("outcome"),
        delay.alias("delay_minutes"),
    )
    known_days = by_day(known).withColumnsRenamed({"start_ts": "_from", "end_ts": "_to"})
    right = by_day(logged).join(known_days, ["link_id", "day"]).where(overlap).select("link_id", "start_ts").distinct()
    false = logged.join(right, ["link_id", "start_ts"], "left_anti").select(
        "link_id", *SPAN, F.lit("false").alias("outcome"), F.lit(None).cast("double").alias("delay_minutes")
    )
    return judged.unionByName(false)


def incident_impact(incidents: DataFrame, readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Vehicles and speed that each incident cost against the usual traffic of its lanes.

    ``incidents`` don't overlap within a link. Readings look their incident up by link and day; then one
    aggregate per lane and time of day, which holds one reading a date, gives the usual level
    and the readings to compare with it. ``tasks`` should follow the number of readings; by default the
    session's settings decide.
    """
    known = readings.where(
        F.col("lane").isNotNull() & measured("volume") & measured("speed") & (F.col("speed") != SENSOR_ERROR)
    )
    lane = ("node_id", "link_id", "lane")
    single = known.groupBy(*lane, "ts").agg(F.min_by(F.struct("volume", "speed"), "rec_id").alias("r"))
    days = by_day(incidents.select("link_id", *SPAN)).groupBy("link_id", "day").agg(
        F.collect_list(F.struct(*SPAN)).alias("_spans")
    )
    holds = lambda s: (s["start_ts"] <= F.col("ts")) & (F.col("ts") < s["end_ts"])
    placed = (
        single.withColumn("day", F.col("ts").cast("date"))
        .join(days, ["link_id", "day"], "left")
        .withColumn("_in", F.get(F.filter("_spans", holds), F.lit(0)))
    )
    usual = lambda c: F.avg(F.when(F.col("_in").isNull(), F.col(f"r.{c}"))).alias(f"usual_{c}")
    compared = (
        spread(placed.withColumn("_time", F.date_format("ts", "HH:mm:ss")), tasks, *lane, "_time")
        .groupBy(*lane, "_time")
        .agg(usual("volume"), usual("speed"),
             F.collect_list(F.when(F.col("_in").isNotNull(), F.struct("_in.start_ts", "r.volume", "r.speed"))).alias("_hit"))
        .where("usual_volume is not null")
        .select("link_id", "usual_volume", "usual_speed", F.inline("_hit"))
    )
    cost = compared.groupBy("link_id", "start_ts").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.col("usual_volume") - F.col("volume")).alias("vehicles_lost"),
        F.avg(F.col("usual_speed") - F.col("speed")).alias("speed_drop"),
    )
    return incidents.select("link_id", *SPAN).join(cost, ["link_id", "start_ts"], "left").select(
        "link_id", *SPAN, F.coalesce("n_readings", F.lit(0)).alias("n_readings"), "vehicles_lost", "speed_drop"
    )
