"""Explicit-schema readers for the feeds and tables the pipeline consumes.

Every reader fixes its schema up front: no inference pass over the data, stable types across
files, and column pruning / predicate pushdown reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch.session import stored
from lanewatch.sources.quoted_csv import read_records

LANE_FEED_SCHEMA = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("agg_time", T.StringType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("acsr_id", T.LongType()),
    T.StructField("lane_no", T.IntegerType()),
    T.StructField("trf_qnty", T.DoubleType()),
    T.StructField("avg_spd", T.DoubleType()),
    T.StructField("ocpn_rate", T.DoubleType()),
])

SIM_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("link_id", T.DoubleType()),
        T.StructField("lane", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("vehs_all", T.DoubleType()),
        T.StructField("speedavgarith_all", T.DoubleType()),
        T.StructField("occuprate_all", T.DoubleType()),
    ]
    + [T.StructField(f"timeint_{k}", T.StringType()) for k in range(5)]
    + [T.StructField("pred", T.IntegerType())]
)

EVENT_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("start_sec", T.LongType()),
    T.StructField("end_sec", T.LongType()),
    T.StructField("link_id", T.LongType()),
    T.StructField("lanes", T.ArrayType(T.IntegerType())),
    T.StructField("pred", T.IntegerType()),
])

WINDOW_SCORES_SCHEMA = T.StructType([
    T.StructField("window_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("link_id", T.LongType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("recon_error", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("avg_pred_vehs", T.DoubleType()),
    T.StructField("avg_pred_speed", T.DoubleType()),
    T.StructField("avg_pred_occ", T.DoubleType()),
    T.StructField("avg_true_vehs", T.DoubleType()),
    T.StructField("avg_true_speed", T.DoubleType()),
    T.StructField("avg_true_occ", T.DoubleType()),
])

MODEL_SCORES_SCHEMA = T.StructType(
    [WINDOW_SCORES_SCHEMA["window_id"], T.StructField("model", T.StringType()), *WINDOW_SCORES_SCHEMA.fields[1:]]
)

TRAIN_LOSSES_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loss", T.DoubleType()),
])

TUNE_TRIALS_SCHEMA = T.StructType([
    T.StructField("episode", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("loss_before", T.DoubleType()),
    T.StructField("loss_after", T.DoubleType()),
])

# Feed column names as delivered, mapped to the canonical names used throughout.
RAW_FEED_NAMES = {
    "집계 일시": "time_text",
    "agg_time": "time_text",
    "NODE_ID": "node_id",
    "ACSR_ID": "link_id",
    "acsr_id": "link_id",
    "LINK_ID": "link_id",
    "LANE_NO": "lane",
    "lane_no": "lane",
    "TRF_QNTY": "volume",
    "trf_qnty": "volume",
    "AVG_SPD": "speed",
    "avg_spd": "speed",
    "OCPN_RATE": "occupancy",
    "ocpn_rate": "occupancy",
    "VEHS(ALL)": "volume",
    "vehs_all": "volume",
    "SPEEDAVGARITH(ALL)": "speed",
    "speedavgarith_all": "speed",
    "OCCUPRATE(ALL)": "occupancy",
    "occuprate_all": "occupancy",
}

# Python codec names that differ from the Java charset that decodes the same bytes correctly:
# Java's "cp949" garbles extended Hangul, "MS949" does not.
JAVA_CHARSETS = {"cp949": "MS949", "euc-kr": "MS949", "euc_kr": "MS949", "uhc": "MS949"}


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that ``df`` has; absent names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns and old != new}
    return df.withColumnsRenamed(present) if present else df


def _parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_lane_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw detector feed table, as delivered (one row per detector reading)."""
    return _parquet(spark, path, LANE_FEED_SCHEMA)


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed under canonical names, with ``pos`` (file order) kept sortable.

    ``pos`` is the record number, which ascends in delivered file order. Nothing is parsed,
    dropped or de-duplicated here.
    """
    return read_lane_feed(spark, path).select(
        F.col("rec_id").alias("pos"),
        F.col("agg_time").alias("time_text"),
        "node_id",
        F.col("acsr_id").alias("link_id"),
        F.col("lane_no").alias("lane"),
        F.col("trf_qnty").alias("volume"),
        F.col("avg_spd").alias("speed"),
        F.col("ocpn_rate").alias("occupancy"),
    )


RAW_CSV_SCHEMA = T.StructType([
    T.StructField("집계 일시", T.StringType()),
    T.StructField("NODE_ID", T.LongType()),
    T.StructField("ACSR_ID", T.LongType()),
    T.StructField("LANE_NO", T.IntegerType()),
    T.StructField("TRF_QNTY", T.DoubleType()),
    T.StructField("AVG_SPD", T.DoubleType()),
    T.StructField("OCPN_RATE", T.DoubleType()),
])
RAW_CSV_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_CSV_SCHEMA)


def read_raw_csv(
    spark: SparkSession, path: str, encoding: str = "cp949", multi_line: bool = False, materialize: bool = False
) -> DataFrame:
    """Read delivered CSV files (header row, Korean charset) keeping file order as ``pos``.

    ``pos`` is a long that sorts like (file, byte offset of the split, row within split):
    the file rank in the high bits and ``monotonically_increasing_id`` (partition index and
    row) in the low bits. Splits of one file are ordered by their start offset because file
    splits are planned in offset order. ``multi_line`` allows line breaks inside quoted text; large
    files are still split among tasks (see ``quoted_csv``). With ``materialize`` these rows are stored before they are
    numbered, so that the files are not parsed again for it.
    """
    charset = JAVA_CHARSETS.get(encoding.lower(), encoding)
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    if multi_line:
        text = F.decode("record", charset)
        parsed = F.from_csv(text, RAW_CSV_DDL, {"escape": '"'})
        rows = read_records(spark, path).where("not (block = 0 and row = 0)")
        df = rows.select(
            parsed.alias("parsed"), F.col("file").alias("_file"), F.col("block").alias("_block"), F.col("row").alias("_row")
        )
        df = df.select("parsed.*", "_file", "_block", "_row")
        return rename_columns(_file_order_position(stored(df, "csv-rows") if materialize else df), RAW_FEED_NAMES)
    df = (
        spark.read.schema(RAW_CSV_SCHEMA)
        .option("header", True)
        .option("encoding", charset)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_block", F.col("_metadata.file_block_start"))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    return rename_columns(_file_order_position(df), RAW_FEED_NAMES)


def _file_order_position(df: DataFrame) -> DataFrame:
    """Replace (_file, _block, _row) by one dense, sortable long ``pos``.

    Row ids are contiguous within one file split, so a split's rows are numbered by
    ``_row - first _row``. A small table with one row per split (file, block start) gives
    each split the number of rows before it in (file name, offset) order and is joined back, so
    no task ever holds more than its own split.
    """
    splits = df.groupBy("_file", "_block").agg(
        F.min("_row").alias("_row0"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        df.join(splits.drop("_n"), ["_file", "_block"])
        .withColumn("pos", F.col("_offset") + F.col("_row") - F.col("_row0"))
        .drop("_file", "_block", "_row", "_row0", "_offset")
    )


def read_window_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scored 30-reading windows (validation and test) of a trained model."""
    return _parquet(spark, path, WINDOW_SCORES_SCHEMA)


def read_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Windows scored by several trained models, one row per window and model."""
    return _parquet(spark, path, MODEL_SCORES_SCHEMA)


def read_event_rules(spark: SparkSession, path: str) -> DataFrame:
    """Known incidents as (day, [start, end) seconds, link or all, lanes or all, pred)."""
    return _parquet(spark, path, EVENT_RULES_SCHEMA)


def read_train_losses(spark: SparkSession, path: str) -> DataFrame:
    """Per-batch training loss log."""
    return _parquet(spark, path, TRAIN_LOSSES_SCHEMA)


def read_tune_trials(spark: SparkSession, path: str) -> DataFrame:
    """Fine-tuning trial log: one row per (episode, step) with loss before and after."""
    return _parquet(spark, path, TUNE_TRIALS_SCHEMA)


def read_sim_readings(spark: SparkSession, path: str) -> DataFrame:
    """Model-input readings as delivered (simulator output shape)."""
    return _parquet(spark, path, SIM_READINGS_SCHEMA)


def band_flag(c: Column) -> Column:
    """Text band flag to 1.0/0.0: exactly ``TRUE`` in any case is 1, everything else 0.

    This is deliberately not a boolean cast, which would also accept ``yes`` or ``1``.
    """
    return F.when(F.upper(c) == F.lit("TRUE"), F.lit(1.0)).otherwise(F.lit(0.0)).cast("float")


def read_model_input(spark: SparkSession, path: str) -> DataFrame:
    """Model-input readings under canonical names with numeric float features.

    link_id (stored as an integral double) becomes a long; ``date`` text becomes ``ts``.
    """
    df = read_sim_readings(spark, path)
    return df.select(
        F.col("link_id").cast("long").alias("link_id"),
        "lane",
        F.to_timestamp_ntz(F.col("date")).alias("ts"),
        F.col("vehs_all").cast("float").alias("volume"),
        F.col("speedavgarith_all").cast("float").alias("speed"),
        F.col("occuprate_all").cast("float").alias("occupancy"),
        *[band_flag(F.col(f"timeint_{k}")).alias(f"band_{k}") for k in range(5)],
        F.col("pred").alias("label"),
    )


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read model-input CSV files (UTF-8, header) under canonical names.

    Features are the three measures, then every ``TimeInt_k`` column present, as
    ``band_k`` (text flags: ``TRUE`` in any case is 1, anything else 0). Absent band columns
    become 0 and an absent ``pred`` gives label 0. Values are read as text and cast, so no
    inference pass runs over the files.
    """
    header = spark.read.option("header", True).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = spark.read.schema(schema).option("header", True).csv(path)
    names = {**RAW_FEED_NAMES, "lane": "lane", "LANE": "lane", "date": "date", "DATE": "date"}
    df = rename_columns(raw, names)
    bands = []
    for k in range(5):
        source = next((c for c in header if c.lower() == f"timeint_{k}"), None)
        bands.append((band_flag(F.col(source)) if source else F.lit(0.0).cast("float")).alias(f"band_{k}"))
    label = F.col("pred").try_cast("int") if "pred" in df.columns else F.lit(0)
    return df.select(
        F.col("link_id").try_cast("double").cast("long").alias("link_id"),
        F.col("lane").try_cast("int").alias("lane"),
        F.to_timestamp_ntz(F.col("date")).alias("ts"),
        *[F.col(c).try_cast("float").alias(c) for c in ("volume", "speed", "occupancy")],
        *bands,
        label.alias("label"),
    )
