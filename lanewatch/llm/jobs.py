"""Corpus jobs: each takes the session and a data folder and returns one result table.

They apply the text operators with production settings to the whole ``documents`` table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from lanewatch.llm import (
    bpe,
    decontaminate,
    language_id,
    line_dedup,
    lm_score,
    near_dedup,
    pseudonyms,
    quality,
    repeated_spans,
    secret_scan,
    sharding,
    whitening,
)
from lanewatch.session import table_path

VOCABULARY = "word_bpe_49k.json"
SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """Vocabulary file of a tokenizer; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with keyed pseudonyms for personal numbers, dates and mail names.

    The key is the setting ``lanewatch.pseudonym.key``. Without it every run draws a new one, so
    pseudonyms link documents within a run but not between runs.
    """
    key = spark.conf.get("lanewatch.pseudonym.key", None) or secrets.token_hex(16)
    return pseudonyms.pseudonymize(read_table(spark, data_dir, "documents"), key)


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because a larger document holds them too."""
    return line_dedup.line_report(spark, read_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials or random-looking strings."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.token_report(read_table(spark, data_dir, "documents"), read_vocabulary())


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the verdict on the quality of every document."""
    return quality.quality_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.language_report(read_table(spark, data_dir, "documents"))


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand in long strings that occur elsewhere too."""
    return repeated_spans.repeat_report(spark, read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(spark, read_table(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document is from all others."""
    return lm_score.score_documents(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items, and which."""
    return decontaminate.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document among 40 equal shards, and its shard once there are 41."""
    return sharding.shard_report(spark, read_table(spark, data_dir, "documents"), sharding.even_tree(SHARDS))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest directions of all of them, scaled to unit variance."""
    return whitening.whitening_report(spark, read_table(spark, data_dir, "embeddings"))
