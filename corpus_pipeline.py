"""Prepare a text corpus for training: five stages from raw documents to token ids.

Each stage works on what the one before it kept. Its result is written and read again, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm import bpe, decontaminate, jobs, language_id, line_dedup, near_dedup
from lanewatch.llm.marks import mark
from lanewatch.llm.scratch import Scratch


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``rejected``; rows without an id stay.

    The ids are written first. Where they are few, Spark sees that and leaves the texts in place. Otherwise
    only texts that may be rejected are moved.
    """
    ids = Scratch(docs.sparkSession, "rejected").write(rejected.select(F.col("doc_id").alias("rejected_id")).distinct())
    told = mark(docs, "doc_id", ids)
    doubtful = told.where("marked").join(ids, F.col("doc_id") == F.col("rejected_id"), "left_anti")
    return told.where("not marked").unionByName(doubtful).drop("marked")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, null ones included, and those that fit no learned language.

    Short texts with a letter stay. An empty table stays empty, and repeated rows share their fate.
    """
    return language_id.keep_known_languages(docs, language_id.train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that a document with a larger id repeats.

    Every row stays, even if nothing is left of its text; a null text becomes empty.
    """
    return line_dedup.drop_repeated_lines(spark, docs).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Texts without words form one group. Repeated rows of the kept document stay, as do rows without an id.
    """
    groups = near_dedup.near_duplicates(spark, docs)
    return _without(docs, groups.where(F.col("doc_id") != F.col("class_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of benchmark items; null and short texts contain none."""
    return _without(docs, decontaminate.find_leaks(docs, jobs.read_table(spark, data_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, tokens, decoded_sha256): packed token ids and a digest of their text.

    A null or empty text has no tokens.
    """
    return bpe.encode_and_decode(docs, jobs.read_vocabulary()).select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        "tokens",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs, scratch = jobs.read_table(spark, data_dir, "documents"), Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, data_dir))
    return docs
