"""Shared plumbing for jobs: table paths, and tables that each run replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewatch.session import output_dir, table_path
from lanewatch.sources.versions import publish, read_current

START_DATE = "2024-03-04"


def path(data_dir: str, name: str) -> str:
    return table_path(data_dir, name)


def persist_table(df: DataFrame, job: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the current ``table`` of ``job`` and return it read back."""
    return publish(df, f"{output_dir(df.sparkSession, job)}/{table}", layout=partition_by)


def persist_splits(df: DataFrame, job: str, table: str) -> DataFrame:
    """Replace the splits of ``table`` that ``df`` holds, and return exactly these rows."""
    return publish(df, f"{output_dir(df.sparkSession, job)}/{table}", split_col="split")


def current_table(spark: SparkSession, job: str, table: str, split_col: str | None = None) -> DataFrame:
    """What the latest run of ``job`` stored as ``table``."""
    return read_current(spark, f"{output_dir(spark, job)}/{table}", split_col)
