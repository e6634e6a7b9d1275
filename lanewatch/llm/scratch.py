"""Intermediate tables in the shared checkpoint folder.

A written table survives lost executors and cuts the lineage of long jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lanewatch.session import checkpoint_dir


class Scratch:
    """Writes tables below a new folder of its own inside ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self.tables = 0

    def write(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Store ``rows`` and return them read back with the same columns and types."""
        self.tables += 1
        path = f"{self.root}/{self.tables}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
