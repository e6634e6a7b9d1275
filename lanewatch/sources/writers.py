"""Writers. Each overwrites only what it owns: whole tables, or single split partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite the table at ``path`` (CSV gets a header row)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_splits(df: DataFrame, path: str, fmt: str = "parquet", split_col: str = "split") -> None:
    """Write one partition per split value, replacing only the splits present in ``df``.

    Dynamic partition overwrite keeps a previously written split that ``df`` does not carry.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(df, path, fmt=fmt, partition_by=[split_col])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
