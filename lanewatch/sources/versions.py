"""Versioned tables: each write makes a new version, and one small file names the current one.

A table is a folder. Every version is a folder inside it that is never changed again, and the file
``current.json`` maps each partition to the folder that holds it now. Replacing that file in one step is what
publishes a version: readers see the old table or the new one, a failed write changes nothing, and
rows that were handed out earlier stay readable.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.session import delete_own_path, path_exists

POINTER = "current.json"
#: Versions of a table that stay after they were replaced.
KEPT_VERSIONS = 3
_made: dict[str, list[str]] = defaultdict(list)


def _pointed(spark: SparkSession, table: str) -> dict[str, str]:
    """Partition value (empty if there are no partitions) -> folder inside ``table``."""
    path = f"{table}/{POINTER}"
    if not path_exists(spark, path):
        return {}
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def _point(spark: SparkSession, table: str, folders: dict[str, str]) -> None:
    """Replace the pointer file by one rename, which the file system does wholly or not at all."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    new, final = hadoop.Path(f"{table}/{uuid.uuid4().hex}.json"), hadoop.Path(f"{table}/{POINTER}")
    conf = sc._jsc.hadoopConfiguration()
    out = new.getFileSystem(conf).create(new)
    out.write(bytearray(json.dumps(folders).encode()))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(final.toUri(), conf).rename(new, final, options)


def _drop_replaced(spark: SparkSession, table: str, version: str, folders: dict[str, str]) -> None:
    """Remove versions that this process wrote and has replaced more than ``KEPT_VERSIONS`` times."""
    made = _made[table]
    made.append(version)
    used = {folder.split("/")[0] for folder in folders.values()}
    for old in [v for v in made[: -KEPT_VERSIONS - 1] if v not in used]:
        made.remove(old)
        delete_own_path(spark, f"{table}/{old}")


def publish(df: DataFrame, table: str, split_col: str | None = None, layout: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of ``table`` and return its rows read back.

    With ``split_col`` only the splits that ``df`` holds are replaced; the others stay as they are.
    ``layout`` names columns whose values get folders of their own inside the version. Reading the
    stored rows back cuts the lineage, so later actions don't run the job again. Of two jobs that publish
    the same table at once, the one that ends last decides.
    """
    spark, version = df.sparkSession, f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*([split_col] if split_col else layout or [])).parquet(f"{table}/{version}")
    rows = spark.read.schema(df.schema).parquet(f"{table}/{version}").select(*df.columns)
    folders = {"": version}
    if split_col:
        own = [r[0] for r in rows.select(split_col).distinct().collect()]
        folders = _pointed(spark, table) | {str(split): f"{version}/{split_col}={split}" for split in own}
    _point(spark, table, folders)
    _drop_replaced(spark, table, version, folders)
    return rows


def read_current(spark: SparkSession, table: str, split_col: str | None = None) -> DataFrame:
    """The current version of ``table``; with ``split_col`` the current rows of every split."""
    folders = _pointed(spark, table)
    if not folders:
        raise FileNotFoundError(f"{table} has no published version")
    if not split_col:
        return spark.read.parquet(f"{table}/{folders['']}")
    parts = [spark.read.parquet(f"{table}/{f}").withColumn(split_col, F.lit(s)) for s, f in sorted(folders.items())]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
