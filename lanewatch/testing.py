"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` in DuckDB with every parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    found = con.execute(sql)
    return [column[0] for column in found.description], found.fetchall()


def _sort_key(value) -> tuple:
    """Orders rows of mixed values; NULL, NaN and numbers stay apart."""
    if isinstance(value, (list, tuple)):
        return "list", tuple(_sort_key(v) for v in value)
    if value is None or value != value:
        return "", str(value)
    if isinstance(value, (int, float, Decimal)):
        return "number", round(float(value), 4)
    return "other", str(value)


def _same(x, y) -> bool:
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, Decimal)):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9) or (math.isnan(x) and math.isnan(y))
    return x == y


def compare(spark_df: DataFrame, expected: tuple[list[str], list[tuple]], ordered: bool = False) -> list[str]:
    """Differences between a Spark result and expected columns and rows; NaN is not NULL."""
    columns, b = expected
    if spark_df.columns != columns:
        return [f"columns {spark_df.columns} != {columns}"]
    a, problems = [tuple(row) for row in spark_df.collect()], []
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: {bad[0]}")
    return problems
