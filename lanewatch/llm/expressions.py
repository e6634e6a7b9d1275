"""Column expressions shared by the text operators; all of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Array elements summed one by one before block totals take over in ``running_totals``.
_BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    """Sum of an array of longs; 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Inclusive running totals of an array of longs.

    Block totals are taken first, so the work stays near-linear for arrays with hundreds of
    thousands of elements.
    """

    def with_blocks(values: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK)).cast("int")
        blocks = F.transform(
            F.sequence(F.lit(0), last), lambda b: total(F.slice(values, b * _BLOCK + 1, _BLOCK))
        )
        return bind(
            blocks,
            lambda sums: F.transform(
                values,
                lambda _, i: total(F.slice(sums, 1, F.floor(i / _BLOCK).cast("int")))
                + total(F.slice(values, i - i % _BLOCK + 1, i % _BLOCK + 1)),
            ),
        )

    return bind(numbers, with_blocks)


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern``: array of (start, end, value).

    Positions count code points, the end is exclusive. A text without a match costs one scan.
    """
    regex = F.lit(pattern)

    def located(parts: Column) -> Column:
        ends = running_totals(
            F.transform(
                parts["value"],
                lambda m, i: (F.length(m) + F.length(F.get(parts["gap"], i))).cast("long"),
            )
        )
        return F.zip_with(
            parts["value"],
            ends,
            lambda m, end: F.struct(
                (end - F.length(m)).alias("start"), end.alias("end"), m.alias("value")
            ),
        )

    parts = F.struct(
        F.regexp_extract_all(text, regex, F.lit(0)).alias("value"),
        F.split(text, pattern, -1).alias("gap"),
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.when(text.rlike(pattern), bind(parts, located)).otherwise(none)
