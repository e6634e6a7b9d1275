"""Korean 12-hour clock text to ``HH:MM:SS``, and time-of-day bands.

The feed writes aggregation times like ``2024-03-04 오후 1:05:00`` or ``오전 9:40:00``:
오전 is AM and 오후 is PM. Any date part is ignored; only the time of day is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AM = "오전"
PM = "오후"
# First occurrence of the AM/PM marker, white space, then h:m:s digits.
CLOCK_PATTERN = r"(오전|오후)\s+(\d+):(\d+):(\d+)"

# Time-of-day bands as (first hour, last hour), in band order 0..4.
BANDS = ((0, 7), (8, 9), (10, 17), (18, 19), (20, 23))
N_BANDS = len(BANDS)

# A reading at or after this time, followed by one in hour 0, marks a midnight rollover.
LAST_SLOT_BEFORE_MIDNIGHT = "23:55:00"


# Characters matched by ``\s`` in the pattern (Java regular expressions).
WHITESPACE = " \t\n\r\f\u000b"


def clock_match(c: Column) -> Column:
    """The first clock match in the text (marker, white space, h:m:s), or NULL."""
    return F.regexp_substr(c, F.lit(CLOCK_PATTERN))


def parts_of_match(matched: Column) -> Column:
    """``[marker, h, m, s]`` of a ``clock_match``: the marker is the match's first two
    characters and the rest is split on ``:`` after trimming the white space (a literal
    split, no second regex)."""
    rest = F.btrim(matched.substr(F.lit(3), F.length(matched)), F.lit(WHITESPACE))
    return F.concat(F.array(F.substring(matched, 1, 2)), F.split(rest, ":"))


def clock_parts(c: Column) -> Column:
    """``[marker, h, m, s]`` of the first clock match, or NULL when there is none."""
    return parts_of_match(clock_match(c))


def _pad2(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def time_from_parts(parts: Column) -> Column:
    """Padded ``HH:MM:SS`` from ``clock_parts``, or NULL when absent or out of range.

    PM adds 12 hours except at 12 PM; 12 AM becomes hour 0. An hour outside 0-23 or a
    minute or second outside 0-59 after that gives NULL.
    """
    marker = parts.getItem(0)
    hour = parts.getItem(1).try_cast("int")
    minute = parts.getItem(2).try_cast("int")
    second = parts.getItem(3).try_cast("int")
    hour24 = (
        F.when((marker == F.lit(PM)) & (hour != 12), hour + 12)
        .when((marker == F.lit(AM)) & (hour == 12), F.lit(0))
        .otherwise(hour)
    )
    valid = hour24.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(valid, F.concat_ws(":", _pad2(hour24), _pad2(minute), _pad2(second)))


def normalize_clock(c: Column) -> Column:
    """Padded ``HH:MM:SS`` from clock text, or NULL when absent or out of range.

    Use this to filter by the time alone. For columns that are kept, ``lanewatch.operators.prepare.parse_times``
    is faster, but a filter right after it repeats the match wherever a part of it is used.
    """
    return F.transform(F.transform(F.array(clock_match(c)), parts_of_match), time_from_parts)[0]


def clock_hour(time_col: Column) -> Column:
    """Hour of a ``HH:MM:SS`` string."""
    return F.substring(time_col, 1, 2).cast("int")


def time_band(hour: Column) -> Column:
    """Band 0..4 of an hour (see ``BANDS``); -1 for an hour outside 0-23, NULL for NULL."""
    expr = None
    for k, (lo, hi) in enumerate(BANDS):
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return F.when(hour.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(-1)))


def band_indicators(band: Column, dtype: str = "int") -> list[Column]:
    """Five one-hot columns ``band_0``..``band_4``; all five always exist."""
    return [(band == F.lit(k)).cast("int").cast(dtype).alias(f"band_{k}") for k in range(N_BANDS)]


def is_rollover(before: Column, after: Column) -> Column:
    """True where a reading at 23:55 or later is followed by a reading in hour 0."""
    return F.coalesce(
        (before >= F.lit(LAST_SLOT_BEFORE_MIDNIGHT))
        & after.isNotNull()
        & (clock_hour(after) == 0),
        F.lit(False),
    )
