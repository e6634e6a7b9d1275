"""Tell rows apart by a bitmap of hashed ids, so that a join moves few of the others.

A join with many ids shuffles both sides whole. The bitmap is small enough to be sent everywhere, and
rows that it rules out can stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each id: one row in 16 is marked without being among the ids.
BITS_PER_ID = 16
#: Bits of one row of the bitmap, as ``bitmap_construct_agg`` builds it, and most rows (64 MB).
ROW_BITS, MOST_ROWS = 32768, 16384


def mark(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``marked``: false only where ``column`` is null or not among ``ids`` (one column).

    Marked rows still need a join. ``ids`` is read twice.
    """
    parts = min(MOST_ROWS, 1 + ids.count() * BITS_PER_ID // ROW_BITS)
    place = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(parts * ROW_BITS))
    part = lambda c: F.floor(place(c) / ROW_BITS).cast("int")
    bit = lambda c: place(c) % ROW_BITS
    bitmap = ids.groupBy(part(ids.columns[0]).alias("_part")).agg(F.bitmap_construct_agg(bit(ids.columns[0])).alias("_bits"))
    byte = F.substring(F.col("_bits"), F.floor(bit(column) / 8).cast("int") + 1, F.lit(1))
    found = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (bit(column) % 8).cast("int")) == 1
    placed = rows.withColumn("_part", part(column)).join(F.broadcast(bitmap), "_part", "left")
    known = F.col(column).isNotNull() & F.coalesce(found, F.lit(False))
    return placed.select(*[F.col(f"`{c}`") for c in rows.columns], known.alias("marked"))
