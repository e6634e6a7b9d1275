"""Deal documents to shards down a weighted hash tree of regions, racks and shards.

At every level each branch draws a hash of its name and the document's key, stretched by its weight,
and the best draw wins. A draw depends on nothing but that branch, so a new weight moves rows only
between the branches whose weights change: never between two regions that stay the same, nor
between two racks or shards that stay the same inside one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewatch.llm.scratch import Scratch

#: Regions, their racks, and each rack's shards with their weights.
Tree = list[list[dict[int, float]]]

SHARDS_PER_RACK, RACKS_PER_REGION = 4, 2
#: Bytes counted for every document on top of its text.
ROW_BYTES = 16


def even_tree(shards: int, per_rack: int = SHARDS_PER_RACK, racks: int = RACKS_PER_REGION) -> Tree:
    """A tree of equal shards 0 to ``shards`` - 1, filled in order."""
    full = [{s: 1.0 for s in range(i, min(i + per_rack, shards))} for i in range(0, shards, per_rack)]
    return [full[i : i + racks] for i in range(0, len(full), racks)]


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own.

    No other weight changes, so rows move into the new shard and nowhere else. A shard added to an
    existing region makes that region heavier, and what it gains may fall on any of its shards.
    """
    return [*tree, [{1 + max(shard for region in tree for rack in region for shard in rack): weight}]]


def _best(key: Column, level: int, branches: Column) -> Column:
    """Name of the branch with the least exponential draw, whose rate is the branch's weight."""

    def draw(branch: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), branch["name"], key), 11)
        cost = -F.ln((bits + F.lit(0.5)) / F.lit(2.0**53)) / branch["weight"]
        return F.struct(cost.alias("cost"), branch["name"].alias("name"))

    return F.array_min(F.transform(branches, draw))["name"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (int) of ``key``. Branches without weight take nothing.

    A branch is named by its smallest shard, so its draws stay the same when others come and go.
    """

    def listed(weights: dict[int, float]) -> Column:
        return F.array(
            *[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in weights.items() if w > 0]
        )

    regions, racks, shards = {}, {}, {}
    for region in tree:
        loads = {min(rack): sum(rack.values()) for rack in region}
        regions[min(loads)] = sum(loads.values())
        racks[min(loads)] = loads
        shards |= {min(rack): rack for rack in region}
    below = lambda nodes: F.create_map(
        *[c for n, children in nodes.items() if sum(children.values()) > 0 for c in (F.lit(n), listed(children))]
    )
    region = _best(key, 0, listed(regions))
    return _best(key, 2, below(shards)[_best(key, 1, below(racks)[region])])


def number_slots(spark: SparkSession, placed: DataFrame) -> DataFrame:
    """``placed`` with ``slot``: each row's place in its ``shard``, from 0 without gaps.

    Rows keep the order in which they are stored. They are counted per shard and input partition,
    so that no task holds a whole shard, however many rows share a key. A column ``slot`` is replaced.
    """
    rows = Scratch(spark, "shards").write(
        placed.drop("slot").select(
            F.struct("*").alias("document"),
            "shard",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("shard", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1
    return (
        rows.withColumn("inside", inside)
        .join(before, ["shard", "part"])
        .select("document.*", (F.col("before") + F.col("inside")).alias("slot"))
    )


def assign_shards(docs: DataFrame, tree: Tree) -> DataFrame:
    """``docs`` with the ``shard`` of each ``doc_id``; a column of that name is replaced.

    Only the id decides: repeated ids share a shard, and so do all rows without one. No row is
    shuffled. An empty table stays empty.
    """
    return docs.withColumn("shard", shard_of(F.col("doc_id").cast("long"), tree))


def shard_report(spark: SparkSession, docs: DataFrame, tree: Tree) -> DataFrame:
    """Where each document goes, its size, and where it goes once there is one more shard.

    A null text has no bytes. Columns other than ``doc_id`` and ``text`` are not read.
    """
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id").cast("long")
    placed = assign_shards(docs, tree).select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        shard_of(key, with_new_region(tree)).alias("grown_shard"),
    )
    return number_slots(spark, placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
