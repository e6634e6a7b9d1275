"""Find documents that contain passages of evaluation items, tolerating replaced words.

Spaced seeds look at a few fixed word positions and ignore those between, so a replaced word
spoils only some of them. Seed hashes of the items are joined to seed hashes of the documents,
and around each hit the words of both texts are compared in line.

All work is done by column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.expressions import bind
from lanewatch.llm.scratch import Scratch

#: Word positions that a seed looks at. Whichever two of ``PASSAGE`` words are replaced, a seed at one
#: of the passage's words has all of its positions intact.
MASK = (0, 1, 3, 6, 7)
SPAN = 8
#: A passage leaks if ``MIN_EQUAL`` of ``PASSAGE`` words in line are equal.
PASSAGE, MIN_EQUAL = 13, 11
#: Seeds of items up to this many are sent to every executor (24 bytes each); more are shuffled.
BROADCAST_SEEDS = 1_000_000
#: Hits on one alignment are verified once for so many item words.
REACH = 32


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased letter and digit runs of a text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _seeds(words: Column) -> Column:
    """(at, seed) for the mask at every word; none in texts shorter than the mask."""

    def masked(hashes: Column) -> Column:
        seeds = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - SPAN, F.lit(1)),
            lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.get(hashes, i + o) for o in MASK]).alias("seed")),
        )
        return F.when(F.size(hashes) >= SPAN, seeds)

    return bind(words, masked)


def _equal_words(doc: Column, item: Column, shift: Column, block: Column) -> Column:
    """Most equal words in any ``PASSAGE`` item words in line, near one block of hits."""
    first = F.greatest(F.lit(0), block * REACH - PASSAGE, -shift)
    last = F.least(F.size(item), (block + 1) * REACH + SPAN + PASSAGE, F.size(doc) - shift) - 1
    equal = F.transform(
        F.sequence(first, F.greatest(first, last)),
        lambda j: F.coalesce(F.get(doc, j + shift) == F.get(item, j), F.lit(False)).cast("int"),
    )

    def best(flags: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(flags) - PASSAGE + 1))
        sums = F.transform(
            starts, lambda k: F.aggregate(F.slice(flags, k, PASSAGE), F.lit(0), lambda a, x: a + x)
        )
        return F.array_max(sums)

    return bind(equal, best)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_ids, equal_words): documents that hold a passage of an item.

    An item is named by the smallest ``item_id`` of those with its text. Documents without a leak
    give no row; repeated rows with one ``doc_id`` give one. Null and empty texts, and items or
    documents with fewer than ``PASSAGE`` words, have no passages. Other columns are not read.
    """
    texts = (
        items.groupBy("text")
        .agg(F.min("item_id").alias("item"))
        .select("item", word_hashes(F.col("text")).alias("item_words"))
        .where(F.size("item_words") >= PASSAGE)
    )
    n_seeds = texts.agg(F.sum(F.size("item_words"))).first()[0] or 0
    small = n_seeds <= BROADCAST_SEEDS
    local = F.broadcast if small else lambda rows: rows
    targets = texts.select("item", F.explode(_seeds(F.col("item_words"))).alias("s")).select(
        "item", F.col("s.seed").alias("seed"), F.col("s.at").alias("place")
    )
    probes = docs.select(
        F.col("doc_id").alias("doc"), F.explode(_seeds(word_hashes(F.col("text")))).alias("s")
    ).select("doc", F.col("s.seed").alias("seed"), F.col("s.at").alias("at"))
    hits = (
        probes.join(local(targets), "seed")
        .select(
            "doc",
            "item",
            (F.col("at") - F.col("place")).alias("shift"),
            F.floor(F.col("place") / REACH).cast("int").alias("block"),
        )
        .distinct()
    )
    # Written first, so that its size is known: the documents' words stay in place if few have a hit.
    hits = Scratch(docs.sparkSession, "leak-hits").write(hits)
    words = docs.select("doc_id", word_hashes(F.col("text")).alias("doc_words"))
    return (
        words.join(hits, F.col("doc_id") == F.col("doc"))
        .join(local(texts), "item")
        .select(
            "doc_id",
            "item",
            _equal_words(F.col("doc_words"), F.col("item_words"), F.col("shift"), F.col("block")).alias("equal"),
        )
        .where(F.col("equal") >= MIN_EQUAL)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item")).alias("item_ids"),
            F.max("equal").alias("equal_words"),
        )
    )
