"""Shards against the same draws made one by one, and what moves when weights change."""

import math
import struct
import zlib
from collections import Counter

import xxhash

from lanewatch.llm import sharding


def by_hand(doc, tree):
    """The shard of one id, descending the tree in plain Python."""

    def best(level, weights):
        def cost(name):
            seed = xxhash.xxh64_intdigest(struct.pack("<i", level), 42)
            seed = xxhash.xxh64_intdigest(struct.pack("<i", name), seed)
            bits = xxhash.xxh64_intdigest(struct.pack("<q", doc), seed) if doc is not None else seed
            return -math.log(((bits >> 11) + 0.5) / 2**53) / weights[name]

        return min((name for name in weights if weights[name] > 0), key=cost)

    first = lambda region: min(min(rack) for rack in region)
    region = best(0, {first(r): sum(sum(k.values()) for k in r) for r in tree})
    racks = next(r for r in tree if first(r) == region)
    rack = best(1, {min(k): sum(k.values()) for k in racks})
    return best(2, next(k for k in racks if min(k) == rack))


def placed(docs, tree):
    return {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, tree).collect()}


def test_report_on_odd_documents(spark, odd_docs, no_docs):
    tree = sharding.even_tree(5, per_rack=2)
    extra = odd_docs.unionByName(odd_docs.limit(1).selectExpr("cast(null as long) doc_id", "* except (doc_id)"))
    report = sharding.shard_report(spark, extra.withColumns({"shard": extra.doc, "part": extra.doc}), tree).collect()
    texts = Counter((r["doc_id"], r["text"] or "") for r in extra.collect())
    expected = Counter({
        (d, len(t.encode()) + 16, zlib.crc32(t.encode()), "key", by_hand(d, tree),
         by_hand(d, sharding.with_new_region(tree))): n
        for (d, t), n in texts.items()
    })
    assert Counter((r[0], r[1], r[2], r[3], r[4], r[6]) for r in report) == expected
    for shard in range(5):
        slots = sorted(r["slot"] for r in report if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert not sharding.shard_report(spark, no_docs, tree).collect()
    kept = sharding.assign_shards(odd_docs, tree)
    assert kept.columns == [*odd_docs.columns, "shard"] and kept.count() == odd_docs.count()


def test_slots_of_one_repeated_id(spark):
    """One id on all rows fills one shard, numbered over many partitions."""
    docs = spark.range(0, 5000, 1, 16).selectExpr("7L doc_id", "cast(id as string) text", "id slot")
    report = sharding.shard_report(spark, docs, sharding.even_tree(40)).collect()
    assert len({r["shard"] for r in report}) == 1
    assert sorted(r["slot"] for r in report) == list(range(5000))


def test_rows_move_only_between_changed_branches(spark):
    docs = spark.range(40_000).withColumnRenamed("id", "doc_id")
    tree = sharding.even_tree(40)
    before = placed(docs, tree)
    counts = Counter(before.values())
    assert len(counts) == 40 and max(counts.values()) < 1.2 * 1000 and min(counts.values()) > 0.8 * 1000
    grown = placed(docs, sharding.with_new_region(tree))
    moved = [d for d in before if before[d] != grown[d]]
    assert {grown[d] for d in moved} == {40} and 700 < len(moved) < 1250

    heavier = [[dict(rack) for rack in region] for region in tree]
    heavier[1][0][9] = 3.0  # shard 9 lies in the rack of 8 to 11 and the region of 8 to 15
    after = placed(docs, heavier)
    for doc, old in before.items():
        new = after[doc]
        if old != new and old // 8 != new // 8:
            assert new // 8 == 1
        elif old != new and old // 4 != new // 4:
            assert new // 4 == 2
        elif old != new:
            assert new == 9
    drained = [[{s: 0.0 if s == 3 else w for s, w in rack.items()} for rack in region] for region in tree]
    assert 3 not in placed(docs, drained).values()
