"""Remove long byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes is anchored at the smallest hash of its short byte runs, so equal
strings have equal anchors at equal places. Neighbouring strings with one anchor form a segment.
Segments that are equal as a whole need no further look; of all others that share an anchor, one
copy each goes into a block whose suffix array shows which strings repeat.

The suffix array is built in two stages: only suffixes smaller than their successors are sorted
directly, a scan over the buckets of first bytes induces the rest, and the common prefixes of
neighbours tell repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.scratch import Scratch

LENGTH = 200
#: Bytes of the runs whose hashes choose the anchor; long enough to seldom repeat by chance.
RUN = 48
#: Bytes of a text that are looked at together.
PIECE = 1 << 20
#: Bytes of segments that one suffix array holds; anchors with more segments go by fingerprints.
BLOCK = 1 << 19
MANY_SEGMENTS = 4096
#: Ends a segment in a block; it never occurs in UTF-8.
END = 0xFF


def _words(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The 8 bytes from every position as one integer."""
    return np.ndarray((max(0, len(data) - 7),), f"{order}u8", data, strides=(1,))


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and anchor hash of each segment of ``data``."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.int64),)
    words = _words(data)
    runs = len(data) - RUN + 1
    with np.errstate(over="ignore"):
        mixed = np.zeros(runs, np.uint64)
        for at in range(0, RUN, 8):
            mixed = (mixed ^ (mixed >> np.uint64(29)) ^ words[at : at + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64((1 << 24) - 1)
    least = (mixed & ~low) | np.arange(runs, dtype=np.uint64)
    width, goal = 1, LENGTH - RUN + 1
    while 2 * width <= goal:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[goal - width : goal - width + n])
    place = (least & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    counts = np.diff(np.append(first, n))
    return first, counts, mixed[place[first]].view(np.int64)


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            raw = text.encode("utf-8", "replace")
            for offset in range(0, len(raw) - LENGTH + 1, PIECE):
                piece = memoryview(raw)[offset : offset + PIECE + LENGTH - 1]
                first, counts, anchors = segments(np.frombuffer(piece, np.uint8))
                ends = (first + counts + LENGTH - 1).tolist()
                marks = [xxhash.xxh3_64_intdigest(piece[a:b]) for a, b in zip(first.tolist(), ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(first), key, np.int64)),
                        pa.array(first + offset),
                        pa.array(counts.astype(np.int32)),
                        pa.array(anchors),
                        pa.array(np.array(marks, np.uint64).view(np.int64)),
                    ],
                    names=["doc", "start", "starts", "anchor", "mark"],
                )


def rank_strings(data: np.ndarray) -> np.ndarray:
    """Ranks of the 16 bytes from every position among all such strings of ``data``."""
    _, eight = np.unique(_words(data, ">").astype(np.uint64), return_inverse=True)
    after = np.minimum(np.arange(len(eight)) + 8, len(eight) - 1)
    return np.unique(eight << 32 | eight[after], return_inverse=True)[1]


def _sort_directly(names: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by at least their first ``LENGTH`` bytes, a few names at a time."""
    order = suffixes.copy()
    group = np.zeros(len(order), np.int64)
    tied = np.arange(len(order))
    bits, last = int(names.max()).bit_length(), len(names) - 1
    at_once = 2 if 2 * bits + len(order).bit_length() <= 63 else 1
    for depth in range(0, LENGTH, 16 * at_once):
        if not len(tied):
            break
        here, value = order[tied], group[tied]
        for step in range(at_once):
            value = value << bits | names[np.minimum(here + depth + 16 * step, last)]
        new = np.argsort(value)
        value = value[new]
        order[tied] = here[new]
        starts = np.concatenate([[True], value[1:] != value[:-1]])
        group[tied] = tied[np.maximum.accumulate(np.where(starts, np.arange(len(tied)), 0))]
        alone = starts & np.append(starts[1:], True)
        tied = tied[~alone]
    return order


def suffix_array(data: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of their suffixes' first ``LENGTH`` bytes.

    ``names`` are the ranks of its 16-byte strings.
    The last ``LENGTH`` bytes must be ``END``, so that no comparison runs over the end.
    """
    n = len(data)
    change = np.flatnonzero(data[1:] != data[:-1])
    after = np.searchsorted(change, np.arange(n))
    inside = after < len(change)
    at = change[np.minimum(after, len(change) - 1)] if len(change) else np.zeros(n, np.int64)
    smaller = np.zeros(n, bool)
    smaller[inside] = data[at[inside]] < data[at[inside] + 1]
    direct = _sort_directly(names, np.flatnonzero(smaller))
    bounds = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[END].append(np.array([n - 1]))
    done = []
    for byte in range(256):
        scan = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        larger = []
        while len(scan):  # suffixes that start with a run of this byte follow one another
            larger.append(scan)
            before = scan[scan > 0] - 1
            scan = before[data[before] == byte]
        bucket = np.concatenate([*larger, direct[bounds[byte] : bounds[byte + 1]]])
        done.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        values = data[before]
        by_value = np.argsort(values, kind="stable")
        cuts = np.searchsorted(values[by_value], np.arange(byte + 1, 257))
        for value, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]), byte + 1):
            if b > a:
                waiting[value].append(before[by_value[a:b]])
    return np.concatenate(done).astype(np.int64)


def common_prefixes(names: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common bytes of each suffix and the one before it, in steps of 16 up to ``LENGTH``."""
    common, last = np.zeros(len(order), np.int64), len(names) - 1
    alive = np.arange(1, len(order))
    for depth in [*range(0, LENGTH - 16, 16), LENGTH - 16]:
        here, before = order[alive] + depth, order[alive - 1] + depth
        alive = alive[names[np.minimum(here, last)] == names[np.minimum(before, last)]]
        common[alive] = depth + 16
    return common


def repeated_starts(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, the places where a string of ``LENGTH`` bytes starts that isn't unique."""
    data = np.frombuffer(bytes([END]).join(pieces) + bytes([END]) * (LENGTH + 8), np.uint8)
    names = rank_strings(data)
    order = suffix_array(data, names)
    same = np.flatnonzero(common_prefixes(names, order) >= LENGTH)
    found = np.zeros(len(data), bool)
    found[order[same]] = found[order[same - 1]] = True
    out, at = [], 0
    for piece in pieces:
        out.append(np.flatnonzero(found[at : at + len(piece) - LENGTH + 1]))
        at += len(piece) + 1
    return out


def _runs(places: np.ndarray) -> Iterator[tuple[int, int]]:
    if len(places):
        breaks = np.flatnonzero(np.diff(places) > 1)
        for a, b in zip(np.append(0, breaks + 1), np.append(breaks, len(places) - 1)):
            yield int(places[a]), int(places[b])


def _sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of (anchor, mark, bytes) rows that are sorted by anchor."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def done() -> pa.RecordBatch:
        found = repeated_starts([h[2] for h in held])
        rows = [(h[0], h[1], a, b) for h, places in zip(held, found) for a, b in _runs(places)]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["anchor", "mark", "first", "last"]
        )

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= BLOCK and row[0] != held[-1][0]:
                yield done()
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield done()


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, mark, bytes) of the segments listed with each text."""
    for batch in batches:
        for text, wanted in zip(batch.column(0), batch.column(1)):
            raw, rows = text.as_py().encode("utf-8", "replace"), wanted.as_py()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r["anchor"] for r in rows], pa.int64()),
                    pa.array([r["mark"] for r in rows], pa.int64()),
                    pa.array([raw[r["start"] : r["start"] + r["starts"] + LENGTH - 1] for r in rows], pa.binary()),
                ],
                names=["anchor", "mark", "bytes"],
            )


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, mark, first, string): a 128-bit digest of each string of a segment."""
    for batch in batches:
        for anchor, mark, raw in zip(*(c.to_pylist() for c in batch.columns)):
            places = range(len(raw) - LENGTH + 1)
            view = memoryview(raw)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([anchor] * len(places), pa.int64()),
                    pa.array([mark] * len(places), pa.int64()),
                    pa.array(places, pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(view[p : p + LENGTH]) for p in places], pa.binary()),
                ],
                names=["anchor", "mark", "first", "string"],
            )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, spans = [], [], [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            raw = text.as_py().encode("utf-8", "replace")
            parts, at, n_spans = [], 0, 0
            for span in sorted((s["first"], s["last"]) for s in found.as_py() or ()):
                if span[0] > at or not n_spans:
                    parts.append(raw[at : span[0]])
                    n_spans += 1
                at = max(at, span[1])
            parts.append(raw[at:])
            kept.append(b"".join(parts))
            sizes.append(len(raw))
            removed.append(len(raw) - len(kept[-1]))
            spans.append(n_spans)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary())]
            + [pa.array(c, pa.int64()) for c in (sizes, removed, spans)],
            names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
        )


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): texts without their repeated bytes.

    Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere goes, in all
    places; strings never cross documents and may overlap. ``kept`` may cut characters in two, so
    it is binary. A null text counts as empty. Repeated rows are documents of their own, so they
    repeat each other. Columns other than ``doc_id`` and ``text`` are not read.
    """
    scratch = Scratch(spark, "repeated-spans")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("doc", F.xxhash64("doc_id", "text"))
    schema = "doc long, start long, starts int, anchor long, mark long"
    found = scratch.write(texts.select("doc", "text").mapInArrow(_find_segments, schema))
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = scratch.write(found.join(again, "anchor").select(*found.columns))
    kinds = scratch.write(
        shared.groupBy("anchor", "mark").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc", "start", "starts")).alias("one")
        )
    )
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (
        kinds.join(mixed, "anchor")
        .select("one.*", "anchor", "mark")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("anchor", "mark", "start", "starts")).alias("wanted"))
    )
    cut = scratch.write(
        texts.dropDuplicates(["doc"])
        .join(wanted, "doc")
        .select("text", "wanted")
        .mapInArrow(_cut_segments, "anchor long, mark long, bytes binary")
    )
    many = mixed.where(F.col("kinds") > MANY_SEGMENTS).select("anchor")
    few = cut.join(many, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    partly = few.mapInArrow(_sort_blocks, "anchor long, mark long, first long, last long")
    strings = scratch.write(
        cut.join(many, "anchor", "left_semi").mapInArrow(
            _fingerprints, "anchor long, mark long, first long, string binary"
        )
    )
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    singly = strings.join(twice, "string").select("anchor", "mark", "first", F.col("first").alias("last"))
    whole = kinds.where("copies > 1").select(
        "anchor", "mark", F.lit(0).cast("long").alias("first"), (F.col("one.starts") - 1).cast("long").alias("last")
    )
    spans = scratch.write(partly.unionByName(singly).unionByName(whole))
    gone = (
        shared.join(spans, ["anchor", "mark"])
        .select(
            "doc",
            F.struct(
                (F.col("start") + F.col("first")).alias("first"),
                (F.col("start") + F.col("last") + LENGTH).alias("last"),
            ).alias("span"),
        )
        .groupBy("doc")
        .agg(F.collect_list("span").alias("gone"))
    )
    return (
        texts.join(gone, "doc", "left")
        .select("doc_id", "text", "gone")
        .mapInArrow(_remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    )


def repeat_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of the bytes that stay."""
    return remove_repeats(spark, docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
