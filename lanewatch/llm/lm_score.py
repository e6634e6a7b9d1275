"""Score documents with a stupid-backoff n-gram model of the corpus itself.

Documents are dealt into blocks. A block sends each of its distinct n-grams once, with its count,
to the part of the count table that the n-gram's hash belongs to; the part adds up the counts of
all blocks and answers every block. Back in its block, a document looks up its n-grams and sums
their log scores. A frequent n-gram costs one entry per block, wherever it occurs, and no task
holds more than one block or one part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Factor for each step back to a shorter n-gram.
BACKOFF = 0.4
#: Documents in a block, on average.
BLOCK_DOCS = 512
#: Bits of an n-gram's hash beyond those that count the corpus: one in a million meets another.
SPARE_BITS = 20
#: Key under which every block counts its words.
ALL_WORDS = np.uint64(0)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed integers, stored byte plane by byte plane, as high bytes are mostly 0."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


class BlockGrams:
    """Hashed one-, two- and three-word grams that end at each word of a block of texts."""

    def __init__(self, texts: list[str | None], key_bits: int):
        words = [(t or "").encode("utf-8", "replace").split() for t in texts]
        self.sizes = np.array([len(w) for w in words])
        self.doc = np.repeat(np.arange(len(words)), self.sizes)
        flat = np.fromiter((h for w in words for h in map(xxhash.xxh3_64_intdigest, w)), np.uint64, len(self.doc))
        place = np.arange(len(flat)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.ends = [np.arange(len(flat)), np.flatnonzero(place >= 1), np.flatnonzero(place >= 2)]
        one = _mix(flat + np.uint64(1))
        two = _mix(one[self.ends[1] - 1] * np.uint64(3) + one[self.ends[1]])
        last = self.ends[2]
        three = _mix(_mix(one[last - 2] * np.uint64(5) + one[last - 1]) + one[last] * np.uint64(7))
        everything = np.concatenate([[ALL_WORDS], one, two, three]) >> np.uint64(64 - key_bits)
        self.keys, self.inverse = np.unique(everything, return_inverse=True)
        self.counts = np.bincount(self.inverse, minlength=len(self.keys))
        self.counts[self.inverse[0]] += len(flat) - 1

    def per_word(self, of_key: np.ndarray) -> list[np.ndarray]:
        """A value of each key as one array per gram length, 0 where a text has no such gram."""
        values = of_key[self.inverse][1:]
        out, at = [], 0
        for ends in self.ends:
            column = np.zeros(len(self.doc))
            column[ends] = values[at : at + len(ends)]
            out.append(column)
            at += len(ends)
        return out

    def own(self) -> list[np.ndarray]:
        """How often each word's grams occur in the word's own text."""
        owner = np.concatenate([self.doc[ends] for ends in self.ends])
        pairs = self.inverse[1:] * np.int64(len(self.sizes)) + owner
        _, inverse, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        out, at = [], 0
        for ends in self.ends:
            column = np.zeros(len(self.doc))
            column[ends] = counts[inverse[at : at + len(ends)]]
            out.append(column)
            at += len(ends)
        return out

    def scores(self, totals: np.ndarray) -> np.ndarray:
        """Mean log score per word of each text, given the corpus count of each key."""
        corpus = self.per_word(totals)
        one, two, three = (np.maximum(c - o, 0) for c, o in zip(corpus, self.own()))
        words = np.maximum(totals[self.inverse[0]] - self.sizes[self.doc], 1)
        before = lambda counts: np.concatenate([[0.0], counts[:-1]])
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.maximum(one, 0.5) / words * BACKOFF**2
            score = np.where(two > 0, two / before(one) * BACKOFF, score)
            score = np.where(three > 0, three / before(two), score)
        sums = np.bincount(self.doc, np.log(score), len(self.sizes))
        return sums / np.maximum(self.sizes, 1)


def _parts(keys: np.ndarray, key_bits: int, bits: int) -> np.ndarray:
    """Where each part's keys begin and end among sorted keys."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(key_bits - bits)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def score_documents(docs: DataFrame, part_bits: int | None = None) -> DataFrame:
    """(doc_id, n_words, score): mean log stupid-backoff score per word, natural logarithm.

    Counts come from all documents except the scored one: three-word grams first, then two-word
    grams times ``BACKOFF``, then words times its square; an unseen word counts as half a word.
    The first two words of a text have shorter grams only. A text without words scores 0. Copies
    of a text are other documents and make it more likely. Repeated rows stay repeated, an empty
    table gives an empty table, and columns other than ``doc_id`` and ``text`` are not read.

    The count table has ``2 ** part_bits`` parts, by default twice ``spark.sql.shuffle.partitions``.
    """
    spark = docs.sparkSession
    bits = part_bits or int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    size = docs.agg(F.count("*").alias("docs"), F.sum(F.length("text")).alias("chars")).first()
    blocks = max(1, size["docs"] // BLOCK_DOCS)
    key_bits = min(64, max(bits, (size["chars"] or 0).bit_length()) + SPARE_BITS)
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", block.alias("block")
    ).repartition("block")

    def send(table: pa.Table) -> pa.Table:
        grams = BlockGrams(table.column("text").to_pylist(), key_bits)
        cuts = _parts(grams.keys, key_bits, bits)
        full = np.flatnonzero(np.diff(cuts))
        pieces = [slice(cuts[p], cuts[p + 1]) for p in full]
        return pa.table(
            {
                "part": pa.array(full, pa.int64()),
                "block": pa.array([table.column("block")[0].as_py()] * len(full), pa.int64()),
                "keys": pa.array([_pack(np.diff(grams.keys[s], prepend=np.uint64(0))) for s in pieces], pa.binary()),
                "counts": pa.array([_pack(grams.counts[s].astype("<u4")) for s in pieces], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([_unpack(c, np.uint32) for c in table.column("counts").to_pylist()])
        _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(inverse, counts)[inverse].astype(np.uint64)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table(
            {
                "block": table.column("block"),
                "part": table.column("part"),
                "totals": pa.array([_pack(t) for t in np.split(totals, ends)], pa.binary()),
            }
        )

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        grams = BlockGrams(rows.column("text").to_pylist(), key_bits)
        ordered = answers.sort_by("part").column("totals").to_pylist()
        totals = np.concatenate([_unpack(t, np.uint64) for t in ordered]).astype(float)
        return pa.table(
            {
                "doc_id": rows.column("doc_id"),
                "n_words": pa.array(grams.sizes, pa.int64()),
                "score": pa.array(grams.scores(totals), pa.float64()),
            }
        )

    sent = texts.groupBy("block").applyInArrow(send, "part long, block long, keys binary, counts binary")
    answers = sent.groupBy("part").applyInArrow(answer, "block long, part long, totals binary")
    return (
        texts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(score, "doc_id long, n_words long, score double")
    )
