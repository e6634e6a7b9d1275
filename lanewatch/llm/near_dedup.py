"""Group near-duplicate documents by weighted five-word shingles.

ProbMinHash: each shingle sends arrivals of a Poisson process whose rate is its number of
occurrences to random registers; a register keeps its earliest arrival, and a shingle stops once
it can no longer be earliest anywhere. Two texts agree in a register with the probability Jaccard
similarity of their shingles. Registers are banded into buckets, and every text is verified exactly against
the first member of one of its buckets, which connects most groups. In buckets that still hold several
classes, all pairs of two classes that look similar are then verified block by block, and a block
gives out only links that join classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.components import connected_components
from lanewatch.llm.marks import mark
from lanewatch.llm.scratch import Scratch

WORDS = 5
SIMILARITY = 0.8
#: Texts with a similarity of 0.8 share none of 24 bands of 5 registers once in 14,000 pairs.
BANDS, BAND_ROWS = 24, 5
REGISTERS = BANDS * BAND_ROWS
#: Four standard errors of the similarity estimated from all registers, at 0.8.
SLACK = 4 * (SIMILARITY * (1 - SIMILARITY) / REGISTERS) ** 0.5
#: Members, and words of members, on each side of a block of comparisons.
BLOCK_MEMBERS, BLOCK_WORDS = 1024, 1 << 21
#: Texts compared with one copy of their common partner.
HUB_SHARE = 512
ROWS = 500


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").split()


def shingles(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their counts; a text of under five words is one shingle."""
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = _mix(runs + hashes[i : len(words) - size + 1 + i])
    return np.unique(runs, return_counts=True)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """ProbMinHash registers (documents x ``REGISTERS``) of weighted, non-empty shingle sets."""
    doc = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
    key = np.concatenate([s for s, _ in sets])
    weight = np.concatenate([w for _, w in sets]).astype(float)
    earliest = np.full(len(sets) * REGISTERS, np.inf)
    holder = np.zeros(len(sets) * REGISTERS, np.uint64)
    time, step = np.zeros(len(key)), 0
    while len(key):
        step += 1
        noise = _mix(key + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((noise >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weight
        place = doc * REGISTERS + (_mix(noise) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        first = time == earliest[place]
        holder[place[first]] = key[first]
        open_until = earliest.reshape(-1, REGISTERS).max(axis=1)
        alive = time < open_until[doc]
        doc, key, weight, time = doc[alive], key[alive], weight[alive], time[alive]
    return holder.reshape(-1, REGISTERS)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets."""
    keys = np.union1d(a[0], b[0])
    x, y = np.zeros(len(keys)), np.zeros(len(keys))
    x[np.searchsorted(keys, a[0])] = a[1]
    y[np.searchsorted(keys, b[0])] = b[1]
    both = np.stack([x, y], axis=1)[(x > 0) & (y > 0)]
    kinds, times = np.unique(both, axis=0, return_counts=True)
    return float(sum(n / np.maximum(x / p, y / q).sum() for (p, q), n in zip(kinds, times)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, copy, words, bands, registers) of each row: a digest of its words and its signature."""
    multiplier = _mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            words = [split_words(t) for t in part.column(1).to_pylist()]
            digests = [xxhash.xxh3_128_digest(b" ".join(w)) for w in words]
            bands: list = [None] * len(words)
            registers: list = [None] * len(words)
            full = [i for i, w in enumerate(words) if w]
            if full:
                made = signatures([shingles(words[i]) for i in full])
                folded = (made.reshape(-1, BANDS, BAND_ROWS) * multiplier).sum(axis=2, dtype=np.uint64)
                keys = _mix(folded + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                small = _mix(made).astype(np.uint8)
                for row, i in enumerate(full):
                    bands[i], registers[i] = keys[row], small[row].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(digests, pa.binary()),
                    pa.array([len(w) for w in words], pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(registers, pa.binary()),
                ],
                names=["doc", "copy", "words", "bands", "registers"],
            )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows as one table per block; the first three columns name the block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        names = np.stack([c.to_numpy() for c in batch.columns[:3]], axis=1)
        edges = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            part = batch.slice(start, end - start)
            if held and part.num_rows and [c[0] for c in part.columns[:3]] != [c[0] for c in held[0].columns[:3]]:
                yield pa.Table.from_batches(held)
                held = []
            if part.num_rows:
                held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _likely(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of loose members with the rows of others that look similar and belong to other classes.

    A pair that shares several buckets is left to the one of the earliest band.
    """
    loose, classes = block.column("loose").to_numpy(), block.column("class").to_numpy()
    marks = np.frombuffer(b"".join(block.column("registers").to_pylist()), np.uint8).reshape(len(loose), -1)
    band, others = block.column("band")[0].as_py(), np.flatnonzero(~loose)
    for i in np.flatnonzero(loose):
        same = marks[others] == marks[i]
        fit = (same.mean(axis=1) >= SIMILARITY - SLACK) & (classes[others] != classes[i])
        earlier = same[:, : band * BAND_ROWS].reshape(len(others), band, BAND_ROWS).all(axis=2).any(axis=1)
        found = others[fit & ~earlier]
        if len(found):
            yield i, found[np.argsort(-same[fit & ~earlier].mean(axis=1), kind="stable")]


def _keep_likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block that have a pair to verify."""
    for block in _blocks(batches):
        wanted = np.zeros(len(block), bool)
        for i, others in _likely(block):
            wanted[i] = wanted[others] = True
        yield from block.filter(pa.array(wanted)).to_batches()


def _most_similar(one: tuple[np.ndarray, np.ndarray], others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Upper bounds of the probability Jaccard similarity of ``one`` with each of ``others``.

    They are exact where no shingle repeats.
    """
    keys, weights = np.concatenate([k for k, _ in others]), np.concatenate([w for _, w in others])
    owner = np.repeat(np.arange(len(others)), [len(k) for k, _ in others])
    at = np.minimum(np.searchsorted(one[0], keys), len(one[0]) - 1)
    both = one[0][at] == keys
    rest = np.bincount(owner[~both], weights[~both], len(others))
    shares = 1 / (one[1].sum() / one[1][at[both]] + rest[owner[both]] / weights[both])
    return np.bincount(owner[both], shares, len(others))


def _join_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b): verified links of each block that join two classes, fewer than the block has members."""
    for block in _blocks(batches):
        docs, classes = block.column("doc").to_numpy(), block.column("class").to_pylist()
        sets = [shingles(split_words(t)) for t in block.column("text").to_pylist()]
        heads = {c: c for c in classes}

        def head(c: int) -> int:
            while heads[c] != c:
                heads[c] = c = heads[heads[c]]
            return c

        links = []
        for i, others in _likely(block):
            apart = [j for j in others.tolist() if head(classes[j]) != head(classes[i])]
            if not apart:
                continue
            for j, most in zip(apart, _most_similar(sets[i], [sets[j] for j in apart])):
                one, two = head(classes[i]), head(classes[j])
                if one != two and most >= SIMILARITY - 1e-9 and probability_jaccard(sets[i], sets[j]) >= SIMILARITY:
                    heads[one] = two
                    links.append((docs[i], docs[j]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(p[k]) for p in links], pa.int64()) for k in (0, 1)], names=["a", "b"]
        )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, similarity) of sorted rows (hub, share, doc, text): every text against its hub's.

    The hub's own text leads each share. Repeated rows are compared once.
    """
    place, last, hub_set = None, None, None
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            a, b, similar = [], [], []
            for hub, share, doc, text in zip(*(c.to_pylist() for c in batch.slice(start, ROWS).columns)):
                if (hub, share, doc, text) == last:
                    continue
                last = (hub, share, doc, text)
                if (hub, share) != place:
                    place, hub_set = (hub, share), shingles(split_words(text))
                if doc == hub:
                    continue
                found = shingles(split_words(text))
                a.append(hub)
                b.append(doc)
                similar.append(probability_jaccard(hub_set, found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(similar, pa.float64())],
                names=["a", "b", "similarity"],
            )


def _maybe_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``doc`` isn't in ``wanted``."""
    return mark(texts, "doc", wanted.select("doc")).where("marked").drop("marked")


def _links(scratch: Scratch, pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose ``texts`` (doc, text) have at least this similarity.

    Each text travels to its partner ``a`` once. A partner of many texts is sent to several places,
    one per ``HUB_SHARE`` texts, so that no task compares a large group alone.
    """
    shares = F.ceil(F.col("partners") / HUB_SHARE)
    hubs = pairs.groupBy("a").agg(F.count("*").alias("partners")).select("a", shares.alias("shares"))
    others = pairs.join(hubs, "a").select(
        F.col("a").alias("hub"), F.pmod(F.xxhash64("b"), F.col("shares")).alias("share"), F.col("b").alias("doc")
    )
    own = hubs.select(
        F.col("a").alias("hub"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"),
        F.col("a").alias("doc"),
    )
    # Written first, so that its size is known: the texts stay in place if few are wanted.
    wanted = scratch.write(own.unionByName(others))
    return (
        _maybe_wanted(texts, wanted).join(wanted, "doc")
        .select("hub", "share", "doc", "text")
        .repartition("hub", "share")
        .sortWithinPartitions("hub", "share", F.col("doc") != F.col("hub"), "doc", F.desc("text"))
        .mapInArrow(_verify, "a long, b long, similarity double")
        .where(F.col("similarity") >= similarity)
        .select("a", "b")
    )


def _remaining_links(
    scratch: Scratch, members: DataFrame, registers: DataFrame, classes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Links (a, b) between the classes that share a bucket of ``members`` (bucket, band, doc, words).

    In each bucket all members outside its largest class are loose, and every pair of two classes has a
    loose member. They meet the whole bucket in blocks of bounded size, so a large bucket is spread over
    many tasks. ``registers`` (doc, registers) go only to buckets that hold several classes, and texts only to
    members that look similar to one of another class.
    """
    label = classes.select(F.col("node").alias("doc"), "component")
    named = scratch.write(members.join(label, "doc", "left").select("*", F.coalesce("component", "doc").alias("class")))
    parts = lambda n, words: F.ceil(F.greatest(n / BLOCK_MEMBERS, words / BLOCK_WORDS))
    sizes = (
        named.groupBy("bucket", "class")
        .agg(F.count("*").alias("n"), F.sum("words").alias("words"))
        .groupBy("bucket")
        .agg(
            F.max_by(F.struct("class", "n", "words"), F.struct("n", "class")).alias("largest"),
            F.sum("n").alias("n"),
            F.sum("words").alias("words"),
        )
        .where("n > largest.n")
        .select(
            "bucket",
            F.col("largest.class").alias("largest"),
            parts(F.col("n"), F.col("words")).alias("shares"),
            parts(F.col("n") - F.col("largest.n"), F.col("words") - F.col("largest.words")).alias("loose_shares"),
        )
    )
    placed = scratch.write(named.join(sizes, "bucket")).join(registers, "doc")
    every = lambda shares: F.explode(F.sequence(F.lit(0).cast("long"), F.col(shares) - 1))
    own = lambda shares: F.pmod(F.xxhash64("doc", "bucket"), F.col(shares))
    block = ["bucket", "loose_share", "share"]
    columns = [*block, "loose", "band", "doc", "class", "registers"]
    whole = placed.withColumns({"loose": F.lit(False), "share": own("shares"), "loose_share": every("loose_shares")})
    loose = placed.where(F.col("class") != F.col("largest")).withColumns(
        {"loose": F.lit(True), "loose_share": own("loose_shares"), "share": every("shares")}
    )
    met = whole.select(columns).unionByName(loose.select(columns))
    likely = met.repartition(*block).sortWithinPartitions(*block, "doc").mapInArrow(_keep_likely, met.schema)
    # Written first, so that their size is known: the texts stay in place if few are wanted.
    likely = scratch.write(likely)
    ids = scratch.write(likely.select("doc").distinct())
    return (
        _maybe_wanted(texts, ids).join(ids, "doc", "left_semi")
        .groupBy("doc").agg(F.max("text").alias("text")).join(likely, "doc")
        .select(*columns, "text")
        .repartition(*block)
        .sortWithinPartitions(*block, "doc")
        .mapInArrow(_join_classes, "a long, b long")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id): each document's group of near-duplicates.

    Two texts are linked if the probability Jaccard similarity of their five-word shingles,
    weighted by occurrences, is at least ``similarity``; classes are what links connect, named by
    their smallest ``doc_id``. Words are lower-cased and split at white space. Texts with the same
    words are copies and share a class, so all null, empty and blank texts form one. Repeated rows stay repeated, rows with a
    null ``doc_id`` get a null class, and columns other than ``doc_id`` and ``text`` are not read.
    """
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc is not null")
    sketches = scratch.write(
        texts.mapInArrow(_sketch, "doc long, copy binary, words long, bands array<long>, registers binary")
    )
    first = sketches.groupBy("copy").agg(F.min("doc").alias("first"))
    heads = scratch.write(
        sketches.join(first.select(F.col("first").alias("doc"), F.col("copy")), ["doc", "copy"])
        .where("bands is not null")
        .dropDuplicates(["doc"])
        .select("doc", "words", "registers", "bands")
    )
    members = heads.select("doc", "words", F.posexplode("bands").alias("band", "bucket"))
    hubs = members.groupBy("bucket").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = members.join(hubs.select("bucket", "hub"), "bucket")
    tree = shared.where("doc > hub").groupBy(F.col("doc").alias("b")).agg(F.min("hub").alias("a"))
    links = scratch.write(_links(scratch, scratch.write(tree), texts, similarity))
    classes = connected_components(scratch, links)
    rest = scratch.write(_remaining_links(scratch, shared.drop("hub"), heads.select("doc", "registers"), classes, texts))
    if not rest.isEmpty():
        classes = connected_components(scratch, links.unionByName(rest))
    named = first.join(classes.withColumnRenamed("node", "first"), "first", "left").select(
        "copy", F.coalesce("component", "first").alias("class_id")
    )
    whole = sketches.join(named, "copy").select(F.col("doc").alias("doc_id"), "class_id")
    nameless = docs.where("doc_id is null").select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("class_id")
    )
    return whole.unionByName(nameless)
