"""Find stretches of words that repeat with a period, and collapse them to one period.

Texts are compressed first (Re-Pair): the most frequent pairs of neighbouring symbols give way to new
symbols, round by round, until no pair repeats, and what is left is paired up to one symbol a text.
Any run crosses the boundary between the two halves of the smallest symbol that holds it, so runs
are searched there, once per symbol, and moved to every place where the symbol was made. A grammar
covers a block of texts, which share symbols for what they share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words compressed together; a longer text is a block of its own.
BLOCK_WORDS = 1 << 18
#: Pairs of places compared at a time.
BLOCK_TESTS = 1 << 21


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for each of ``sizes``, end to end."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _frequent_pairs(symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A rank for each place whose symbol and the next one are a repeated pair, else 0.

    Equal pairs have equal ranks and more frequent pairs higher ones. Ties fall by hash.
    """
    ranks = np.zeros(len(symbols), np.int64)
    if not len(places):
        return ranks
    bits = np.uint64(len(places).bit_length())
    keys = _mix(symbols[places].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + symbols[places + 1].astype(np.uint64))
    order = np.sort((keys >> bits << bits) | np.arange(len(places), dtype=np.uint64))
    places = places[(order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)]
    first, second = symbols[places], symbols[places + 1]
    new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
    pair = np.cumsum(new) - 1
    times = np.bincount(pair)
    ranks[places] = np.where(times > 1, (times << 32) + np.arange(len(times)), 0)[pair]
    return ranks


def _chosen(ranks: np.ndarray) -> np.ndarray:
    """Places whose pair outranks those it overlaps; of a pair that overlaps itself, every other one."""
    starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
    values = np.concatenate([[0], ranks[starts], [0]])
    wins = (values[1:-1] > values[:-2]) & (values[1:-1] > values[2:])
    picks = (np.diff(np.append(starts, len(ranks)))[wins] + 1) // 2
    return np.repeat(starts[wins], picks) + 2 * _counted(picks)


def grammar(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All (symbol, start, middle, end) that derive texts of ``sizes`` words, laid end to end in ``words``.

    Columns are places among ``words``. Every symbol stands for the same words wherever it is made.
    """
    symbols, start = words.astype(np.int64), np.arange(len(words))
    last = np.zeros(len(words), bool)
    last[np.cumsum(sizes) - 1] = True
    made, following = [], len(words)
    open_pairs, repeats = ~last, True
    while len(symbols) > len(sizes):
        if repeats:
            ranks = _frequent_pairs(symbols, np.flatnonzero(open_pairs))
            at = _chosen(ranks)
            names = following + (ranks[at] & 0xFFFFFFFF)
            repeats = len(at) > 0
        if not repeats:
            # Nothing repeats any more: neighbours are paired from the start of each text.
            rank = _counted(np.diff(np.flatnonzero(np.append(True, last))))
            at = np.flatnonzero((rank % 2 == 0) & ~last)
            names = following + np.arange(len(at))
        ends = np.append(start, len(words))
        made.append(np.stack([names, start[at], start[at + 1], ends[at + 2]], axis=1))
        following = int(names.max()) + 1
        symbols[at], last[at] = names, last[at + 1]
        if repeats:
            open_pairs = ranks > 0
            open_pairs[at] = True
            open_pairs[np.maximum(at - 1, 0)] = True
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, start, last, open_pairs = symbols[kept], start[kept], last[kept], open_pairs[kept]
        open_pairs &= ~last
    return np.concatenate(made) if made else np.empty((0, 4), np.int64)


def _boundary_runs(words: np.ndarray, nodes: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(node, start, end, period) of long enough runs across the middle of (start, middle, end) ``nodes``.

    Such a run has two periods on one side of the middle. Those that agree there in one word and in a
    hash are compared word by word; multiples of a period that was found give the same run.
    """
    scale = np.cumprod(np.full(len(words) + 1, 0x9E3779B97F4A7C15, np.uint64))
    hashes = np.append(np.uint64(0), np.cumsum(_mix(words.astype(np.uint64) + np.uint64(1)) * scale[:-1]))
    left, right = nodes[:, 1] - nodes[:, 0], nodes[:, 2] - nodes[:, 1]
    most = (left + right) // LEAST_PERIODS
    periods = np.stack([np.minimum(most, left // 2), np.minimum(most, right // 2)], axis=1).ravel()
    block = np.cumsum(periods) // BLOCK_TESTS
    found, node, known = [], -1, []
    for part in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(block)) + 1):
        side = np.repeat(part, periods[part])
        period = _counted(periods[part]) + 1
        at = nodes[side // 2, 1] - np.where(side % 2 == 0, 2 * period, 0)
        same = words[at] == words[at + period]
        side, period, at = side[same], period[same], at[same]
        one, two = hashes[at + period] - hashes[at], hashes[at + 2 * period] - hashes[at + period]
        same = one * scale[period] == two * scale[0]
        order = np.lexsort((period[same], side[same] // 2))
        for n, q, a in zip(*(x[same][order].tolist() for x in (side // 2, period, at))):
            if n != node:
                node, known = n, []
            if any(s <= a and a + 2 * q <= e and q % p == 0 for s, e, p in known):
                continue
            low, high = nodes[n, 0], nodes[n, 2]
            after = words[a : high - q] != words[a + q : high]
            before = words[low:a][::-1] != words[low + q : a + q][::-1]
            e = int(a + after.argmax() + q if after.any() else high)
            s = int(a - before.argmax() if before.any() else low)
            if e - s >= 2 * q:
                known.append((s, e, q))
            if e - s >= max(LEAST_WORDS, LEAST_PERIODS * q):
                found.append((n, s, e, q))
    return found


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs (start, end, smallest period) of texts of ``sizes`` words, by place among ``words``."""
    made = grammar(words, sizes)
    made = made[made[:, 3] - made[:, 1] >= LEAST_WORDS]
    made = made[np.argsort(made[:, 0], kind="stable")]
    first = np.flatnonzero(np.append(True, made[1:, 0] != made[:-1, 0])) if len(made) else np.empty(0, np.int64)
    found = np.array(_boundary_runs(words, made[first, 1:]), np.int64).reshape(-1, 4)
    # Each run moves to all places of its symbol.
    places = np.diff(np.append(first, len(made)))[found[:, 0]]
    own = np.repeat(first[found[:, 0]], places)
    moved = made[own + _counted(places), 1] - made[own, 1]
    runs = np.repeat(found[:, 1:], places, axis=0) + np.stack([moved, moved, np.zeros_like(moved)], axis=1)
    # Parts of a run that smaller symbols hold lie inside the whole one, which has the same period.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 2] * (len(words) + 1) + runs[:, 1])
    runs = runs[np.append(True, reach[1:] > reach[:-1])[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]


def _block(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    """Runs and collapsed texts of documents, given as lists of words."""
    number = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    runs = find_runs(words, sizes[sizes > 0])
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    kept = np.cumsum(repeated)[:-1] == 0
    begins = np.cumsum(sizes) - sizes
    edges = np.searchsorted(runs[:, 0], np.append(begins, len(words)))
    short = []
    for text, begin, low, high in zip(texts, begins, edges, edges[1:]):
        short.append(b" ".join(compress(text, kept[begin : begin + len(text)].tolist()) if high > low else text))
    owner = np.repeat(np.arange(len(texts)), np.diff(edges))
    listed = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - begins[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
        names=["start", "length", "period"],
    )
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array(sizes),
            pa.ListArray.from_arrays(pa.array(edges, pa.int32()), listed),
            pa.array(short, pa.binary()).cast(pa.string()),
        ],
        names=["doc_id", "n_words", "runs", "collapsed"],
    )


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            if held and held + len(words) > BLOCK_WORDS:
                yield _block(ids, texts)
                ids, texts, held = [], [], 0
            ids.append(doc)
            texts.append(words)
            held += len(words)
    if ids:
        yield _block(ids, texts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed): every run of each text, and the text without repetitions.

    Words are what white space separates. A run is a stretch of at least six words and four periods in
    which words one period apart are equal, and which no neighbouring word prolongs; ``runs`` lists
    (start, length, period) by start, then period. ``collapsed`` keeps each run's first period and all
    other words, joined by single spaces. Null and empty texts have no words and no runs. Repeated rows
    stay repeated, a null ``doc_id`` stays null, and other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _collapse,
        "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string",
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    ranked = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = collapse_runs(docs).withColumn("longest", F.array_max(F.transform("runs", ranked)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
