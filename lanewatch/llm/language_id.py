"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of lower-cased UTF-8 text; the
strongest response of each filter feeds a softmax over languages. The network is trained in
numpy on a bounded, balanced sample of labelled text. To predict, every text is cut into
windows from start to end and the windows' log-probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Most training windows per language, and in total. Many languages share the total evenly, but each
#: may have ``LEAST_SAMPLE``, so that none is left out.
SAMPLE_PER_LANGUAGE, SAMPLE_TOTAL, LEAST_SAMPLE = 1500, 96_000, 50
UNDETERMINED = "und"
#: Of 10,000 labelled documents two of this length score less, and both are noise. Random letters, hexadecimal
#: dumps and languages that were not learned mostly do.
LEAST_SCORE, JUDGED_BYTES = 0.55, 100
ROWS = 200


@dataclass
class ByteNet:
    """``taps[w][j]`` holds what each byte at offset ``j`` adds to the filters of width ``w``."""

    languages: list[str]
    taps: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 7) -> ByteNet:
        rng = np.random.default_rng(seed)
        taps = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        size = FILTERS * len(WIDTHS)
        weights = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32)
        zeros = lambda n: np.zeros(n, np.float32)
        return cls(languages, taps, zeros(size), weights, zeros(len(languages)))

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Filter responses, windows x positions x filters; short filters lead at the end."""
        length = windows.shape[1] - max(WIDTHS) + 1
        out = np.empty((len(windows), length, FILTERS * len(WIDTHS)), np.float32)
        for k, w in enumerate(WIDTHS):
            part = self.taps[w][0][windows[:, :length]]
            for j in range(1, w):
                part += self.taps[w][j][windows[:, j : j + length]]
            out[:, :, k * FILTERS : (k + 1) * FILTERS] = part
        return out

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log-softmax over languages of each window (rows of ``WINDOW`` bytes)."""
        pooled = np.concatenate([self._pooled(windows[i : i + 32]) for i in range(0, len(windows), 32)])
        return _log_softmax(np.maximum(pooled + self.bias, 0) @ self.weights + self.intercept)

    def _pooled(self, windows: np.ndarray) -> np.ndarray:
        """Strongest response of each filter; byte pairs are looked up at once."""
        length = windows.shape[1] - max(WIDTHS) + 1
        pairs = windows[:, :-1].astype(np.uint16) << 8 | windows[:, 1:]
        first, last = self._pair_tables()
        total = first.take(pairs[:, :length], axis=0)
        total[:, :, FILTERS : 2 * FILTERS] += self.taps[3][2].take(windows[:, 2 : 2 + length], axis=0)
        total[:, :, 2 * FILTERS :] += last.take(pairs[:, 2 : 2 + length], axis=0)
        return total.max(axis=1)

    def _pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        if not hasattr(self, "_tables"):
            pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, FILTERS)
            starts = [pair(self.taps[w][0], self.taps[w][1]) for w in WIDTHS]
            self._tables = np.concatenate(starts, axis=1), pair(self.taps[4][2], self.taps[4][3])
        return self._tables


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8) -> ByteNet:
    """Train by Adam on cross-entropy; only the strongest position of a filter gets a gradient."""
    net, rng = ByteNet.new(languages), np.random.default_rng(11)
    params = [*(net.taps[w] for w in WIDTHS), net.bias, net.weights, net.intercept]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 64):
            rows = order[start : start + 64]
            x, y = windows[rows], labels[rows]
            out = net.responses(x)
            best = out.argmax(axis=1)
            pooled = np.take_along_axis(out, best[:, None, :], axis=1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            error = np.exp(_log_softmax(active @ net.weights + net.intercept))
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            down = (error @ net.weights.T) * (pooled > 0)
            grads = []
            for k, w in enumerate(WIDTHS):
                cols = slice(k * FILTERS, (k + 1) * FILTERS)
                grad = np.zeros_like(net.taps[w])
                filters = np.broadcast_to(np.arange(FILTERS), (len(y), FILTERS))
                for j in range(w):
                    bytes_at = np.take_along_axis(x, best[:, cols] + j, axis=1)
                    np.add.at(grad[j], (bytes_at, filters), down[:, cols])
                grads.append(grad)
            grads += [down.sum(axis=0), active.T @ error, error.sum(axis=0)]
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def cut(text: str) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` lower-cased bytes, the last one filled with blanks."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    rows = max(1, -(-len(data) // WINDOW))
    out = np.full(rows * WINDOW, 32, np.uint8)
    out[: len(data)] = data
    return out.reshape(rows, WINDOW)


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id; never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNet | None:
    """Fit a network on about ``per_language`` passages, or fewer, of every language in ``lang``.

    Each sampled document gives one passage from a pseudo-random place. Null texts and labels and
    held-out documents are left out. Returns None if fewer than one language is labelled.
    """
    usable = docs.where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))
    ).select("lang", "text", "doc_id")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    per_language = min(per_language, max(LEAST_SAMPLE, SAMPLE_TOTAL // len(counts)))
    draw = F.xxhash64("doc_id", F.lit("sample"))
    shares = [(lang, min(1.0, per_language / n)) for lang, n in counts.items()]
    shares = F.broadcast(docs.sparkSession.createDataFrame(shares, "lang string, share double"))
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    rows = (
        usable.join(shares, "lang")
        .where((draw / F.lit(2.0**64)) + 0.5 <= F.col("share"))
        .select("doc_id", "lang", F.col("text").substr(place, F.lit(WINDOW)).alias("passage"))
        .limit(2 * per_language * len(counts))
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["passage"]))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    windows = np.stack([cut(r["passage"])[0] for r in rows])
    labels = np.array([languages.index(r["lang"]) for r in rows])
    return fit(windows, labels, languages)


def _classify(model: ByteNet | None, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The likeliest language of each whole text, and its score."""
    languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
    if known:
        windows = [cut(texts[i]) for i in known]
        logs = model.log_probabilities(np.concatenate(windows))
        starts = np.cumsum([0, *(len(w) for w in windows[:-1])])
        sizes = np.array([len(w) for w in windows])
        means = np.add.reduceat(logs, starts, axis=0) / sizes[:, None]
        chances = np.exp(_log_softmax(means))
        for i, best, chance in zip(known, chances.argmax(axis=1), chances.max(axis=1)):
            languages[i], scores[i] = model.languages[best], min(1.0, float(chance))
    return languages, scores


def predict(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language of each whole text.

    The score is the geometric mean of the windows' probabilities, scaled to sum to 1 over the
    languages. A null text, a text without a letter, or a missing network gives ``und`` and 0.
    Repeated rows stay repeated, and columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                languages, scores = _classify(shared.value, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    return texts.mapInArrow(classify, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """``docs`` without texts that fit no learned language, filtered as they are scored.

    Dropped are null texts, texts without a letter, and texts of at least ``JUDGED_BYTES`` bytes whose score
    is below ``LEAST_SCORE``. Shorter ones say too little and stay. Without a network only the first two
    kinds go. All columns and repeated rows are kept.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(net), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = part.column(place).to_pylist()
                _, scores = _classify(shared.value, texts)
                wanted = [
                    bool(t) and any(map(str.isalpha, t))
                    and (shared.value is None or score >= LEAST_SCORE or len(t.encode("utf-8", "replace")) < JUDGED_BYTES)
                    for t, score in zip(texts, scores)
                ]
                yield part.filter(pa.array(wanted, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def language_report(docs: DataFrame) -> DataFrame:
    """Train on labelled documents and predict every document's language."""
    return predict(docs, train(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
