"""Judge text quality by counting rules and a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word and character n-grams. It is trained on
a bounded sample of labelled documents, calibrated on a part held back from training, and
applied to whole texts in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents used for training.
SAMPLE = 3000
#: Buckets of each n-gram kind: words and word pairs, then runs of three bytes.
BUCKETS = 1 << 16
#: Least calibrated probability of good quality to keep a document.
KEEP_AT = 0.5
SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\x0b\x0c\r "
MIN_WORDS = 50
ROWS = 200


def count_rules(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated 3-word windows."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeats = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = bytearray(len(words))
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered[i : i + 3] = b"\1\1\1"
        repeats = sum(covered)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
    )


def gram_buckets(data: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all word n-grams and of all character n-grams, with repetitions."""
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs = single[:-1] * np.uint32(0x9E3779B1) ^ single[1:]
    by_word = np.concatenate([single ^ single >> 16, pairs ^ pairs >> 15]) & np.uint32(BUCKETS - 1)
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    runs = (raw[:-2] * np.uint32(0x10001) + raw[1:-1] * np.uint32(0x101) + raw[2:]) * np.uint32(0x9E3779B1)
    return by_word, (runs >> np.uint32(16)) + np.uint32(BUCKETS)


@dataclass
class QualityModel:
    """Each n-gram kind adds the mean weight of its n-grams; ``slope`` and ``shift`` calibrate."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, data: bytes, words: list[bytes]) -> float:
        total = self.intercept
        for buckets in gram_buckets(data, words):
            if len(buckets):
                total += float(self.weights[buckets].mean())
        return 1 / (1 + float(np.exp(-np.clip(self.slope * total + self.shift, -30, 30))))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, shares = [], []
        for text in batch.column(2).to_pylist():
            data = (text or "").encode("utf-8", "replace")
            found = [np.unique(b, return_counts=True) for b in gram_buckets(data, data.split())]
            buckets.append(np.concatenate([b for b, _ in found]).astype("<u4").tobytes())
            parts = [n / max(1, n.sum()) for _, n in found]
            shares.append(np.concatenate(parts).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
            names=["doc_id", "label", "buckets", "shares"],
        )


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit and calibrate on at most ``2 * sample`` labelled documents (``sample`` expected).

    Tasks turn each text into at most 2 * ``BUCKETS`` n-gram shares, so what reaches the driver is
    bounded whatever the texts' length. Returns None unless both labels occur.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality").cast("int")).alias("label")
    )
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 <= share).limit(2 * sample)
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(
        F.broadcast(chosen), F.col("id") == F.col("doc_id")
    )
    rows = (
        texts.select(F.col("doc_id").cast("long"), "label", "text")
        .mapInArrow(_features, "doc_id long, label int, buckets binary, shares binary")
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["buckets"]))
    if len({r["label"] for r in rows}) < 2:
        return None
    y = np.array([r["label"] for r in rows], np.float32)
    back = np.arange(len(rows)) % 4 == 3
    matrix = [(np.frombuffer(r["buckets"], "<u4"), np.frombuffer(r["shares"], "<f4")) for r in rows]
    model = _fit([m for m, b in zip(matrix, back) if not b], y[~back])
    raw = np.array([_raw(model, *m) for m, b in zip(matrix, back) if b])
    if len(set(y[back])) == 2:
        model.slope, model.shift = _calibrate(raw, y[back])
    return model


def _raw(model: QualityModel, buckets: np.ndarray, shares: np.ndarray) -> float:
    return model.intercept + float(model.weights[buckets] @ shares)


def _fit(matrix: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, steps: int = 150) -> QualityModel:
    """Full-batch Adam on cross-entropy with a small penalty; both labels weigh the same."""
    sizes = [len(b) for b, _ in matrix]
    buckets = np.concatenate([b for b, _ in matrix]).astype(np.int64)
    shares = np.concatenate([s for _, s in matrix])
    starts = np.cumsum([0, *sizes[:-1]])
    balance = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    w = np.zeros(2 * BUCKETS + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        raw = np.add.reduceat(w[buckets] * shares, starts) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) * balance
        grad = np.bincount(buckets, np.repeat(error, sizes) * shares, len(w)) + 1e-7 * w
        grad[-1] = error.sum()
        m += 0.1 * (grad - m)
        v += 0.01 * (grad * grad - v)
        w -= 0.5 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def _calibrate(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of Platt scaling, by Newton steps on smoothed labels."""
    good, bad = y.sum(), (1 - y).sum()
    goal = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([raw, np.ones_like(raw)], axis=1)
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta -= np.clip(np.linalg.solve(hessian, x.T @ (p - goal) + 1e-3 * (beta - [1, 0])), -1, 1)
    return float(max(beta[0], 1e-3)), float(beta[1])


def judge(docs: DataFrame, model: QualityModel | None, keep_at: float = KEEP_AT) -> DataFrame:
    """Counts, rule verdict, probability of good quality and final verdict per document.

    Words are runs without ASCII white space. Rules fail a document with under ``MIN_WORDS`` words
    or with more than half of its words in repeated 3-word windows; others are kept if the
    model gives at least ``keep_at``, or if there is no model. A null or empty text has no words
    and fails. Repeated rows stay repeated; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                counts, failed, chances = [], [], []
                for text in part.column(1).to_pylist():
                    text = text or ""
                    data = text.encode("utf-8", "replace")
                    words = data.split()
                    counts.append(count_rules(text, words))
                    failed.append(len(words) < MIN_WORDS or 2 * counts[-1][-1] > len(words))
                    chances.append(net.probability(data, words) if net else 1.0)
                kept = [not f and p >= keep_at for f, p in zip(failed, chances)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0)]
                    + [pa.array(column, pa.int64()) for column in zip(*counts)]
                    + [pa.array(failed), pa.array(kept), pa.array(chances, pa.float64())],
                    names=["doc_id", *names, "base_failed", "kept", "quality"],
                )

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, schema + ", base_failed boolean, kept boolean, quality double"
    )


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents and judge every document."""
    return judge(docs, train(docs, labels))
