"""Drop lines that many documents repeat, keeping each such line in one document.

Line hashes live in sorted runs on levels, like a log-structured merge tree. Every batch of
documents merge-anti-joins the runs: hashes that no run holds yet become the batch's own run,
all others are logged as further sightings. When a level has ``FAN_IN`` runs they are compacted
into one run of the next level. Only hashes and counts are stored, never lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.scratch import Scratch

FAN_IN = 3
#: Rows of documents turned into one output batch by a task.
ROWS = 500


def line_key(line: str) -> bytes:
    """Text that equal lines share: ASCII white space stripped, A-Z in lower case."""
    return line.encode("utf-8", "surrogatepass").strip().lower()


def _hash(key: bytes) -> bytes:
    return xxhash.xxh3_128_digest(key)


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc, line): the distinct hashed keys of at least ``min_chars`` code points per row."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids, lines = [], []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    keys = {line_key(line) for line in (text or "").split("\n")}
                    own = [_hash(k) for k in keys if _long_enough(k, min_chars)]
                    ids += [doc] * len(own)
                    lines += own
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], names=["doc", "line"]
                )

    return docs.mapInArrow(hashes, "doc long, line binary")


class LineRuns:
    """Levelled sorted runs of line hashes with their document counts and largest document."""

    def __init__(self, scratch: Scratch, fan_in: int = FAN_IN):
        self.scratch, self.fan_in = scratch, fan_in
        self.levels: list[list[DataFrame]] = [[]]
        self.sightings: list[DataFrame] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return self.scratch.write(rows.repartition("line").sortWithinPartitions("line"))

    def add(self, lines: DataFrame) -> DataFrame:
        """Index a batch of (doc, line) rows; return its new hashes, which no run held before."""
        found = self.scratch.write(
            lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc").alias("top"))
        )
        fresh = found
        for run in self.runs():
            fresh = fresh.join(run.select("line").hint("merge"), "line", "left_anti")
        fresh = self._sorted(fresh)
        if self.runs():
            again = found.join(fresh.select("line").hint("merge"), "line", "left_anti")
            self.sightings.append(self.scratch.write(again))
        self._place(fresh, 0)
        return fresh

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fan_in:
            merged = self._sorted(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            self._place(merged, level + 1)

    def repeated(self, min_docs: int) -> DataFrame:
        """(line, top): hashes held by at least ``min_docs`` documents, with the largest one."""
        counts = reduce(DataFrame.unionByName, self.runs() + self.sightings)
        return (
            counts.groupBy("line")
            .agg(F.sum("docs").alias("docs"), F.max("top").alias("top"))
            .where(F.col("docs") >= min_docs)
            .select("line", "top")
        )


def _rewrite(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the lines listed in ``gone``, plus ``_lines`` and ``_dropped``."""
    at = docs.columns.index("text")
    joined = docs.join(gone, docs["doc_id"] == gone["_doc"], "left").drop("_doc")
    names = [*docs.columns, "_lines", "_dropped"]

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                columns = list(batch.slice(start, ROWS).columns)
                drops = columns.pop().to_pylist()
                kept, n_lines, n_dropped = [], [], []
                for text, drop in zip(columns[at].to_pylist(), drops):
                    lines = (text or "").split("\n")
                    n_lines.append(len(lines))
                    if drop:
                        hashes = set(drop)
                        lines = [x for x in lines if _hash(line_key(x)) not in hashes]
                    n_dropped.append(n_lines[-1] - len(lines))
                    kept.append("\n".join(lines))
                columns[at] = pa.array(kept, pa.string())
                columns += [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return joined.mapInArrow(without, f"{schema}, _lines long, _dropped long")


def drop_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
) -> DataFrame:
    """``docs`` with repeated lines removed, plus ``_lines`` (before) and ``_dropped``.

    A line whose key has ``min_chars`` code points or more and stands in ``min_docs`` documents
    or more stays only in the document with the largest ``doc_id``. A null or empty text is one
    empty line. Rows that share a ``doc_id`` count as documents of their own and keep or lose a
    line together; rows with a null ``doc_id`` never lose lines. An empty table gives an empty
    table. All other columns pass through. Documents are indexed in ``batches`` shares; the result
    doesn't depend on how many.
    """
    scratch = Scratch(spark, "line-runs")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    share = F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int")
    lines = scratch.write(line_hashes(texts, min_chars).withColumn("share", share), "share")
    runs = LineRuns(scratch)
    for number in range(batches):
        runs.add(lines.where(F.col("share") == number).select("doc", "line"))
    repeated = scratch.write(runs.repeated(min_docs))
    gone = (
        lines.join(repeated, "line")
        .where(F.col("doc") != F.col("top"))
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_list("line").alias("_gone"))
    )
    return _rewrite(docs, gone)


def line_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that stays."""
    return drop_repeated_lines(spark, docs.select("doc_id", "text")).select(
        "doc_id",
        F.col("_lines").alias("n_lines"),
        F.col("_dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
