"""Byte-pair encoding and decoding of whole texts with a published vocabulary file.

The encoder finds the longest vocabulary entry at every position with an Aho-Corasick automaton
and joins entries left to right. Two neighbours are accepted only if merging in rank order would
never have joined characters across their border; otherwise a shorter entry is tried, or the
last one is taken back. Every position is given up at most once, so the time is linear and the
result is exactly that of the merge rules. Decoding copies entries out of one byte string by
an offset table.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Added to a character's code to mark it as the last of its word.
_WORD_END = 0x10000
#: Words whose encoding a Python worker remembers.
CACHED_WORDS = 300_000
ROWS = 200


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for one vocabulary in the JSON format of the tokenizers library.

    Supported are byte-level models with an end-of-word suffix whose normaliser composes, lower
    cases and drops white space, and whose special tokens are matched in the raw text.
    """

    def __init__(self, vocabulary: bytes):
        file = json.loads(vocabulary)
        model = file["model"]
        suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        split = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # \s of the vocabulary's pattern means Unicode white space, without the separators 1C-1F
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None

        self.byte_symbol = byte_symbols()
        letters: dict[str, str] = {}
        for c in self.byte_symbol.values():
            letters[c] = c
            letters[c + suffix] = chr(ord(c) + _WORD_END)
        self.rank: dict[tuple[int, int], int] = {}
        size = max(*self.ids.values(), *self.special.values()) + 1
        self.made = [-1] * size
        self.parts = [(-1, -1)] * size
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            token, pair = self.ids[left + right], (self.ids[left], self.ids[right])
            letters[left + right] = letters[left] + letters[right]
            self.rank[pair], self.made[token], self.parts[token] = rank, rank, pair

        automaton = ahocorasick.Automaton()
        self.length = [0] * size
        self.shorter = [-1] * size
        by_letters = {letters[t]: i for t, i in self.ids.items() if t in letters}
        for text, token in by_letters.items():
            self.length[token] = len(text)
            automaton.add_word(text, (token, len(text)))
            self.shorter[token] = next(
                (by_letters[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in by_letters), -1
            )
        automaton.make_automaton()
        self.automaton = automaton
        self.compatible = lru_cache(maxsize=1 << 18)(self._compatible)
        self.known: dict[str, bytes] = {}

        names = {i: t for t, i in (self.ids | self.special).items()}
        pieces = [names.get(i, "").encode() + b" " for i in range(size)]
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging in rank order leaves a border between ``left`` and ``right``.

        Going back in time, the later of the two inner neighbours is split again and again. Each
        pair met on the way stood side by side until one of them was merged away from the border;
        it would have been joined if its own rank came first (on equal ranks the left pair wins).
        """
        left_until = right_until = len(self.rank)
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            if self.made[left] < 0 and self.made[right] < 0:
                return True
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.parts[left][1]
            else:
                right_until, right = self.made[right], self.parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, as left by the splitting pattern."""
        letters = [self.byte_symbol[b] for b in word.encode("utf-8", "replace")]
        letters[-1] = chr(ord(letters[-1]) + _WORD_END)
        longest = [-1] * len(letters)
        for end, (token, size) in self.automaton.iter("".join(letters)):
            longest[end - size + 1] = token
        tokens: list[int] = []
        given_up = [False] * (len(letters) + 1)
        at, token = 0, longest[0]
        while True:
            end = at + self.length[token]
            if not given_up[end] and (not tokens or self.compatible(tokens[-1], token)):
                tokens.append(token)
                if end == len(letters):
                    return tokens
                at, token = end, longest[end]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                given_up[at] = True
                token = tokens.pop()
                at -= self.length[token]

    def _packed(self, word: str) -> bytes:
        made = np.array(self.encode_word(word), "<u4").tobytes()
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        self.known[word] = made
        return made

    def _encode_plain(self, text: str) -> list[bytes]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known = self.known
        return [known.get(w) or self._packed(w) for w in self.words.findall(text.lower())]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if self.marks is None or not self.marks.search(text):
            return b"".join(self._encode_plain(text))
        out: list[bytes] = []
        for piece in self.marks.split(text):
            if piece in self.special:
                out.append(np.array([self.special[piece]], "<u4").tobytes())
            elif piece:
                out += self._encode_plain(piece)
        return b"".join(out)

    def decode(self, tokens: bytes) -> str:
        """Names of the tokens joined by blanks."""
        ids = np.frombuffer(tokens, "<u4")
        if not len(ids):
            return ""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return self.bytes[shift + np.arange(len(shift))][:-1].tobytes().decode()


class Vocabulary:
    """A vocabulary file, and its model where one was asked for.

    Tasks get it as a broadcast. A Python worker thus builds the model once and drops it with the broadcast,
    when it turns to other work.
    """

    def __init__(self, file: bytes):
        self.file = file

    def __getstate__(self) -> dict[str, bytes]:
        return {"file": self.file}

    @cached_property
    def model(self) -> BytePairs:
        return BytePairs(self.file)


def _map_column(rows: DataFrame, column: str, kind: str, vocabulary: bytes, method: str) -> DataFrame:
    """Replace ``column`` by ``method`` of its values; the other columns pass through."""
    at = rows.columns.index(column)
    shared = rows.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary))
    arrow = {"binary": pa.binary(), "string": pa.string()}[kind]

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(shared.value.model, method)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                values = pa.array([apply(v) for v in part.column(at).to_pylist()], arrow)
                columns = [values if i == at else c for i, c in enumerate(part.columns)]
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    schema = ", ".join(f"`{c}` {kind if i == at else t}" for i, (c, t) in enumerate(rows.dtypes))
    return rows.mapInArrow(change, schema)


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, tokens): every whole text as packed little-endian 32-bit token ids.

    A null text counts as empty and gives no tokens. Repeated rows stay repeated, an empty table
    gives an empty table, and columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("tokens"))
    return _map_column(texts, "tokens", "binary", vocabulary, "encode")


def decode_tokens(rows: DataFrame, vocabulary: bytes, column: str = "tokens") -> DataFrame:
    """Replace packed token ids by the text they decode to; other columns pass through."""
    return _map_column(rows, column, "string", vocabulary, "decode")


def encode_and_decode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, tokens, decoded): the tokens of ``encode_texts`` and the text they decode to.

    Both are made in one pass, by one Python worker a core with one model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary))

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value.model
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                tokens = [model.encode(text or "") for text in part.column(1).to_pylist()]
                decoded = pa.array([model.decode(ids) for ids in tokens], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(tokens, pa.binary()), decoded], names=["doc_id", "tokens", "decoded"]
                )

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(change, f"doc_id {texts.dtypes[0][1]}, tokens binary, decoded string")


def token_report(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per document: number of tokens, digest of the ids, digest of the decoded text."""
    return encode_and_decode(docs, vocabulary).select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
