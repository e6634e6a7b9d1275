"""Periodic runs against a search over every period, on made-up texts."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewatch.llm import periodic_runs
from tests.llm.conftest import SCHEMA, row


def every_run(words):
    """(start, length, period) of all runs, by trying each period at each word."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            first = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i > first and i + q - first >= max(6, 4 * q):
                found.setdefault((first, i + q - first), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


pieces = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=7), st.integers(1, 9)), max_size=6)


@settings(max_examples=300, deadline=None)
@given(st.lists(pieces, max_size=5))
def test_runs_equal_a_search_over_every_period(made):
    texts = [[w for phrase, times in text for w in phrase * times] for text in made]
    texts = [t for t in texts if t]
    found = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts], np.int64))
    expected, begin = [], 0
    for text in texts:
        expected += [(begin + s, begin + s + n, q) for s, n, q in every_run(text)]
        begin += len(text)
    assert [tuple(r) for r in found.tolist()] == expected


def test_symbols_stand_for_the_same_words():
    rng = np.random.default_rng(0)
    sizes = np.array([500, 1, 2, 700])
    words = rng.integers(0, 12, sizes.sum())
    words[600:900] = words[100:400]
    made, meaning = periodic_runs.grammar(words, sizes), {}
    for symbol, start, middle, end in made.tolist():
        assert start < middle < end
        assert meaning.setdefault(symbol, words[start:end].tolist()) == words[start:end].tolist()
    assert len(made) == sizes.sum() - len(sizes) and len(meaning) < len(made)


def test_report_on_odd_documents(spark, odd_docs, no_docs, monkeypatch):
    chorus = "so it goes on and on now " * 40
    songs = [row(20, "Intro. " + chorus + "end"), row(21, "la " * 70_000), row(22, chorus), row(22, chorus),
             row(None, "one two"), row(23, "a b a b a b a b a"), row(24, "x x x x x")]
    docs = odd_docs.unionByName(spark.createDataFrame(songs, SCHEMA))
    expected = []
    for r in docs.collect():
        words = (r["text"] or "").encode().split()
        runs = [(0, 70_000, 1)] if r["doc_id"] == 21 else every_run(words) if len(words) < 9000 else []
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        short = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((
            r["doc_id"], len(words), len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest(),
            hashlib.sha256(short).hexdigest(),
        ))
    found = [tuple(r) for r in periodic_runs.run_report(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and sum(e[2] for e in expected) >= 5
    assert not periodic_runs.run_report(no_docs).collect()
    kept = {r["doc_id"]: r["collapsed"] for r in periodic_runs.collapse_runs(docs).collect()}
    assert kept[23] == "a b" and kept[24] == "x x x x x" and kept[20].startswith("Intro. so it goes")
