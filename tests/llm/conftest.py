import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, doc long, item long"


def row(doc_id, text, lang="en"):
    """A document with extra columns whose names operators use inside."""
    return doc_id, text, lang, "made-up", len(text or ""), "x", 1, 2


def prose(seed: int, words: int = 120) -> str:
    """Invented sentences; all texts of these tests are made up."""
    rng = random.Random(seed)
    syllables = "an be cor di el fa gu hin ost ler mo nu pra qui rin sto tu vel wa zer".split()
    made = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 12]) for i in range(0, words, 12))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, ties, repeated rows and clashing column names."""
    shared, base = prose(1, 60), prose(2, 200)
    rows = [
        row(1, None),
        row(2, ""),
        row(3, " \n\t\n"),
        row(4, "short"),
        row(5, base),
        row(6, base),
        row(7, base.replace("an", "in", 1)),
        row(8, shared + "\n" + prose(3)),
        row(9, prose(4) + "\n" + shared),
        row(10, prose(5) + "\n" + shared + "\n" + prose(6)),
        row(11, prose(7, 30_000)),
        row(12, "é漢字🙂 " * 90, None),
        row(13, "a" * 5000),
        row(14, prose(8)),
        row(14, prose(8)),
        row(15, "### *** 12 34"),
        row(16, "Ünïcode línes are long enough to count\n" * 3 + prose(9)),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
