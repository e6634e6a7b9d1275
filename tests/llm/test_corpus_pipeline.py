"""Each pipeline stage on odd documents and on an empty table; all texts are made up."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose, row


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder whose benchmark holds one passage."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(99, 60)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return found.collect()


def test_noise_and_letterless_texts_go(spark, odd_docs, folder):
    rng = np.random.default_rng(0)
    noise = "".join(map(chr, rng.integers(0x4E00, 0x9000, 400)))
    labelled = [row(1000 + i, prose(i), "en") for i in range(60)] + [
        row(2000 + i, prose(i).translate(str.maketrans("aeiou", "äöüßé")), "xx") for i in range(60)
    ]
    docs = odd_docs.unionByName(spark.createDataFrame([*labelled, row(30, noise, None)], SCHEMA))
    rows = kept(corpus_pipeline.keep_known_languages, spark, docs, folder)
    ids = [r["doc_id"] for r in rows]
    assert not {1, 2, 3, 15} & set(ids) and ids.count(14) == 2
    assert {4, 5, 6, 8, 11} <= set(ids) and {r[0] for r in labelled} <= set(ids)


def test_one_of_each_group_stays(spark, odd_docs, folder):
    extra = spark.createDataFrame([row(None, prose(2, 200))], SCHEMA)
    ids = [r["doc_id"] for r in kept(corpus_pipeline.keep_one_of_near_duplicates, spark, odd_docs.unionByName(extra), folder)]
    assert sorted(ids, key=str) == sorted([1, 4, 5, 8, 9, 10, 11, 12, 13, 14, 14, 15, 16, None], key=str)


def test_leaks_go(spark, odd_docs, folder):
    leak = spark.createDataFrame([row(31, prose(5) + "\n" + prose(99, 60)), row(None, "x")], SCHEMA)
    found = kept(corpus_pipeline.drop_benchmark_leaks, spark, odd_docs.unionByName(leak), folder)
    assert len(found) == odd_docs.count() + 1 and 31 not in [r["doc_id"] for r in found]


def test_lines_and_tokens(spark, odd_docs, folder):
    lines = kept(corpus_pipeline.drop_repeated_lines, spark, odd_docs, folder)
    assert len(lines) == odd_docs.count()
    tokens = corpus_pipeline.encode_tokens(spark, odd_docs, folder).collect()
    assert len(tokens) == odd_docs.count() and {r["n_tokens"] for r in tokens if r["doc_id"] in (1, 2)} == {0}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_table(spark, no_docs, folder, name, stage):
    assert not stage(spark, no_docs, folder).collect()
