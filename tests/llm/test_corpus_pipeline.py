"""Each stage of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, score string, `used id` int"


@pytest.fixture(scope="module")
def folder(spark):
    """Labels and a benchmark of one item; toxic texts hold a made-up word."""
    path = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([(i, i % 2) for i in range(0, 80)], "doc_id long, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n))


ITEM = words(random.Random(1), 30)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 40) + (" vilewretch grimscum" * 6 if i % 2 else "")) for i in range(120)]
    copied = rows[100][1]
    rows += [(200, copied), (200, copied), (201, None), (202, ""), (None, words(rng, 9)), (204, f"{words(rng, 20)} {ITEM} {words(rng, 20)}")]
    return spark.createDataFrame([(*r, None, "web" if k % 3 else None, f"own{k}", k) for k, r in enumerate(rows)], SCHEMA)


def ids(df) -> set:
    return {r.doc_id for r in df.collect()}


def test_toxic_documents_go(spark, docs, folder):
    left = cp.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns and {r.score[:3] for r in left.collect()} == {"own"}
    assert ids(left) == {i for i in ids(docs) if i is None or i >= 200 or i % 2 == 0}


def test_one_of_each_group_stays(spark, docs, folder):
    left = cp.drop_near_duplicates(spark, docs, folder)
    assert ids(docs) - ids(left) == {200} and left.columns == docs.columns


def test_leaks_go(spark, docs, folder):
    left = cp.drop_benchmark_leaks(spark, docs, folder)
    assert ids(docs) - ids(left) == {204} and left.columns == docs.columns


def test_every_document_is_used_and_written(spark, docs, folder):
    mixed = cp.balance_sources(spark, docs, folder)
    assert ids(mixed) == ids(docs) and mixed.columns == docs.columns
    assert ids(cp.write_tokens(spark, docs, folder)) == ids(docs)


def test_no_documents(spark, docs, folder):
    for _, stage in cp.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
