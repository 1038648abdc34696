"""Stored neighbour lists after changes, against a full build."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from questrank.operators import feature_store

WORDS = ["puzzle", "racing", "dungeon", "space", "farming", "chess", "zombie", "castle"]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(11)
    rows = {i: " ".join(rnd.choices(WORDS, k=rnd.randint(2, 6))) for i in range(80)}
    return rows | {80: "", 81: None, 82: "puzzle puzzle racing", 83: "chess"}


def _table(spark, rows):
    return spark.createDataFrame(list(rows.items()), "appid long, text string")


def _lists(df):
    return {(r.seed, r["rank"]): (r.appid, round(r.sim, 9)) for r in df.collect()}


def _changed(texts):
    """Texts that swap places or repeat a word leave every term's number of texts as it is."""
    return texts | {0: texts[1], 1: texts[0], 82: "puzzle racing racing"}


@pytest.mark.parametrize("change", [_changed, lambda t: t | {200: "puzzle castle"}, lambda t: {i: x for i, x in t.items() if i != 5}])
def test_changed_texts_equal_a_full_build(spark, texts, change):
    root = tempfile.mkdtemp(prefix="features-")
    feature_store.stored_neighbours(_table(spark, texts), root, k=4, size=8)
    after = feature_store.stored_neighbours(_table(spark, change(texts)), root, k=4, size=8)
    once = feature_store.stored_neighbours(_table(spark, change(texts)), tempfile.mkdtemp(prefix="features-"), k=4, size=8)
    assert _lists(after) == _lists(once)


def test_only_affected_lists_are_searched(spark, texts, monkeypatch):
    root, searched = tempfile.mkdtemp(prefix="features-"), []
    before = _lists(feature_store.stored_neighbours(_table(spark, texts), root, k=4, size=8))
    whole = feature_store.cosine_top_k

    def noted(seeds, items, k):
        searched.append((seeds.count(), items.count()))
        return whole(seeds, items, k)
    monkeypatch.setattr(feature_store, "cosine_top_k", noted)
    feature_store.stored_neighbours(_table(spark, texts | {0: texts[1], 1: texts[0]}), root, k=4, size=8)
    naming = {seed for (seed, _), (item, _) in before.items() if item in (0, 1)} | {0, 1}
    assert sorted(searched) == sorted([(len(naming), len(texts)), (len(texts) - len(naming), 2)])


def test_items_may_come_and_go_with_the_same_vocabulary(spark):
    lists = spark.createDataFrame([(1, 1, 2, 1.0), (2, 1, 1, 1.0), (3, 1, 1, 0.0)], "seed long, rank int, appid long, sim double")
    vectors = spark.createDataFrame([(2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 1.0])], "appid long, vec array<double>")
    changed = spark.createDataFrame([(1, False), (4, True)], "appid long, present boolean")
    got = _lists(feature_store.renewed_neighbours(lists, vectors, changed, 1))
    assert got == {(2, 1): (3, 0.0), (3, 1): (4, 1.0), (4, 1): (3, 1.0)}


def test_a_broken_off_build_is_not_read(spark, texts):
    root = tempfile.mkdtemp(prefix="features-")
    first = feature_store.stored_neighbours(_table(spark, texts), root, k=4, size=8)
    expected = _lists(first)
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    os.remove(os.path.join(folder, "_SUCCESS"))  # as if the build had stopped before its end
    again = feature_store.stored_neighbours(_table(spark, texts), root, k=4, size=8)
    assert set(again.inputFiles()).isdisjoint(first.inputFiles()) and _lists(again) == expected


def test_no_texts(spark):
    assert feature_store.stored_neighbours(_table(spark, {1: "one"}).limit(0), tempfile.mkdtemp(prefix="features-")).count() == 0
