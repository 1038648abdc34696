"""Ranking metrics, diversity, errors and seed sampling against worked values."""

from __future__ import annotations

import math

import pytest

from questrank.operators import evaluation as ev
from questrank.plans import catalog as catalog_plans
from questrank.plans import evaluate


def test_ranking_metrics_with_truth(spark):
    lists = spark.createDataFrame([(1, 1, 1, True), (1, 2, 2, False), (1, 3, 3, True)],
                                  "seed long, rank int, appid long, relevant boolean")
    truth = spark.createDataFrame([(1, 1), (1, 3), (1, 9)], "seed long, appid long")
    got = ev.ranking_metrics(lists, k=5, truth=truth).collect()[0]
    assert got.precision_at_k == pytest.approx(0.4)
    assert got.recall_at_k == pytest.approx(0.666667, abs=1e-6)
    assert got.ndcg_at_k == pytest.approx(0.703918, abs=1e-6)


def test_ranking_metrics_list_truth_and_empty(spark):
    lists = spark.createDataFrame([(1, 1, 1, False), (1, 2, 2, True), (2, 1, 5, False)],
                                  "seed long, rank int, appid long, relevant boolean")
    got = {r.seed: r for r in ev.ranking_metrics(lists, k=10).collect()}
    assert got[1].precision_at_k == pytest.approx(0.1)
    assert got[1].recall_at_k == 1.0
    assert got[1].ndcg_at_k == pytest.approx(1 / math.log2(3))
    assert (got[2].precision_at_k, got[2].recall_at_k, got[2].ndcg_at_k) == (0.0, 0.0, 0.0)


def test_list_diversity(spark):
    s = 1 / math.sqrt(2)
    vecs = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [s, s]), (4, [0.0, 0.0])],
                                 "appid long, vec array<double>")
    lists = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 4)], "seed long, appid long")
    got = {r.seed: r.diversity for r in ev.list_diversity(lists, vecs).collect()}
    assert got[1] == pytest.approx(0.528595, abs=1e-6)
    assert got[2] == 1.0
    assert got[3] == pytest.approx(1.0)


def test_error_metrics(spark):
    pairs = spark.createDataFrame([(0.9, 0.5), (0.2, 0.5)], "actual double, predicted double")
    got = ev.error_metrics(pairs).collect()[0]
    assert got.rmse == pytest.approx(0.353553, abs=1e-6)
    assert got.mae == pytest.approx(0.35)
    empty = ev.error_metrics(pairs.where("actual > 5")).collect()[0]
    assert (empty.rmse, empty.mae, empty.pairs) == (0.0, 0.0, 0)


def test_sample_seeds_reproducible(spark):
    cat = spark.range(100).withColumnRenamed("id", "appid")
    a = [r.appid for r in ev.sample_seeds(cat, 10, "s").collect()]
    b = [r.appid for r in ev.sample_seeds(cat.repartition(7), 10, "s").collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 10
    assert ev.sample_seeds(cat, 500).count() == 100


def test_catalog_relevant_counts_match_pairs(spark):
    import random
    rnd = random.Random(3)
    tokens = ["A", "B", "C", "D", " A", "E"]
    rows = [(i, ";".join(rnd.sample(tokens, rnd.randint(1, 3)))) for i in range(40)]
    catalog = spark.createDataFrame(rows, "appid long, genres string")
    seeds = spark.createDataFrame([(i,) for i in range(0, 40, 3)], "seed long")
    got = {r.seed: r.n_rel for r in ev.catalog_relevant_counts(seeds, catalog).collect()}
    for s, g in rows:
        if s % 3 == 0:
            own = set(g.split(";"))
            assert got[s] == sum(1 for a, h in rows if a != s and own & set(h.split(";")))


def test_lists_against_all_relevant_items(spark, small_dir):
    catalog = {r.appid: set((r.genres or "").split(";")) for r in catalog_plans.eligible_catalog(spark, small_dir).collect()}
    rows = evaluate.ranking_metrics_catalog_truth(spark, small_dir).collect()
    assert rows and all(len(r.recommended) == 10 for r in rows)
    for r in rows:
        relevant = {a for a, genres in catalog.items() if a != r.seed and genres & catalog[r.seed]}
        gains = [1 / math.log2(i + 2) for i, a in enumerate(r.recommended) if a in relevant]
        ideal = sum(1 / math.log2(i + 2) for i in range(min(10, len(relevant))))
        expected = (len(relevant), len(gains) / 10, len(gains) / max(1, len(relevant)), sum(gains) / (ideal or 1))
        assert (r.relevant_items, r.precision_at_k, r.recall_at_k, r.ndcg_at_k) == pytest.approx(expected)
