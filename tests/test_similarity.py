"""Tiled cosine and hybrid top-k against brute force and worked values."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from questrank.operators import similarity as sim


def _unit(v):
    n = math.sqrt(sum(x * x for x in v))
    return [x / n for x in v] if n else v


def test_tiled_cosine_matches_brute_force(spark):
    rnd = random.Random(7)
    vecs = {i: _unit([rnd.choice([0.0, 1.0, 2.0]) for _ in range(4)]) for i in range(60)}
    vecs[5] = [0.0, 0.0, 0.0, 0.0]
    df = spark.createDataFrame(list(vecs.items()), "appid long, vec array<double>")
    got = sim.cosine_top_k(df.withColumnRenamed("appid", "qid"), df, k=3, exclude_self=True, block_rows=16)
    got_lists = {}
    for r in got.collect():
        got_lists.setdefault(r.qid, []).append((r.rank, r.appid))
    for q, v in vecs.items():
        scores = [(round(sum(a * b for a, b in zip(v, w)), 9), i) for i, w in vecs.items() if i != q]
        expect = [i for _, i in sorted(scores, key=lambda s: (-s[0], s[1]))[:3]]
        assert [a for _, a in sorted(got_lists[q])] == expect


@pytest.mark.parametrize("scorer", ["cosine", "hybrid"])
def test_few_pairs_of_a_tile_are_scored_exactly(monkeypatch, scorer):
    rng, scored = np.random.default_rng(1), []
    vecs = rng.random((6_000, 20)) * (rng.random((6_000, 20)) < 0.4)
    vecs /= np.maximum(np.linalg.norm(vecs, axis=1, keepdims=True), 1e-12)
    vecs[3_000:3_100] = vecs[:100]
    quality, best = rng.integers(0, 11, 6_000) / 10, rng.uniform(0.8, 1, 200)
    similarities = sim._Scorer.similarities

    def counted(self, vec, rows, items):
        scored.append(len(rows))
        return similarities(self, vec, rows, items)
    monkeypatch.setattr(sim._Scorer, "similarities", counted)
    left = pd.DataFrame({"qid": range(200), "vec": list(vecs[:200]), "best": best})
    right = pd.DataFrame({"appid": range(6_000), "ivec": list(vecs), "quality_norm": quality}).sample(frac=1, random_state=1)
    got = sim._tile_top_k(10, True, scorer, 0.7, 0.3, 256)(left, right).groupby("qid")["appid"].agg(set)

    score = vecs[:200] @ vecs.T
    if scorer == "hybrid":
        score = 0.7 * (score + 1) / (best[:, None] + 1 + 1e-10) + 0.3 * quality
    score[range(200), range(200)] = -np.inf
    expected = np.argsort(-score.round(9), axis=1, kind="stable")[:, :10]
    assert [got[q] for q in range(200)] == [set(row) for row in expected.tolist()]
    assert sum(scored) < 0.05 * score.size


def test_zero_vectors_take_their_first_items_without_scoring_all(monkeypatch):
    rng, scored, similarities = np.random.default_rng(3), [], sim._Scorer.similarities
    vecs = rng.random((5_000, 8))
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    vecs[:40] = 0

    def counted(self, vec, rows, items):
        scored.append(len(rows))
        return similarities(self, vec, rows, items)
    monkeypatch.setattr(sim._Scorer, "similarities", counted)
    left = pd.DataFrame({"qid": range(40), "vec": list(vecs[:40])})
    right = pd.DataFrame({"appid": range(5_000), "ivec": list(vecs)})
    got = sim._tile_top_k(5, True, "cosine", 0.7, 0.3, 256)(left, right)
    assert got.groupby("qid")["appid"].agg(list).to_dict() == {q: [i for i in range(6) if i != q][:5] for q in range(40)}
    assert sum(scored) < 0.1 * 40 * 5_000


def test_each_query_is_searched_once_however_many_a_tile_has():
    vecs = np.random.default_rng(4).random((1_500, 6))
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    left, right = (pd.DataFrame({name: range(1_500), vec: list(vecs)}) for name, vec in (("qid", "vec"), ("appid", "ivec")))
    got = sim._tile_top_k(3, True, "cosine", 0.7, 0.3, 1_024)(left, right)
    assert len(got) == 4_500 and not got.duplicated(["qid", "appid"]).any()


@pytest.mark.parametrize("later_is_closer", [False, True])
def test_tile_sorts_seldom_unless_many_candidates_wait(monkeypatch, later_is_closer):
    rng, sorted_rows, best_rows = np.random.default_rng(2), [], sim._best_rows
    vecs = rng.random((8_000, 12))
    if later_is_closer:
        vecs[:, 0] += np.linspace(9, 0, 8_000)
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)

    def counted(rows, *others):
        sorted_rows.append(len(rows))
        return best_rows(rows, *others)
    monkeypatch.setattr(sim, "_best_rows", counted)
    queries = vecs[-64:]
    left = pd.DataFrame({"qid": range(-64, 0), "vec": list(queries)})
    right = pd.DataFrame({"appid": range(8_000), "ivec": list(vecs)})
    got = sim._tile_top_k(5, False, "cosine", 0.7, 0.3, 64)(left, right).groupby("qid")["appid"].agg(set)
    expected = np.argsort(-(queries @ vecs.T).round(9), axis=1, kind="stable")[:, :5]
    assert [got[q] for q in range(-64, 0)] == [set(row) for row in expected.tolist()]
    # At most what waits, one more piece of 256 items, and the best so far.
    assert max(sorted_rows) <= 64 * (4 * 5 + 256 + 5)
    assert later_is_closer or len(sorted_rows) <= 12


def test_hybrid_worked_example(spark):
    # Seed 1 (quality 50); B=2 has cosine 0.8 and quality 40; C=3 has cosine 0.2 and quality 90.
    b = [0.8, 0.6, 0.0]
    c = [0.2, 0.0, math.sqrt(1 - 0.04)]
    vec = spark.createDataFrame([(1, [1.0, 0.0, 0.0]), (2, b), (3, c)], "appid long, vec array<double>")
    catalog = spark.createDataFrame([(1, 50.0), (2, 40.0), (3, 90.0)], "appid long, quality_score double")
    seeds = spark.createDataFrame([(1,)], "qid long")
    got = {r.appid: r for r in sim.hybrid_top_k(seeds, vec, catalog, k=10).collect()}
    assert got[2].hybrid_score == pytest.approx(0.7, abs=1e-6)
    assert got[3].hybrid_score == pytest.approx(0.766667, abs=1e-6)
    assert got[3].rank == 1 and 1 not in got


def test_recommend_similar_job_matches_brute_force(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from questrank.plans import features

    small = os.path.join(data_root, "sf0.01")
    f = features.tfidf_features(spark, small)
    vecs = {r.appid: r.vec for r in f.vectors.collect()}
    got = {}
    for r in features.recommend_similar(spark, small).collect():
        got.setdefault(r.seed, []).append((r["rank"], r.appid, r.similarity_score))
    seeds = {r.seed for r in spark.read.parquet(os.path.join(small, "requests.parquet"))
             .where(F.col("seed").isNotNull()).select("seed").collect()} & set(vecs)
    assert set(got) == seeds
    for s in seeds:
        scores = [(round(sum(a * b for a, b in zip(vecs[s], v)), 9), i) for i, v in vecs.items() if i != s]
        expect = [i for _, i in sorted(scores, key=lambda x: (-x[0], x[1]))[:10]]
        assert [a for _, a, _ in sorted(got[s])] == expect


def test_recommend_hybrid_job_matches_brute_force(spark, data_root):
    import os

    from questrank.plans import features

    small = os.path.join(data_root, "sf0.01")
    f = features.tfidf_features(spark, small)
    vecs = {r.appid: r.vec for r in f.vectors.collect()}
    quality = {r.appid: r.quality_score for r in f.catalog.select("appid", "quality_score").collect()}
    lo, hi = min(quality.values()), max(quality.values())
    got = {}
    for r in features.recommend_hybrid(spark, small).collect():
        got.setdefault(r.seed, []).append((r["rank"], r.appid, r.hybrid_score))
    for s, rows in got.items():
        sims = {i: sum(a * b for a, b in zip(vecs[s], v)) for i, v in vecs.items() if i != s}
        best = max(sims.values())
        score = {i: 0.7 * (x + 1) / (best + 1 + 1e-10) + 0.3 * (quality[i] - lo) / (hi - lo + 1e-10)
                 for i, x in sims.items()}
        expect = sorted(score, key=lambda i: (-round(score[i], 9), i))[:10]
        assert [a for _, a, _ in sorted(rows)] == expect
        assert all(abs(h - score[a]) < 1e-9 for _, a, h in rows)
