"""Recommendations from ratings, pattern search and evaluation on clicks against brute force."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from questrank.operators.also_liked import recommend_also_liked
from questrank.plans import evaluate, users
from questrank.plans.common import eligible
from questrank.plans.features import supplied_features
from questrank.sources.tables import read_table


@pytest.mark.parametrize("part_size", [3, 500])
def test_also_liked_equals_counting_all_pairs(spark, small_dir, part_size):
    ratings = users.latest_ratings(spark, small_dir)
    catalog = eligible(spark, small_dir)
    known = {r.appid for r in catalog.select("appid").collect()}
    liked, fans, common = defaultdict(set), defaultdict(int), defaultdict(int)
    for r in ratings.where("rating >= 4").collect():
        if r.appid in known:
            liked[r.user_id].add(r.appid)
    for items in liked.values():
        for a in items:
            fans[a] += 1
        for a, b in combinations(items, 2):
            common[a, b] += 1
            common[b, a] += 1
    lists = defaultdict(list)
    for (a, b), n in common.items():
        lists[a].append((-round(n / math.sqrt(fans[a] * fans[b]), 9), b, n))
    want = {(a, i + 1): (b, n) for a, rows in lists.items() for i, (_, b, n) in enumerate(sorted(rows)[:10])}
    got = recommend_also_liked(ratings, catalog, part_size=part_size).collect()
    assert {(r.seed, r["rank"]): (r.appid, r.common_users) for r in got} == want


def test_click_evaluation_equals_brute_force(spark, small_dir):
    f = supplied_features(spark, small_dir)
    quality = {r.appid: r.quality_score for r in f.catalog.select("appid", "quality_score").collect()}
    vectors = {r.appid: np.array(r.vec) for r in f.vectors.collect()}
    ids = sorted(quality)
    matrix, q = np.stack([vectors[a] for a in ids]), np.array([quality[a] for a in ids])
    scaled = (q - q.min()) / (q.max() - q.min() + 1e-10)

    def first_ten(scores, without=None):
        order = sorted((-round(s, 9), a) for s, a in zip(scores.tolist(), ids) if a != without)
        return [a for _, a in order[:10]]

    clicks = [(r.source_appid, r.appid) for r in read_table(spark, small_dir, "interactions").where("action = 'click'")
              .dropDuplicates(["event_id"]).collect()
              if r.source_appid in quality and r.appid in quality and r.source_appid != r.appid]
    assert clicks
    ranks = defaultdict(list)
    for source, clicked in clicks:
        cosine = matrix @ vectors[source]
        best = max(s for s, a in zip(cosine, ids) if a != source)
        lists = {"content": first_ten(cosine, source), "popularity": first_ten(q),
                 "hybrid": first_ten(0.7 * (cosine + 1) / (best + 1 + 1e-10) + 0.3 * scaled, source)}
        for model, found in lists.items():
            ranks[model].append(1 / (found.index(clicked) + 1) if clicked in found else 0.0)
    rows = {r.model: r for r in evaluate.evaluate_on_clicks(spark, small_dir).collect()}
    assert set(rows) == {"content", "hybrid", "popularity"}
    for model, r in rows.items():
        assert r.clicks == len(clicks) and r.hits == sum(map(bool, ranks[model]))
        assert r.hit_rate == pytest.approx(r.hits / r.clicks) and r.mrr == pytest.approx(sum(ranks[model]) / r.clicks)


def test_click_metrics_without_clicks(spark):
    from questrank.operators.evaluation import click_metrics
    clicks = spark.createDataFrame([], "seed long, appid long, n long")
    lists = {"content": spark.createDataFrame([(1, 1, 2)], "seed long, rank int, appid long")}
    assert [tuple(r) for r in click_metrics(clicks, lists).collect()] == [("content", 0, 0, 0.0, 0.0)]
