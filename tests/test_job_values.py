"""Values of catalog, vector and evaluation jobs, worked out again in plain Python from the tables."""

from __future__ import annotations

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from questrank.functions.text import clean_text, normalize_tag
from questrank.plans import catalog, evaluate, features
from questrank.plans.common import cleaned_catalog, eligible
from questrank.sources.tables import read_table


@pytest.fixture(scope="module")
def items(spark, small_dir):
    return {r.appid: r for r in eligible(spark, small_dir).collect()}


def test_catalog_summary(spark, small_dir):
    rows = cleaned_catalog(spark, small_dir).collect()
    got = catalog.catalog_summary(spark, small_dir).first()
    dates = [r.release_date for r in rows if r.release_date]
    assert (got.total_games, got.earliest, got.latest) == (len(rows), min(dates), max(dates))
    assert got.genres == len({r.primary_genre for r in rows} - {None}) and got.free_games == sum(r.price == 0 for r in rows)
    assert got.avg_price == pytest.approx(fmean(r.price for r in rows))
    assert got.avg_playtime == pytest.approx(fmean(r.average_playtime for r in rows))
    assert got.avg_rating == pytest.approx(fmean(r.rating_score for r in rows))


def test_best_items_of_each_requested_genre(spark, small_dir, items):
    asked = {g for r in read_table(spark, small_dir, "requests").collect() for g in r.favorite_genres or [] if g}
    want = set()
    for genre in asked:
        fitting = sorted((-r.quality_score, a) for a, r in items.items() if genre.lower() in (r.genres or "").lower())
        want |= {(genre, i + 1, a) for i, (_, a) in enumerate(fitting[:10])}
    got = catalog.recommend_by_genre(spark, small_dir).collect()
    assert want and {(r.genre, r["rank"], r.appid) for r in got} == want and len(got) == len(want)


def test_details_of_requested_items(spark, small_dir, items):
    asked = {r.seed for r in read_table(spark, small_dir, "requests").select("seed").collect()} & set(items)
    got = {r.appid: r for r in catalog.item_details(spark, small_dir).collect()}
    assert asked and set(got) == asked
    for appid, row in got.items():
        item = items[appid]
        assert row.release_date == (item.release_date.isoformat() if item.release_date else None)
        assert (row.name, row.genres, row.price, row.quality_score) == (item.name, item.genres, item.price, item.quality_score)


def _supplied(spark, data_dir):
    return {r.appid: r.vec for r in read_table(spark, data_dir, "item_vectors").where("vec is not null").collect()}


def test_vector_search_ranks_all_usable_vectors(spark, small_dir):
    usable = {a: np.array(v, dtype=float) for a, v in _supplied(spark, small_dir).items() if len(v) == 32}
    ids = sorted(a for a, v in usable.items() if not np.isnan(v).any())
    matrix = np.stack([usable[a] / (np.linalg.norm(usable[a]) or 1) for a in ids])
    cosines = matrix @ matrix.T
    got = {}
    for r in sorted(features.vector_search(spark, small_dir).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.score)
    assert sorted(got) == ids
    for i, query in enumerate(ids):
        assert got[query] == pytest.approx(sorted(cosines[i], reverse=True)[:10], abs=1e-9)


def test_embedding_stats(spark, small_dir):
    vectors = _supplied(spark, small_dir).values()
    sizes = Counter(map(len, vectors))
    dim = max(sizes, key=lambda size: (sizes[size], size))
    cells = np.array([v for v in vectors if len(v) == dim], dtype=float)
    got = catalog.embedding_stats(spark, small_dir).first()
    assert (got["rows"], got.dim) == cells.shape and got.zero_share == pytest.approx((cells == 0).mean())
    for name, value in (("mean", cells.mean()), ("std", cells.std()), ("min", cells.min()), ("max", cells.max())):
        assert got[name] == pytest.approx(value, nan_ok=True)


def test_combined_vectors(spark, small_dir):
    texts = {r.appid: np.array(r.vec)[:32] for r in features.tfidf_features(spark, small_dir).vectors.collect()}
    supplied = {a: np.array(v, dtype=float) for a, v in _supplied(spark, small_dir).items() if len(v) == 32}
    got = {r.appid: r.vec for r in features.combine_embeddings(spark, small_dir).collect()}
    assert got and set(got) == set(texts) & set(supplied)
    for appid, vec in got.items():
        total = 0.5 * texts[appid] + 0.5 * supplied[appid]
        assert vec == pytest.approx(total / (np.linalg.norm(total) or 1), nan_ok=True)


def _ratio(item):
    rated = item.positive_ratings + item.negative_ratings
    return item.positive_ratings / rated if rated else 0.5


def test_rating_errors_of_sampled_seeds(spark, small_dir, items):
    seeds = [_ratio(items[r.appid]) for r in evaluate.sample_seeds(spark, small_dir).collect()]
    mean = fmean(map(_ratio, items.values()))
    got = {r.model: r for r in evaluate.rating_error(spark, small_dir).collect()}
    assert set(got) == {"content", "hybrid", "baseline"}
    for model, row in got.items():
        off = [actual - (mean if model == "baseline" else 0.5) for actual in seeds]
        assert row.pairs == len(seeds) == 50
        assert row.rmse == pytest.approx(math.sqrt(fmean(x * x for x in off))) and row.mae == pytest.approx(fmean(map(abs, off)))


def test_offline_report_marks_the_best_models(spark, small_dir, items):
    rows = {r.model: r for r in evaluate.offline_evaluation(spark, small_dir).collect()}
    assert list(rows) and set(rows) == {"content", "hybrid", "popularity"}
    popular = sorted(items, key=lambda a: (-items[a].quality_score, a))[:10]
    shares = []
    for r in evaluate.sample_seeds(spark, small_dir).collect():
        genres = set(filter(None, map(str.strip, (items[r.appid].genres or "").split(";"))))
        shares.append(fmean(bool(genres & set(map(str.strip, (items[a].genres or "").split(";")))) for a in popular))
    assert rows["popularity"].avg_precision_at_k == pytest.approx(fmean(shares))
    best = max(("content", "hybrid", "popularity"), key=lambda m: rows[m].avg_precision_at_k)
    assert [m for m, r in rows.items() if r.best_precision] == [best]
    least = min(("content", "hybrid", "popularity"), key=lambda m: rows[m].rmse)
    assert [m for m, r in rows.items() if r.best_rmse] == [least]


def test_texts_and_tag_names(spark):
    rows = spark.createDataFrame([(" a\t b\n<b>c</b> ",), (None,), ("\tHack-and Slash ",)], "t string")
    assert [r[0] for r in rows.select(clean_text(rows.t)).collect()] == ["a b <b>c</b>", "", "Hack-and Slash"]
    assert [r[0] for r in rows.select(normalize_tag(rows.t)).collect()][1:] == [None, "hack_and_slash"]
