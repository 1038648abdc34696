"""Cleaning and scoring rules of the catalog on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from questrank.operators import catalog as cat


def _merged(spark, rows):
    cols = ("appid long, name string, genres string, price string, average_playtime string, median_playtime string, "
            "positive_ratings string, negative_ratings string, detailed_description string, about_the_game string, "
            "short_description string, release_date string, src_fetched_at timestamp, src_fetch_id long")
    return spark.createDataFrame(rows, cols)


def _row(appid, pos, neg, price="1.0", name="x", genres="Action", date="2020-01-01"):
    return (appid, name, genres, price, "0", "0", str(pos), str(neg), None, None, None, date,
            dt.datetime(2024, 1, 1), appid)


def test_scores_and_popularity(spark):
    df = cat.clean_catalog(_merged(spark, [_row(1, 90, 10), _row(2, 150, 50)]))
    got = {r.appid: r for r in df.collect()}
    assert got[1].rating_score == pytest.approx(90.0)
    assert got[2].rating_score == pytest.approx(75.0)
    assert got[1].popularity_score == pytest.approx(50.0)
    assert got[2].popularity_score == pytest.approx(100.0)
    assert got[1].quality_score == pytest.approx(74.0)
    assert got[2].quality_score == pytest.approx(85.0)


def test_thin_ratings_and_eligibility(spark):
    rows = [_row(1, 0, 0), _row(2, 5, 0), _row(3, 10, 0), _row(4, 11, 0)]
    cleaned = cat.clean_catalog(_merged(spark, rows))
    assert sorted(r.appid for r in cleaned.collect()) == [1, 4]
    assert [r.appid for r in cat.eligible_catalog(cleaned).collect()] == [4]


def test_incomplete_rows_dropped_and_numbers_coerced(spark):
    rows = [_row(1, 20, 0, name=None), _row(2, 20, 0, genres=None), _row(3, 20, 0, price="unknown")]
    got = cat.clean_catalog(_merged(spark, rows)).collect()
    assert [r.appid for r in got] == [3]
    assert got[0].price == 0.0
    assert got[0].short_description == ""


@pytest.mark.parametrize("price,band", [(0.0, "Free"), (5.0, "Budget"), (5.01, "Standard"), (15.0, "Standard"),
                                        (30.0, "Premium"), (30.01, "Expensive"), (-1.0, None)])
def test_price_bands(spark, price, band):
    got = spark.range(1).select(cat.price_category(F.lit(price)).alias("b")).collect()[0].b
    assert got == band


def test_release_dates_and_age(spark):
    rows = [_row(1, 20, 0, date="2024-12-31"), _row(2, 20, 0, date="5 Mar, 2020"), _row(3, 20, 0, date="Mar 5, 2020"),
            _row(4, 20, 0, date="Coming soon"), _row(5, 20, 0, date="2025-02-01")]
    got = {r.appid: r for r in cat.clean_catalog(_merged(spark, rows)).collect()}
    assert got[1].game_age_days == 1
    assert got[2].release_date == dt.date(2020, 3, 5)
    assert got[3].release_date == dt.date(2020, 3, 5)
    assert got[4].release_date is None and got[4].game_age_days == 0
    assert got[5].game_age_days == -31


def test_primary_genre_trimmed(spark):
    got = spark.range(1).select(cat.primary_genre(F.lit("  Indie ;Action")).alias("g")).collect()[0].g
    assert got == "Indie"


def test_catalog_is_rebuilt_when_inputs_change(spark, data_root):
    import os
    import shutil
    import tempfile

    from questrank.plans import common

    small = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="landing-")
    for name in ("store_payloads", "stats_payloads"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    first = common.cleaned_catalog(spark, folder)
    assert common.cleaned_catalog(spark, folder) is first
    stats = spark.read.parquet(os.path.join(small, "stats_payloads.parquet"))
    os.remove(os.path.join(folder, "stats_payloads.parquet"))
    stats.limit(0).coalesce(1).write.parquet(os.path.join(folder, "stats_payloads.parquet"))
    rebuilt = common.cleaned_catalog(spark, folder)
    assert rebuilt is not first and rebuilt.count() == 0 < first.count()


def test_popular_paid_list(spark, small_dir):
    from questrank.plans import catalog as jobs

    rows = jobs.recommend_popular_paid(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and rows
    assert all(r.price > 0 for r in rows)
    keys = [(-r.quality_score, r.appid) for r in rows]
    assert keys == sorted(keys)
