"""Histories carried on from stored documents, versioned tables and daily ingestion runs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from questrank.plans import ingest
from questrank.sources import payloads as pl
from questrank.sources import versions
from questrank.sources.catalog_files import listed_ids

T = dt.datetime(2024, 5, 1)
EVENT = ("event_id long, ts timestamp, user_id long, action string, appid long, source_appid long, query string, rating double, "
         "name string, genres string, price double")


def _event(i, hours, user, action, appid=None, query=None, rating=None, genres=None):
    return (i, T + dt.timedelta(hours=hours), user, action, appid, None, query, rating, None, genres, None)


def _folder(spark, docs, events):
    path = tempfile.mkdtemp(prefix="carried-")
    spark.createDataFrame([(u, T, json.dumps(d) if isinstance(d, dict) else d) for u, d in docs], "user_id long, saved_at timestamp, doc string").write.parquet(os.path.join(path, "user_docs.parquet"))
    spark.createDataFrame(events, EVENT).write.parquet(os.path.join(path, "interactions.parquet"))
    return path


def test_a_broken_write_leaves_the_old_version(spark):
    root, schema = tempfile.mkdtemp(prefix="versions-"), "id long, v string"
    versions.replace_rows(spark.createDataFrame([(i, "old") for i in range(50)], schema), root, "id", 8)
    before = versions.current_buckets(spark, root)
    failing = spark.range(3).select("id", F.when(F.col("id") == 2, F.raise_error(F.lit("made up"))).otherwise("new").cast("string").alias("v"))
    with pytest.raises(Exception, match="made up"):
        versions.replace_rows(failing, root, "id", 8)
    assert versions.current_buckets(spark, root) == before
    versions.replace_rows(spark.createDataFrame([(1, "new"), (99, "new")], schema), root, "id", 8)
    after = versions.current_buckets(spark, root)
    assert 1 <= sum(before.get(b) != p for b, p in after.items()) <= 2
    assert {r.id: r.v for r in versions.read_version(spark, root, schema).collect()} == {i: "old" for i in range(50)} | {1: "new", 99: "new"}


def test_daily_runs_match_runs_one_by_one(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    store, stats, apps, pages = (spark.read.parquet(os.path.join(small, f"{name}.parquet")) for name in ("store_payloads", "stats_payloads", "app_list", "listing_pages"))
    listed = {r.appid for r in listed_ids(apps, pages).collect()}
    usable = [[(r.appid, r.fetched_at.date()) for r in rows.select("appid", "fetched_at").collect()] for rows in (pl.usable_store(store), pl.usable_stats(stats))]
    days = sorted({r.fetched_at.date() for rows in (store, stats) for r in rows.select("fetched_at").collect()})
    want, done = [], set()
    for day in days:
        here = set.intersection(listed, *({a for a, at in side if at <= day} for side in usable))
        want.append((day, len(here - done), len(listed) - len(here | done), len(done), len(listed)))
        done |= here
    assert sorted(map(tuple, ingest.ingest_runs(spark, small).collect())) == want
