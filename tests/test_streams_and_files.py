"""Streams equal their batch twins across micro-batches and restarts; file round trips are exact."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from questrank.operators import history as h
from questrank.plans import features, ingest
from questrank.sources import payloads as pl
from questrank.sources import catalog_files as cf
from questrank.sources.catalog_files import PAYLOAD_SCHEMA
from questrank.streaming import ingest as si
from questrank.streaming import sessions as ss


def _rows(df):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_session_stream_equals_batch_across_restart(spark, small_dir):
    sessions = spark.read.parquet(os.path.join(small_dir, "sessions.parquet"))
    run = tempfile.mkdtemp(prefix="sessions-")
    src = os.path.join(run, "landing")
    first, second = sessions.where(F.col("session_id") % 2 == 0), sessions.where(F.col("session_id") % 2 == 1)
    first.write.parquet(os.path.join(src, "a"))
    ckpt, out = os.path.join(run, "ckpt"), os.path.join(run, "out")
    ss.run_session_stats(spark, src + "/*", out, ckpt, max_files=1)
    second.write.parquet(os.path.join(src, "b"))
    got = ss.run_session_stats(spark, src + "/*", out, ckpt, max_files=1)
    assert _rows(got) == _rows(h.session_stats(sessions))


def _folder_tables(spark, small_dir, name):
    """A data folder where the table is a folder of several files."""
    data = tempfile.mkdtemp(prefix="folder-tables-")
    spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(
        os.path.join(data, f"{name}.parquet"))
    return data


def test_ingest_stream_equals_batch_in_any_order_of_landing(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    vocab = spark.read.parquet(os.path.join(small, "tag_vocabulary.parquet"))
    run = tempfile.mkdtemp(prefix="ingest-")
    tables = {name: spark.read.parquet(os.path.join(small, f"{name}_payloads.parquet")) for name in ("store", "stats")}
    out, ckpt = os.path.join(run, "tables"), os.path.join(run, "ckpt")
    listed = tables["store"].where("appid % 3 > 0").select("appid").distinct()

    def land(name, parts):
        for part in parts:
            rows = tables[name].where(F.pmod(F.hash("fetch_id"), F.lit(3)) == part).coalesce(1)
            rows.write.parquet(os.path.join(run, name, str(part)))

    def ingest_landed(complete_until=None):
        return si.run_stream_ingest(spark, os.path.join(run, "store", "*"), os.path.join(run, "stats", "*"), vocab, listed, out, ckpt,
                                    max_files=1, lateness=dt.timedelta(days=400), complete_until=complete_until)

    land("store", [2])
    land("stats", [1])
    assert ingest_landed().count() == 0  # earlier fetches may still come
    land("store", [1, 0])
    land("stats", [0, 2])
    last = max(df.agg(F.max("fetched_at")).first()[0] for df in tables.values())
    first = _rows(ingest_landed(last))
    expect = pl.extract_items(pl.unwrap_payloads(tables["store"], tables["stats"])).where("appid % 3 > 0")
    assert first == _rows(expect)
    tables["store"].limit(40).write.parquet(os.path.join(run, "store", "again"))
    assert _rows(ingest_landed(last)) == first
    for name in ("descriptions", "media", "requirements", "support"):
        assert spark.read.parquet(os.path.join(out, name)).count() == len(first)


def test_finished_items_leave_the_state(spark):
    run, day = tempfile.mkdtemp(prefix="state-"), dt.datetime(2024, 3, 1)
    listed, vocab = spark.createDataFrame([(1,), (2,)], "appid long"), spark.createDataFrame([("indie",)], "tag string")
    # Made-up payloads: item 1 has both sides, item 2 waits for its statistics.
    store = [(i, i, day, '{"%d": {"success": true, "data": {"name": "N%d"}}}' % (i, i)) for i in (1, 2)]
    spark.createDataFrame(store, PAYLOAD_SCHEMA).write.parquet(os.path.join(run, "store", "a"))
    spark.createDataFrame([(3, 1, day, "{}")], PAYLOAD_SCHEMA).write.parquet(os.path.join(run, "stats", "a"))
    args = [spark, os.path.join(run, "store", "*"), os.path.join(run, "stats", "*"), vocab, listed, os.path.join(run, "out"), os.path.join(run, "ckpt")]
    assert [r.name for r in si.run_stream_ingest(*args, complete_until=day).collect()] == ["N1"]

    def waiting(side):
        state = spark.read.format("statestore").option("path", os.path.join(run, "ckpt")).option("stateVarName", side)
        return {r.key.appid for r in state.load().collect()}
    with si.rocksdb_state(spark):
        assert (waiting("store"), waiting("stats"), waiting("finished")) == ({2}, set(), {1})


def test_csv_round_trip_and_append(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="csv-")
    got = ingest.export_catalog_csv(spark, small, os.path.join(out, "t"))
    items = ingest.extract_items(spark, small).select("appid", "name", "genres", "categories", "price", "owners")
    assert _rows(got) == _rows(items)
    path, more = os.path.join(out, "t"), ingest.extract_items(spark, small).limit(3)
    cf.write_catalog_csv({"items": more}, path, "append")
    assert cf.read_catalog_csv(spark, path, "items").count() == items.count() + 3


def test_batch_ingestion_skips_stored_ids(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="flat-"), "tables")
    first = ingest.ingest_catalog_batch(spark, small, out).count()
    again = ingest.ingest_catalog_batch(spark, small, out)
    assert again.count() == first == again.select("appid").distinct().count()


def test_stored_features_are_reused(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="features-")
    a = features.materialize_features(spark, small, root)
    b = features.materialize_features(spark, small, root)
    assert a.inputFiles() == b.inputFiles()
    assert _rows(a) == _rows(b)
    assert a.groupBy("seed").count().agg(F.max("count")).first()[0] == 10
