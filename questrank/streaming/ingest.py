"""Streaming ingestion of landed store and statistics payloads into the six flat tables.

Payloads may land in any order, yet an item's tables are made from its earliest
usable fetches and never rewritten.  So an item waits until nothing earlier can
come any more: keyed state holds the earliest store and statistics payload of
each unfinished item, and a timer at the later of the two hands the pair on as
soon as the watermark, the latest fetch seen less the allowed lateness, has
passed it.  Payloads then leave the state; a small mark stays, so that fetching
an item again doesn't ingest it again.

The last items wait for later fetches to move the watermark.  Who knows that
everything up to some moment has landed says so with ``complete_until``, which
puts that time into a stream of its own.

Each micro-batch stores its finished pairs once and writes the tables from
them, into the batch's own partition: a batch retried after a failure or a
restart replaces its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ..session import cut_lineage
from ..sources import payloads as pl
from ..sources.catalog_files import PAYLOAD_SCHEMA, TABLE_SCHEMAS, flat_tables
from .sinks import child, table_exists, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PAIR_SCHEMA = ("appid long, store_fetch_id long, store_fetched_at long, stats_fetch_id long, stats_fetched_at long, "
               "data string, stats string")


class EarliestPair(StatefulProcessor):
    """Waits for both payloads of an item and hands on the earliest of each, once."""

    def init(self, handle) -> None:
        payload = "fetched long, fetch_id long, payload string"
        self.handle = handle
        self.sides = {side: handle.getValueState(side, payload) for side in ("store", "stats")}
        self.finished = handle.getValueState("finished", "at long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        best = {}
        for r in rows:
            if r.side in self.sides:
                best[r.side] = min((r.fetched, r.fetch_id, r.payload), best.get(r.side, (r.fetched, r.fetch_id, r.payload)))
        if best and not self.finished.exists():
            for side, row in best.items():
                state = self.sides[side]
                if not state.exists() or row < tuple(state.get()):
                    state.update(row)
            if all(state.exists() for state in self.sides.values()):
                for timer in list(self.handle.listTimers()):
                    self.handle.deleteTimer(timer)
                latest = max(state.get()[0] for state in self.sides.values())
                self.handle.registerTimer(max(latest // 1000 + 1, timerValues.getCurrentWatermarkInMs()))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        store, stats = (tuple(self.sides[side].get()) for side in ("store", "stats"))
        self.finished.update((expiredTimerInfo.getExpiryTimeInMs(),))
        for state in self.sides.values():
            state.clear()
        yield Row(appid=key[0], store_fetch_id=store[1], store_fetched_at=store[0], stats_fetch_id=stats[1],
                  stats_fetched_at=stats[0], data=store[2], stats=stats[2])

    def close(self) -> None:
        pass


def finished_pairs(spark: SparkSession, store_source: str, stats_source: str, clock: str, listed: DataFrame,
                   lateness: str, max_files: int | None = None, globs: dict | None = None) -> DataFrame:
    """Stream of listed items with their earliest usable payloads, each once it can't change any more.

    ``globs`` optionally maps ``store`` and ``stats`` to a file name pattern inside its folder.
    """
    def read(path: str, schema: str, glob: str | None = None) -> DataFrame:
        options = {"maxFilesPerTrigger": max_files, "pathGlobFilter": glob}
        return spark.readStream.schema(schema).options(**{k: v for k, v in options.items() if v}).parquet(path)

    def side(rows: DataFrame, name: str, payload: str) -> DataFrame:
        return rows.join(listed, "appid", "left_semi").select("appid", "fetch_id", "fetched_at", F.col(payload).alias("payload"), F.lit(name).alias("side"))

    globs = globs or {}
    store = side(pl.usable_store(read(store_source, PAYLOAD_SCHEMA, globs.get("store"))), "store", "data")
    stats = side(pl.usable_stats(read(stats_source, PAYLOAD_SCHEMA, globs.get("stats"))), "stats", "stats")
    ticks = read(clock, PAYLOAD_SCHEMA).select("appid", "fetch_id", "fetched_at", F.col("body").alias("payload"), F.lit("clock").alias("side"))
    rows = store.unionByName(stats).unionByName(ticks).withWatermark("fetched_at", lateness)
    # As a plain number, the time lets late payloads through: they still count for unfinished items.
    timed = rows.select("appid", "fetch_id", F.unix_micros("fetched_at").alias("fetched"), "payload", "side")
    pairs = timed.groupBy("appid").transformWithState(EarliestPair(), PAIR_SCHEMA, "append", "eventTime")
    return pairs.withColumns({name: F.timestamp_micros(name) for name in ("store_fetched_at", "stats_fetched_at")})


def write_items(pairs: DataFrame, batch_id: int, out: str, vocabulary: DataFrame) -> None:
    """Write the flat tables of the items finished in this micro-batch."""
    finished = cut_lineage(pairs)
    if batch_id > 0 and finished.isEmpty():
        return
    for name, table in flat_tables(finished, vocabulary).items():
        write_batch(table, child(out, name), batch_id)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Keep the state of queries started in this block in RocksDB, which timers need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_stream_ingest(spark: SparkSession, store_source: str, stats_source: str, vocabulary: DataFrame,
                      listed: DataFrame, out: str, checkpoint: str, max_files: int | None = None,
                      globs: dict | None = None, lateness: dt.timedelta = dt.timedelta(days=7),
                      complete_until: dt.datetime | None = None) -> DataFrame:
    """Ingest the landed payloads of ``listed`` items (appid) and return the items table.

    A payload may land up to ``lateness`` after later fetches without changing the result.  With
    ``complete_until``, items whose payloads were fetched up to then don't wait for later ones.
    """
    vocab, clock = vocabulary.select("tag").distinct(), child(out, "clock")

    def tick(at: dt.datetime) -> None:
        spark.createDataFrame([(0, -1, at, None)], PAYLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(clock)

    def run() -> None:
        rows = finished_pairs(spark, store_source, stats_source, clock, listed, f"{int(lateness.total_seconds() * 1000)} milliseconds", max_files, globs)
        with rocksdb_state(spark):
            query = (rows.writeStream.foreachBatch(lambda df, batch_id: write_items(df, batch_id, out, vocab))
                     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    if not table_exists(spark, clock):
        tick(dt.datetime(1970, 1, 2))
    run()
    if complete_until is not None:
        tick(complete_until + lateness + dt.timedelta(milliseconds=2))
        run()
    return items_table(spark, out)


def items_table(spark: SparkSession, out: str) -> DataFrame:
    """The streamed items table: one row per ingested item."""
    return spark.read.schema(TABLE_SCHEMAS["items"]).parquet(child(out, "items")).drop("batch")
