"""Ingestion jobs over one data folder: app lists, payload pairing and flat tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path, spread
from ..sources import app_list as al
from ..sources import catalog_files as cf
from ..sources import payloads as pl
from ..sources.tables import read_table
from ..streaming.sinks import table_exists
from .common import payloads


def parse_app_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.parse_app_list(read_table(spark, data_dir, "app_list"))


def flatten_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.flatten_listing_pages(read_table(spark, data_dir, "listing_pages"))


def pending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.pending_items(read_table(spark, data_dir, "app_list"), read_table(spark, data_dir, "store_payloads"))


def unwrap_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.unwrap_payloads(*payloads(spark, data_dir)).select(
        "appid", "store_fetch_id", "stats_fetch_id", "data", "stats")


def extract_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.extract_items(pl.unwrap_payloads(*payloads(spark, data_dir)))


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.extract_descriptions(pl.unwrap_payloads(*payloads(spark, data_dir)))


def extract_media(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.extract_media(pl.unwrap_payloads(*payloads(spark, data_dir)))


def extract_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.extract_requirements(pl.unwrap_payloads(*payloads(spark, data_dir)))


def extract_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.extract_support(pl.unwrap_payloads(*payloads(spark, data_dir)))


def extract_tag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.extract_tag_matrix(pl.unwrap_payloads(*payloads(spark, data_dir)),
                                 read_table(spark, data_dir, "tag_vocabulary"))


# Reference SQL (DuckDB dialect) stating what ``parse_app_list`` returns.
PARSE_APP_LIST_SQL = """
WITH t AS (SELECT trim(appid, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS raw, name, listed_at
           FROM app_list)
SELECT TRY_CAST(raw AS BIGINT) AS appid, name, listed_at FROM t
WHERE regexp_full_match(raw, '[0-9]+') AND TRY_CAST(raw AS BIGINT) IS NOT NULL
"""


def display_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pictures and videos that each item's page shows."""
    return pl.display_media(pl.unwrap_payloads(*payloads(spark, data_dir)))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Succeeded, failed, skipped and total listed items of a run with no earlier store."""
    store, stats = payloads(spark, data_dir)
    return cf.ingest_report(read_table(spark, data_dir, "app_list"), store, stats)


def ingest_runs(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """A report for each daily ingestion run, stored in a folder of its own day."""
    listed = cf.listed_ids(read_table(spark, data_dir, "app_list"), read_table(spark, data_dir, "listing_pages"))
    out = out_path or scratch_path(spark, "ingestion-runs")
    reports = cf.ingest_runs(listed, *payloads(spark, data_dir))
    (reports.withColumn("day", F.col("run_date").cast("string")).repartition(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))
    return spark.read.parquet(out).drop("day")


def ingest_catalog_batch(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Ingest listed items with usable payloads into the six flat tables and return the items table.

    Payload tables are read with their declared schemas.  Ids already in the
    items table at ``out_path`` are skipped and keep their rows; new rows are
    appended, so landing the same payloads again changes nothing.
    """
    out = out_path or scratch_path(spark, "flat-tables")
    items_dir = os.path.join(out, "items")
    stored = spark.read.parquet(items_dir).select("appid") if table_exists(spark, items_dir) else None
    store = spread(cf.read_payloads(spark, os.path.join(data_dir, "store_payloads.parquet")), "appid")
    stats = spread(cf.read_payloads(spark, os.path.join(data_dir, "stats_payloads.parquet")), "appid")
    tables = cf.ingest_batch(read_table(spark, data_dir, "app_list"), read_table(spark, data_dir, "listing_pages"),
                             store, stats, read_table(spark, data_dir, "tag_vocabulary"),
                             cut_lineage(stored) if stored is not None else None)
    # Items last: they say what is stored, so a run that breaks off is made up for by the next one.
    for name in sorted(tables, key=lambda table: table == "items"):
        path, table = os.path.join(out, name), tables[name]
        if table_exists(spark, path):
            item_id = table.columns[0]
            table = table.join(spark.read.parquet(path).select(item_id).distinct(), item_id, "left_anti")
        table.write.mode("append").parquet(path)
    return spark.read.parquet(items_dir)


def export_catalog_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the six flat tables as CSV with header and return the items table read back."""
    store, stats = payloads(spark, data_dir)
    pairs = cut_lineage(pl.unwrap_payloads(store, stats))
    tables = cf.flat_tables(pairs, read_table(spark, data_dir, "tag_vocabulary").select("tag").distinct())
    out = out_path or scratch_path(spark, "catalog-csv")
    cf.write_catalog_csv(tables, out, "overwrite")
    return cf.read_catalog_csv(spark, out, "items").select("appid", "name", "genres", "categories", "price", "owners")


def refresh_catalog(spark: SparkSession, data_dir: str, stored_path: str | None = None,
                    out_path: str | None = None) -> DataFrame:
    """Bring the six flat tables up to date with the newest payloads and say per item what changed.

    Reads the tables at ``stored_path`` (without one, those of a first ingestion)
    and writes their next version to ``out_path``, a new folder, so that
    readers of the earlier version aren't disturbed.
    """
    if stored_path is None:
        stored_path = scratch_path(spark, "flat-tables")
        ingest_catalog_batch(spark, data_dir, stored_path)
    stored = {name: spark.read.parquet(os.path.join(stored_path, name)) for name in cf.TABLE_SCHEMAS}
    out = out_path or scratch_path(spark, "flat-tables")
    for name, table in cf.refreshed_tables(stored, *payloads(spark, data_dir), read_table(spark, data_dir, "tag_vocabulary")).items():
        table.write.parquet(os.path.join(out, name))
    return cf.with_changes(spark.read.parquet(os.path.join(out, "items")), stored["items"])
