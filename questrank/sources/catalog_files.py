"""The six flat catalog tables as files: declared schemas, CSV export and read-back, batch ingestion.

CSV is written with a header and standard double-quote escaping, so long
HTML, quotes, commas, newlines and non-ASCII text survive a round trip; read
back with the declared schema, every column keeps its type.  An empty string
is written quoted and reads back as '', a null unquoted and reads back as null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import payloads as pl
from .app_list import flatten_listing_pages, parse_app_list

PAYLOAD_SCHEMA = "fetch_id long, appid long, fetched_at timestamp, body string"

# Declared schemas of the six flat tables (tags in long form).
TABLE_SCHEMAS = {
    "items": ("appid long, name string, release_date string, english int, developer string, publisher string, "
              "platforms string, required_age int, categories string, genres string, steamspy_tags string, "
              "achievements long, positive_ratings long, negative_ratings long, average_playtime long, "
              "median_playtime long, owners string, price double"),
    "descriptions": "steam_appid long, detailed_description string, about_the_game string, short_description string",
    "media": "steam_appid long, header_image string, screenshots string, background string, movies string",
    "requirements": ("steam_appid long, pc_requirements string, mac_requirements string, linux_requirements string, "
                     "minimum string, recommended string"),
    "support": "steam_appid long, website string, support_url string, support_email string",
    "tags": "appid long, tag string, flag int",
}

CSV_OPTIONS = {"header": "true", "quote": "\"", "escape": "\"", "encoding": "UTF-8", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def flat_tables(pairs: DataFrame, vocabulary: DataFrame) -> dict[str, DataFrame]:
    """The six flat tables of paired payloads, keyed by table name."""
    parsed = pl.parsed_payloads(pairs)
    return {
        "items": pl.extract_items(parsed),
        "descriptions": pl.extract_descriptions(parsed),
        "media": pl.extract_media(parsed),
        "requirements": pl.extract_requirements(parsed),
        "support": pl.extract_support(parsed),
        "tags": pl.extract_tag_matrix(parsed, vocabulary),
    }


def write_catalog_csv(tables: dict[str, DataFrame], path: str, mode: str = "overwrite") -> None:
    """Write each table as UTF-8 CSV with a header under ``path/<name>`` (overwrite or append)."""
    for name, df in tables.items():
        df.write.mode(mode).options(**CSV_OPTIONS).csv(os.path.join(path, name))


def read_catalog_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one flat table back with its declared schema; a missing folder is an error."""
    return spark.read.schema(TABLE_SCHEMAS[table]).options(**CSV_OPTIONS).csv(os.path.join(path, table))


def import_catalog_csv(spark: SparkSession, path: str, schema: str = TABLE_SCHEMAS["items"]) -> DataFrame:
    """Read CSV files from outside, which may hold lines with too many or too few fields.

    A line with more fields than ``schema`` is left out; a shorter one is kept
    with nulls for the rest.  Empty fields are null.  A missing path is an error.
    """
    reader = spark.read.schema(f"{schema}, raw_line string").options(**CSV_OPTIONS, columnNameOfCorruptRecord="raw_line")
    rows = reader.csv(path)
    # Spark hands over the raw text of lines whose number of fields differs; commas outside quotes tell how many.
    commas = F.regexp_replace(F.regexp_replace("raw_line", '"[^"]*+"', ""), "[^,]++", "")
    kept = rows.where(F.col("raw_line").isNull() | (F.length(commas) < len(rows.columns) - 1))
    return kept.select(*[F.nullif(F.col(name), F.lit("")).alias(name) if kind == "string" else F.col(name)
                         for name, kind in rows.dtypes if name != "raw_line"])


def refreshed_tables(stored: dict[str, DataFrame], store: DataFrame, stats: DataFrame,
                     vocabulary: DataFrame) -> dict[str, DataFrame]:
    """The stored tables with every item's values from its latest usable payloads.

    No item is added; one without usable payloads keeps its stored rows.
    """
    pairs = cut_lineage(pl.pair_latest(store, stats).join(stored["items"].select("appid"), "appid", "left_semi"))
    fresh = flat_tables(pairs, vocabulary.select("tag").distinct())
    return {name: fresh[name].unionByName(old.join(pairs.select(F.col("appid").alias(old.columns[0])), old.columns[0], "left_anti"))
            for name, old in stored.items()}


def with_changes(new: DataFrame, old: DataFrame, key: str = "appid") -> DataFrame:
    """The rows of ``new`` with ``changed``: the names of the columns whose value differs from ``old``."""
    names = [name for name in new.columns if name != key]
    before = old.select(key, F.struct(*names).alias("before"))
    differs = [F.when(~F.col(name).eqNullSafe(F.col("before")[name]), F.lit(name)) for name in names]
    return new.join(before, key).select(*new.columns, F.array_compact(F.array(*differs)).alias("changed"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """A landed payload table read with its declared schema."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)


def listed_ids(app_list: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Distinct ids listed by the app list (valid digit ids) or by a parsable listing page."""
    return (parse_app_list(app_list).select("appid")
            .union(flatten_listing_pages(listing_pages).select("appid")).distinct())


def ingest_batch(app_list: DataFrame, listing_pages: DataFrame, store: DataFrame, stats: DataFrame,
                 vocabulary: DataFrame, stored_ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """Rows to append to the six tables: listed items with a usable pair, not already stored."""
    pairs = pl.unwrap_payloads(store, stats).join(listed_ids(app_list, listing_pages), "appid", "left_semi")
    if stored_ids is not None:
        pairs = pairs.join(stored_ids.select("appid").distinct(), "appid", "left_anti")
    return flat_tables(pairs, vocabulary.select("tag").distinct())


def ingest_runs(listed: DataFrame, store: DataFrame, stats: DataFrame) -> DataFrame:
    """What ingesting ``listed`` items (appid) day by day stores: run_date, succeeded, failed, skipped and total.

    There is a run for each day with fetches of either kind.  An item is
    stored by the run of the day on which it first has usable payloads of
    both; earlier runs count it as failed, later ones as skipped.
    """
    def first(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("appid").agg(F.min("fetched_at").alias(name))

    ready = first(pl.usable_store(store), "store_at").join(first(pl.usable_stats(stats), "stats_at"), "appid").join(listed, "appid", "left_semi")
    stored = ready.groupBy(F.to_date(F.greatest("store_at", "stats_at")).alias("run_date")).agg(F.count("*").alias("succeeded"))
    days = store.select("fetched_at").unionByName(stats.select("fetched_at")).select(F.to_date("fetched_at").alias("run_date")).distinct()
    # One row for each day, so a window over all of them stays small.
    earlier = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    runs = (days.join(stored, "run_date", "left").withColumn("succeeded", F.coalesce("succeeded", zero))
            .withColumn("skipped", F.coalesce(F.sum("succeeded").over(earlier), zero)))
    total = listed.select("appid").distinct().agg(F.count("*").alias("total"))
    return runs.crossJoin(F.broadcast(total)).select("run_date", "succeeded", (F.col("total") - F.col("succeeded") - F.col("skipped")).alias("failed"), "skipped", "total")


def ingest_report(app_list: DataFrame, store: DataFrame, stats: DataFrame,
                  stored_ids: DataFrame | None = None) -> DataFrame:
    """One row: succeeded, failed, skipped and total distinct listed ids of a run."""
    listed = parse_app_list(app_list).select("appid").distinct()
    ok = pl.unwrap_payloads(store, stats).select("appid").withColumn("ok", F.lit(True))
    marked = listed.join(ok, "appid", "left")
    if stored_ids is not None:
        marked = marked.join(stored_ids.select("appid").distinct().withColumn("stored", F.lit(True)), "appid", "left")
    else:
        marked = marked.withColumn("stored", F.lit(False))
    skipped = F.coalesce(F.col("stored"), F.lit(False))
    return marked.agg(
        F.count_if(~skipped & F.coalesce(F.col("ok"), F.lit(False))).alias("succeeded"),
        F.count_if(~skipped & F.col("ok").isNull()).alias("failed"),
        F.count_if(skipped).alias("skipped"),
        F.count(F.lit(1)).alias("total"))
