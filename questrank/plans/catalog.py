"""Catalog jobs over one data folder: cleaning, analytics, rankings and lookups.

Each job takes ``(spark, data_dir)``, reads the landed tables it needs and
returns the result DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, catalog_versions, ranking
from ..operators.catalog import CATALOG_COLUMNS, ELIGIBLE_COLUMNS
from ..session import scratch_path
from ..sources.tables import read_table
from .common import cleaned_catalog, eligible, payloads


def build_catalog(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the cleaned catalog, write it as Parquet and return the stored table.

    Writing the table cuts the lineage back to the raw payloads, so every
    later reader (and a retried task) starts from the stored catalog.
    """
    path = out_path or scratch_path(spark, "catalog")
    cleaned_catalog(spark, data_dir).select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def eligible_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible(spark, data_dir).select(*ELIGIBLE_COLUMNS)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each item with the period in which it was valid."""
    return catalog_versions.catalog_history(*payloads(spark, data_dir))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.catalog_summary(cleaned_catalog(spark, data_dir))


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distinct_genres(eligible(spark, data_dir))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = eligible(spark, data_dir)
    return analytics.genre_stats(cat, analytics.distinct_genres(cat))


def genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.genre_frequency(eligible(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rating_histogram(eligible(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.price_histogram(eligible(spark, data_dir))


def estimated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.estimated_users(cleaned_catalog(spark, data_dir))


def catalog_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.catalog_fingerprint(eligible(spark, data_dir))


def embedding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.embedding_stats(read_table(spark, data_dir, "item_vectors"))


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.recommend_popular(eligible(spark, data_dir))


def recommend_popular_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best priced items (price above 0) of the eligible catalog by quality score."""
    return ranking.recommend_popular(eligible(spark, data_dir), exclude_free=True)


def recommend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    genres = ranking.requested_genres(read_table(spark, data_dir, "requests"))
    return ranking.recommend_by_genre(eligible(spark, data_dir), genres)


def search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    queries = ranking.search_queries(read_table(spark, data_dir, "interactions"))
    return ranking.search_items(eligible(spark, data_dir), queries)


def search_items_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item search in which each saved text is a regular expression."""
    return ranking.search_items_pattern(eligible(spark, data_dir), read_table(spark, data_dir, "search_patterns"))


def item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = read_table(spark, data_dir, "requests").where(F.col("seed").isNotNull()).select(
        F.col("seed").alias("appid"))
    return ranking.item_details(eligible(spark, data_dir), ids)
