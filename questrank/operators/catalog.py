"""The cleaned catalog: merge, de-duplicate, clean, score and filter.

Cleaning runs in this order because each step's result feeds the next:
first row per item, drop incomplete rows, coerce numbers, rating score, drop
thinly rated items, popularity (its maximum is taken over the kept rows),
quality, age, primary genre and price band.  The eligible catalog applies the
minimum-ratings filter last, so popularity keeps the earlier maximum.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.payloads import (description_columns, item_columns, media_columns,
                                parsed_payloads, unwrap_payloads)

# Release date formats tried in order (English month names).
DATE_FORMATS = ["yyyy-MM-dd", "d MMM, yyyy", "MMM d, yyyy"]

# Price bands, right-closed: (upper bound, label); above the last bound the band is null.
PRICE_BANDS = [(0.0, "Free"), (5.0, "Budget"), (15.0, "Standard"), (30.0, "Premium"), (100000.0, "Expensive")]

DEFAULT_AS_OF = _dt.date(2025, 1, 1)

# Columns of the cleaned catalog as published.
CATALOG_COLUMNS = ["appid", "name", "genres", "price", "total_ratings", "rating_score", "popularity_score",
                   "quality_score", "release_date", "game_age_days", "primary_genre", "price_category",
                   "short_description", "header_image"]

ELIGIBLE_COLUMNS = ["appid", "name", "genres", "price", "total_ratings", "rating_score", "popularity_score",
                    "quality_score", "primary_genre", "price_category"]


def merge_catalog(pairs: DataFrame) -> DataFrame:
    """Item, description and media columns of each paired item in one projection.

    Pairing already leaves one row per item (its earliest usable fetches), so
    the three flat tables line up one-to-one and no join is needed.
    ``src_fetched_at, src_fetch_id`` (the chosen store fetch) define catalog order.
    """
    p = parsed_payloads(pairs)
    return p.select(*item_columns(), *description_columns(), *media_columns(),
                    F.col("store_fetched_at").alias("src_fetched_at"),
                    F.col("store_fetch_id").alias("src_fetch_id"))


def parse_release_date(col: Column, formats: list[str] | None = None) -> Column:
    """First format that parses the text; null when none does."""
    fmts = formats or DATE_FORMATS
    return F.coalesce(*[F.try_to_date(col, f) for f in fmts])


def price_category(price: Column) -> Column:
    """Right-closed price bands starting above -1; null outside (-1, 100000]."""
    expr = None
    for upper, label in PRICE_BANDS:
        cond = (price > -1) & (price <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def primary_genre(genres: Column) -> Column:
    """First ';' token of the genre text, trimmed."""
    return F.trim(F.substring_index(genres, ";", 1))


def clean_catalog(merged: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """De-duplicate, clean and score merged item rows into the cleaned catalog.

    Keeps every merged column and adds the derived ones.  ``popularity_score``
    needs the maximum total over the kept rows; it is a one-row aggregate
    broadcast back, so no shuffle of the catalog is needed for it.
    """
    def present(name: str) -> Column:
        # The flat tables travel as CSV, where '' reads back as missing.
        return F.when(F.col(name) != "", F.col(name))

    cleaned = (
        merged.where(present("name").isNotNull() & present("genres").isNotNull())
        .withColumn("price", F.coalesce(F.nanvl(F.col("price").try_cast("double"), F.lit(0.0)), F.lit(0.0)))
        .withColumn("average_playtime", F.coalesce(F.col("average_playtime").try_cast("bigint"), F.lit(0).cast("bigint")))
        .withColumn("median_playtime", F.coalesce(F.col("median_playtime").try_cast("bigint"), F.lit(0).cast("bigint")))
        .withColumn("positive_ratings", F.coalesce(F.col("positive_ratings").try_cast("bigint"), F.lit(0).cast("bigint")))
        .withColumn("negative_ratings", F.coalesce(F.col("negative_ratings").try_cast("bigint"), F.lit(0).cast("bigint")))
        .fillna("", subset=["detailed_description", "about_the_game", "short_description"])
        .withColumn("total_ratings", F.col("positive_ratings") + F.col("negative_ratings"))
        .withColumn("rating_score", F.when(F.col("total_ratings") > 0,
                                           F.col("positive_ratings") / F.col("total_ratings") * 100.0)
                    .otherwise(F.lit(0.0)))
        .where((F.col("total_ratings") > 10) | (F.col("total_ratings") == 0))
    )
    # Materialised once: both the maximum and the scored rows read it, and
    # re-deriving it would parse every payload twice.
    cleaned = cut_lineage(cleaned)
    max_total = cleaned.agg(F.max("total_ratings").alias("_max_total"))
    scored = (
        cleaned.crossJoin(F.broadcast(max_total))
        .withColumn("popularity_score",
                    F.when(F.col("_max_total") > 0, F.col("total_ratings") / F.col("_max_total") * 100.0)
                    .otherwise(F.lit(0.0)))
        .drop("_max_total")
        .withColumn("quality_score", F.lit(0.6) * F.col("rating_score") + F.lit(0.4) * F.col("popularity_score"))
        .withColumn("release_text", F.col("release_date"))
        .withColumn("release_date", parse_release_date(F.col("release_text")))
        .withColumn("game_age_days", F.coalesce(F.datediff(F.lit(as_of), F.col("release_date")), F.lit(0)))
        .withColumn("primary_genre", primary_genre(F.col("genres")))
        .withColumn("price_category", price_category(F.col("price")))
    )
    return scored


def build_catalog(store_payloads: DataFrame, stats_payloads: DataFrame,
                  as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned catalog (all working columns) from the landed payload tables."""
    return clean_catalog(merge_catalog(unwrap_payloads(store_payloads, stats_payloads)), as_of)


def eligible_catalog(catalog: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Cleaned rows with ``total_ratings >= min_ratings``: what every recommender ranks."""
    return catalog.where(F.col("total_ratings") >= min_ratings)


def catalog_order(df: DataFrame) -> list[Column]:
    """Sort key of catalog order: earliest store fetch, then appid."""
    return [F.col("src_fetched_at"), F.col("src_fetch_id"), F.col("appid")]
