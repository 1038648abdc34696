"""Bulk parsing of landed store and statistics payloads into flat tables.

Each item has a store detail envelope ``{"<appid>": {"success", "data"}}``
and a usage statistics object.  ``unwrap_payloads`` keeps the earliest usable
fetch of each side and pairs them; the ``extract_*`` functions turn the pair
into the six flat catalog tables.  All parsing is JSON-to-column work inside
the scan stage; the only shuffle is the per-item earliest-fetch aggregation,
which combines map-side so a much re-fetched item never piles up in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (STRICT, as_long, clean_text, compact_object, is_true, joined_descriptions,
                              joined_list, json_list, json_raw, normalize_tag, text_or_empty)

# Fields of the store ``data`` object that the flat tables read.
STORE_FIELDS = [
    "name", "steam_appid", "required_age", "is_free", "detailed_description", "about_the_game",
    "short_description", "supported_languages", "header_image", "background", "website",
    "developers", "publishers", "platforms", "categories", "genres", "price_overview",
    "release_date", "achievements", "screenshots", "movies", "pc_requirements",
    "mac_requirements", "linux_requirements", "support_info",
]

# Those of them, and of the statistics object, whose JSON type decides how they are read.
STORE_TYPED = {"name", "detailed_description", "about_the_game", "short_description", "supported_languages",
               "header_image", "background", "website"}
STATS_TYPED = {"positive", "negative", "average_forever", "median_forever", "owners"}

# Fields of the statistics object that the flat tables read.
STATS_FIELDS = ["positive", "negative", "average_forever", "median_forever", "owners", "tags"]


def ends_as_object(body: Column) -> Column:
    """Whether nothing but white space follows the last closing brace; the parser stops there and doesn't look on."""
    return F.rtrim(F.translate(body, "\t\r\n", "   ")).endswith("}")


def usable_store(store_payloads: DataFrame) -> DataFrame:
    """Store rows whose envelope is keyed by their own id with success true and object data.

    Returns ``appid, fetch_id, fetched_at, data`` with ``data`` as compact JSON text.
    """
    # One parse: the envelope as a map from key to (success, raw data text).
    env = F.from_json("body", "map<string,struct<success:boolean,data:string>>", STRICT)
    inner = F.try_element_at(env, F.col("appid").cast("string"))
    return (
        store_payloads.where(ends_as_object(F.col("body")))
        .select("appid", "fetch_id", "fetched_at", inner.alias("m"))
        .where(F.col("m.success") & F.col("m.data").startswith("{"))
        .select("appid", "fetch_id", "fetched_at", F.col("m.data").alias("data"))
    )


def usable_stats(stats_payloads: DataFrame) -> DataFrame:
    """Statistics rows whose body is a JSON object, with compact JSON text."""
    return (
        stats_payloads.select("appid", "fetch_id", "fetched_at", compact_object(F.col("body")).alias("stats"))
        .where(F.col("stats").isNotNull())
    )


def _fetched(df: DataFrame, payload: str, prefix: str, choose: Callable[[Column], Column] = F.min) -> DataFrame:
    """Per appid the row with the smallest (or, by ``F.max``, largest) (fetched_at, fetch_id); aggregates map-side."""
    best = choose(F.struct("fetched_at", "fetch_id", payload)).alias("b")
    return df.groupBy("appid").agg(best).select(
        "appid",
        F.col("b.fetch_id").alias(f"{prefix}_fetch_id"),
        F.col("b.fetched_at").alias(f"{prefix}_fetched_at"),
        F.col(f"b.{payload}").alias(payload),
    )


def unwrap_payloads(store_payloads: DataFrame, stats_payloads: DataFrame) -> DataFrame:
    """Pair each item's earliest usable store data with its earliest usable statistics.

    Items usable on one side only are dropped.  Columns: ``appid,
    store_fetch_id, store_fetched_at, stats_fetch_id, stats_fetched_at,
    data, stats``.
    """
    return pair_earliest(usable_store(store_payloads), usable_stats(stats_payloads))


def pair_earliest(store_rows: DataFrame, stats_rows: DataFrame) -> DataFrame:
    """Join the earliest usable store row and the earliest usable statistics row of each item."""
    return _fetched(store_rows, "data", "store").join(_fetched(stats_rows, "stats", "stats"), "appid")


def pair_latest(store_payloads: DataFrame, stats_payloads: DataFrame) -> DataFrame:
    """Pair each item's latest usable store data with its latest usable statistics."""
    store = _fetched(usable_store(store_payloads), "data", "store", F.max)
    return store.join(_fetched(usable_stats(stats_payloads), "stats", "stats", F.max), "appid")


def parsed_payloads(pairs: DataFrame) -> DataFrame:
    """Add ``d`` and ``s``: structs of the raw text of each store and statistics field."""
    return pairs.withColumn("d", json_raw(F.col("data"), STORE_FIELDS, STORE_TYPED)).withColumn(
        "s", json_raw(F.col("stats"), STATS_FIELDS, STATS_TYPED))


def _ensure_parsed(df: DataFrame) -> DataFrame:
    return df if "d" in df.columns else parsed_payloads(df)


ITEM_NAMES = ["appid", "name", "release_date", "english", "developer", "publisher", "platforms", "required_age", "categories",
              "genres", "steamspy_tags", "achievements", "positive_ratings", "negative_ratings", "average_playtime",
              "median_playtime", "owners", "price"]


def item_columns() -> list[Column]:
    """Columns of the 18-column item table over a parsed payload pair."""
    d, s = F.col("d"), F.col("s")
    # In a map, one value of another type would make all of it null; in a struct, only its own field.
    platforms = F.from_json(d["platforms"], "map<string,variant>")
    release = F.from_json(d["release_date"], "struct<coming_soon:boolean,date:variant>")
    price_final = F.from_json(d["price_overview"], "struct<final:double>")["final"]
    tags = F.from_json(s["tags"], "map<string,string>")
    return [
        F.col("appid"),
        text_or_empty(d["name"]).alias("name"),
        F.when(release["coming_soon"], F.lit("")).otherwise(text_or_empty(release["date"])).alias("release_date"),
        F.when(F.instr(F.lower(text_or_empty(d["supported_languages"])), "english") > 0, 1).otherwise(0).alias("english"),
        joined_list(d["developers"]).alias("developer"),
        joined_list(d["publishers"]).alias("publisher"),
        F.coalesce(F.array_join(F.map_keys(F.map_filter(platforms, lambda k, v: is_true(v))), ";"),
                   F.lit("")).alias("platforms"),
        F.coalesce(d["required_age"].try_cast("int"), F.lit(0)).alias("required_age"),
        joined_descriptions(d["categories"]).alias("categories"),
        joined_descriptions(d["genres"]).alias("genres"),
        F.coalesce(F.array_join(F.map_keys(tags), ";"), F.lit("")).alias("steamspy_tags"),
        as_long(F.from_json(d["achievements"], "struct<total:variant>")["total"]).alias("achievements"),
        as_long(s["positive"], quoted=True).alias("positive_ratings"),
        as_long(s["negative"], quoted=True).alias("negative_ratings"),
        as_long(s["average_forever"], quoted=True).alias("average_playtime"),
        as_long(s["median_forever"], quoted=True).alias("median_playtime"),
        text_or_empty(s["owners"]).alias("owners"),
        F.coalesce(price_final / 100.0, F.lit(0.0)).alias("price"),
    ]


def extract_items(pairs: DataFrame) -> DataFrame:
    """The 18-column item table from paired payloads (one row per appid)."""
    return _ensure_parsed(pairs).select(*item_columns())


def description_columns() -> list[Column]:
    """The three cleaned description texts over a parsed payload pair."""
    return [
        clean_text(text_or_empty(F.col("d.detailed_description"))).alias("detailed_description"),
        clean_text(text_or_empty(F.col("d.about_the_game"))).alias("about_the_game"),
        clean_text(text_or_empty(F.col("d.short_description"))).alias("short_description"),
    ]


def extract_descriptions(pairs: DataFrame) -> DataFrame:
    """Three cleaned description texts per item (HTML kept, white space collapsed)."""
    return _ensure_parsed(pairs).select(F.col("appid").alias("steam_appid"), *description_columns())


def media_columns() -> list[Column]:
    """Header, background, screenshot thumbnails (empties kept) and 480p movie URLs (empties dropped)."""
    shots = F.from_json(json_list(F.col("d.screenshots")), "array<struct<path_thumbnail:string>>")
    movies = F.from_json(json_list(F.col("d.movies")), "array<struct<mp4:map<string,string>>>")
    movie_urls = F.filter(F.transform(movies, lambda m: m["mp4"]["480"]),
                          lambda u: u.isNotNull() & (u != ""))
    return [
        text_or_empty(F.col("d.header_image")).alias("header_image"),
        F.coalesce(F.array_join(F.transform(shots, lambda x: F.coalesce(x["path_thumbnail"], F.lit(""))), ";"),
                   F.lit("")).alias("screenshots"),
        text_or_empty(F.col("d.background")).alias("background"),
        F.coalesce(F.array_join(movie_urls, ";"), F.lit("")).alias("movies"),
    ]


def extract_media(pairs: DataFrame) -> DataFrame:
    """Media URLs per item: header, screenshots, background and 480p movies."""
    return _ensure_parsed(pairs).select(F.col("appid").alias("steam_appid"), *media_columns())


def display_media(pairs: DataFrame, screenshots: int = 9, videos: int = 2) -> DataFrame:
    """The pictures and videos an item's page shows, from the first elements of each list.

    A screenshot is its thumbnail or, without one, the full picture; a video is
    its 480-line WebM file or else the MP4 file.  Elements without a URL are left out.
    """
    p = _ensure_parsed(pairs)
    shots = F.from_json(json_list(F.col("d.screenshots")), "array<struct<path_thumbnail:string,path_full:string>>")
    movies = F.from_json(json_list(F.col("d.movies")), "array<struct<webm:map<string,string>,mp4:map<string,string>>>")
    shown = F.transform(F.slice(shots, 1, screenshots), lambda x: F.coalesce(x["path_thumbnail"], x["path_full"]))
    played = F.transform(F.slice(movies, 1, videos), lambda x: F.coalesce(F.nullif(x["webm"]["480"], F.lit("")), x["mp4"]["480"]))

    def urls(values: Column) -> Column:
        return F.coalesce(F.filter(values, lambda u: u.isNotNull() & (u != "")), F.array().cast("array<string>"))

    return p.select("appid", text_or_empty(F.col("d.header_image")).alias("header_image"),
                    text_or_empty(F.col("d.background")).alias("background"),
                    urls(shown).alias("screenshots"), urls(played).alias("videos"))


def _requirements_text(raw: Column) -> Column:
    m = F.from_json(raw, "map<string,string>")
    text = F.concat(F.lit("Minimum: "), F.coalesce(m["minimum"], F.lit("")),
                    F.lit("; Recommended: "), F.coalesce(m["recommended"], F.lit("")))
    return F.when(F.size(m) > 0, text).otherwise(F.lit(""))


def extract_requirements(pairs: DataFrame) -> DataFrame:
    """Per OS 'Minimum: ...; Recommended: ...' or '' when not a non-empty object."""
    p = _ensure_parsed(pairs)
    pc = F.from_json(F.col("d.pc_requirements"), "map<string,string>")
    return p.select(
        F.col("appid").alias("steam_appid"),
        _requirements_text(F.col("d.pc_requirements")).alias("pc_requirements"),
        _requirements_text(F.col("d.mac_requirements")).alias("mac_requirements"),
        _requirements_text(F.col("d.linux_requirements")).alias("linux_requirements"),
        F.coalesce(pc["minimum"], F.lit("")).alias("minimum"),
        F.coalesce(pc["recommended"], F.lit("")).alias("recommended"),
    )


def extract_support(pairs: DataFrame) -> DataFrame:
    """Website and support contacts; missing values become ''."""
    p = _ensure_parsed(pairs)
    info = F.from_json(F.col("d.support_info"), "struct<url:variant,email:variant>")
    return p.select(
        F.col("appid").alias("steam_appid"),
        text_or_empty(F.col("d.website")).alias("website"),
        text_or_empty(info["url"]).alias("support_url"),
        text_or_empty(info["email"]).alias("support_email"),
    )


def item_tag_names(pairs: DataFrame) -> DataFrame:
    """``appid, tags``: normalised tag names of the statistics ``tags`` object (empty if not an object)."""
    p = _ensure_parsed(pairs)
    names = F.map_keys(F.from_json(F.col("s.tags"), "map<string,string>"))
    return p.select("appid", F.coalesce(F.transform(names, normalize_tag),
                                        F.array().cast("array<string>")).alias("tags"))


def extract_tag_matrix(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Long-form 0/1 tag indicators: one row per item and vocabulary tag.

    The vocabulary is a small fixed table, broadcast to every task; the
    output is items x vocabulary rows by definition, produced without a shuffle.
    """
    tags = item_tag_names(pairs)
    vocab = F.broadcast(vocabulary.select("tag").distinct())
    return tags.crossJoin(vocab).select(
        "appid", "tag", F.array_contains("tags", F.col("tag")).cast("int").alias("flag"))
