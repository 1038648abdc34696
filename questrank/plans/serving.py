"""Serving jobs: similarity, hybrid, multi-seed, context and preference recommendations for all requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import recommend as rc
from ..operators import devices as dv
from ..operators import history as h
from ..operators.util import score_key, top_n
from ..functions.context import event_context
from ..functions.rules import DEVICE_DEFAULTS
from ..session import cut_lineage
from ..sources.tables import read_table
from .features import Features, supplied_features, tfidf_features
from .profiles import stored_profiles


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def candidates(spark: SparkSession, data_dir: str, f: Features | None = None, n: int = 10) -> DataFrame:
    f = f or tfidf_features(spark, data_dir)
    return rc.route_candidates(_requests(spark, data_dir), f.vectors, f.catalog, n)


def recommend_multi_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request with an eligible selection, merged hybrid candidates of its last five selections."""
    f = tfidf_features(spark, data_dir)
    req = _requests(spark, data_dir)
    seeds = rc.last_selections(req).select("seed")
    lists = cut_lineage(rc.seed_lists(seeds, f.vectors, f.catalog, 20))
    return rc.multi_seed(req, lists, f.catalog, 10)


def route_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates(spark, data_dir)


def in_context(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    f = tfidf_features(spark, data_dir)
    req = _requests(spark, data_dir)
    cands = cut_lineage(rc.route_candidates(req, f.vectors, f.catalog, n))
    return rc.recommend_in_context(cands, req, f.catalog, n)


def recommend_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_context(spark, data_dir).select(
        "request_id", "rank", "appid", "score", "compatibility_score", "time_factor", "location_factor",
        "weather_factor", "mood_factor")


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason text for each served context recommendation."""
    return rc.explain(in_context(spark, data_dir))


def device_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    f = tfidf_features(spark, data_dir)
    req = _requests(spark, data_dir)
    cands = rc.route_candidates(req, f.vectors, f.catalog, 10).select("request_id", "appid")
    pairs = cands.join(req.select("request_id", "device"), "request_id")
    return dv.device_compatibility(pairs, f.catalog)


def filter_by_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    f = tfidf_features(spark, data_dir)
    return rc.filter_by_preferences(_requests(spark, data_dir), f.catalog)


def recommend_by_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the ten items with the highest preference score; what its user has recently viewed comes later."""
    f = tfidf_features(spark, data_dir)
    views = h.recent_views(read_table(spark, data_dir, "interactions"))
    return rc.recommend_by_preferences(_requests(spark, data_dir), f.vectors, f.catalog, seen=views)


def history_requests(interactions: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """One preference request per user with history, seeded by the newest view.

    Favourites come from the favourite-genre fold; the daypart and weekend flag come from the context
    of the user's latest event; price range and playtime from ``profiles``
    (``user_id, min_price, max_price, preferred_playtime``) when given, else
    the stored-history defaults 0-100 and any.
    """
    views = h.recent_views(interactions)
    newest = views.where(F.col("rank") == 1).select("user_id", F.col("appid").alias("seed"))
    favs = h.favorite_genres(interactions).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "genre"))).alias("f")).select(
        "user_id", F.col("f.genre").alias("favorite_genres"))
    last = h.distinct_events(interactions).groupBy("user_id").agg(F.max("ts").alias("last_ts"))
    ctx = event_context(F.col("last_ts"))
    req = (newest.join(favs, "user_id", "left").join(last, "user_id", "left")
           .select(F.col("user_id").alias("request_id"), "user_id", "seed", "favorite_genres",
                   ctx["time_of_day"].alias("time_of_day"), ctx["is_weekend"].alias("is_weekend")))
    if profiles is not None:
        req = req.join(profiles.select("user_id", F.col("min_price"), F.col("max_price"),
                                       F.col("preferred_playtime").alias("playtime")), "user_id", "left")
    else:
        req = req.select("*", F.lit(0.0).alias("min_price"), F.lit(100.0).alias("max_price"),
                         F.lit("any").alias("playtime"))
    return req.withColumns({"min_price": F.coalesce("min_price", F.lit(0.0)),
                            "max_price": F.coalesce("max_price", F.lit(100.0))})


def recommend_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user with viewing history, preference-scored recommendations seeded by the newest view."""
    f = tfidf_features(spark, data_dir)
    ev = read_table(spark, data_dir, "interactions")
    req = history_requests(ev, stored_profiles(spark, data_dir))
    recs = rc.recommend_by_preferences(req, f.vectors, f.catalog, 10, seen=h.recent_views(ev))
    return recs.withColumnRenamed("request_id", "user_id")


def _users_with_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Eligible users as requests (``user_id, selected, device, favs``), all recent views and all selections.

    ``selected`` is the user's selection list, else the five oldest of their
    recent views; ``device`` is null for users without one.
    """
    ev = read_table(spark, data_dir, "interactions")
    views = cut_lineage(h.recent_views(ev).select("user_id", "appid", "rank"))
    sel = cut_lineage(h.selected_items(ev))
    elig = h.personalization_eligible(ev, views, sel).select("user_id")
    sel_list = sel.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("pos", "appid"))).alias("s")).select(
        "user_id", F.col("s.appid").alias("sel"))
    oldest = views.join(views.groupBy("user_id").agg(F.max("rank").alias("m")), "user_id").where(
        F.col("rank") > F.col("m") - 5)
    # At most five views per user, oldest first.
    old_list = oldest.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("rank")).alias("r"), "appid")))
                                             .alias("o")).select("user_id", F.col("o.appid").alias("old"))
    devices = dv.current_device(read_table(spark, data_dir, "devices")).select(
        "user_id", F.struct(*dv.DEVICE_FIELDS).alias("device"))
    favs = h.favorite_genres(ev).groupBy("user_id").agg(F.collect_list("genre").alias("favs"))
    users = (elig.join(sel_list, "user_id", "left").join(old_list, "user_id", "left")
             .join(devices, "user_id", "left").join(favs, "user_id", "left"))
    selected = F.when(F.size("sel") > 0, F.col("sel")).otherwise(F.col("old"))
    return cut_lineage(users.select("user_id", selected.alias("selected"), "device", "favs")), views, sel


def _as_requests(users: DataFrame, *request_id: str) -> DataFrame:
    """Users as context requests that leave open what ``users`` doesn't say."""
    open_fields = {"seed": "bigint", "time_of_day": "string", "location": "string", "weather": "string", "mood": "string",
                   "weights": "map<string,double>"}
    given = {"request_id": F.struct(*request_id) if len(request_id) > 1 else F.col(*request_id)}
    return users.withColumns(given | {name: F.lit(None).cast(kind) for name, kind in open_fields.items()
                                      if name not in users.columns})


def _by_taste(lists: DataFrame, seen: DataFrame, favs: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Drop what the user has seen, raise the score by a tenth for each favourite genre, and rank again."""
    g = F.lower(F.col("genres"))
    matches = F.coalesce(F.size(F.filter("favs", lambda x: F.instr(g, F.lower(x)) > 0)), F.lit(0))
    kept = lists.drop("rank").join(seen, ["user_id", "appid"], "left_anti").join(favs, "user_id", "left")
    boosted = kept.withColumn("score", F.col("score") * F.pow(F.lit(1.1), matches))
    ranked = top_n(boosted, keys, [F.desc(score_key(F.col("score"))), F.col("appid")], n)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "appid", "score")


def recommend_from_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Context re-ranked recommendations for every eligible user, from selections or oldest views.

    Viewed and selected items are removed after the cut, each favourite genre
    found in an item multiplies its score by 1.1, and the list is ranked again.
    """
    f = tfidf_features(spark, data_dir)
    users, views, sel = _users_with_history(spark, data_dir)
    req = _as_requests(users, "user_id")
    cands = cut_lineage(rc.route_candidates(req, f.vectors, f.catalog, n))
    top = rc.recommend_in_context(cands, req, f.catalog, n).withColumnRenamed("request_id", "user_id")
    seen = views.select("user_id", "appid").unionByName(sel.select("user_id", "appid")).distinct()
    return _by_taste(top, seen, users.select("user_id", "favs"), ["user_id"], n)


# What users who never named a device are taken to have.
UNKNOWN_DEVICE = {"ram_gb": 8, "storage_gb": 256, "has_dedicated_gpu": False}


def recommend_by_daypart(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A list for each part of the day for every eligible user, ready to serve at any hour.

    Candidates don't depend on the hour, so they are found once per user.
    Items among the user's recent views are dropped after the cut.
    """
    f = supplied_features(spark, data_dir)
    users, views, _ = _users_with_history(spark, data_dir)
    unknown = F.struct(*[F.lit(value).alias(name) for name, value in (DEVICE_DEFAULTS | UNKNOWN_DEVICE).items()
                         if name in dv.DEVICE_FIELDS])
    fields = [F.coalesce(F.col("device")[name], unknown[name]).alias(name) for name in dv.DEVICE_FIELDS]
    users = users.withColumn("device", F.struct(*fields))
    dayparts = F.explode(F.array(*[F.lit(part) for part in ("morning", "afternoon", "evening", "night")]))
    cands = cut_lineage(rc.route_candidates(_as_requests(users, "user_id"), f.vectors, f.catalog, n))
    hourly = cands.withColumn("time_of_day", dayparts).withColumn(
        "request_id", F.struct(F.col("request_id").alias("user_id"), "time_of_day")).drop("time_of_day")
    req = _as_requests(users.withColumn("time_of_day", dayparts), "user_id", "time_of_day")
    top = rc.recommend_in_context(hourly, req, f.catalog, n).select("request_id.*", "appid", "score", "genres", "rank")
    return _by_taste(top, views.select("user_id", "appid"), users.select("user_id", "favs"), ["user_id", "time_of_day"], n)
