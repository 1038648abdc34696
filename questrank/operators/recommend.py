"""Recommenders over request tables: candidates, context re-ranking and preference scoring.

Requests are rows, so one job serves every request:

* Seed items are de-duplicated before any similarity work; each distinct
  seed's hybrid list is computed once (tiled, see ``similarity``) and joined
  back to the requests that name it, so a seed shared by many requests (a
  hot key) costs one list, not one per request.
* Context re-ranking is one projection over (request, candidate) rows
  followed by a grouped top-n with a per-task group limit.
* The preference scorer reads items by falling quality and stops for each
  request where no better one can follow (see ``preferences``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import context as C
from ..functions import rules as R
from ..session import cut_lineage
from . import preferences
from .devices import compatibility_score, item_hardware, with_device_defaults
from .ranking import recommend_popular
from .similarity import hybrid_top_k
from .util import join_in_blocks, score_key, top_n


def seed_lists(seeds: DataFrame, vectors: DataFrame, catalog: DataFrame, k: int,
               wc: float = 0.7, wq: float = 0.3) -> DataFrame:
    """Hybrid top-k of each distinct eligible seed: ``seed, rank, appid, hybrid_score, content_score, quality_norm``."""
    distinct = seeds.select(F.col("seed").alias("qid")).where(F.col("qid").isNotNull()).distinct().join(
        catalog.select(F.col("appid").alias("qid")), "qid", "left_semi")
    res = hybrid_top_k(distinct, vectors, catalog, k, wc, wq)
    return res.select(F.col("qid").alias("seed"), "rank", "appid", "hybrid_score", "content_score", "quality_norm")


def last_selections(requests: DataFrame, last: int = 5) -> DataFrame:
    """``request_id, pos, seed``: the last ``last`` entries of each request's selection list (repeats kept)."""
    sel = requests.where(F.size("selected") > 0).select("request_id", F.posexplode("selected").alias("pos", "seed"))
    sizes = requests.select("request_id", F.size("selected").alias("n"))
    return sel.join(sizes, "request_id").where(F.col("pos") >= F.col("n") - last).select("request_id", "pos", "seed")


def multi_seed(requests: DataFrame, lists: DataFrame, catalog: DataFrame, n: int = 10, last: int = 5) -> DataFrame:
    """Merge the hybrid top 2n of a request's last selections into one candidate list.

    Every selected item is removed; per candidate the score is the mean
    hybrid score over the seeds that returned it and ``recommendation_count``
    the number of such seeds.  Not cut to n.
    """
    seeds = last_selections(requests, last)
    top = lists.where(F.col("rank") <= 2 * n).select("seed", "appid", "hybrid_score")
    cands = seeds.join(top, "seed")
    chosen = requests.select("request_id", F.explode("selected").alias("appid")).where(F.col("appid").isNotNull())
    kept = cands.join(chosen.distinct(), ["request_id", "appid"], "left_anti")
    return kept.groupBy("request_id", "appid").agg(
        F.avg("hybrid_score").alias("score"), F.count(F.lit(1)).alias("recommendation_count"))


def route_candidates(requests: DataFrame, vectors: DataFrame, catalog: DataFrame, n: int = 10,
                     lists: DataFrame | None = None) -> DataFrame:
    """Per request the candidates context re-ranking starts from, and which branch made them.

    A request with an eligible seed takes that seed's hybrid top 3n; else one
    whose selection list holds an eligible item takes the merged multi-seed
    candidates; else the 3n most popular items (base score on the 0-100
    quality scale).
    """
    eligible_ids = catalog.select(F.col("appid").alias("seed"))
    req = requests.select("request_id", "seed", "selected")
    seed_ok = eligible_ids.withColumn("seed_ok", F.lit(True))
    sel_ok = (req.select("request_id", F.explode("selected").alias("seed"))
              .join(eligible_ids, "seed", "left_semi").select("request_id").distinct()
              .withColumn("sel_ok", F.lit(True)))
    routed = req.join(seed_ok, "seed", "left").join(sel_ok, "request_id", "left").select(
        "request_id", "seed", "selected",
        F.when(F.col("seed_ok"), F.lit("seed")).when(F.col("sel_ok"), F.lit("selection"))
        .otherwise(F.lit("popular")).alias("route"))
    seeded = routed.where(F.col("route") == "seed")
    selecting = routed.where(F.col("route") == "selection")
    popular_req = routed.where(F.col("route") == "popular")

    if lists is None:
        seeds = seeded.select("seed").unionByName(last_selections(selecting).select("seed"))
        # Read by two joins and their size checks: computed once and kept in the shared folder.
        lists = cut_lineage(seed_lists(seeds, vectors, catalog, 3 * n))
    seed_rows = seeded.select("request_id", "seed").join(
        lists.select("seed", "appid", "hybrid_score"), "seed").select(
        "request_id", "appid", F.col("hybrid_score").alias("base_score"),
        F.lit(1).cast("bigint").alias("recommendation_count"), F.lit("seed").alias("route"))
    multi = multi_seed(selecting, lists, catalog, n).select(
        "request_id", "appid", F.col("score").alias("base_score"), "recommendation_count",
        F.lit("selection").alias("route"))
    # The popular list is 3n rows by construction, so broadcasting it is bounded.
    popular = recommend_popular(catalog, 3 * n).select("appid", F.col("quality_score").alias("base_score"))
    pop_rows = popular_req.select("request_id").crossJoin(F.broadcast(popular)).select(
        "request_id", "appid", "base_score", F.lit(1).cast("bigint").alias("recommendation_count"),
        F.lit("popular").alias("route"))
    return seed_rows.unionByName(multi).unionByName(pop_rows)


def context_columns(requests: DataFrame) -> DataFrame:
    """Per request: weights, effective daypart, location, weather, mood and defaulted device."""
    w = C.context_weights(F.col("weights"))
    dev = F.when(F.col("device").isNotNull(), F.struct(*with_device_defaults(F.col("device"))))
    return requests.select(
        "request_id", w["content"].alias("w_content"), w["time"].alias("w_time"),
        C.serving_daypart(F.col("time_of_day")).alias("daypart"),
        F.coalesce("location", F.lit(R.DEFAULT_LOCATION)).alias("location"),
        F.coalesce("weather", F.lit(R.DEFAULT_WEATHER)).alias("weather"),
        F.coalesce("mood", F.lit(R.DEFAULT_MOOD)).alias("mood"), dev.alias("dev"))


def in_context_scores(candidates: DataFrame, requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Multiplicative context score of every (request, candidate) row, with its factors."""
    ctx = context_columns(requests)
    items = item_hardware(catalog).join(catalog.select("appid", "genres", "quality_score"), "appid")
    rows = candidates.join(ctx, "request_id").join(items, "appid")
    genres = F.col("genres")
    dev_cols = rows.select(
        "*", *[F.col("dev")[f].alias(f) for f in ["device_type", "cpu_tier", "gpu_tier", "ram_gb", "storage_gb",
                                                   "storage_type", "has_dedicated_gpu", "vr_capable"]])
    compat = F.when(F.col("dev").isNotNull(), compatibility_score().cast("double")).otherwise(F.lit(100.0))
    scored = dev_cols.select(
        "request_id", "appid", "base_score", "recommendation_count", "genres", "quality_score", "daypart", "location", "weather", "mood",
        "w_content", "w_time", F.col("dev").isNotNull().alias("has_device"),
        compat.alias("compatibility_score"),
        C.time_factor(genres, F.col("daypart")).alias("time_factor"),
        C.location_factor(genres, F.col("location")).alias("location_factor"),
        C.weather_factor(genres, F.col("weather")).alias("weather_factor"),
        C.mood_factor(genres, F.col("mood")).alias("mood_factor"))
    score = (F.col("base_score") * (F.col("w_content") / F.lit(0.35))
             * F.when(F.col("has_device"), F.lit(0.5) + F.lit(0.5) * F.col("compatibility_score") / 100.0)
             .otherwise(F.lit(1.0))
             * F.col("time_factor") * F.col("w_time") * F.lit(10.0)
             * F.col("location_factor") * F.col("weather_factor") * F.col("mood_factor")
             * F.when(F.col("recommendation_count") > 1, F.lit(1.0) + F.lit(0.1) * F.col("recommendation_count"))
             .otherwise(F.lit(1.0)))
    return scored.withColumn("score", score)


def recommend_in_context(candidates: DataFrame, requests: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Top n per request of the context-scored candidates (ties by appid)."""
    scored = in_context_scores(candidates, requests, catalog)
    ranked = top_n(scored, ["request_id"], [F.desc(score_key(F.col("score"))), F.col("appid")], n)
    return ranked.select("request_id", F.col("rank").cast("int").alias("rank"), "appid", "score",
                         "compatibility_score", "time_factor", "location_factor", "weather_factor", "mood_factor",
                         "genres", "quality_score", "daypart", "location", "weather", "mood", "has_device")


def explain(recs: DataFrame) -> DataFrame:
    """Say of each context recommendation which settings of its request raised it most, and how well it runs."""
    factors = {"the %s": ("time_factor", "daypart"), "your place (%s)": ("location_factor", "location"),
               "%s weather": ("weather_factor", "weather"), "being %s": ("mood_factor", "mood")}
    reason = C.explanation({phrase: (F.col(factor), F.col(setting)) for phrase, (factor, setting) in factors.items()},
                           F.when(F.col("has_device"), F.col("compatibility_score")))
    return recs.select("request_id", "rank", "appid", reason.alias("explanation"))


def playtime_class(playtime: Column) -> Column:
    """'short', 'medium' or 'long' exactly; anything else applies no playtime filter."""
    return F.when(playtime.isin("short", "medium", "long"), playtime).otherwise(F.lit("any"))


def preference_key(requests: DataFrame) -> DataFrame:
    """Requests with their filter key: price bounds (nulls 0 and 1000) and playtime class."""
    return requests.select(
        "*", F.coalesce("min_price", F.lit(0.0)).alias("lo"), F.coalesce("max_price", F.lit(1000.0)).alias("hi"),
        playtime_class(F.col("playtime")).alias("pt"))


def _keeps(price: Column, playtime: Column) -> Column:
    pt = F.col("pt")
    play_ok = (F.when(pt == "short", playtime <= 60).when(pt == "medium", (playtime > 60) & (playtime <= 300))
               .when(pt == "long", playtime > 300).otherwise(F.lit(True)))
    return (price >= F.col("lo")) & (price <= F.col("hi")) & play_ok


def filter_by_preferences(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``request_id, appid`` of every eligible item inside each request's price and playtime filter."""
    req = preference_key(requests).select("request_id", "lo", "hi", "pt")
    items = catalog.select("appid", "price", "average_playtime")
    kept = join_in_blocks(req, items, "request_id", "appid", _keeps(F.col("price"), F.col("average_playtime")))
    return kept.select("request_id", "appid")


def recommend_by_preferences(requests: DataFrame, vectors: DataFrame, catalog: DataFrame, n: int = 10,
                             seen: DataFrame | None = None) -> DataFrame:
    """Additive preference score per request over its filtered items; top n.

    ``0.4 * scaled quality + 0.3 * cosine to an eligible seed + 0.1 per
    favourite genre + 0.05 per daypart genre + 0.05 weekend long play - 0.5
    if the request's user has ``seen`` (user_id, appid) the item``.  Guests,
    requests without a ``user_id``, have seen nothing.  ``seen`` is a bounded
    list for each user.
    """
    asked = preference_key(requests)
    if seen is not None:
        lists = seen.groupBy("user_id").agg(F.collect_list("appid").alias("seen"))
        asked = asked.join(lists, "user_id", "left")
    else:
        asked = asked.withColumn("seen", F.lit(None).cast("array<long>"))
    return preferences.recommend_by_preferences(asked, vectors, catalog, n)
