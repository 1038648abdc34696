"""Per-user history state derived from the append-only interaction log.

Every user's history (recent views, selections, ratings, searches, clicks
and favourite genres) is computed for all users at once:

* Order-free state (latest view per item, latest rating, last clear) is a
  grouped aggregation that combines map-side, so a very active user or a hot
  item never piles up rows in one task.
* Bounded "latest n" lists use ``row_number() <= n`` windows, which Spark
  plans with a per-task group limit before the shuffle.
* The two order-dependent lists (selections with eviction, favourite genres
  with eviction and resets) are folds.  Their input is first cut to the
  events after each user's last reset, then the log is hash-partitioned by
  user, sorted, and folded in a streaming pass with bounded state per user:
  no user's events are ever gathered into one row, one group or the driver.

Events are ordered by ``(ts, event_id)``; rows repeated with the same
``event_id`` count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.context import event_context
from .util import top_n

CLEARABLE = ["view", "search", "click"]


def _order() -> F.Column:
    return F.struct("ts", "event_id")


def distinct_events(interactions: DataFrame) -> DataFrame:
    """One row per ``event_id`` (repeated deliveries are identical copies)."""
    return interactions.dropDuplicates(["event_id"])


def last_event_of(events: DataFrame, action: str, alias: str) -> DataFrame:
    """``user_id, <alias>``: each user's latest ``(ts, event_id)`` of one action (a map-side combined max)."""
    return events.where(F.col("action") == action).groupBy("user_id").agg(F.max(_order()).alias(alias))


def retained_events(interactions: DataFrame) -> DataFrame:
    """Events that survive history clears: a clear drops the user's earlier views, searches and clicks.

    Selections, ratings and favourite settings are never removed; the clear
    events themselves are not returned.  The latest clear per user is one
    small aggregate joined back on ``user_id``.
    """
    events = distinct_events(interactions)
    clears = last_event_of(events, "clear_history", "last_clear")
    joined = events.join(clears, "user_id", "left")
    erased = F.col("action").isin(*CLEARABLE) & F.col("last_clear").isNotNull() & (_order() < F.col("last_clear"))
    return joined.where((F.col("action") != "clear_history") & ~erased).drop("last_clear")


def recent_views(interactions: DataFrame, cap: int = 50, retained: DataFrame | None = None) -> DataFrame:
    """Per user the ``cap`` most recently viewed items, newest first, as seen at their latest view."""
    ev = retained if retained is not None else retained_events(interactions)
    views = ev.where((F.col("action") == "view") & F.col("appid").isNotNull())
    latest = views.groupBy("user_id", "appid").agg(
        F.max_by(F.struct("ts", "event_id", "name", "genres", "price"), _order()).alias("v"))
    flat = latest.select("user_id", "appid", "v.*")
    ranked = top_n(flat, ["user_id"], [F.desc("ts"), F.desc("event_id")], cap)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "appid", "ts", "name", "genres",
                         "price")


def latest_ratings(interactions: DataFrame) -> DataFrame:
    """Each user's current rating per item, clamped to [1, 5]; the latest rate event wins."""
    rates = distinct_events(interactions).where(
        (F.col("action") == "rate") & F.col("appid").isNotNull() & F.col("rating").isNotNull())
    latest = rates.groupBy("user_id", "appid").agg(
        F.max_by(F.struct("rating", "ts"), _order()).alias("r"))
    rating = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("r.rating")))
    return latest.select("user_id", "appid", rating.alias("rating"), F.col("r.ts").alias("ts")).withColumn(
        "highly_rated", F.col("rating") >= 4)


def search_history(interactions: DataFrame, cap: int = 50, retained: DataFrame | None = None) -> DataFrame:
    """Per user the ``cap`` latest retained searches, newest first, without immediate repeats."""
    ev = retained if retained is not None else retained_events(interactions)
    searches = ev.where((F.col("action") == "search") & F.col("query").isNotNull()).select(
        "user_id", "ts", "event_id", "query")
    w = Window.partitionBy("user_id").orderBy("ts", "event_id")
    kept = searches.withColumn("prev", F.lag("query").over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("query")))
    ranked = top_n(kept, ["user_id"], [F.desc("ts"), F.desc("event_id")], cap)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "query", "ts")


def recommendation_clicks(interactions: DataFrame, cap: int = 100, retained: DataFrame | None = None) -> DataFrame:
    """Per user the ``cap`` latest retained clicks on recommended items, newest first."""
    ev = retained if retained is not None else retained_events(interactions)
    clicks = ev.where(F.col("action") == "click")
    ranked = top_n(clicks, ["user_id"], [F.desc("ts"), F.desc("event_id")], cap)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "source_appid",
                         F.col("appid").alias("clicked_appid"), "ts")


def _after_last(events: DataFrame, reset_action: str, kinds: list[str]) -> DataFrame:
    """Events of ``kinds`` after each user's latest ``reset_action`` event (the reset itself included)."""
    resets = last_event_of(events, reset_action, "last_reset")
    rel = events.where(F.col("action").isin(*kinds, reset_action)).join(resets, "user_id", "left")
    return rel.where(F.col("last_reset").isNull() | (_order() >= F.col("last_reset"))).drop("last_reset")


def _sorted_by_user(df: DataFrame) -> DataFrame:
    return df.repartition("user_id").sortWithinPartitions("user_id", "ts", "event_id")


def _fold_selections(cap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, items = None, []
        out_u, out_p, out_a = [], [], []

        def flush():
            for i, a in enumerate(items, 1):
                out_u.append(user)
                out_p.append(i)
                out_a.append(a)

        for b in batches:
            for u, action, appid in zip(b["user_id"].tolist(), b["action"].tolist(), b["appid"].tolist()):
                if u != user:
                    if user is not None:
                        flush()
                    user, items = u, []
                if action == "clear_selected":
                    items = []
                elif appid is None or appid != appid:
                    continue
                elif action == "select":
                    if appid in items:
                        items.remove(appid)
                    items.append(appid)
                    if len(items) > cap:
                        items = items[len(items) - cap:]
                elif action == "unselect" and appid in items:
                    items.remove(appid)
            if len(out_u) > 10000:
                yield pd.DataFrame({"user_id": out_u, "pos": out_p, "appid": out_a})
                out_u, out_p, out_a = [], [], []
        if user is not None:
            flush()
        yield pd.DataFrame({"user_id": pd.Series(out_u, dtype="int64"), "pos": pd.Series(out_p, dtype="int32"),
                            "appid": pd.Series(out_a, dtype="int64")})
    return run


def _selection_events(interactions: DataFrame) -> DataFrame:
    """Distinct select/unselect/clear events after each user's last clear (the clear included)."""
    events = distinct_events(interactions).where(F.col("action").isin("select", "unselect", "clear_selected"))
    return _after_last(events, "clear_selected", ["select", "unselect"]).where(
        (F.col("action") == "clear_selected") | F.col("appid").isNotNull())


def selected_items_fold(interactions: DataFrame, cap: int = 20) -> DataFrame:
    """Selection lists by replaying each user's events in order (a sorted streaming pass per user)."""
    rel = _selection_events(interactions).select(
        "user_id", "ts", "event_id", "action", F.coalesce("appid", F.lit(0)).cast("long").alias("appid"))
    return _sorted_by_user(rel).mapInPandas(_fold_selections(cap), "user_id long, pos int, appid long")


def selected_items(interactions: DataFrame, cap: int = 20) -> DataFrame:
    """Each user's current selection list (``pos`` 1 = oldest), computed without replaying events.

    select moves the item to the end and keeps the last ``cap`` items;
    unselect removes it; clear_selected empties the list.  Only events after
    the user's last clear matter.  The list is then a suffix, by last select
    time, of the candidates (items whose last event is a select), so only
    the ``cap`` newest candidates can remain.  Candidate x selected at t
    survives unless at some later event the number of items selected since
    t and still selected (x included) exceeds ``cap``: that count is a
    running sum per (user, candidate) whose steps come from each event's
    previous event on the same item.  Everything is joins, aggregates and
    windows keyed by user and item, with at most ``cap`` rows per event.
    """
    ev = _selection_events(interactions).where(F.col("action") != "clear_selected").select(
        "user_id", "appid", "action", _order().alias("o"))
    last = ev.groupBy("user_id", "appid").agg(F.max_by("action", "o").alias("last_action"), F.max("o").alias("t"))
    cands = top_n(last.where(F.col("last_action") == "select"), ["user_id"], [F.desc("t")], cap, "crank").select(
        "user_id", F.col("appid").alias("cand"), "t")
    floor = cands.groupBy("user_id").agg(F.min("t").alias("t_min"))
    w_item = Window.partitionBy("user_id", "appid").orderBy("o")
    # Events before t_min still decide the previous event of an item, so the lag runs over all of them.
    steps = (ev.join(floor, "user_id").withColumn("prev_action", F.lag("action").over(w_item))
             .withColumn("prev_o", F.lag("o").over(w_item)).where(F.col("o") >= F.col("t_min"))
             .select("user_id", "appid", "action", "o", "prev_action", "prev_o"))
    live_before = (F.col("prev_action") == "select") & (F.col("prev_o") >= F.col("t"))
    delta = (F.when(F.col("action") == "select", F.when(live_before, 0).otherwise(1))
             .otherwise(F.when(live_before, -1).otherwise(0)))
    per_cand = steps.join(cands, "user_id").where(F.col("o") >= F.col("t")).select(
        "user_id", "cand", "t", "o", delta.alias("d"))
    w_run = Window.partitionBy("user_id", "cand").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    peaks = per_cand.withColumn("n", F.sum("d").over(w_run)).groupBy("user_id", "cand", "t").agg(
        F.max("n").alias("peak"))
    kept = peaks.where(F.col("peak") <= cap)
    ranked = top_n(kept, ["user_id"], [F.col("t")], None, "pos")
    return ranked.select("user_id", F.col("pos").cast("int").alias("pos"), F.col("cand").alias("appid"))


def _fold_favorites(cap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, fav = None, []
        out_u, out_p, out_g = [], [], []

        def flush():
            for i, g in enumerate(fav, 1):
                out_u.append(user)
                out_p.append(i)
                out_g.append(g)

        for b in batches:
            for u, action, genres in zip(b["user_id"].tolist(), b["action"].tolist(), b["genres"].tolist()):
                if u != user:
                    if user is not None:
                        flush()
                    user, fav = u, []
                if action == "set_favorites":
                    fav = genres.split(";")[:cap] if genres else []
                elif action == "view":
                    # Trimmed, non-empty ';' tokens of the viewed item's genres.
                    tokens = [t.strip() for t in genres.split(";") if t.strip()] if genres else []
                    for g in tokens:
                        if g not in fav:
                            fav.append(g)
                    if len(fav) > cap:
                        fav = fav[len(fav) - cap:]
            if len(out_u) > 10000:
                yield pd.DataFrame({"user_id": out_u, "pos": out_p, "genre": out_g})
                out_u, out_p, out_g = [], [], []
        if user is not None:
            flush()
        yield pd.DataFrame({"user_id": pd.Series(out_u, dtype="int64"), "pos": pd.Series(out_p, dtype="int32"),
                            "genre": pd.Series(out_g, dtype="object")})
    return run


def favorite_genres(interactions: DataFrame, cap: int = 10) -> DataFrame:
    """Each user's favourite genres (``pos`` 1 first): grown from views, replaced by explicit settings.

    A view appends each trimmed token not already listed, then keeps the last
    ``cap``; set_favorites replaces the list with its first ``cap`` names.
    History clears do not apply.  Only events from the user's last explicit
    setting on are folded.
    """
    events = distinct_events(interactions).where(F.col("action").isin("view", "set_favorites"))
    rel = _after_last(events, "set_favorites", ["view"]).select("user_id", "ts", "event_id", "action", "genres")
    return _sorted_by_user(rel).mapInPandas(_fold_favorites(cap), "user_id long, pos int, genre string")


def interaction_context(interactions: DataFrame) -> DataFrame:
    """Event-time context of every distinct event: daypart, hour, weekday (Monday 0), weekend."""
    ctx = event_context(F.col("ts"))
    return distinct_events(interactions).select(
        "event_id", ctx["time_of_day"].alias("time_of_day"), ctx["hour"].alias("hour"),
        ctx["day_of_week"].alias("day_of_week"), ctx["is_weekend"].alias("is_weekend"))


def user_top_genres(views: DataFrame, n: int = 5) -> DataFrame:
    """Per user the n most frequent genre tokens of recent views; ties to the first seen newest-first."""
    tokens = views.select("user_id", "rank", F.posexplode(F.split(F.coalesce("genres", F.lit("")), ";"))
                          .alias("p", "genre")).withColumn("genre", F.trim("genre")).where(F.col("genre") != "")
    counts = tokens.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("count"), F.min(F.struct("rank", "p")).alias("first"))
    ranked = top_n(counts, ["user_id"], [F.desc("count"), F.col("first")], n)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "genre", "count")


def user_analytics(interactions: DataFrame, views: DataFrame, selections: DataFrame, searches: DataFrame,
                   clicks: DataFrame, ratings: DataFrame, favorites: DataFrame) -> DataFrame:
    """Per user: sizes of each history list, mean rating and mean viewed price (2 decimals, 0 if none).

    Each list is reduced to one row per user before the joins, so every join
    is one-to-one on ``user_id``.
    """
    users = interactions.select("user_id").distinct()

    def counted(df: DataFrame, name: str, extra=None) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias(name)] + (extra or [])
        return df.groupBy("user_id").agg(*aggs)

    out = (users
           .join(counted(views, "total_views", [F.avg("price").alias("_price")]), "user_id", "left")
           .join(counted(selections, "total_selected"), "user_id", "left")
           .join(counted(searches, "total_searches"), "user_id", "left")
           .join(counted(clicks, "total_clicks"), "user_id", "left")
           .join(counted(ratings, "total_ratings", [F.avg("rating").alias("_rating")]), "user_id", "left")
           .join(counted(favorites, "favorite_count"), "user_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "user_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["total_views", "total_selected", "total_searches",
                                                         "total_clicks", "total_ratings"]],
        F.coalesce(F.bround("_rating", 2), F.lit(0.0)).alias("avg_rating"),
        F.coalesce(F.bround("_price", 2), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.col("favorite_count"), zero).alias("favorite_count"))


def personalization_eligible(interactions: DataFrame, views: DataFrame, selections: DataFrame,
                             min_views: int = 3) -> DataFrame:
    """Users with at least one current selection or ``min_views`` retained recent views."""
    users = interactions.select("user_id").distinct()
    nv = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_views"))
    ns = selections.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_selected"))
    zero = F.lit(0).cast("bigint")
    out = users.join(ns, "user_id", "left").join(nv, "user_id", "left").select(
        "user_id", F.coalesce("n_selected", zero).alias("n_selected"), F.coalesce("n_views", zero).alias("n_views"))
    return out.where((F.col("n_selected") >= 1) | (F.col("n_views") >= min_views))


def user_counters(updates: DataFrame, users: DataFrame) -> DataFrame:
    """Per known user and exact counter name, the sum of increments (unknown users ignored)."""
    known = users.select("user_id").distinct()
    sums = updates.groupBy("user_id", "counter").agg(F.sum("delta").alias("total"))
    return sums.join(known, "user_id", "left_semi")


def session_stats(sessions: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Per user the number of finished sessions and their mean minutes (repeats once).

    ``previous`` (``user_id, total_sessions, avg_session_minutes``) merges as
    a count-weighted mean.
    """
    done = sessions.dropDuplicates(["session_id"]).where(F.col("ended_at").isNotNull())
    minutes = (F.unix_micros(F.col("ended_at").cast("timestamp")) -
               F.unix_micros(F.col("started_at").cast("timestamp"))) / F.lit(60_000_000.0)
    agg = done.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum(minutes).alias("m"))
    if previous is not None:
        prev = previous.select("user_id", F.col("total_sessions").alias("n"),
                               (F.col("avg_session_minutes") * F.col("total_sessions")).alias("m"))
        agg = agg.unionByName(prev).groupBy("user_id").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    return agg.select("user_id", F.col("n").cast("bigint").alias("total_sessions"),
                      (F.col("m") / F.col("n")).alias("avg_session_minutes"))
