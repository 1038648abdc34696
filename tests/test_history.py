"""Per-user history state on small hand-built event logs, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from questrank.operators import history as h
from questrank.plans import users

SCHEMA = ("event_id long, ts timestamp, user_id long, action string, appid long, source_appid long, query string, "
          "rating double, name string, genres string, price double")
T0 = dt.datetime(2024, 1, 1)


def _log(spark, events):
    """events: (user, action, appid, extra dict) in time order; event ids follow the order."""
    rows = []
    for i, (user, action, appid, extra) in enumerate(events):
        rows.append((i + 1, T0 + dt.timedelta(minutes=i), user, action, appid, extra.get("source"),
                     extra.get("query"), extra.get("rating"), extra.get("name"), extra.get("genres"),
                     extra.get("price")))
    return spark.createDataFrame(rows, SCHEMA)


def test_recent_views_latest_per_item(spark):
    log = _log(spark, [(1, "view", a, {}) for a in (1, 2, 1, 3)])
    got = [(r.rank, r.appid) for r in h.recent_views(log, cap=2).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 1)]


def test_selected_items_eviction_and_removal(spark):
    log = _log(spark, [(1, "select", 1, {}), (1, "select", 2, {}), (1, "select", 3, {}), (1, "unselect", 3, {})])
    assert [(r.pos, r.appid) for r in h.selected_items(log, cap=2).collect()] == [(1, 2)]


def test_selected_items_moves_and_clears(spark):
    log = _log(spark, [(1, "select", 1, {}), (1, "select", 2, {}), (1, "clear_selected", None, {}),
                       (1, "select", 5, {}), (1, "select", 6, {}), (1, "select", 5, {}), (1, "unselect", 9, {}),
                       (1, "select", None, {}), (2, "select", 7, {})])
    got = sorted((r.user_id, r.pos, r.appid) for r in h.selected_items(log, cap=20).collect())
    assert got == [(1, 1, 6), (1, 2, 5), (2, 1, 7)]


def test_search_history_drops_immediate_repeats(spark):
    log = _log(spark, [(1, "search", None, {"query": q}) for q in ("a", "a", "b", "a")])
    got = [r.query for r in h.search_history(log).orderBy("rank").collect()]
    assert got == ["a", "b", "a"]


def test_favorite_genres_eviction(spark):
    log = _log(spark, [(1, "view", 1, {"genres": "A;B"}), (1, "view", 2, {"genres": "A"}),
                       (1, "view", 3, {"genres": "C"}), (1, "view", 4, {"genres": "A"})])
    got = [r.genre for r in h.favorite_genres(log, cap=2).orderBy("pos").collect()]
    assert got == ["C", "A"]


def test_favorite_genres_reset_by_setting(spark):
    log = _log(spark, [(1, "view", 1, {"genres": "A;B"}), (1, "set_favorites", None, {"genres": "X;Y;X"}),
                       (1, "view", 2, {"genres": " Y ; Z;"}), (2, "set_favorites", None, {"genres": ""})])
    got = [(r.user_id, r.genre) for r in h.favorite_genres(log).orderBy("user_id", "pos").collect()]
    assert got == [(1, "X"), (1, "Y"), (1, "X"), (1, "Z")]


def test_clears_and_repeated_deliveries(spark):
    log = _log(spark, [(1, "view", 1, {}), (1, "search", None, {"query": "q"}), (1, "select", 4, {}),
                       (1, "rate", 4, {"rating": 7.0}), (1, "clear_history", None, {}), (1, "view", 2, {}),
                       (1, "View", 3, {})])
    doubled = log.unionByName(log)
    kept = h.retained_events(doubled)
    assert sorted(r.event_id for r in kept.collect()) == [3, 4, 6, 7]
    assert [r.appid for r in h.recent_views(doubled).collect()] == [2]
    assert h.search_history(doubled).count() == 0
    rating = h.latest_ratings(doubled).collect()[0]
    assert (rating.rating, rating.highly_rated) == (5.0, True)


def test_latest_rating_clamped_low(spark):
    log = _log(spark, [(1, "rate", 4, {"rating": 4.5}), (1, "rate", 4, {"rating": -1.0}),
                       (1, "rate", 5, {"rating": None})])
    got = h.latest_ratings(log).collect()
    assert [(r.appid, r.rating, r.highly_rated) for r in got] == [(4, 1.0, False)]


def test_user_top_genres_ties_by_first_seen(spark):
    log = _log(spark, [(1, "view", 1, {"genres": "B;A"}), (1, "view", 2, {"genres": "C;A;B"})])
    top = h.user_top_genres(h.recent_views(log), n=5)
    assert [(r.rank, r.genre, r["count"]) for r in top.orderBy("rank").collect()] == [(1, "A", 2), (2, "B", 2),
                                                                                 (3, "C", 1)]


def test_session_stats_merges_previous(spark):
    rows = [(1, 1, T0, T0 + dt.timedelta(minutes=30)), (1, 1, T0, T0 + dt.timedelta(minutes=30)),
            (2, 1, T0, None), (3, 1, T0, T0 - dt.timedelta(minutes=10))]
    sessions = spark.createDataFrame(rows, "session_id long, user_id long, started_at timestamp, ended_at timestamp")
    got = h.session_stats(sessions).collect()[0]
    assert (got.total_sessions, got.avg_session_minutes) == (2, 10.0)
    prev = spark.createDataFrame([(1, 2, 40.0)], "user_id long, total_sessions long, avg_session_minutes double")
    merged = h.session_stats(sessions, prev).collect()[0]
    assert (merged.total_sessions, merged.avg_session_minutes) == (4, 25.0)


def test_parallel_selections_equal_replay_on_random_logs(spark):
    import random
    rnd = random.Random(11)
    events = []
    for user in range(1, 9):
        for _ in range(rnd.randint(0, 60)):
            action = rnd.choices(["select", "unselect", "clear_selected", "view"], [6, 3, 1, 1])[0]
            appid = None if action == "clear_selected" or rnd.random() < 0.03 else rnd.randint(1, 9)
            events.append((user, action, appid, {}))
    log = _log(spark, events)
    # Ties in time: every third event shares the previous timestamp.
    log = log.withColumn("ts", F.when(F.col("event_id") % 3 == 0, F.col("ts") - F.expr("INTERVAL 1 MINUTE"))
                         .otherwise(F.col("ts")))
    for cap in (1, 3, 20):
        fast = sorted(tuple(r) for r in h.selected_items(log, cap).collect())
        replay = sorted(tuple(r) for r in h.selected_items_fold(log, cap).collect())
        assert fast == replay, cap


def test_parallel_selections_equal_replay_on_tables(spark, small_dir):
    import os
    log = spark.read.parquet(os.path.join(small_dir, "interactions.parquet"))
    fast = sorted(tuple(r) for r in h.selected_items(log).collect())
    assert fast == sorted(tuple(r) for r in h.selected_items_fold(log).collect())
    assert fast


def test_favorite_genres_match_replay_on_tables(spark, small_dir):
    import os

    log = spark.read.parquet(os.path.join(small_dir, "interactions.parquet"))
    events = {}
    for r in log.where(F.col("action").isin("view", "set_favorites")).collect():
        events[r.event_id] = r
    per_user = {}
    for r in sorted(events.values(), key=lambda r: (r.ts, r.event_id)):
        fav = per_user.setdefault(r.user_id, [])
        if r.action == "set_favorites":
            per_user[r.user_id] = r.genres.split(";")[:10] if r.genres else []
        elif r.genres:
            for g in [t.strip() for t in r.genres.split(";") if t.strip()]:
                if g not in fav:
                    fav.append(g)
            per_user[r.user_id] = fav[-10:]
    expect = sorted((u, i + 1, g) for u, gs in per_user.items() for i, g in enumerate(gs))
    assert sorted(tuple(r) for r in h.favorite_genres(log).collect()) == expect


def test_view_context_tells_when_views_happened(spark, small_dir):
    got = users.view_context(spark, small_dir).collect()
    assert len(got) == users.recent_views(spark, small_dir).count() > 0
    parts = ["night"] * 5 + ["morning"] * 7 + ["afternoon"] * 5 + ["evening"] * 4 + ["night"] * 3
    for r in got:
        assert (r.hour, r.day_of_week, r.is_weekend, r.time_of_day) == (
            r.ts.hour, r.ts.weekday(), r.ts.weekday() >= 5, parts[r.ts.hour])
