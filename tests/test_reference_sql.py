"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from questrank.plans import ingest, users

CASES = [
    ("retained_events", users.retained_events, users.RETAINED_EVENTS_SQL),
    ("recent_views", users.recent_views, users.RECENT_VIEWS_SQL),
    ("search_history", users.search_history, users.SEARCH_HISTORY_SQL),
    ("recommendation_clicks", users.recommendation_clicks, users.RECOMMENDATION_CLICKS_SQL),
    ("latest_ratings", users.latest_ratings, users.LATEST_RATINGS_SQL),
    ("interaction_context", users.interaction_context, users.INTERACTION_CONTEXT_SQL),
    ("user_counters", users.user_counters, users.USER_COUNTERS_SQL),
    ("session_stats", users.session_stats, users.SESSION_STATS_SQL),
    ("device_profile", users.device_profile, users.DEVICE_PROFILE_SQL),
    ("current_device", users.current_device, users.CURRENT_DEVICE_SQL),
    ("user_top_genres", users.user_top_genres, users.USER_TOP_GENRES_SQL),
    ("context_weights", users.context_weights, users.CONTEXT_WEIGHTS_SQL),
    ("parse_app_list", ingest.parse_app_list, ingest.PARSE_APP_LIST_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def duck(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    rows = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return [tuple(None if isinstance(x, float) and math.isnan(x) else x for x in row) for row in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir)
    expect = duck(data_dir, sql, got.columns)
    assert _rows(got.collect()) == _rows(expect)
