"""User jobs over one data folder: history state, analytics, devices, counters and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.context import context_weights as weights
from ..functions.context import event_context
from ..operators import devices as dv
from ..operators import history as h
from ..operators.also_liked import recommend_also_liked as also_liked
from ..operators.devices import genre_requirements as _genre_requirements
from ..operators.history_moments import state_at
from ..sources.tables import read_table
from .common import eligible


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions")


def retained_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.retained_events(_interactions(spark, data_dir)).select("event_id", "user_id", "ts", "action", "appid")


def recent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.recent_views(_interactions(spark, data_dir))


def view_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's recent views with the daypart, hour and weekday in which they happened."""
    return recent_views(spark, data_dir).select("user_id", "rank", "appid", "ts", event_context(F.col("ts")).alias("at")).select(
        "user_id", "rank", "appid", "ts", "at.*")


def selected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.selected_items(_interactions(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.latest_ratings(_interactions(spark, data_dir))


def search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.search_history(_interactions(spark, data_dir))


def recommendation_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.recommendation_clicks(_interactions(spark, data_dir))


def favorite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.favorite_genres(_interactions(spark, data_dir))


def interaction_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.interaction_context(_interactions(spark, data_dir))


def user_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.user_top_genres(h.recent_views(_interactions(spark, data_dir)))


def user_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user activity counts and averages over retained history."""
    ev = _interactions(spark, data_dir)
    kept = h.retained_events(ev)
    return h.user_analytics(
        ev, h.recent_views(ev, retained=kept), h.selected_items(ev), h.search_history(ev, retained=kept),
        h.recommendation_clicks(ev, retained=kept), h.latest_ratings(ev), h.favorite_genres(ev))


def personalization_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _interactions(spark, data_dir)
    return h.personalization_eligible(ev, h.recent_views(ev), h.selected_items(ev))


def user_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.user_counters(read_table(spark, data_dir, "counter_updates"), read_table(spark, data_dir, "user_docs"))


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.session_stats(read_table(spark, data_dir, "sessions"))


def device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dv.device_profile(read_table(spark, data_dir, "devices")).select(
        "device_id", "user_id", "device_score", "quality")


def current_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return dv.current_device(read_table(spark, data_dir, "devices"))


def genre_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    return _genre_requirements(eligible(spark, data_dir))


def compatible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    devices = dv.current_device(read_table(spark, data_dir, "devices"))
    return dv.compatible_items(devices, eligible(spark, data_dir))


def compatibility_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item a user has selected, whether their device can run it and what is missing."""
    devices = dv.current_device(read_table(spark, data_dir, "devices"))
    return dv.compatibility_reasons(selected_items(spark, data_dir), devices, eligible(spark, data_dir))


def recommend_also_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item, the ten items most liked by the same users."""
    return also_liked(latest_ratings(spark, data_dir), eligible(spark, data_dir))


def user_state_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each request's user had viewed, selected and favoured at that moment."""
    return state_at(read_table(spark, data_dir, "requests"), _interactions(spark, data_dir))


def context_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    w = weights(F.col("weights"))
    return read_table(spark, data_dir, "requests").select("request_id", w.alias("w")).select("request_id", "w.*")


def device_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device row's score with its full recommended graphics settings."""
    return dv.device_profile(read_table(spark, data_dir, "devices"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the history and account jobs above return; the tests compare with them.

_DISTINCT_EVENTS_SQL = """
ev AS (SELECT * FROM interactions QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts) = 1),
clr AS (SELECT user_id, ts AS cts, event_id AS ceid FROM ev WHERE action = 'clear_history'
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1),
kept AS (SELECT ev.* FROM ev LEFT JOIN clr USING (user_id)
         WHERE ev.action <> 'clear_history'
           AND NOT (ev.action IN ('view', 'search', 'click') AND clr.cts IS NOT NULL
                    AND (ev.ts < clr.cts OR (ev.ts = clr.cts AND ev.event_id < clr.ceid))))
"""

RETAINED_EVENTS_SQL = "WITH " + _DISTINCT_EVENTS_SQL + """
SELECT event_id, user_id, ts, action, appid FROM kept
"""

RECENT_VIEWS_SQL = "WITH " + _DISTINCT_EVENTS_SQL + """,
v AS (SELECT * FROM kept WHERE action = 'view' AND appid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, appid ORDER BY ts DESC, event_id DESC) = 1)
SELECT user_id, rank, appid, ts, name, genres, price FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS INTEGER) AS rank
  FROM v) WHERE rank <= 50
"""

SEARCH_HISTORY_SQL = "WITH " + _DISTINCT_EVENTS_SQL + """,
s AS (SELECT *, lag(query) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev
      FROM kept WHERE action = 'search' AND query IS NOT NULL)
SELECT user_id, rank, query, ts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS INTEGER) AS rank
  FROM s WHERE prev IS NULL OR prev <> query) WHERE rank <= 50
"""

RECOMMENDATION_CLICKS_SQL = "WITH " + _DISTINCT_EVENTS_SQL + """
SELECT user_id, rank, source_appid, clicked_appid, ts FROM (
  SELECT user_id, source_appid, appid AS clicked_appid, ts,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS INTEGER) AS rank
  FROM kept WHERE action = 'click') WHERE rank <= 100
"""

LATEST_RATINGS_SQL = """
WITH ev AS (SELECT * FROM interactions QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts) = 1),
r AS (SELECT * FROM ev WHERE action = 'rate' AND appid IS NOT NULL AND rating IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, appid ORDER BY ts DESC, event_id DESC) = 1)
SELECT user_id, appid, least(5.0, greatest(1.0, rating)) AS rating, ts,
       least(5.0, greatest(1.0, rating)) >= 4 AS highly_rated
FROM r
"""

INTERACTION_CONTEXT_SQL = """
SELECT DISTINCT event_id,
  CASE WHEN hour(ts) >= 5 AND hour(ts) < 12 THEN 'morning'
       WHEN hour(ts) >= 12 AND hour(ts) < 17 THEN 'afternoon'
       WHEN hour(ts) >= 17 AND hour(ts) < 21 THEN 'evening' ELSE 'night' END AS time_of_day,
  CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, isodow(ts) >= 6 AS is_weekend
FROM interactions
"""

USER_COUNTERS_SQL = """
SELECT user_id, counter, CAST(sum(delta) AS BIGINT) AS total
FROM counter_updates WHERE user_id IN (SELECT user_id FROM user_docs)
GROUP BY user_id, counter
"""

SESSION_STATS_SQL = """
WITH s AS (SELECT * FROM sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY started_at) = 1)
SELECT user_id, count(*) AS total_sessions,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS avg_session_minutes
FROM s WHERE ended_at IS NOT NULL GROUP BY user_id
"""

DEVICE_PROFILE_SQL = """
WITH d AS (
  SELECT device_id, user_id,
    coalesce(device_type, 'PC Desktop') AS t, coalesce(cpu_tier, 'Mid Range (i5/Ryzen 5)') AS c,
    coalesce(gpu_tier, 'Mid Range (GTX 1050-1660, RTX 2060)') AS g, coalesce(ram_gb, 8) AS ram,
    coalesce(storage_gb, 256) AS sto, coalesce(storage_type, 'SSD') AS st, coalesce(has_dedicated_gpu, true) AS dg
  FROM devices),
p AS (
  SELECT device_id, user_id, CAST(least(100,
    CASE c WHEN 'Entry Level (i3/Ryzen 3, older)' THEN 10 WHEN 'Mid Range (i5/Ryzen 5)' THEN 18
           WHEN 'High End (i7/Ryzen 7)' THEN 23 WHEN 'Ultra (i9/Ryzen 9)' THEN 25 ELSE 15 END
    + CASE WHEN NOT dg THEN 5 ELSE
        CASE g WHEN 'Integrated (Intel HD/UHD)' THEN 5 WHEN 'Entry Level (GT 1030, GTX 750)' THEN 12
               WHEN 'Mid Range (GTX 1050-1660, RTX 2060)' THEN 22 WHEN 'High End (RTX 2070-3070, RTX 4060)' THEN 30
               WHEN 'Ultra (RTX 3080+, RTX 4070+)' THEN 35 ELSE 15 END END
    + CASE WHEN ram >= 32 THEN 20 WHEN ram >= 16 THEN 16 WHEN ram >= 8 THEN 12 WHEN ram >= 4 THEN 6 ELSE 3 END
    + CASE WHEN st = 'SSD' THEN 8 + CASE WHEN sto >= 512 THEN 2 ELSE 0 END
           ELSE 4 + CASE WHEN sto >= 1000 THEN 1 ELSE 0 END END
    + CASE t WHEN 'PC Desktop' THEN 10 WHEN 'Gaming Laptop' THEN 9 WHEN 'Console (PS/Xbox)' THEN 8
             WHEN 'VR Headset' THEN 8 WHEN 'Laptop' THEN 7 WHEN 'Steam Deck' THEN 7 WHEN 'Tablet' THEN 4
             WHEN 'Phone' THEN 3 ELSE 5 END) AS INTEGER) AS device_score
  FROM d)
SELECT device_id, user_id, device_score,
  CASE WHEN device_score >= 85 THEN 'Ultra' WHEN device_score >= 70 THEN 'High' WHEN device_score >= 50 THEN 'Medium'
       WHEN device_score >= 30 THEN 'Low' ELSE 'Lowest' END AS quality
FROM p
"""

CONTEXT_WEIGHTS_SQL = """
WITH w AS (
  SELECT request_id,
    coalesce(weights['content'], 0.35) AS content, coalesce(weights['device'], 0.25) AS device,
    coalesce(weights['time'], 0.10) AS time, coalesce(weights['location'], 0.10) AS location,
    coalesce(weights['mood'], 0.10) AS mood, coalesce(weights['weather'], 0.05) AS weather,
    coalesce(weights['history'], 0.05) AS history
  FROM requests),
s AS (SELECT *, content + device + time + location + mood + weather + history AS total FROM w)
SELECT request_id,
  CASE WHEN total > 0 THEN content / total ELSE content END AS content,
  CASE WHEN total > 0 THEN device / total ELSE device END AS device,
  CASE WHEN total > 0 THEN time / total ELSE time END AS time,
  CASE WHEN total > 0 THEN location / total ELSE location END AS location,
  CASE WHEN total > 0 THEN mood / total ELSE mood END AS mood,
  CASE WHEN total > 0 THEN weather / total ELSE weather END AS weather,
  CASE WHEN total > 0 THEN history / total ELSE history END AS history
FROM s
"""

_DEVICE_SCORE_SQL = """
CAST(least(100,
    CASE c WHEN 'Entry Level (i3/Ryzen 3, older)' THEN 10 WHEN 'Mid Range (i5/Ryzen 5)' THEN 18
           WHEN 'High End (i7/Ryzen 7)' THEN 23 WHEN 'Ultra (i9/Ryzen 9)' THEN 25 ELSE 15 END
    + CASE WHEN NOT dg THEN 5 ELSE
        CASE g WHEN 'Integrated (Intel HD/UHD)' THEN 5 WHEN 'Entry Level (GT 1030, GTX 750)' THEN 12
               WHEN 'Mid Range (GTX 1050-1660, RTX 2060)' THEN 22 WHEN 'High End (RTX 2070-3070, RTX 4060)' THEN 30
               WHEN 'Ultra (RTX 3080+, RTX 4070+)' THEN 35 ELSE 15 END END
    + CASE WHEN ram >= 32 THEN 20 WHEN ram >= 16 THEN 16 WHEN ram >= 8 THEN 12 WHEN ram >= 4 THEN 6 ELSE 3 END
    + CASE WHEN st = 'SSD' THEN 8 + CASE WHEN sto >= 512 THEN 2 ELSE 0 END
           ELSE 4 + CASE WHEN sto >= 1000 THEN 1 ELSE 0 END END
    + CASE t WHEN 'PC Desktop' THEN 10 WHEN 'Gaming Laptop' THEN 9 WHEN 'Console (PS/Xbox)' THEN 8
             WHEN 'VR Headset' THEN 8 WHEN 'Laptop' THEN 7 WHEN 'Steam Deck' THEN 7 WHEN 'Tablet' THEN 4
             WHEN 'Phone' THEN 3 ELSE 5 END) AS INTEGER)
"""

CURRENT_DEVICE_SQL = """
WITH f AS (
  SELECT user_id,
    coalesce(arg_max(device_type, (updated_at, device_id)) FILTER (WHERE device_type IS NOT NULL), 'PC Desktop') AS t,
    coalesce(arg_max(cpu_tier, (updated_at, device_id)) FILTER (WHERE cpu_tier IS NOT NULL),
             'Mid Range (i5/Ryzen 5)') AS c,
    coalesce(arg_max(gpu_tier, (updated_at, device_id)) FILTER (WHERE gpu_tier IS NOT NULL),
             'Mid Range (GTX 1050-1660, RTX 2060)') AS g,
    coalesce(arg_max(ram_gb, (updated_at, device_id)) FILTER (WHERE ram_gb IS NOT NULL), 8) AS ram,
    coalesce(arg_max(storage_gb, (updated_at, device_id)) FILTER (WHERE storage_gb IS NOT NULL), 256) AS sto,
    coalesce(arg_max(storage_type, (updated_at, device_id)) FILTER (WHERE storage_type IS NOT NULL), 'SSD') AS st,
    coalesce(arg_max(has_dedicated_gpu, (updated_at, device_id)) FILTER (WHERE has_dedicated_gpu IS NOT NULL),
             true) AS dg,
    coalesce(arg_max(vr_capable, (updated_at, device_id)) FILTER (WHERE vr_capable IS NOT NULL), false) AS vr
  FROM devices GROUP BY user_id)
SELECT user_id, t AS device_type, c AS cpu_tier, g AS gpu_tier, CAST(ram AS INTEGER) AS ram_gb,
  CAST(sto AS INTEGER) AS storage_gb, st AS storage_type, dg AS has_dedicated_gpu, vr AS vr_capable,
  """ + _DEVICE_SCORE_SQL + """ AS device_score
FROM f
"""

USER_TOP_GENRES_SQL = "WITH " + _DISTINCT_EVENTS_SQL + """,
v AS (SELECT * FROM kept WHERE action = 'view' AND appid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, appid ORDER BY ts DESC, event_id DESC) = 1),
rv AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rnk FROM v
       QUALIFY rnk <= 50),
tok AS (SELECT user_id, rnk, unnest(string_split(coalesce(genres, ''), ';')) AS g,
               generate_subscripts(string_split(coalesce(genres, ''), ';'), 1) AS p FROM rv),
c AS (SELECT user_id, trim(g) AS genre, count(*) AS cnt, min(rnk * 100000 + p) AS first_seen
      FROM tok WHERE trim(g) <> '' GROUP BY user_id, trim(g))
SELECT user_id, rank, genre, cnt AS count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, first_seen) AS INTEGER) AS rank FROM c)
WHERE rank <= 5
"""
