"""History at past moments, lists by daypart, and device advice, against slower ways to find the same."""

from __future__ import annotations

from pyspark.sql import functions as F

from questrank.functions import rules as R
from questrank.operators import history as h
from questrank.operators.history_moments import state_at
from questrank.plans import users
from questrank.sources.tables import read_table


def _lists(rows, order, value):
    out = {}
    for row in sorted(rows, key=lambda r: r[order]):
        out.setdefault(row.user_id, []).append(row[value])
    return out


def test_state_at_request_equals_the_lists_of_a_log_that_ends_there(spark, small_dir):
    requests, log = read_table(spark, small_dir, "requests"), read_table(spark, small_dir, "interactions")
    found = {r.request_id: r for r in state_at(requests, log).collect()}
    asked = requests.where("user_id is not null").select("request_id", "user_id", "requested_at")
    assert len(found) == asked.count()
    # Each request becomes a user of its own, with the events before it.
    copies = (log.dropDuplicates(["event_id"]).join(asked, "user_id").where("ts < requested_at")
              .withColumn("event_id", F.col("event_id") * 100_000 + F.col("request_id") % 100_000)
              .withColumn("user_id", F.col("request_id")).select(log.columns).checkpoint())
    views = _lists(h.recent_views(copies).collect(), "rank", "appid")
    selected = _lists(h.selected_items(copies).collect(), "pos", "appid")
    favorites = _lists(h.favorite_genres(copies).collect(), "pos", "genre")
    assert views and selected and favorites
    for request_id, row in found.items():
        assert row.viewed == views.get(request_id, [])
        assert row.selected == selected.get(request_id, [])
        assert row.favorite_genres == favorites.get(request_id, [])


def test_reasons_account_for_every_missing_point(spark, small_dir):
    rows = users.compatibility_reasons(spark, small_dir).collect()
    assert any(r.failed_checks for r in rows)
    for r in rows:
        assert r.compatibility_score == 100 - sum(R.CHECK_POINTS[name] for name in r.failed_checks)
        assert r.message and r.compatible == (r.compatibility_score >= 60)
