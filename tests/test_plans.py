"""Physical plan checks: no row-at-a-time Python, group limits before shuffles, pruned scans."""

from __future__ import annotations

import os

import pytest

from questrank.plans import catalog, features, serving, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [catalog.catalog_summary, catalog.search_items, features.recommend_hybrid,
                                 serving.recommend_in_context, serving.recommend_by_preferences,
                                 users.user_analytics, users.compatible_items])
def test_no_row_at_a_time_python(spark, tiny, job):
    assert "BatchEvalPython" not in _plan(job(spark, tiny))


def test_per_request_top_n_limits_before_shuffle(spark, tiny):
    df = serving.recommend_by_preferences(spark, tiny)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_history_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(users.latest_ratings(spark, tiny))
    scan = [line for line in plan.splitlines() if "interactions.parquet" in line or "ReadSchema" in line]
    text = " ".join(scan)
    assert "query" not in text and "genres" not in text


def test_session_scan_pushes_the_open_session_filter(spark, tiny):
    plan = _plan(users.session_stats(spark, tiny))
    assert "isnotnull(ended_at" in plan.replace(" ", "")


@pytest.mark.parametrize("job", [serving.filter_by_preferences, serving.recommend_by_preferences])
def test_requests_meet_items_by_block(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
