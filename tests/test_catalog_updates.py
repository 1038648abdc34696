"""Import of outside CSV files and refreshing of stored tables."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from questrank.plans import ingest
from questrank.sources.catalog_files import flat_tables, import_catalog_csv, refreshed_tables, with_changes
from questrank.sources.payloads import unwrap_payloads

# Made-up lines: whole ones, two with extra fields (one of them empty), short ones, and quoted commas and line breaks.
LINES = '''id,name,note,price
1,plain,text,1.5
2,"comma, and ""quote""","two
lines",2.5
3,too,many,3.5,x
4,short
5,"a,b,c,d,e,f"
6,too,many,6.5,
7,,"",
8,too,"many, really",8.5,,,
'''


def test_import_leaves_out_long_lines_and_completes_short_ones(spark, tmp_path):
    path = tmp_path / "outside.csv"
    path.write_text(LINES, encoding="utf-8")
    rows = import_catalog_csv(spark, str(path), "id long, name string, note string, price double")
    assert sorted(map(tuple, rows.collect())) == [
        (1, "plain", "text", 1.5), (2, 'comma, and "quote"', "two\nlines", 2.5), (4, "short", None, None),
        (5, "a,b,c,d,e,f", None, None), (7, None, None, None)]
    assert sorted(r.id for r in rows.select("id").collect()) == [1, 2, 4, 5, 7]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        import_catalog_csv(spark, str(tmp_path / "missing.csv")).collect()


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, appid long, fetched_at timestamp_ntz, body string")


def test_refresh_takes_the_latest_usable_payload_of_each_side(spark):
    def store(fetch, appid, day, name, ok=True):
        return fetch, appid, datetime(2024, 1, day), json.dumps({str(appid): {"success": ok, "data": {"name": name}}})

    def stats(fetch, appid, day, positive):
        return fetch, appid, datetime(2024, 1, day), json.dumps({"positive": positive, "negative": 1})

    stores = _payloads(spark, [store(1, 10, 1, "old"), store(2, 10, 3, "new"), store(3, 10, 4, "broken", False),
                               store(4, 20, 1, "same"), store(5, 30, 1, "unlisted")])
    counts = _payloads(spark, [stats(1, 10, 1, 5), (2, 10, datetime(2024, 1, 9), "not JSON"), stats(3, 20, 1, 7),
                               stats(4, 20, 2, 8), stats(5, 30, 1, 1)])
    tags = spark.createDataFrame([("Indie",)], "tag string")
    stored = flat_tables(unwrap_payloads(stores, counts).where("appid <> 30"), tags)
    fresh = refreshed_tables(stored, stores, counts, tags)
    rows = {r.appid: r for r in with_changes(fresh["items"], stored["items"]).collect()}
    assert set(rows) == {10, 20}
    assert rows[10].name == "new" and rows[10].changed == ["name"]
    assert rows[20].positive_ratings == 8 and rows[20].changed == ["positive_ratings"]
    assert {name: table.count() for name, table in fresh.items()} == {name: table.count() for name, table in stored.items()}
    # With none of its payloads left, an item keeps what is stored.
    kept = refreshed_tables(stored, stores.where("appid <> 20"), counts, tags)["items"]
    assert {r.appid: r.positive_ratings for r in kept.collect()} == {10: 5, 20: 7}


def test_second_refresh_changes_nothing(spark, small_dir, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    rows = ingest.refresh_catalog(spark, small_dir, out_path=first).collect()
    assert any(r.changed for r in rows)
    again = ingest.refresh_catalog(spark, small_dir, first, second)
    assert again.count() == len(rows) and again.where("size(changed) > 0").count() == 0
    assert sorted(os.listdir(second)) == sorted(os.listdir(first))
