"""Payload fields of unexpected types, with made-up bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from questrank.functions.text import normalize_tag
from questrank.sources import payloads as pl

T = dt.datetime(2024, 1, 1)
PAYLOAD = "fetch_id long, appid long, fetched_at timestamp, body string"


def _pairs(spark, data, stats=None):
    store = json.dumps({"5": {"success": True, "data": data}})
    return pl.unwrap_payloads(spark.createDataFrame([(1, 5, T, store)], PAYLOAD),
                              spark.createDataFrame([(1, 5, T, json.dumps(stats or {}))], PAYLOAD))


def test_mistyped_item_fields_take_defaults(spark):
    data = {"name": 7, "categories": {"id": 1, "description": "x"}, "genres": [{"description": "Puzzle"}],
            "required_age": "16", "developers": "solo", "supported_languages": ["English"], "achievements": {"total": "3"},
            "detailed_description": ["x"], "about_the_game": {"a": 1}, "short_description": " two \t words ",
            "website": 1, "support_info": {"url": ["u"], "email": "a@b.c"}}
    pairs = _pairs(spark, data, {"positive": "69", "negative": 4, "median_forever": 1.5, "owners": 20})
    item = pl.extract_items(pairs).first()
    assert (item["name"], item.categories, item.genres, item.required_age, item.developer) == ("", "", "Puzzle", 16, "")
    assert (item.english, item.achievements, item.positive_ratings, item.negative_ratings) == (0, 0, 69, 4)
    assert (item.median_playtime, item.owners) == (0, "")
    assert tuple(pl.extract_descriptions(pairs).first())[1:] == ("", "", "two words")
    assert tuple(pl.extract_support(pairs).first())[1:] == ("", "", "a@b.c")


def test_only_real_json_values_count(spark):
    data = {"platforms": {"windows": "true", "mac": True, "linux": 1}, "release_date": {"coming_soon": "true", "date": "2 Jan, 2020"},
            "price_overview": {"final": "1999"}, "developers": ["a", "", "b"]}
    stats = {"positive": " 12 ", "negative": "1.5", "average_forever": True, "median_forever": "many"}
    item = pl.extract_items(_pairs(spark, data, stats)).first()
    assert (item.platforms, item.release_date, item.price, item.developer) == ("mac", "2 Jan, 2020", 0.0, "a;b")
    assert (item.positive_ratings, item.negative_ratings, item.average_playtime, item.median_playtime) == (12, 0, 0, 0)
    item = pl.extract_items(_pairs(spark, {"price_overview": {"final": 1999}, "release_date": {"coming_soon": True, "date": "soon"}})).first()
    assert (item.price, item.release_date) == (19.99, "")


def test_display_media_cuts_before_it_drops(spark):
    shots = [{"path_thumbnail": "t1"}, {"path_full": "f2"}, {"path_thumbnail": "", "path_full": "f3"}] + [{"path_thumbnail": "t"}] * 8
    movies = [{"webm": {"480": ""}, "mp4": {"480": "m"}}, {"webm": {"max": "w"}}, {"webm": {"480": "late"}}]
    row = pl.display_media(_pairs(spark, {"screenshots": shots, "movies": movies, "header_image": 3})).first()
    assert (row.header_image, row.screenshots, row.videos) == ("", ["t1", "f2"] + ["t"] * 6, ["m"])
    row = pl.display_media(_pairs(spark, {"screenshots": {"path_thumbnail": "x"}})).first()
    assert (row.screenshots, row.videos) == ([], [])


def test_tags_are_trimmed_of_all_white_space(spark):
    frame = spark.createDataFrame([("\tSci-Fi ",)], "tag string")
    assert frame.select(normalize_tag(frame.tag)).first()[0] == "sci_fi"
