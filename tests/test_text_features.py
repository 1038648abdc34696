"""Item text and TF-IDF features against worked values."""

from __future__ import annotations

import pytest

from questrank.operators import text_features as tf


def test_tfidf_worked_example(spark):
    texts = spark.createDataFrame([(1, "red the fox"), (2, "red dog")], "appid long, text string")
    vocab = tf.tfidf_vocabulary(texts, size=100)
    rows = sorted(vocab.collect(), key=lambda r: r["index"])
    assert [r.term for r in rows] == ["dog", "fox", "red", "red dog", "red fox"]
    idf = {r.term: r.idf for r in rows}
    assert idf["red"] == pytest.approx(1.0)
    assert idf["fox"] == pytest.approx(1.405465, abs=1e-6)
    vecs = {r.appid: r.vec for r in tf.tfidf_vectors(texts, vocab).collect()}
    assert vecs[1] == pytest.approx([0, 0.631667, 0.449436, 0, 0.631667], abs=1e-6)


def test_text_without_vocabulary_terms_is_zero(spark):
    texts = spark.createDataFrame([(1, "red red"), (2, "zz"), (3, "")], "appid long, text string")
    vocab = tf.tfidf_vocabulary(texts, size=1)
    assert [r.term for r in vocab.collect()] == ["red"]
    vecs = {r.appid: r.vec for r in tf.tfidf_vectors(texts, vocab).collect()}
    assert vecs == {1: pytest.approx([1.0]), 2: [0.0], 3: [0.0]}


def test_vocabulary_ties_by_term_and_size(spark):
    texts = spark.createDataFrame([(1, "bb aa cc"), (2, "aa bb dd")], "appid long, text string")
    vocab = tf.tfidf_vocabulary(texts, size=2, stop_words=[])
    assert sorted(r.term for r in vocab.collect()) == ["aa", "bb"]


def test_item_text_cut_and_nulls(spark):
    cat = spark.createDataFrame([(1, "Action", None, "x" * 600)],
                                "appid long, genres string, categories string, short_description string")
    text = tf.item_text(cat).collect()[0].text
    assert text.startswith("Action  x") and len(text) == 500


def test_media_urls_from_list_literals_and_joined_text(spark):
    from pyspark.sql import functions as F

    from questrank.functions.text import media_urls

    # Made-up media fields for the test: a Python list literal and a ';'-joined string.
    shots = "[{'id': 1, 'path_thumbnail': 'a.jpg', 'path_full': 'A.jpg'}, {'id': 2, 'path_thumbnail': None, 'path_full': 'B.jpg'}]"
    movies = "[{'webm': {'480': ''}, 'mp4': {'480': 'm1.mp4'}}, {'webm': {'480': 'w2.webm'}, 'mp4': {}}, {'webm': {'480': 'w3.webm'}}]"
    df = spark.createDataFrame([(shots, movies), ("x.jpg;;y.jpg", "")], "s string, m string")
    got = df.select(media_urls(F.col("s"), F.col("m"), max_movies=2).alias("u")).collect()
    assert got[0].u.screenshots == ["a.jpg", "B.jpg"]
    assert got[0].u.movies == ["m1.mp4", "w2.webm"]
    assert got[1].u.screenshots == ["x.jpg", "y.jpg"] and got[1].u.movies == []


def test_item_text_recipes(spark):
    cat = spark.createDataFrame([(1, "N", "G", None, "d" * 300)],
                                "appid long, name string, genres string, categories string, short_description string")
    texts = {r: tf.item_text(cat, recipe=r).first().text for r in tf.TEXT_RECIPES}
    assert texts["short_description"] == "G  " + "d" * 200
    assert texts["full"] == "G  " + "d" * 300
    assert texts["name_genres_description"] == "N G " + "d" * 300
