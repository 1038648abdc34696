"""Feature jobs: item text, TF-IDF, supplied vectors, neighbours and similarity rankings."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import embeddings as em
from ..operators import feature_store
from ..operators import item_vectors as iv
from ..operators import similarity as sim
from ..operators import text_features as tf
from ..session import cut_lineage, shared_dir
from ..sources.tables import read_table
from .common import built_once, eligible


@dataclass
class Features:
    """Catalog items and their unit vectors, materialised once per job; TF-IDF vectors come with their vocabulary."""

    catalog: DataFrame
    vectors: DataFrame
    vocabulary: DataFrame | None = None


def tfidf_features(spark: SparkSession, data_dir: str, size: int = 100) -> Features:
    """Eligible catalog, vocabulary and unit TF-IDF vectors, each materialised once per input files.

    Several passes read them (neighbour tiles, hybrid bounds, display joins),
    so they are kept in the shared folder instead of re-parsing the payloads
    for every pass and every job of the application.
    """
    inputs = ["store_payloads", "stats_payloads"]
    catalog = built_once(spark, data_dir, "eligible_catalog", inputs, lambda: eligible(spark, data_dir))
    texts = tf.item_text(catalog)
    vocab = built_once(spark, data_dir, f"tfidf_vocabulary:{size}", inputs, lambda: tf.tfidf_vocabulary(texts, size))
    vectors = built_once(spark, data_dir, f"tfidf_vectors:{size}", inputs, lambda: tf.tfidf_vectors(texts, vocab))
    return Features(catalog, vectors, vocab)


def item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.item_text(eligible(spark, data_dir))


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.tfidf_vocabulary(tf.item_text(eligible(spark, data_dir)))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = tf.item_text(cut_lineage(eligible(spark, data_dir)))
    return tf.tfidf_vectors(texts, cut_lineage(tf.tfidf_vocabulary(texts)))


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every eligible item, its ten most similar other items (exact, all pairs in tiles).

    Built through ``materialize_features``, so vectors and neighbours are
    stored and reused while the catalog texts stay unchanged.
    """
    return materialize_features(spark, data_dir)


def materialize_features(spark: SparkSession, data_dir: str, root: str | None = None, k: int = 10,
                         size: int = 100) -> DataFrame:
    """Every eligible item's ``k`` most similar others, from features stored at ``root``.

    Unchanged texts read what is stored; a few changed ones only renew what
    they affect (see ``operators.feature_store``).
    """
    texts = cut_lineage(tf.item_text(eligible(spark, data_dir)))
    return feature_store.stored_neighbours(texts, root or os.path.join(shared_dir(spark), "features"), k, size)


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-dimensional skip-gram word vectors trained on the eligible items' texts."""
    return em.train_word_vectors(tf.item_text(eligible(spark, data_dir)))


def mean_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eligible item, the mean of its tokens' trained word vectors."""
    texts = cut_lineage(tf.item_text(eligible(spark, data_dir)))
    words = cut_lineage(em.train_word_vectors(texts))
    return em.mean_word_vectors(texts, words, 100)


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible item text through a batch encoder (a deterministic hashing encoder here)."""
    return em.encode_texts(tf.item_text(eligible(spark, data_dir), None), em.hashing_encoder(64), 64)


def reduce_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted supplied item vectors projected on their leading principal components."""
    raw = read_table(spark, data_dir, "item_vectors")
    accepted, _ = iv.use_item_vectors(raw, raw.select("appid"))
    return em.reduce_pca(cut_lineage(accepted), 50)


def accepted_item_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return iv.use_item_vectors(read_table(spark, data_dir, "item_vectors"), eligible(spark, data_dir))


def use_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_item_vectors(spark, data_dir)[0]


def supplied_features(spark: SparkSession, data_dir: str) -> Features:
    """The eligible items that have a usable supplied vector, with those vectors."""
    catalog = cut_lineage(eligible(spark, data_dir))
    accepted, _ = iv.use_item_vectors(read_table(spark, data_dir, "item_vectors"), catalog)
    vectors = cut_lineage(accepted)
    return Features(cut_lineage(catalog.join(vectors.select("appid"), "appid", "left_semi")), vectors)


def rejected_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied item vectors that can't be used, each with the reason."""
    return iv.rejected_vectors(read_table(spark, data_dir, "item_vectors"))


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten items by cosine for each accepted supplied vector used as a query (nothing excluded).

    Items and queries are the vectors that pass the checks of ``use_item_vectors``
    over every supplied item, not only catalog items.
    """
    raw = read_table(spark, data_dir, "item_vectors")
    accepted, _ = iv.use_item_vectors(raw, raw.select("appid"))
    accepted = cut_lineage(accepted)
    res = sim.cosine_top_k(accepted.withColumnRenamed("appid", "qid"), accepted, k=10, exclude_self=False)
    return res.select(F.col("qid").alias("query_id"), "rank", "appid", F.col("sim").alias("score"))


def combine_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    f = tfidf_features(spark, data_dir)
    return iv.combine_embeddings(f.vectors, read_table(spark, data_dir, "item_vectors"))


def request_seeds(spark: SparkSession, data_dir: str, catalog: DataFrame) -> DataFrame:
    """Distinct non-null request seeds found in the eligible catalog, as ``qid``."""
    seeds = read_table(spark, data_dir, "requests").where(F.col("seed").isNotNull()).select(
        F.col("seed").alias("qid")).distinct()
    return seeds.join(catalog.select(F.col("appid").alias("qid")), "qid", "left_semi")


def recommend_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested seed, the ten most similar other items with display fields."""
    f = tfidf_features(spark, data_dir)
    seeds = request_seeds(spark, data_dir, f.catalog)
    seed_vecs = seeds.join(f.vectors.withColumnRenamed("appid", "qid"), "qid")
    res = sim.cosine_top_k(seed_vecs, f.vectors, k=10, exclude_self=True)
    display = f.catalog.select("appid", "name", "price", "rating_score", "genres", "header_image")
    return res.join(display, "appid").select(
        F.col("qid").alias("seed"), "rank", "appid", F.col("sim").alias("similarity_score"),
        "name", "price", "rating_score", "genres", "header_image")


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested seed, ten items by 0.7 x content + 0.3 x scaled quality."""
    f = tfidf_features(spark, data_dir)
    seeds = request_seeds(spark, data_dir, f.catalog)
    res = sim.hybrid_top_k(seeds, f.vectors, f.catalog, k=10)
    return res.select(F.col("qid").alias("seed"), "rank", "appid", "hybrid_score", "content_score",
                      "quality_norm")
