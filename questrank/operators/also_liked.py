"""Recommendations from ratings: items liked by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .util import score_key, top_n


def _pairs(likes: DataFrame, part_size: int) -> DataFrame:
    """``a, b, common_users`` for all items ``a < b`` that share a user.

    A user's likes are cut into parts of about ``part_size`` items, and each pair
    of parts is a join key of its own, so that the pairs of a user with very many
    likes spread over many tasks.  Counting starts before the shuffle.
    """
    sizes = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / part_size).alias("parts"))
    cut = likes.join(sizes, "user_id").withColumn("part", F.pmod(F.xxhash64("appid"), F.col("parts")))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    left = cut.select("user_id", F.col("appid").alias("a"), F.col("part").alias("pa"), others.alias("pb"))
    right = cut.select("user_id", F.col("appid").alias("b"), F.col("part").alias("pb"), others.alias("pa"))
    both = left.join(right, ["user_id", "pa", "pb"]).where("a < b")
    return both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_users"))


def recommend_also_liked(ratings: DataFrame, catalog: DataFrame, n: int = 10, part_size: int = 500) -> DataFrame:
    """Per catalog item the ``n`` others with the highest cosine between their sets of users who like them.

    ``ratings``: ``user_id, appid, highly_rated``, one row per user and item.
    Items that share no user are never paired.
    """
    likes = ratings.where("highly_rated").select("user_id", "appid").join(catalog.select("appid"), "appid", "left_semi")
    users = likes.groupBy("appid").agg(F.count(F.lit(1)).alias("users"))
    scored = (_pairs(likes, part_size)
              .join(users.select(F.col("appid").alias("a"), F.col("users").alias("users_a")), "a")
              .join(users.select(F.col("appid").alias("b"), F.col("users").alias("users_b")), "b")
              .withColumn("score", F.col("common_users") / F.sqrt(F.col("users_a").cast("double") * F.col("users_b"))))
    ways = F.array(F.struct(F.col("a").alias("seed"), F.col("b").alias("appid")),
                   F.struct(F.col("b").alias("seed"), F.col("a").alias("appid")))
    directed = scored.select(F.inline(ways), "score", "common_users")
    ranked = top_n(directed, ["seed"], [F.desc(score_key(F.col("score"))), F.col("appid")], n)
    return ranked.select("seed", F.col("rank").cast("int").alias("rank"), "appid", "score", "common_users")
