"""Stored TF-IDF vectors and neighbour lists that follow a changing catalog.

Each state of the catalog's texts has a folder of its own, named by a hash
over all of them.  Below that hash lie those of ``LEAVES`` groups of items, and
below these one for each text.  Comparing two states from the top down finds the changed
items, and reads only the groups that differ.

While the vocabulary and its weights stay the same, a change leaves most lists
as they are.  Lists of changed items, and lists that name one, are searched
anew.  All others can only gain a changed item, so these few are compared with
them.  The result equals a full build.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .similarity import cosine_top_k
from .text_features import tfidf_vectors, tfidf_vocabulary
from .util import score_key, top_n

LEAVES = 1024
LEAF_TABLE = "leaf int, hash string"


def _complete_states(spark: SparkSession, base: str) -> dict[str, int]:
    """The folders of all states whose neighbours were written to the end, with the time of that."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    done = jvm.org.apache.hadoop.fs.Path(os.path.join(base, "texts=*", "*", "neighbours", "_SUCCESS"))
    found = done.getFileSystem(conf).globStatus(done) or []
    return {s.getPath().getParent().getParent().toString(): s.getModificationTime() for s in found}


def hashed_texts(texts: DataFrame) -> DataFrame:
    """``texts`` (appid, text) with the hash of each text and the leaf that its item belongs to."""
    return texts.select("appid", "text", F.xxhash64("appid", F.coalesce("text", F.lit(""))).alias("text_hash"),
                        F.pmod(F.xxhash64("appid"), F.lit(LEAVES)).cast("int").alias("leaf"))


def leaf_hashes(hashed: DataFrame) -> dict[int, str]:
    """One hash for each leaf that has items, whatever their order."""
    total = F.sum(F.col("text_hash").cast("decimal(38,0)")).cast("string")
    return dict(hashed.groupBy("leaf").agg(F.concat_ws(":", F.count("*"), total)).collect())


def changed_items(hashed: DataFrame, before: DataFrame, leaves: list[int]) -> DataFrame:
    """``appid, present`` of items in ``leaves`` whose text is new, different or gone (not present) since ``before``."""
    new = hashed.where(F.col("leaf").isin(leaves)).select("appid", F.col("text_hash").alias("new"))
    old = before.where(F.col("leaf").isin(leaves)).select("appid", F.col("text_hash").alias("old"))
    return (new.join(old, "appid", "full").where(~F.col("new").eqNullSafe(F.col("old")))
            .select("appid", F.col("new").isNotNull().alias("present")))


def _neighbours(seeds: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    found = cosine_top_k(seeds.select(F.col("appid").alias("qid"), "vec"), vectors.select("appid", "vec"), k)
    return found.select(F.col("qid").alias("seed"), "rank", "appid", "sim")


def renewed_neighbours(lists: DataFrame, vectors: DataFrame, changed: DataFrame, k: int) -> DataFrame:
    """``lists`` (seed, rank, appid, sim) brought up to date with ``vectors`` after some items ``changed``."""
    ids = changed.select("appid")
    naming = lists.join(ids, "appid", "left_semi").select(F.col("seed").alias("appid"))
    stale = cut_lineage(ids.unionByName(naming).distinct())
    kept = lists.join(stale.withColumnRenamed("appid", "seed"), "seed", "left_anti")
    entering = _neighbours(vectors.join(stale, "appid", "left_anti"), vectors.join(ids, "appid", "left_semi"), k)
    merged = top_n(kept.unionByName(entering).drop("rank"), ["seed"], [F.desc(score_key(F.col("sim"))), F.col("appid")], k)
    searched = _neighbours(vectors.join(stale, "appid", "left_semi"), vectors, k)
    return merged.select("seed", "rank", "appid", "sim").unionByName(searched)


def stored_neighbours(texts: DataFrame, root: str, k: int = 10, size: int = 100) -> DataFrame:
    """The ``k`` nearest items of every item of ``texts`` (appid, text): seed, rank, appid, sim.

    Read from ``root`` if these texts were there before; otherwise built from
    the newest complete state, or in full if there is none or the vocabulary of ``size`` terms changed.
    A build that breaks off leaves earlier states as they are.
    """
    spark = texts.sparkSession
    base = os.path.join(root, f"terms={size}", f"neighbours={k}")
    hashed = hashed_texts(texts)
    leaves = leaf_hashes(hashed)
    name = "texts=" + hashlib.sha256(repr(sorted(leaves.items())).encode()).hexdigest()
    complete = _complete_states(spark, base)
    for path in complete:
        if os.path.basename(os.path.dirname(path)) == name:
            return spark.read.parquet(os.path.join(path, "neighbours"))

    state = os.path.join(base, name, uuid.uuid4().hex)
    spark.createDataFrame(sorted(leaves.items()), LEAF_TABLE).coalesce(1).write.parquet(os.path.join(state, "leaves"))
    tfidf_vocabulary(texts, size).write.parquet(os.path.join(state, "vocabulary"))
    vocabulary = spark.read.parquet(os.path.join(state, "vocabulary"))
    earlier = max(complete, key=complete.get, default=None)
    same = earlier and set(vocabulary.collect()) == set(spark.read.parquet(os.path.join(earlier, "vocabulary")).collect())
    if same:
        before = spark.read.parquet(os.path.join(earlier, "vectors"))
        then = dict(spark.read.parquet(os.path.join(earlier, "leaves")).collect())
        differing = [leaf for leaf in leaves.keys() | then.keys() if leaves.get(leaf) != then.get(leaf)]
        changed = cut_lineage(changed_items(hashed, before, differing))
        fresh = hashed.join(changed.where("present"), "appid", "left_semi")
    else:
        fresh = hashed
    vectors = tfidf_vectors(fresh, vocabulary).join(fresh.select("appid", "text_hash", "leaf"), "appid")
    if same:
        vectors = vectors.unionByName(before.join(changed, "appid", "left_anti"))
    # In order of leaves, so that reading a few of them skips the rest.
    vectors.repartitionByRange("leaf").sortWithinPartitions("leaf").write.parquet(os.path.join(state, "vectors"))
    vectors = spark.read.parquet(os.path.join(state, "vectors"))
    if same:
        lists = renewed_neighbours(spark.read.parquet(os.path.join(earlier, "neighbours")), vectors, changed, k)
    else:
        lists = _neighbours(vectors, vectors, k)
    lists.write.parquet(os.path.join(state, "neighbours"))
    return spark.read.parquet(os.path.join(state, "neighbours"))
