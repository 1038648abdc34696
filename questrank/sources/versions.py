"""Tables of which each run replaces only the parts that changed.

Rows lie in buckets by the hash of their key, each bucket in a folder.  A
manifest lists the folder of every bucket; the newest complete one is the
table.  A run writes new folders for the buckets it changes and its manifest
last, so a run that breaks off leaves the earlier version as it was.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "bucket int, path string"


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """The number of each manifest, and whether it is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "manifests"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = [s.getPath() for s in files.listStatus(path)]
    return {int(p.getName()): files.exists(p.suffix("/_SUCCESS")) for p in found}


def current_buckets(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of every bucket in the newest complete version; empty before the first."""
    complete = [version for version, done in _versions(spark, root).items() if done]
    if not complete:
        return {}
    rows = spark.read.schema(MANIFEST).json(os.path.join(root, "manifests", str(max(complete)))).collect()
    return {r.bucket: r.path for r in rows}


def read_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current version of the table at ``root``; no rows before the first."""
    paths = [*current_buckets(spark, root).values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_rows(rows: DataFrame, root: str, key: str, buckets: int = 64) -> None:
    """Make ``rows`` part of the table at ``root``, in place of those with the same ``key``.

    Only the buckets that hold one of their keys are written anew.  ``buckets`` must stay the same from run to run.
    """
    spark, old = rows.sparkSession, current_buckets(rows.sparkSession, root)
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = {r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()}
    kept = [old[b] for b in sorted(touched & set(old))]
    if kept:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*kept).join(rows.select(key), key, "left_anti"))
    data = os.path.join(root, "data", uuid.uuid4().hex)
    rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(data)
    manifest = old | {b: os.path.join(data, f"bucket={b}") for b in touched}
    version = max(_versions(spark, root), default=0) + 1
    spark.createDataFrame(sorted(manifest.items()), MANIFEST).coalesce(1).write.json(os.path.join(root, "manifests", str(version)))
