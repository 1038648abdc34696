"""Shared inputs of the jobs: tables of one data folder and the derived catalog.

The cleaned catalog is the input of most jobs.  Within one Spark application
it is built once per set of input files and kept in the shared checkpoint
folder; the key holds every input file's path, size and modification time,
so a changed landing folder builds a new catalog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators.catalog import build_catalog, eligible_catalog
from ..session import cut_lineage, spread
from ..sources.tables import read_table

_BUILT: dict[tuple, DataFrame] = {}


def input_signature(spark: SparkSession, data_dir: str, tables: list[str]) -> tuple:
    """Paths, sizes and modification times of the files behind ``tables`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in tables:
        for uri in sorted(read_table(spark, data_dir, name).inputFiles()):
            path = jvm.org.apache.hadoop.fs.Path(uri)
            status = path.getFileSystem(conf).getFileStatus(path)
            parts.append((uri, status.getLen(), status.getModificationTime()))
    return tuple(parts)


def built_once(spark: SparkSession, data_dir: str, kind: str, tables: list[str],
               build: Callable[[], DataFrame], materialize: bool = True) -> DataFrame:
    """The result of ``build`` for these inputs, built at most once per application.

    With ``materialize`` the result is checkpointed to the shared folder;
    without it ``build`` must already end in a materialised table (plus cheap
    projections) for the reuse to pay off.
    """
    key = (spark.sparkContext.applicationId, kind, input_signature(spark, data_dir, tables))
    if key not in _BUILT:
        _BUILT[key] = cut_lineage(build()) if materialize else build()
    return _BUILT[key]


def payloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed store and statistics payload tables."""
    return (spread(read_table(spark, data_dir, "store_payloads"), "appid"),
            spread(read_table(spark, data_dir, "stats_payloads"), "appid"))


def cleaned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog (before the minimum-ratings filter) with working columns."""
    # Cleaning checkpoints its rows before the popularity maximum; the scores
    # after it are cheap projections, so no second copy is written.
    return built_once(spark, data_dir, "cleaned_catalog", ["store_payloads", "stats_payloads"],
                      lambda: build_catalog(*payloads(spark, data_dir)), materialize=False)


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eligible catalog with working columns."""
    return eligible_catalog(cleaned_catalog(spark, data_dir))
