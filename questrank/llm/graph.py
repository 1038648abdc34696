"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour of ``a`` to the smallest node among them and ``a`` itself."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(smallest, "a")


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def _each(edges: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """For every row one link (a, b) for each pair of columns; the rows are computed once."""
    links = F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends))
    return edges.select(F.inline(links))


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b: longs) the smallest node it can reach: node, component.

    Alternates two rounds until nothing changes: nodes hand their larger
    neighbours, then their smaller ones, to the smallest node they know.
    Paths shrink to stars within few rounds, and each round keeps no more
    links than there were.  The aggregation combines a hub's links before
    they are shuffled; the join lets Spark split a hub's rows.
    """
    def checksum(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(_tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before = checksum(links)
    while True:
        both = _each(links, ("a", "b"), ("b", "a"))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _each(_to_smallest(_tidy(larger)), ("b", "least"), ("a", "least"))
        links = stored(_tidy(smaller), "links")
        after = checksum(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
