"""Whitening of embeddings: components of equal variance without correlation.

Vectors are rounded to integers, so copies become equal and are handled once:
each distinct vector carries the number of its copies as its weight.  Sums are
exact integers.  The covariance is a sum of small matrix products, each over
vectors that are centred first; only a few of these matrices reach the Spark
driver.  Each distinct vector is whitened once and joined back to its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored

STEPS, SHIFT, LARGEST = 1024, 100_000, 2**50
# Components with less of the largest variance than this can't be told from rounding errors.
LEAST_VARIANCE = 1e-10


def rounded_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id``, the integers ``x`` of each usable vector, and ``key``, a digest that only equal vectors share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            x = np.zeros((batch.num_rows, dimensions))
            x[np.arange(dimensions) < sizes[:, None]] = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            x = np.clip(np.floor(x * STEPS), -LARGEST, LARGEST).astype(np.int64) + SHIFT
            keys = [blake2b(row.tobytes(), digest_size=16).digest() for row in x]
            bounds = np.arange(0, x.size + 1, dimensions, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.ListArray.from_arrays(bounds, x.ravel()), pa.array(keys, pa.binary())],
                                             ["vec_id", "x", "key"])
    return (vectors.where(usable()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .mapInArrow(run, "vec_id long, x array<long>, key binary"))


def usable():
    """Whether ``embedding`` is a vector of finite numbers."""
    entry = F.col("embedding")
    return entry.isNotNull() & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, parts: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> list[np.ndarray]:
    """Sums of the arrays that ``parts`` makes of each batch, added up within tasks and then in a few more tasks.

    ``kind`` is the SQL type of the values.  As many sums are returned as the square root of ``spark.sql.shuffle.partitions``.
    """
    schema = f"task int, total array<{kind}>"

    def add(batches: Iterator[pa.RecordBatch], part=lambda batch: matrix(batch["total"]).sum(axis=0)) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int32()), "total": [total.ravel().tolist()]})

    first = rows.mapInArrow(lambda batches: add(batches, parts), schema)
    few = ceil(sqrt(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return [np.array(r.total) for r in first.repartition(few, "task").mapInArrow(add, schema).toLocalIterator()]


def covariance(rows: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Covariance of ``column`` with weights ``weight``; values are centred on ``centre`` (about their mean) before they are multiplied."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        weight, values = batch["weight"].to_numpy(), matrix(batch[column]) - centre
        ones = np.column_stack([np.ones(len(values)), values])
        return (ones * weight[:, None]).T @ ones

    size = len(centre) + 1
    total = sum(summed(rows.select("weight", column), part, "double"), np.zeros(size * size)).reshape(size, size)
    moments = total / total[0, 0]
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


@dataclass
class Whitening:
    """Fitted values: number of vectors, their sums, components (columns), variances and the whole variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def fit(distinct: DataFrame, most: int) -> Whitening:
    """Fit up to ``most`` components to ``distinct`` vectors (x, weight)."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        weight = batch["weight"].to_numpy()
        x = matrix(batch["x"])
        return np.append(weight.sum(), weight @ x)

    # Python's integers don't overflow; a task's own sums stay below 2**63 for 10**13 vectors of usual size.
    n, *sums = (sum(map(int, column)) for column in zip(*summed(distinct.select("weight", "x"), part, "long")))
    spread = covariance(distinct, "x", np.array([s / n for s in sums]))
    variances, components = np.linalg.eigh(spread)
    kept = [i for i in range(len(sums))[::-1][:most] if variances[i] > LEAST_VARIANCE * variances[-1]]
    return Whitening(n, sums, components[:, kept], variances[kept], float(np.trace(spread)))


def whiten_distinct(distinct: DataFrame, fitted: Whitening) -> DataFrame:
    """``key``, ``weight``, the exact ``deviation`` from the mean and the ``whitened`` components of each distinct vector."""
    scale = fitted.components / np.sqrt(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch["x"])
            whitened = (x - fitted.mean) @ scale
            largest = np.abs(x - fitted.mean).max(initial=0) * fitted.n + 1
            exact = np.int64 if largest**2 * x.shape[1] < 2**62 and max(map(abs, fitted.sums)) < 2**62 else object
            deviation = ((x.astype(exact) * fitted.n - np.array(fitted.sums, exact))**2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["weight"], pa.array([d if d < 2**63 else None for d in deviation.tolist()], pa.int64()),
                 pa.array(list(whitened), pa.list_(pa.float64()))], ["key", "weight", "deviation", "whitened"])
    return distinct.select("key", "weight", "x").mapInArrow(run, "key binary, weight long, deviation long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = 8, copies_count: bool = True) -> DataFrame:
    """Whiten ``vectors`` (vec_id, embedding, ...): one row for each usable vector and component.

    An entry c counts as the integer floor(1024 c) + 100000.  Returns vec_id,
    component (from 1, by falling variance), n (vectors that the components are
    fitted to), deviation (sum of (n x - S)^2 over the dimensions, where S is
    the sum of all x), whitened, explained (share of the whole variance) and
    identity_error (how far the covariance of the result is from the identity).

    Rows whose vector is null or holds null, NaN or an infinity are left out.
    Shorter vectors are filled up with zeros.  Repeated ids and vectors keep a
    row each; with ``copies_count`` False, equal vectors count once in the fit.
    Directions in which the vectors don't vary have no component, so equal
    vectors, a single one or an empty table give an empty result.  A deviation
    too large for a long is null.
    """
    spark = vectors.sparkSession
    dimensions = vectors.where(usable()).agg(F.max(F.size("embedding"))).first()[0] or 0
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not dimensions:
        return spark.createDataFrame([], schema)
    rows = stored(rounded_vectors(vectors, dimensions), "rounded-vectors")
    weight = F.count("*") if copies_count else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("key").agg(F.any_value("x").alias("x"), weight.alias("weight")), "distinct-vectors")
    fitted = fit(distinct, components)
    if not len(fitted.variances):
        return spark.createDataFrame([], schema)
    whitened = stored(whiten_distinct(distinct, fitted), "whitened-vectors")
    left = covariance(whitened, "whitened", np.zeros(len(fitted.variances))) - np.eye(len(fitted.variances))
    shares = F.array(*(F.lit(float(v / fitted.total)) for v in fitted.variances))
    return (rows.select("vec_id", "key").join(whitened.drop("weight"), "key")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(float(np.abs(left).max())).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of all ``embeddings``."""
    return whiten(read_table(spark, data_dir, "embeddings"))
