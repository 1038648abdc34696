"""Exact cosine top-k between query vectors and item vectors, computed in tiles.

Cosine search is all-pairs by nature.  Both sides are cut into blocks by a
hash of their id; every (query block, item block) tile is one group whose
unit vectors are multiplied piece by piece with NumPy, first in single
precision.  Only pairs that may be among a query's best ``k`` are scored
exactly, and only those ``k`` are kept.  A final grouped top-k merges the tiles.  Task
memory is bounded by the block size, the output by ``k`` rows per query and
tile, and no side is ever collected to the Spark driver.

Two scorers share the engine:

* ``cosine``: the score is the cosine similarity.
* ``hybrid``: ``wc * (sim + 1) / (best + 1 + 1e-10) + wq * quality_norm``
  where ``best`` is the query's largest similarity to any other item (a
  column of the query side, found by a first cosine pass with k = 1) and
  ``quality_norm`` a column of the item side.

Ties are broken on the score rounded to 9 decimals, then ascending item id,
both inside tiles and in the final merge.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from ..functions.vectors import as_double_vector, unit
from ..session import spread
from .util import score_key, top_n

# Rows multiplied at once: a 1024 x 1024 product of doubles is 8 MB.
DEFAULT_BLOCK_ROWS = 1024
# Products along each side of the largest tile.  Every vector is copied once for each opposing block, so blocks are large.
TILE_PRODUCTS = 128
# Queries and items compared at once: their single-precision scores (1 MB) stay in a core's cache.
CACHED_ROWS = 512

RESULT_SCHEMA = "qid long, appid long, score double, sim double, aux double, aux2 double"


def _blocks(n: int, block_rows: int, cores: int) -> int:
    """Blocks for ``n`` rows: enough to give each core some tiles, and more only where they would grow too large."""
    products = max(1, math.ceil(n / block_rows))
    return max(math.ceil(products / TILE_PRODUCTS), min(products, math.ceil(math.sqrt(4 * cores))))


def _best_rows(rows: np.ndarray, keys: np.ndarray, items: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's ``k`` highest keys (ties by item), rows in ascending order."""
    order = np.lexsort((items, -keys, rows))
    ordered = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def pair_products(left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Scalar products of pairs of rows: all at once if many of them are wanted, else one by one."""
    if len(rows) * 16 > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    step = 1 << 16
    return np.concatenate([np.einsum("ij,ij->i", left[rows[i:i + step]], right[columns[i:i + step]])
                           for i in range(0, max(1, len(rows)), step)])


def true_positions(mask: np.ndarray) -> np.ndarray:
    """Flat positions of the true cells of a mask with few of them: eight cells are looked at together."""
    flat = mask.ravel()
    if len(flat) % 8:
        return np.flatnonzero(flat)
    near = (np.flatnonzero(flat.view(np.uint64))[:, None] * 8 + np.arange(8)).ravel()
    return near[flat[near]]


class _Scorer:
    """Scores of one block of queries for items: exact for single pairs, approximate for all pairs at once.

    Every score is a scalar product plus a constant of the query, so that one
    single-precision product gives all of them.  ``slack`` bounds its error.
    """

    def __init__(self, left: pd.DataFrame, scorer: str, wc: float, wq: float):
        self.vec = np.vstack(left["vec"].to_numpy()).astype(np.float64)
        self.hybrid, self.wc, self.wq = scorer == "hybrid", wc, wq
        self.best = left["best"].to_numpy(dtype=np.float64) if self.hybrid else np.zeros(len(left))
        scale = wc / (self.best + 1.0 + 1e-10) if self.hybrid else np.ones(len(left))
        self.constant = scale if self.hybrid else np.zeros(len(left))
        self.factors = np.column_stack([self.vec * scale[:, None], np.ones(len(left))]).astype(np.float32)
        # A sum of d products of unit vectors is off by less than (d + 3) roundings.
        self.slack = (self.vec.shape[1] + 3) * 2.0 ** -23 * (np.abs(scale) + abs(wq) + 1.0)

    def score(self, sim: np.ndarray, rows: np.ndarray, quality: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores and content scores of pairs with these similarities."""
        if not self.hybrid:
            return sim, np.zeros(len(sim))
        content = (sim + 1.0) / (self.best[rows] + 1.0 + 1e-10)
        return self.wc * content + self.wq * quality, content

    def similarities(self, vec: np.ndarray, rows: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Exact cosines of pairs."""
        return pair_products(self.vec, vec, rows, items)


def _reached(rough: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the cells that reach their column's bound, which few do: eight rows are looked at together."""
    if len(rough) % 8:
        return np.nonzero(rough >= bound)
    together = rough.reshape(8, -1)
    near = np.flatnonzero((together.max(axis=0).reshape(-1, len(bound)) >= bound).ravel())
    part, position = np.nonzero(together[:, near] >= bound[near % len(bound)])
    rows, columns = np.divmod(near[position], len(bound))
    return part * (len(rough) // 8) + rows, columns


def _tile_top_k(k: int, exclude_self: bool, scorer: str, wc: float, wq: float, block_rows: int):
    """Each query's best ``k`` items of a tile.

    Items come in pieces.  Pairs whose approximate score may be among the
    query's ``k`` best so far wait with that score, and only those that still
    may be at the end are scored exactly.  If too many wait, as with many
    equal items, they are scored exactly before.
    """
    side = min(block_rows, CACHED_ROWS)

    def search(left: pd.DataFrame, ids: np.ndarray, vec: np.ndarray, factors: np.ndarray, quality: np.ndarray) -> pd.DataFrame:
        qids, scores = left["qid"].to_numpy(dtype=np.int64), _Scorer(left, scorer, wc, wq)
        bound = np.full(len(left), -np.inf, np.float32)
        # A zero vector is equally far from all items, so that its first ones are its best.
        undecided = np.zeros(len(left), bool) if scores.hybrid else ~scores.vec.any(axis=1)
        asked = bound

        def exact(rows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
            """Positions of each query's best ``k`` among these pairs, and their scores."""
            sim = scores.similarities(vec, rows, items)
            score, content = scores.score(sim, rows, quality[items])
            kept = _best_rows(rows, np.round(score, 9), items, k)
            return kept, {"score": score[kept], "sim": sim[kept], "aux": content[kept]}

        waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        space = np.empty((side, len(left)), np.float32)
        merged = 0
        for start in range(0, len(ids), side):
            piece = factors[start:start + side]
            rough = np.matmul(piece, scores.factors.T, out=space[:len(piece)])
            if not start and len(rough) > k + 1:
                # One more than k, as the query itself may be among them.
                bound = asked = (np.partition(rough.T.copy(), -k - 1, axis=1)[:, -k - 1] - 2 * scores.slack).astype(np.float32)
            items, rows = _reached(rough, asked)
            if exclude_self:
                other = qids[rows] != ids[start + items]
                items, rows = items[other], rows[other]
            waiting.append((rows, start + items, rough[items, rows]))
            met = start + len(rough)
            # Sorting costs more than a few candidates too many, so it waits until the items met have doubled or many wait.
            if met >= min(2 * merged, len(ids)) or sum(len(part[0]) for part in waiting[1:]) > 4 * k * len(left):
                rows, items, values = (np.concatenate(column) for column in zip(*waiting))
                order = np.lexsort((-values, rows))
                rows, items, values = rows[order], items[order], values[order]
                first = np.searchsorted(rows, np.arange(len(left)))
                full = np.flatnonzero(np.bincount(rows, minlength=len(left)) >= k)
                bound[full] = np.maximum(bound[full], values[first[full] + k - 1] - 2 * scores.slack[full])
                asked = bound.copy()
                asked[full[undecided[full]]] = np.inf
                near = values >= bound[rows]
                rows, items, values = rows[near], items[near], values[near]
                if len(rows) > 2 * k * len(left):
                    kept, _ = exact(rows, items)
                    rows, items, values = rows[kept], items[kept], values[kept]
                waiting, merged = [(rows, items, values)], met
        rows, items, _ = waiting[0]
        kept, values = exact(rows, items)
        return pd.DataFrame({"qid": qids[rows[kept]], "appid": ids[items[kept]]} | values | {"aux2": quality[items[kept]]})

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"qid": np.zeros(0, np.int64), "appid": np.zeros(0, np.int64)} |
                                {name: np.zeros(0) for name in ("score", "sim", "aux", "aux2")})
        right = right.sort_values("appid", kind="stable")
        ids, vec = right["appid"].to_numpy(dtype=np.int64), np.vstack(right["ivec"].to_numpy()).astype(np.float64)
        quality = right["quality_norm"].to_numpy(dtype=np.float64) if scorer == "hybrid" else np.zeros(len(ids))
        factors = np.column_stack([vec, wq * quality]).astype(np.float32)
        return pd.concat([search(left[i:i + side], ids, vec, factors, quality) for i in range(0, len(left), side)])
    return run


def tiles(queries: DataFrame, items: DataFrame, query_id: str, item_id: str, block_rows: int) -> PandasCogroupedOps:
    """Both tables dealt into blocks by the hash of their ids, every pair of blocks as one cogroup."""
    cores = queries.sparkSession.sparkContext.defaultParallelism
    bq = _blocks(queries.count(), block_rows, cores)
    bi = _blocks(items.count(), block_rows, cores)
    left = (queries.withColumn("qb", F.pmod(F.xxhash64(query_id), F.lit(bq)))
            .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(bi - 1)).cast("array<long>"))))
    right = (items.withColumn("ib", F.pmod(F.xxhash64(item_id), F.lit(bi)))
             .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)).cast("array<long>"))))
    return spread(left, "qb", "ib").groupBy("qb", "ib").cogroup(spread(right, "qb", "ib").groupBy("qb", "ib"))


def pairwise_top_k(queries: DataFrame, items: DataFrame, k: int, exclude_self: bool = False,
                   scorer: str = "cosine", wc: float = 0.7, wq: float = 0.3,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per query id, the k items with the highest score: ``qid, rank, appid, score, sim, aux``.

    ``queries``: ``qid, vec`` (plus ``best`` for the hybrid scorer);
    ``items``: ``appid, vec`` (plus ``quality_norm`` for the hybrid scorer).
    Vectors must already be unit length (zero vectors stay zero).  The block
    counts come from two cheap counts of the inputs.
    """
    qcols = ["qid", "vec"] + (["best"] if scorer == "hybrid" else [])
    icols = ["appid", "vec"] + (["quality_norm"] if scorer == "hybrid" else [])
    q = queries.select(*qcols)
    # The item vector gets its own name so that a query side derived from the
    # same table (all-pairs neighbours) never shares the column with it.
    it = items.select(*[F.col(c).alias("ivec") if c == "vec" else F.col(c) for c in icols])
    found = tiles(q, it, "qid", "appid", block_rows).applyInPandas(
        _tile_top_k(k, exclude_self, scorer, wc, wq, block_rows), RESULT_SCHEMA)
    return top_n(found, ["qid"], [F.desc(score_key(F.col("score"))), F.col("appid")], k)


def unit_vectors(vectors: DataFrame, id_col: str = "appid", vec_col: str = "vec") -> DataFrame:
    """``appid, vec`` with vectors as unit-length doubles."""
    return vectors.select(F.col(id_col).alias("appid"), unit(as_double_vector(F.col(vec_col))).alias("vec"))


def cosine_top_k(queries: DataFrame, items: DataFrame, k: int = 10, exclude_self: bool = True,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``qid, rank, appid, sim``: the k most cosine-similar items per query."""
    res = pairwise_top_k(queries, items, k, exclude_self, "cosine", block_rows=block_rows)
    return res.select("qid", F.col("rank").cast("int").alias("rank"), "appid", F.col("sim"))


def best_other_similarity(seed_vectors: DataFrame, items: DataFrame,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``qid, best``: each seed's largest cosine to any other item."""
    res = pairwise_top_k(seed_vectors, items, 1, True, "cosine", block_rows=block_rows)
    return res.select("qid", F.col("sim").alias("best"))


def quality_norm(catalog: DataFrame) -> DataFrame:
    """``appid, quality_norm``: quality scaled by the catalog's min and max (plus 1e-10)."""
    bounds = catalog.agg(F.min("quality_score").alias("qmin"), F.max("quality_score").alias("qmax"))
    return catalog.select("appid", "quality_score").crossJoin(F.broadcast(bounds)).select(
        "appid", ((F.col("quality_score") - F.col("qmin")) / (F.col("qmax") - F.col("qmin") + 1e-10))
        .alias("quality_norm"))


def hybrid_top_k(seeds: DataFrame, vectors: DataFrame, catalog: DataFrame, k: int = 10,
                 wc: float = 0.7, wq: float = 0.3, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``qid, rank, appid, hybrid_score, content_score, quality_norm, sim`` per seed (seed excluded).

    ``seeds``: ``qid`` ids present in ``vectors``.  Two tiled passes: the
    first finds each seed's best other similarity, the second scores.
    """
    seed_vecs = seeds.select("qid").distinct().join(vectors.withColumnRenamed("appid", "qid"), "qid")
    best = best_other_similarity(seed_vecs, vectors, block_rows)
    items = vectors.join(quality_norm(catalog), "appid")
    res = pairwise_top_k(seed_vecs.join(best, "qid"), items, k, True, "hybrid", wc, wq, block_rows)
    return res.select(
        "qid", F.col("rank").cast("int").alias("rank"), "appid", F.col("score").alias("hybrid_score"),
        F.col("aux").alias("content_score"), F.col("aux2").alias("quality_norm"), "sim")
