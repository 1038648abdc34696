"""Offline evaluation: seed sampling, genre relevance, ranking metrics, errors, coverage, diversity.

Metrics are grouped aggregations over ``(list_id, rank, appid)`` rows, so
all lists of a run are scored by one job.  Diversity uses the identity
``sum_{i<j} u_i . u_j = (|sum u_i|^2 - sum |u_i|^2) / 2`` over unit vectors,
which needs per-list vector sums only, never the pairs themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .util import global_rank


def sample_seeds(catalog: DataFrame, n: int = 50, salt: str = "") -> DataFrame:
    """Exactly min(n, N) distinct ids with the smallest MD5 of ``salt + appid`` (ties by appid)."""
    ids = catalog.select("appid").distinct().withColumn(
        "h", F.md5(F.concat(F.lit(salt), F.col("appid").cast("string"))))
    return ids.orderBy("h", "appid").limit(n).select("appid")


def positive_ratio(pos: Column, neg: Column) -> Column:
    """``pos / (pos + neg)``; 0.5 with no ratings."""
    return F.coalesce(F.try_divide(pos.cast("double"), (pos + neg).cast("double")), F.lit(0.5))


def genre_relevance(lists: DataFrame, catalog: DataFrame, list_seed: str = "seed") -> DataFrame:
    """Add ``relevant``: the item shares a ';' token (exact, untrimmed) with its list's seed."""
    g = catalog.select("appid", F.split(F.coalesce("genres", F.lit("")), ";").alias("g"))
    seeds = g.select(F.col("appid").alias(list_seed), F.col("g").alias("sg"))
    out = lists.join(g, "appid", "left").join(seeds, list_seed, "left")
    rel = F.coalesce(F.arrays_overlap("g", "sg"), F.lit(False)) & F.col("g").isNotNull() & F.col("sg").isNotNull()
    return out.withColumn("relevant", rel).drop("g", "sg")


def catalog_relevant_counts(seeds: DataFrame, catalog: DataFrame, list_seed: str = "seed") -> DataFrame:
    """``seed, n_rel``: how many other catalog items share a ';' genre token with each seed.

    Items are first reduced to their distinct token sets with a count each
    (a few hundred rows, not one per item); each seed then sums the counts of
    the sets that overlap its own, and subtracts itself.  No (seed, item)
    pair is ever formed.
    """
    tokens = F.array_distinct(F.split(F.coalesce("genres", F.lit("")), ";"))
    sets = catalog.groupBy(tokens.alias("tokens")).agg(F.count(F.lit(1)).alias("items"))
    seed_sets = seeds.select(list_seed).distinct().join(
        catalog.select(F.col("appid").alias(list_seed), tokens.alias("own")), list_seed)
    overlap = seed_sets.join(sets, F.arrays_overlap("own", "tokens"))
    counted = overlap.groupBy(list_seed).agg((F.sum("items") - 1).alias("n_rel"))
    return seed_sets.select(list_seed).join(counted, list_seed, "left").fillna(0, subset=["n_rel"])


def ranking_metrics(labelled: DataFrame, k: int = 10, list_id: str = "seed",
                    truth: DataFrame | None = None, relevant_counts: DataFrame | None = None) -> DataFrame:
    """Precision, recall and NDCG at k per list.

    ``labelled``: ``list_id, rank, appid, relevant``.  Without ``truth`` the
    relevant set of a list is its own relevant items; with ``truth``
    (``list_id, appid``) that set is used instead.  ``relevant_counts``
    (``list_id, n_rel``, e.g. ``catalog_relevant_counts``) replaces only the
    size of the relevant set, while ``relevant`` still marks the hits.
    Precision divides by k even for a short list; recall and NDCG are 0 when
    nothing is relevant.
    """
    top = labelled.where(F.col("rank") <= k)
    if truth is not None:
        t = truth.select(list_id, "appid").distinct().withColumn("_t", F.lit(True))
        top = top.drop("relevant").join(t, [list_id, "appid"], "left").withColumn(
            "relevant", F.coalesce("_t", F.lit(False))).drop("_t")
        n_rel = t.groupBy(list_id).agg(F.count(F.lit(1)).alias("n_rel"))
    elif relevant_counts is not None:
        n_rel = relevant_counts.select(list_id, "n_rel")
    else:
        n_rel = (labelled.where("relevant").groupBy(list_id)
                 .agg(F.count_distinct("appid").alias("n_rel")))
    per = top.groupBy(list_id).agg(
        F.count_distinct(F.when(F.col("relevant"), F.col("appid"))).alias("hits"),
        F.sum(F.when(F.col("relevant"), F.lit(1.0) / F.log2(F.col("rank") + 1.0)).otherwise(0.0)).alias("dcg"))
    lists = labelled.select(list_id).distinct()
    joined = lists.join(per, list_id, "left").join(n_rel, list_id, "left").fillna(0, subset=["hits", "dcg", "n_rel"])
    m = F.least(F.col("n_rel"), F.lit(k)).cast("int")
    ideal = F.aggregate(F.sequence(F.lit(1), F.greatest(m, F.lit(1))), F.lit(0.0),
                        lambda acc, i: acc + F.when(i <= m, F.lit(1.0) / F.log2(i + 1.0)).otherwise(0.0))
    return joined.select(
        list_id, (F.col("hits") / F.lit(float(k))).alias("precision_at_k"),
        F.when(F.col("n_rel") > 0, F.col("hits") / F.col("n_rel")).otherwise(0.0).alias("recall_at_k"),
        F.when(ideal > 0, F.col("dcg") / ideal).otherwise(0.0).alias("ndcg_at_k"))


def error_metrics(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: RMSE, MAE and number of pairs; 0 on no pairs."""
    d = F.col(predicted) - F.col(actual)
    return pairs.agg(
        F.coalesce(F.sqrt(F.avg(d * d)), F.lit(0.0)).alias("rmse"),
        F.coalesce(F.avg(F.abs(d)), F.lit(0.0)).alias("mae"),
        F.count(F.lit(1)).alias("pairs"))


def catalog_coverage(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct recommended ids over catalog size (0 for an empty catalog)."""
    rec = recs.agg(F.count_distinct("appid").alias("recommended"))
    cat = catalog.agg(F.count(F.lit(1)).alias("catalog"))
    return rec.crossJoin(cat).select(
        F.when(F.col("catalog") > 0, F.col("recommended") / F.col("catalog")).otherwise(0.0).alias("coverage"),
        "recommended", "catalog")


def list_diversity(lists: DataFrame, vectors: DataFrame, list_id: str = "seed") -> DataFrame:
    """One minus the mean pairwise cosine of each list's items; 1.0 below two items.

    ``vectors`` must be unit length (zero stays zero).  Computed from the
    per-list sum of vectors and the number of non-zero vectors.
    """
    items = lists.select(list_id, "appid").join(vectors, "appid", "left")
    sizes = items.groupBy(list_id).agg(
        F.count(F.lit(1)).alias("m"),
        F.sum(F.when(F.exists("vec", lambda x: x != 0), 1).otherwise(0)).alias("nz"))
    cells = items.where(F.col("vec").isNotNull()).select(list_id, F.posexplode("vec").alias("i", "x"))
    sums = cells.groupBy(list_id, "i").agg(F.sum("x").alias("s")).groupBy(list_id).agg(
        F.sum(F.col("s") * F.col("s")).alias("sq"))
    out = sizes.join(sums, list_id, "left").fillna(0.0, subset=["sq"])
    pairs = F.col("m") * (F.col("m") - 1) / 2.0
    mean = ((F.col("sq") - F.col("nz")) / 2.0) / pairs
    return out.select(list_id, F.when(F.col("m") < 2, F.lit(1.0)).otherwise(F.lit(1.0) - mean).alias("diversity"))


def model_summary(metrics: DataFrame, model: str, list_id: str = "seed") -> DataFrame:
    """Means of the three ranking metrics over lists and the number of lists, for one model."""
    return metrics.agg(
        F.lit(model).alias("model"),
        F.coalesce(F.avg("precision_at_k"), F.lit(0.0)).alias("avg_precision_at_k"),
        F.coalesce(F.avg("recall_at_k"), F.lit(0.0)).alias("avg_recall_at_k"),
        F.coalesce(F.avg("ndcg_at_k"), F.lit(0.0)).alias("avg_ndcg_at_k"),
        F.count(F.lit(1)).alias("samples_tested"))


def compare_models(rows: DataFrame, order: list[str]) -> DataFrame:
    """Mark the best precision and the lowest RMSE; the first model in ``order`` wins ties."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    ranked = rows.withColumn("_pos", pos)
    best_p = global_rank(ranked, [F.desc("avg_precision_at_k"), F.col("_pos")], 1).select(
        F.col("model").alias("_bp"))
    best_r = global_rank(ranked, [F.col("rmse"), F.col("_pos")], 1).select(F.col("model").alias("_br"))
    return (ranked.crossJoin(best_p).crossJoin(best_r)
            .withColumn("best_precision", F.col("model") == F.col("_bp"))
            .withColumn("best_rmse", F.col("model") == F.col("_br"))
            .orderBy("_pos").drop("_pos", "_bp", "_br"))


def click_metrics(clicks: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """Hit rate and mean reciprocal rank of each model's lists against real clicks.

    ``clicks``: ``seed, appid, n`` with the number of clicks per pair; ``lists``:
    per model ``seed, rank, appid``.  One row per model, with zeros if there are no clicks.
    """
    found = [ranked.join(clicks, ["seed", "appid"]).agg(F.sum("n").alias("hits"), F.sum(F.col("n") / F.col("rank")).alias("gain"))
             .select(F.lit(model).alias("model"), "hits", "gain") for model, ranked in lists.items()]
    total = clicks.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("clicks"))
    return reduce(DataFrame.unionByName, found).crossJoin(total).select(
        "model", "clicks", F.coalesce("hits", F.lit(0)).alias("hits"),
        *[F.coalesce(F.try_divide(F.col(part).cast("double"), F.col("clicks")), F.lit(0.0)).alias(name)
          for part, name in (("hits", "hit_rate"), ("gain", "mrr"))])
