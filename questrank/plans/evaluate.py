"""Offline evaluation jobs: sampled seeds, ranking quality, errors, coverage and the full report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators import recommend as rc
from ..operators import similarity as sim
from ..operators.history import distinct_events
from ..operators.ranking import recommend_popular
from ..operators.util import global_rank, score_key
from ..session import cut_lineage, scratch_path
from ..sources.tables import read_table
from .features import Features, request_seeds, supplied_features, tfidf_features
from .serving import in_context

MODELS = ["content", "hybrid", "popularity"]


def sample_seeds(spark: SparkSession, data_dir: str, n: int = 50, salt: str = "") -> DataFrame:
    return ev.sample_seeds(tfidf_features(spark, data_dir).catalog, n, salt)


def content_lists(f: Features, seeds: DataFrame, k: int = 10) -> DataFrame:
    """Cosine top-k of each seed (seed excluded): ``seed, rank, appid, sim``."""
    seed_vecs = seeds.select(F.col("appid").alias("qid")).join(f.vectors.withColumnRenamed("appid", "qid"), "qid")
    res = sim.cosine_top_k(seed_vecs, f.vectors, k=k, exclude_self=True)
    return res.select(F.col("qid").alias("seed"), "rank", "appid", "sim")


def hybrid_lists(f: Features, seeds: DataFrame, k: int = 10, wc: float = 0.7, wq: float = 0.3) -> DataFrame:
    return rc.seed_lists(seeds.select(F.col("appid").alias("seed")), f.vectors, f.catalog, k, wc, wq)


def popularity_lists(f: Features, seeds: DataFrame, k: int = 10) -> DataFrame:
    """The one global popular list, repeated for every seed (bounded by k rows, so broadcast)."""
    pop = recommend_popular(f.catalog, k).select("rank", "appid")
    return seeds.select(F.col("appid").alias("seed")).crossJoin(F.broadcast(pop))


def ranking_metrics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Precision, recall and NDCG at k of every requested seed's similarity list."""
    f = tfidf_features(spark, data_dir)
    seeds = request_seeds(spark, data_dir, f.catalog).select(F.col("qid").alias("appid"))
    lists = content_lists(f, seeds, k)
    return ev.ranking_metrics(ev.genre_relevance(lists, f.catalog), k)


def ranking_metrics_catalog_truth(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every requested seed's similarity list, measured against all catalog items that share a genre with the seed."""
    f = tfidf_features(spark, data_dir)
    seeds = request_seeds(spark, data_dir, f.catalog).select(F.col("qid").alias("appid"))
    lists = cut_lineage(content_lists(f, seeds, k))
    counts = ev.catalog_relevant_counts(lists, f.catalog)
    metrics = ev.ranking_metrics(ev.genre_relevance(lists, f.catalog), k, relevant_counts=counts)
    ranked = lists.groupBy("seed").agg(F.array_sort(F.collect_list(F.struct("rank", "appid")))["appid"].alias("recommended"))
    return ranked.join(counts, "seed").join(metrics, "seed").select(
        "seed", "recommended", F.col("n_rel").alias("relevant_items"), "precision_at_k", "recall_at_k", "ndcg_at_k")


def list_diversity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    f = tfidf_features(spark, data_dir)
    seeds = request_seeds(spark, data_dir, f.catalog).select(F.col("qid").alias("appid"))
    return ev.list_diversity(content_lists(f, seeds, k), f.vectors)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    f = tfidf_features(spark, data_dir)
    return ev.catalog_coverage(in_context(spark, data_dir), f.catalog)


def evaluate_on_clicks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Judge the models by the items that users really clicked next to a source item.

    Each distinct source gets one list per model, and clicks are counted per
    pair of source and clicked item before they meet the lists.
    """
    f = supplied_features(spark, data_dir)
    items = f.catalog.select("appid")
    clicked = distinct_events(read_table(spark, data_dir, "interactions").where("action = 'click' and source_appid <> appid"))
    clicks = cut_lineage(clicked.groupBy(F.col("source_appid").alias("seed"), "appid").agg(F.count(F.lit(1)).alias("n"))
                         .join(items, "appid", "left_semi").join(items.toDF("seed"), "seed", "left_semi"))
    seeds = clicks.select(F.col("seed").alias("appid")).distinct()
    popular = global_rank(f.catalog, [F.desc(score_key(F.col("quality_score"))), F.col("appid")], k)
    lists = {"content": content_lists(f, seeds, k), "hybrid": hybrid_lists(f, seeds, k),
             "popularity": seeds.toDF("seed").crossJoin(F.broadcast(popular.select("rank", "appid")))}
    return ev.click_metrics(clicks, lists)


def _ratio_of(catalog: DataFrame) -> DataFrame:
    return catalog.select("appid", ev.positive_ratio(F.col("positive_ratings"), F.col("negative_ratings"))
                          .alias("actual"))


def rating_error(spark: SparkSession, data_dir: str, n: int = 50, prediction: float = 0.5,
                 f: Features | None = None, seeds: DataFrame | None = None,
                 lists: dict[str, DataFrame] | None = None) -> DataFrame:
    """RMSE and MAE of the positive ratio of each seed against each model's prediction and a baseline.

    ``lists`` may pass already computed content and hybrid lists of the same seeds.
    """
    f = f or tfidf_features(spark, data_dir)
    seeds = seeds if seeds is not None else ev.sample_seeds(f.catalog, n)
    actual = _ratio_of(f.catalog).join(seeds, "appid").withColumnRenamed("appid", "seed")
    lists = lists or {"content": content_lists(f, seeds), "hybrid": hybrid_lists(f, seeds)}
    rows = []
    for model in ("content", "hybrid"):
        model_lists = lists[model]
        has = model_lists.where(F.col("rank") == 1).select("seed")
        pairs = actual.join(has, "seed").withColumn("predicted", F.lit(prediction))
        rows.append(ev.error_metrics(pairs).select(F.lit(model).alias("model"), "rmse", "mae", "pairs"))
    mean = _ratio_of(f.catalog).agg(F.avg("actual").alias("predicted"))
    base = actual.crossJoin(mean)
    rows.append(ev.error_metrics(base).select(F.lit("baseline").alias("model"), "rmse", "mae", "pairs"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def rating_prediction_error(spark: SparkSession, data_dir: str, n: int = 50, prediction: float = 0.5) -> DataFrame:
    """Error of a constant prediction against each recommended item's positive ratio, hybrid top 10."""
    f = tfidf_features(spark, data_dir)
    seeds = ev.sample_seeds(f.catalog, n)
    lists = hybrid_lists(f, seeds).select("appid")
    pairs = lists.join(_ratio_of(f.catalog), "appid").withColumn("predicted", F.lit(prediction))
    return ev.error_metrics(pairs)


def evaluate_context(spark: SparkSession, data_dir: str, n: int = 50, k: int = 10) -> DataFrame:
    """Ranking quality of the preference scorer for each sampled seed in a fixed evening context."""
    f = tfidf_features(spark, data_dir)
    seeds = ev.sample_seeds(f.catalog, n)
    req = seeds.select(
        F.col("appid").alias("request_id"), F.col("appid").alias("seed"),
        F.lit("evening").alias("time_of_day"), F.lit(False).alias("is_weekend"),
        F.array().cast("array<string>").alias("favorite_genres"), F.lit(None).cast("double").alias("min_price"),
        F.lit(None).cast("double").alias("max_price"), F.lit("any").alias("playtime"),
        F.array().cast("array<bigint>").alias("selected"))
    lists = rc.recommend_by_preferences(req, f.vectors, f.catalog, k).withColumnRenamed("request_id", "seed")
    metrics = ev.ranking_metrics(ev.genre_relevance(lists, f.catalog), k)
    return ev.model_summary(metrics, "context").drop("model")


def offline_evaluation(spark: SparkSession, data_dir: str, n: int = 50, k: int = 10,
                       report_path: str | None = None) -> DataFrame:
    """Whole offline run: sample seeds, score three models, write the report and read it back.

    The report is one JSON document: run metadata and one record per model.
    Its few rows (one per model) are assembled in Spark and written by Spark.
    """
    f = tfidf_features(spark, data_dir)
    seeds = cut_lineage(ev.sample_seeds(f.catalog, n))
    # Each model's lists feed both the ranking metrics and the error rows: computed once.
    lists = {"content": cut_lineage(content_lists(f, seeds, k)), "hybrid": cut_lineage(hybrid_lists(f, seeds, k)),
             "popularity": popularity_lists(f, seeds, k)}
    summaries = []
    for model in MODELS:
        metrics = ev.ranking_metrics(ev.genre_relevance(lists[model], f.catalog), k)
        summaries.append(ev.model_summary(metrics, model))
    errors = rating_error(spark, data_dir, n, f=f, seeds=seeds, lists=lists).withColumn(
        "model", F.when(F.col("model") == "baseline", "popularity").otherwise(F.col("model")))
    rows = summaries[0].unionByName(summaries[1]).unionByName(summaries[2]).join(
        errors.select("model", "rmse", "mae"), "model")
    compared = ev.compare_models(rows, MODELS)
    dim = f.vectors.select(F.size("vec").alias("d")).limit(1)
    meta = f.catalog.agg(F.count(F.lit(1)).alias("total_games")).crossJoin(dim).select(F.struct(
        F.lit(_dt.datetime.now(_dt.timezone.utc).isoformat()).alias("timestamp"), F.lit(n).alias("n_samples"),
        F.lit(k).alias("k_value"), "total_games", F.lit("tfidf").alias("embedding_type"),
        F.col("d").alias("embedding_dim")).alias("metadata"))
    report = compared.agg(F.collect_list(F.struct(*compared.columns)).alias("ranking_metrics")).crossJoin(meta)
    path = report_path or scratch_path(spark, "evaluation_report")
    report.coalesce(1).write.mode("overwrite").json(path)
    back = spark.read.json(path)
    return back.select(F.inline("ranking_metrics")).select(
        "model", "avg_precision_at_k", "avg_recall_at_k", "avg_ndcg_at_k", "samples_tested", "rmse", "mae",
        "best_precision", "best_rmse")
