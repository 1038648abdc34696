"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written and read back before the next one starts.  All but the last return
the columns of ``documents``, whatever their names.

Null and empty texts are clean and go through to the end, as do rows without a
doc_id.  Rows that repeat a doc_id are judged together once near duplicates are
looked for.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questrank.llm.decontamination import contaminated
from questrank.llm.ngram_join import near_duplicates
from questrank.llm.source_mixing import NO_SOURCE, mix_sources
from questrank.llm.tables import stored
from questrank.llm.token_files import tokenize_documents
from questrank.llm.toxicity import toxicity_scores
from questrank.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity model doesn't reject."""
    aside = {name: f"own {name}" for name in docs.columns if name not in ("doc_id", "text")}
    scored = toxicity_scores(docs.withColumnsRenamed(aside), read_table(spark, data_dir, "labels"))
    return scored.where("predicted = 0").select(*(F.col(aside.get(name, name)).alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class."""
    surplus = near_duplicates(docs, count_links=False).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    leaks = contaminated(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use every document at least once, and those of small sources more often."""
    uses = mix_sources(docs, min_evenness=0.9, max_repetition=2.0, keep_all=True)
    uses = uses.select(F.col("doc_id").alias("used_id"), F.col("source").alias("used_source"))
    same = F.col("doc_id").eqNullSafe(F.col("used_id")) & (F.coalesce("source", F.lit(NO_SOURCE)) == F.col("used_source"))
    return docs.join(uses, same).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and list their documents."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", balance_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
