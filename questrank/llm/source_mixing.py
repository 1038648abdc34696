"""Mixing document sources to target weights.

Sampling in proportion to size lets one large source dominate.  Temperature
mixing raises every source's share of the tokens to an exponent between 0
(all sources equal) and 1 (as they are) and normalises the result.  The
exponent follows from what is wanted: an entropy of the weights, and a limit
on how often a source may be repeated.  The weights are then realised as a
stream of blocks, each holding every source in its weight, in shuffled order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored

NO_SOURCE = "(none)"
SECTIONS, PASSES = 16, 8  # each pass cuts the interval to a sixteenth: 32 bits in all
BUCKET_DOCS = 10_000


def token_count(text: Column) -> Column:
    """Number of words plus one for the end of the document (so an empty text counts one)."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long") + 1


def source_shares(units: DataFrame) -> DataFrame:
    """Tokens, documents and share of the tokens for each source."""
    sizes = units.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs"))
    total = sizes.agg(F.sum("tokens"))
    return sizes.withColumn("share", F.col("tokens") / total.scalar())


def find_exponent(shares: DataFrame, min_evenness: float, max_repetition: float) -> float:
    """The largest exponent that reaches the entropy, raised if needed to keep the repetition limit.

    ``min_evenness`` is the wanted entropy of the weights as a part of the
    largest possible one, log(number of sources).  ``max_repetition`` bounds
    how much more of any source is taken than of an unweighted stream of the
    same length.  Both measures fall as the exponent grows, so bisection finds
    where they cross their limits; each pass tries several exponents at once
    in one small aggregation over the sources.
    """
    log_share = F.ln("share")

    def cross(met) -> float:
        """Where ``met`` turns from true to false between 0 and 1; 1 if it never does."""
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
            # As rows, not as parts of the expressions, so that every pass runs the code compiled for the first.
            each = shares.select(log_share.alias("log_share"), F.explode(F.lit(tried)).alias("a"))
            raised = F.exp(F.col("a") * F.col("log_share"))
            rows = (each.groupBy("a").agg(F.count("*").alias("sources"), F.min("log_share").alias("least"), F.sum(raised).alias("z"),
                                          F.sum(raised * F.col("log_share")).alias("weighted")).orderBy("a").collect())
            good = [met(row["a"], row, row["z"], row["weighted"]) for row in rows]
            if good[-1]:
                return high
            if not good[0]:
                return low
            last = max(i for i, x in enumerate(good) if x)
            low, high = tried[last], tried[last + 1]
        return low

    from math import exp, log

    if not shares.head(1):
        return 1.0
    even = cross(lambda a, row, z, weighted: log(z) - a * weighted / z >= min_evenness * log(row["sources"]) - 1e-12)
    repeated = cross(lambda a, row, z, _: exp((a - 1) * row["least"]) / z > max_repetition + 1e-12)
    return max(even, repeated)


def mix_sources(docs: DataFrame, min_evenness: float = 0.98, max_repetition: float = 4.0,
                budget: int | None = None, keep_all: bool = False, block_tokens: int = 1_000_000,
                seed: int = 17) -> DataFrame:
    """Arrange ``docs`` (doc_id, text, source, ...) as a training stream with target source weights.

    Returns one row for each time a document is used: doc_id, source, epoch
    (0 for the source's first pass), n_tokens, block and position within the
    block.  The stream holds ``budget`` tokens, by default as many as the
    corpus; with ``keep_all`` it is just long enough for every document to be
    used at least once.  A source that is owed more than it has is repeated,
    each time in another order; of one that is owed less, a random part is used.

    A null source counts as the source ``(none)``; empty and null texts count
    one token.  Rows that share a doc_id and a source are one document.  An
    empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.coalesce("source", F.lit(NO_SOURCE)).alias("source"),
                       token_count(F.col("text")).alias("n_tokens"))
    units = stored(rows.groupBy("doc_id", "source").agg(F.sum("n_tokens").alias("n_tokens")), "document-sizes")
    shares = stored(source_shares(units), "source-shares")
    exponent = find_exponent(shares, min_evenness, max_repetition)

    raised = F.pow("share", F.lit(exponent))
    weighted = shares.withColumn("weight", raised / shares.agg(F.sum(raised)).scalar())
    if keep_all:
        length = weighted.agg(F.max(F.col("tokens") / F.col("weight"))).scalar()
    else:
        length = F.lit(budget) if budget is not None else shares.agg(F.sum("tokens")).scalar()
    # Rounding up keeps the last document of a source that is used exactly once.
    owed = F.ceil(F.round(length * F.col("weight"), 3))
    plan = weighted.withColumn("owed", owed).select(
        "source", "tokens", "weight", "owed",
        F.ceil(F.col("owed") / F.col("tokens")).cast("int").alias("epochs"),
        F.ceil(F.col("docs") / BUCKET_DOCS).cast("int").alias("buckets"))
    plan = stored(plan.where("owed > 0"), "source-plan")

    # Order within an epoch: by bucket, then by hash.  Bucket totals give each
    # bucket its start, so that no task ever sorts a whole source.
    uses = (units.join(plan, "source")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
            .withColumn("draw", F.xxhash64("doc_id", "source", "epoch", F.lit(seed)))
            .withColumn("bucket", F.pmod(F.xxhash64("draw"), "buckets").cast("int")))
    key = ["source", "epoch", "bucket"]
    before = Window.partitionBy("source").orderBy("epoch", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (uses.groupBy(*key).agg(F.sum("n_tokens").alias("in_bucket"))
              .select(*key, F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("bucket_start")))
    earlier = Window.partitionBy(*key).orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (uses.withColumn("within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
              .join(starts, key).withColumn("start", F.col("bucket_start") + F.col("within"))
              .where("start < owed")
              .withColumn("block", F.floor(F.col("start") / (F.col("weight") * block_tokens))))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("draw", F.lit("position")), "doc_id", "epoch")
    return placed.select("doc_id", "source", "epoch", "n_tokens", "block",
                         F.row_number().over(shuffled).alias("position"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as a training stream in which no source dominates."""
    return mix_sources(read_table(spark, data_dir, "documents"))
