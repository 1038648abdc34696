"""Running session statistics per user from a stream of session rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import latest_per_key, read_batches, write_batch

SESSION_SCHEMA = "session_id long, user_id long, started_at timestamp, ended_at timestamp"


def session_totals(sessions: DataFrame) -> DataFrame:
    """Streaming per-user count and summed minutes of distinct finished sessions.

    Repeated deliveries of a session are dropped by id in the state store;
    open sessions (null end) never count.
    """
    done = sessions.dropDuplicates(["session_id"]).where(F.col("ended_at").isNotNull())
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(60_000_000.0)
    return done.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum(minutes).alias("m"))


def run_session_stats(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Process every session file under ``source`` (available now) and return the current totals.

    Updated users of each micro-batch are appended to ``out`` in their own
    batch partition; a restart resumes from ``checkpoint``.
    """
    reader = spark.readStream.schema(SESSION_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    totals = session_totals(reader.parquet(source))
    query = (totals.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return session_stats_table(spark, out)


def session_stats_table(spark: SparkSession, out: str) -> DataFrame:
    """The latest totals per user written by ``run_session_stats``."""
    latest = latest_per_key(read_batches(spark, out, "user_id long, n long, m double"), "user_id")
    return latest.select("user_id", F.col("n").alias("total_sessions"),
                         (F.col("m") / F.col("n")).alias("avg_session_minutes"))
