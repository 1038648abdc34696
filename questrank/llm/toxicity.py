"""Toxicity scores from confirmed toxic examples and unlabelled text.

Most toxic text is never labelled, so text without a toxic label can't be
taken as clean.  Positive-unlabelled learning estimates the risk on clean text
as the risk on unlabelled text less the part that toxic text must have in it,
given the share of toxic documents (the class prior).  Where that difference
turns negative the model has begun to overfit, and the step is reversed.

A text's features are its words and their beginnings, weighted by how large a
part of the text they make up.  The model is linear, so a text's score is a
sum over its words, and each distinct word is looked up once for many texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored

BUCKETS = 1 << 20
SCALE, SMOOTH = 50.0, 10.0  # a feature counts SCALE * occurrences / (words + SMOOTH)
SAMPLE_TASKS = 12
SLICE = 500
CACHED_WORDS = 500_000


def word_features(word: str) -> list[int]:
    """Hash buckets of the whole word and of its first three to eight letters."""
    return [crc32(f"{word}$".encode()) % BUCKETS,
            *(crc32(word[:k].encode()) % BUCKETS for k in range(3, min(len(word), 8) + 1))]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For every word of every text: the text's number and the word's number in the list of distinct words."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    return rows, coded.indices.to_numpy(), coded.dictionary.to_pylist()


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, SLICE):
        yield batch.slice(start, SLICE)


def feature_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of every feature that occurs."""
    rows, codes, distinct = _words(texts)
    found = [word_features(w) for w in distinct]
    sizes = np.array([len(f) for f in found], np.int64)
    flat, starts = np.array([b for f in found for b in f], np.int64), np.cumsum(sizes) - sizes
    pairs, times = np.unique(rows * len(distinct) + codes, return_counts=True)
    row, code = np.divmod(pairs, max(len(distinct), 1))
    n = sizes[code]
    at = np.repeat(starts[code] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    keys, inverse = np.unique(np.repeat(row, n) * BUCKETS + flat[at], return_inverse=True)
    counts = np.bincount(inverse, np.repeat(times, n), minlength=len(keys))
    row, bucket = np.divmod(keys, BUCKETS)
    return row, bucket, SCALE * counts / (np.bincount(rows, minlength=len(texts))[row] + SMOOTH)


@dataclass
class Sparse:
    """A sparse matrix of training texts by chosen features."""

    row: np.ndarray
    col: np.ndarray
    value: np.ndarray
    rows: int
    cols: int

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * w[self.col], self.rows)

    def back(self, g: np.ndarray) -> np.ndarray:
        return np.bincount(self.col, self.value * g[self.row], self.cols)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def fit_positive_unlabelled(toxic: Sparse, unlabelled: Sparse, prior: float, steps: int = 400,
                            penalty: float = 1e-3, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the non-negative risk with the logistic loss (Adam steps).

    The intercept is set last, so that the mean score of unlabelled text is the class prior.
    """
    w, bias = np.zeros(toxic.cols), np.log(prior / (1 - prior))
    first, second = np.zeros(toxic.cols + 1), np.zeros(toxic.cols + 1)
    for step in range(1, steps + 1):
        zt, zu = toxic.times(w) + bias, unlabelled.times(w) + bias
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zt).mean()
        as_clean = -prior * _sigmoid(zt) / toxic.rows
        per_unlabelled = _sigmoid(zu) / unlabelled.rows
        if clean_risk >= 0:
            per_toxic = as_clean - prior * _sigmoid(-zt) / toxic.rows
        else:
            per_toxic, per_unlabelled = -as_clean, -per_unlabelled
        g = np.append(toxic.back(per_toxic) + unlabelled.back(per_unlabelled) + penalty * w,
                      per_toxic.sum() + per_unlabelled.sum())
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    z, low, high = unlabelled.times(w), -50.0, 50.0
    for _ in range(60):
        bias = (low + high) / 2
        low, high = (low, bias) if _sigmoid(z + bias).mean() > prior else (bias, high)
    return w, bias


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and unlabelled texts every feature occurs, one row for each task."""
    counts = np.zeros((2, BUCKETS), "<i4")
    for batch in batches:
        for part in _slices(batch):
            row, bucket, _ = feature_rows(part["text"])
            toxic = part["toxic"].to_numpy(zero_copy_only=False)[row]
            counts[0] += np.bincount(bucket[toxic], minlength=BUCKETS).astype("<i4")
            counts[1] += np.bincount(bucket[~toxic], minlength=BUCKETS).astype("<i4")
    yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})


def choose_features(counts: np.ndarray, toxic: int, unlabelled: int, most: int) -> np.ndarray:
    """The buckets that are clearly more common in toxic than in unlabelled texts, at most ``most``."""
    in_toxic, in_rest = counts.astype(float)
    lift = np.log(np.maximum(in_toxic, 0.5) / toxic) - np.log((in_rest + 0.5) / unlabelled)
    common = (in_toxic >= max(3, 0.002 * toxic)) & (in_toxic / toxic > 2 * (in_rest + 1) / unlabelled)
    chosen = np.flatnonzero(common)
    return chosen[np.argsort(-lift[chosen] * np.sqrt(in_toxic[chosen]), kind="stable")][:most]


def train(docs: DataFrame, toxic_ids: DataFrame, prior: float, max_toxic: int = 4000,
          max_unlabelled: int = 8000, max_features: int = 4096) -> tuple[np.ndarray, float]:
    """Weights of all feature buckets and the intercept, from texts of ``docs``.

    ``toxic_ids`` (doc_id) are the confirmed examples.  The unlabelled texts
    are drawn from all documents, so ``prior`` is the share of toxic ones among them.  At most ``max_toxic`` and ``max_unlabelled`` texts are used,
    drawn by a hash of their ids.  Without any toxic text, all
    weights are zero and every text scores the prior.
    """
    spark = docs.sparkSession
    draw = F.xxhash64("doc_id")
    toxic = toxic_ids.select("doc_id").distinct().orderBy(draw, "doc_id").limit(max_toxic)
    rest = docs.select("doc_id").distinct().orderBy(draw, "doc_id").limit(max_unlabelled)
    ids = stored(toxic.withColumn("toxic", F.lit(True)).unionByName(rest.withColumn("toxic", F.lit(False))),
                 "training-ids")
    # The ids are bounded by the two limits, so they can go to every task.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("toxic", "text")
                   .repartition(SAMPLE_TASKS), "training-texts")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    weights = np.zeros(BUCKETS)
    if len(sizes) < 2:
        return weights, float(np.log(prior / (1 - prior)))
    counts = np.zeros((2, BUCKETS), np.int64)
    for row in texts.mapInArrow(_count_texts, "counts binary").toLocalIterator():
        counts += np.frombuffer(row["counts"], "<i4").reshape(2, -1)
    chosen = choose_features(counts, sizes[True], sizes[False], max_features)
    column = np.full(BUCKETS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    column = spark.sparkContext.broadcast(column)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                row, bucket, value = feature_rows(part["text"])
                kept = column.value[bucket] >= 0
                row, col, value = row[kept], column.value[bucket[kept]], value[kept]
                ends = np.cumsum(np.bincount(row, minlength=part.num_rows))
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "toxic": part["toxic"], "col": pa.ListArray.from_arrays(offsets, col),
                    "value": pa.ListArray.from_arrays(offsets, value)})

    cols = len(chosen)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        described = pa.Table.from_batches(batches)

        def matrix(toxic: bool) -> Sparse:
            part = described.filter(pc.equal(described["toxic"], toxic)).combine_chunks()
            lists = part["col"].combine_chunks()
            lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            return Sparse(np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(),
                          part["value"].combine_chunks().flatten().to_numpy(), len(lists), cols)

        fitted, bias = fit_positive_unlabelled(matrix(True), matrix(False), prior)
        yield pa.RecordBatch.from_pydict({"weights": [fitted.tobytes()], "bias": [float(bias)]})

    # The sample is bounded, so one task can hold it; only the weights come back.
    described = texts.mapInArrow(describe, "toxic boolean, col array<int>, value array<double>")
    model = described.repartition(1).sortWithinPartitions("toxic", F.hash("col", "value")).mapInArrow(fit, "weights binary, bias double").first()
    weights[chosen] = np.frombuffer(model["weights"])
    return weights, model["bias"]


def score_texts(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """``docs`` with a ``score`` between 0 and 1 for every row's whole text (null counts as empty)."""
    table = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for part in _slices(batch):
                rows, codes, distinct = _words(part["text"])
                if len(known) > CACHED_WORDS:
                    known.clear()
                for word in distinct:
                    if word not in known:
                        known[word] = float(table.value[word_features(word)].sum())
                each = np.array([known[w] for w in distinct])
                total = np.bincount(rows, each[codes] if len(codes) else None, part.num_rows)
                words = np.bincount(rows, minlength=part.num_rows)
                score = _sigmoid(SCALE * total / (words + SMOOTH) + bias)
                yield part.append_column("score", pa.array(score, pa.float64()))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(score, f"{schema}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fixed quarter that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` (doc_id, text, ...) with held_out, score and predicted (1 if the score reaches ``threshold``).

    Learns from ``labels`` (doc_id, toxic) of documents that are not held out;
    the class prior is the share of toxic ones among them.  Texts are all that
    a score depends on.  Empty and null texts get the score of a text without
    any telling word; an empty table gives an empty result.
    """
    used = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    share = used.agg(F.avg("toxic")).first()[0]
    prior = min(max(share if share is not None else 0.1, 0.001), 0.5)
    weights, bias = train(docs, used.where("toxic = 1").select("doc_id"), prior)
    scored = score_texts(docs.drop("score", "held_out", "predicted"), weights, bias)
    return (scored.withColumn("held_out", held_out(F.col("doc_id")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and decision for every text of ``documents``."""
    scored = toxicity_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                             read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")
