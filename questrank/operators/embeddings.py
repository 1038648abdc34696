"""Learned and supplied text embeddings: skip-gram word vectors, mean pooling, batch encoders and PCA.

Word vectors are trained with MLlib's distributed Word2Vec; pooling joins
tokens to the word table and averages with MLlib's ``Summarizer``; encoders
run once per Arrow batch inside ``predict_batch_udf``; PCA fits the small
d x d covariance with MLlib and projects every row in its own task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler, Word2Vec
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def word_tokens(text: Column, min_len: int = 3) -> Column:
    """Lower-cased white-space tokens longer than two characters."""
    toks = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+")
    return F.filter(toks, lambda t: F.length(t) >= min_len)


def train_word_vectors(texts: DataFrame, dim: int = 100, window: int = 5, min_count: int = 1,
                       seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``word, vec``: skip-gram vectors trained on every text's tokens.

    Each of ``partitions`` (one for each core unless given) trains on its share
    of the texts; the results are combined after every pass.
    """
    partitions = partitions or texts.sparkSession.sparkContext.defaultParallelism
    sentences = texts.select(word_tokens(F.col("text")).alias("tokens"))
    model = Word2Vec(vectorSize=dim, windowSize=window, minCount=min_count, seed=seed, numPartitions=partitions,
                     inputCol="tokens", outputCol="out").fit(sentences)
    return model.getVectors().select("word", vector_to_array("vector").alias("vec"))


def mean_word_vectors(texts: DataFrame, words: DataFrame, dim: int) -> DataFrame:
    """``appid, vec``: the mean vector of each text's in-vocabulary tokens (repeats counted); zeros if none."""
    toks = texts.select("appid", F.explode(word_tokens(F.col("text"))).alias("word"))
    hits = toks.join(words, "word").select("appid", array_to_vector("vec").alias("v"))
    means = hits.groupBy("appid").agg(Summarizer.mean(F.col("v")).alias("m")).select(
        "appid", vector_to_array("m").alias("vec"))
    zeros = F.array_repeat(F.lit(0.0), dim)
    return texts.select("appid").join(means, "appid", "left").select("appid", F.coalesce("vec", zeros).alias("vec"))


def hashing_encoder(dim: int = 64) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A deterministic bag-of-words encoder (signed feature hashing, unit length) for ``encode_texts``.

    Returned as a factory so each Python worker builds it once.
    """
    def make():
        import zlib

        def encode(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float64)
            for r, text in enumerate(texts):
                for tok in str(text).lower().split():
                    h = zlib.crc32(tok.encode("utf-8"))
                    out[r, h % dim] += 1.0 if (h >> 16) & 1 else -1.0
                n = np.linalg.norm(out[r])
                if n > 0:
                    out[r] /= n
            return out
        return encode
    return make


def encode_texts(texts: DataFrame, make_encoder: Callable, dim: int, max_chars: int | None = None,
                 batch_size: int = 32) -> DataFrame:
    """``appid, vec``: a caller-supplied encoder applied to every text in batches of ``batch_size``.

    ``make_encoder()`` runs once per Python worker and returns a function
    from an array of texts to an (n, dim) array.
    """
    udf = predict_batch_udf(make_encoder, return_type=ArrayType(DoubleType()), batch_size=batch_size)
    text = F.coalesce(F.col("text"), F.lit(""))
    if max_chars is not None:
        text = F.substring(text, 1, max_chars)
    return texts.select("appid", udf(text).alias("vec"))


def reduce_pca(vectors: DataFrame, dim: int = 50) -> DataFrame:
    """``appid, vec``: mean-centred projection on the first min(dim, d) principal components."""
    v = vectors.select("appid", array_to_vector(F.col("vec").cast("array<double>")).alias("v"))
    d = len(v.first()["v"])
    centred = StandardScaler(withMean=True, withStd=False, inputCol="v", outputCol="c").fit(v).transform(v)
    model = PCA(k=min(dim, d), inputCol="c", outputCol="p").fit(centred)
    return model.transform(centred).select("appid", vector_to_array("p").alias("vec"))
