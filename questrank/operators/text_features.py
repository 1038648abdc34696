"""Item text and TF-IDF features.

Terms come from MLlib's tokenizer, stop word remover and n-gram transformers.
The vocabulary is the ``size`` most frequent unigram and bigram terms; its
counts are grouped by term with map-side combine.  Vectors are computed row
by row with a count vectorizer fixed to that vocabulary (at most ``size``
terms, read once), so building vectors needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, NGram, Normalizer, RegexTokenizer,
                                StopWordsRemover)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens: runs of two or more Unicode letters, digits or '_'.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def english_stop_words() -> list[str]:
    """The default English stop word list shipped with Spark ML."""
    return StopWordsRemover.loadDefaultStopWords("english")


TEXT_RECIPES = ("live", "short_description", "full", "name_genres_description")


def item_text(catalog: DataFrame, max_chars: int | None = 500, recipe: str = "live") -> DataFrame:
    """``appid, text``: the text an item is vectorised from; a null part counts as ''.

    Recipes: ``live`` joins genres, categories and short description with a
    space and cuts the whole to ``max_chars``; ``short_description`` cuts only
    the description to 200 characters; ``full`` is uncut; and
    ``name_genres_description`` joins name, genres and description uncut.
    """
    def part(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    if recipe == "live":
        text = F.concat_ws(" ", part("genres"), part("categories"), part("short_description"))
        if max_chars is not None:
            text = F.substring(text, 1, max_chars)
    elif recipe == "short_description":
        text = F.concat_ws(" ", part("genres"), part("categories"), F.substring(part("short_description"), 1, 200))
    elif recipe == "full":
        text = F.concat_ws(" ", part("genres"), part("categories"), part("short_description"))
    elif recipe == "name_genres_description":
        text = F.concat_ws(" ", part("name"), part("genres"), part("short_description"))
    else:
        raise ValueError(f"unknown text recipe {recipe!r}; expected one of {TEXT_RECIPES}")
    return catalog.select("appid", text.alias("text"))


def with_terms(texts: DataFrame, stop_words: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``terms``: lower-cased tokens without stop words, then bigrams of adjacent remaining tokens.

    Built from MLlib's JVM-side transformers (regex tokenizer, hashed stop
    word lookup, n-grams), so each row costs time linear in its length.
    """
    cols = keep if keep is not None else ["appid"]
    base = texts.select(*cols, F.coalesce(F.col("text"), F.lit("")).alias("_text"))
    toks = RegexTokenizer(inputCol="_text", outputCol="_toks", pattern=TOKEN_PATTERN, gaps=False,
                          toLowercase=True, minTokenLength=2).transform(base)
    words = english_stop_words() if stop_words is None else stop_words
    kept = StopWordsRemover(inputCol="_toks", outputCol="_kept", stopWords=words).transform(toks)
    grams = NGram(n=2, inputCol="_kept", outputCol="_grams").transform(kept)
    return grams.select(*cols, F.concat("_kept", "_grams").alias("terms"))


def tfidf_vocabulary(texts: DataFrame, size: int = 100, stop_words: list[str] | None = None) -> DataFrame:
    """``term, index, df, idf``: the ``size`` terms with the highest total count (ties by term).

    ``index`` is the position in ascending term order; ``idf = ln((1+N)/(1+df)) + 1``.
    """
    exploded = with_terms(texts, stop_words).select("appid", F.explode("terms").alias("term"))
    per_item = exploded.groupBy("term", "appid").agg(F.count(F.lit(1)).alias("c"))
    per_term = per_item.groupBy("term").agg(F.sum("c").alias("total"), F.count(F.lit(1)).alias("df"))
    top = per_term.orderBy(F.desc("total"), F.col("term")).limit(size)
    n_texts = texts.agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("term")
    return (top.crossJoin(F.broadcast(n_texts))
            .select("term", (F.row_number().over(w) - 1).cast("int").alias("index"), "df",
                    (F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf")))


def tfidf_vectors(texts: DataFrame, vocabulary: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """``appid, vec``: raw term count x idf per vocabulary index, divided by the Euclidean norm.

    A text with no vocabulary term keeps a zero vector, which is empty if the vocabulary is.  The vocabulary is at
    most ``size`` rows by construction, so its terms and weights are read
    once and fixed into MLlib's count vectorizer and element-wise product,
    which run JVM-side per row; the normalizer leaves a zero vector as it is.
    """
    rows = sorted(vocabulary.select("index", "term", "idf").collect(), key=lambda r: r["index"])
    if not rows:
        return texts.select("appid", F.array().cast("array<double>").alias("vec"))
    terms = with_terms(texts, stop_words)
    counts = CountVectorizerModel.from_vocabulary([r["term"] for r in rows], inputCol="terms",
                                                  outputCol="_tf").transform(terms)
    weighted = ElementwiseProduct(scalingVec=Vectors.dense([r["idf"] for r in rows]), inputCol="_tf",
                                  outputCol="_w").transform(counts)
    unit_len = Normalizer(p=2.0, inputCol="_w", outputCol="_v").transform(weighted)
    return unit_len.select("appid", vector_to_array("_v").alias("vec"))
