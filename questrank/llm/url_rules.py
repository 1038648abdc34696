"""Allow and block rules for page URLs.

Rules name a host and the start of a path.  Every URL yields one lookup key
for each shape a rule can have (number of host labels, length of path).  A
blocked Bloom filter of the rules drops nearly all keys that no rule has; an
exact hash join on the remaining keys removes its false alarms.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# (host, path, verdict)
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(key: Column, words: int) -> Column:
    """The filter word (0 to ``words`` - 1) that holds all bits of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _mask(key: Column) -> Column:
    """Four of the 64 bits of that word."""
    bits = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for i in range(4):
        at = F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, at))
    return mask


def bloom_words(keys: DataFrame, words: int) -> DataFrame:
    """One row with the filter of ``keys.key`` as an array of ``words`` longs."""
    used = keys.groupBy(_word(F.col("key"), words).alias("word")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"))
    filled = every.join(used, "word", "left").select("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    return filled.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("filter"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", words: int = 4096) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, ...) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path.  The longest fitting rule (host and path together) wins; of
    equally long ones that with the longer host, then ``block``.  URLs that no
    rule fits get ``default``.  A null URL, or one without ``://``, has an
    empty host and path, which no rule fits.  Repeated rows stay repeated.

    The filter is an array of ``words`` longs; take about one word for every
    four rules.  Its size changes how many keys reach the join, never the result.
    """
    rules = (rules.where("host <> ''").withColumn("key", F.concat("host", "path"))
             .withColumn("labels", F.size(F.split("host", r"\."))).withColumn("path_length", F.length("path")))
    shapes = rules.agg(F.collect_set(F.struct("labels", "path_length")).alias("shapes"))
    urls = (pages.select("page_id", "url", F.monotonically_increasing_id().alias("row"))
            .select("page_id", "row", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("shapes", shapes.scalar())
            .withColumn("filter", bloom_words(rules, words).scalar()))
    fitting = F.filter("shapes", lambda s: (s["labels"] <= F.size(F.split("host", r"\.")))
                       & (s["path_length"] <= F.length("path")))
    keys = F.transform(fitting, lambda s: F.struct(
        F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]),
                 F.call_function("substring", F.col("path"), F.lit(1), s["path_length"])).alias("key"),
        s["labels"].alias("labels")))
    possible = F.filter(keys, lambda k: F.element_at("filter", _word(k["key"], words) + 1)
                        .bitwiseAND(_mask(k["key"])) == _mask(k["key"]))
    listed = rules.select("key", "labels", F.struct(
        F.length("key").alias("length"), F.length("host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"), F.col("key").alias("rule"), "verdict").alias("found"))
    tried = urls.select("page_id", "row", "host", "path", F.explode_outer(possible).alias("k"))
    hits = tried.join(listed, (F.col("k.key") == listed["key"]) & (F.col("k.labels") == listed["labels"]), "left")
    return (hits.groupBy("row", "page_id", "host", "path").agg(F.max("found").alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL of ``pages`` with its host, path, rule and verdict."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
