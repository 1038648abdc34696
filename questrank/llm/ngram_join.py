"""Near duplicates: an exact join of documents on the Jaccard similarity of their word shingles.

Equal shingle sets are joined first and one document stands for each.  A
document can only be similar to another if few of its shingles are its own, so
a count of the shingles that nobody else has (over a fixed part of all
shingles, chosen by hash) rules most documents out.  The others are ordered by
how rare their shingles are: similar documents share one of their rarest, which
gives groups that no link crosses.

Within a group a T-occurrence search finds each document's partners.  They
must occur in a minimum number T of the inverted lists of its shingles.  The
short lists are merged with a heap; the long ones, at most T - 1, are only
probed by binary search for the documents that the merge found (DivideSkip).
A found partner leaves the index, as it is then reachable, so a group of many
copies takes little more than one search.  How many partners each document has
is then counted over the whole group, without writing out the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .graph import connected_components
from .tables import stored
from .words import text_slices

WORDS = 5
PERCENT = 80
COUNTED_EIGHTHS = 3  # part of all shingles in which a document's own ones are counted
GROUP_SHINGLES = 4_000_000  # larger groups are searched in pairs of parts
PROBED_LISTS = 64


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and the size of each text's set.

    A-Z are lower-cased; words are separated by ASCII white space.  A text with
    fewer than ``words`` words has one shingle, its whole sequence; one without words has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = split.flatten()
    coded = flat.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64,
                         len(coded.dictionary))
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    word = hashes[coded.indices.to_numpy()][real]
    bounds = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    counts = np.diff(bounds)
    several = max(len(word) - words + 1, 0)
    shingle, factor = np.zeros(several, np.uint64), np.uint64(0x9E3779B97F4A7C15)
    for i in range(words):
        shingle = shingle * factor + word[i:i + several]
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(several) + words <= bounds[1:][text[:several]]
    short = np.flatnonzero((counts > 0) & (counts < words))
    single = np.array([xxhash.xxh3_64_intdigest(word[bounds[i]:bounds[i + 1]].tobytes()) for i in short], np.uint64)
    text = np.concatenate([text[:several][whole], short])
    shingle = np.concatenate([_mixed(shingle[whole]), single])
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[first], np.bincount(text[first], minlength=len(counts))


def _set_ids(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint for each set."""
    ends = np.cumsum(sizes)
    return np.array([xxhash.xxh3_64_intdigest(shingles[e - n:e].tobytes()) for e, n in zip(ends, sizes)],
                    np.uint64).view(np.int64)


def _describe(parts: int):
    """Rows for documents (doc_id, size, set_id) and, apart from them, the shingles to count, dealt into ``parts``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_id", "part", "shingles", "owners"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        for batch in batches:
            for piece in text_slices(batch):
                shingles, sizes = shingle_sets(piece["text"])
                sets = _set_ids(shingles, sizes)
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(sizes), pa.array(sets), *(pa.nulls(n, t) for t in types[3:])], names)
                # Copies within the piece count once; a shingle of several sets is sent once, without an owner.
                original = np.zeros(n, bool)
                original[np.unique(sets, return_index=True)[1]] = True
                counted = (shingles & np.uint64(7) < COUNTED_EIGHTHS) & np.repeat(original, sizes)
                shingle, at, times = np.unique(shingles[counted], return_index=True, return_counts=True)
                owner = np.where(times == 1, np.repeat(sets, sizes)[counted][at], 0)
                part = ((shingle >> np.uint64(3)) % np.uint64(parts)).astype(np.int32)
                order = np.lexsort((owner, part))
                bounds = np.searchsorted(part[order], np.arange(parts + 1))
                rows = [(p, order[a:b]) for p, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.nulls(len(rows), t) for t in types[:3]), pa.array([p for p, _ in rows], pa.int32()),
                     pa.array([(shingle[x] >> np.uint64(32)).astype("<u4").tobytes() for _, x in rows], pa.binary()),
                     pa.array([owner[x].tobytes() for _, x in rows], pa.binary())], names)
    return describe


def _count_own(table: pa.Table) -> pa.Table:
    """How many of the shingles in one part each set has to itself; sets are dealt into as many bins as there are parts."""
    shingle = np.frombuffer(b"".join(table["shingles"].to_pylist()), "<u4")
    owner = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
    least, most = np.minimum.reduceat(owner, starts), np.maximum.reduceat(owner, starts)
    sets, own = np.unique(least[(least == most) & (least != 0)], return_counts=True)
    bins = sets.view(np.uint64) % np.uint64(table["parts"][0].as_py())
    order = np.argsort(bins, kind="stable")
    sets, own, bins = sets[order], own[order], bins[order]
    starts = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]])[:len(bins)])
    ends = np.append(starts[1:], len(bins))
    return pa.table({"bin": bins[starts].astype(np.int64),
                     "sets": pa.array([sets[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                     "own": pa.array([own[a:b].astype(np.int64).tobytes() for a, b in zip(starts, ends)], pa.binary())})


def _sum_own(table: pa.Table) -> pa.Table:
    """The counts of all parts together, for the sets in one bin."""
    sets, own = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("sets", "own"))
    sets, at = np.unique(sets, return_inverse=True)
    return pa.table({"set_id": sets, "own": np.bincount(at, own, len(sets)).astype(np.int64)})


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch):
            shingles, sizes = shingle_sets(piece["text"])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece["doc_id"], "wanted": piece["wanted"], "copies": piece["copies"], "set_id": _set_ids(shingles, sizes),
                "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64))})


class OccurrenceIndex:
    """Inverted lists of one group's shingle sets."""

    def __init__(self, sets: list[np.ndarray], percent: int = PERCENT):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        docs = np.repeat(np.arange(len(sets)), self.sizes)
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.shingles = np.split(codes, np.cumsum(self.sizes)[:-1])
        order = np.lexsort((docs, codes))
        self.docs, self.lengths = docs[order], np.bincount(codes)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.keys = codes[order] * len(sets) + self.docs  # sorted: each list's documents in ascending order
        self.left = np.ones(len(sets), bool)

    def partners(self, doc: int) -> np.ndarray:
        """All documents still in the index that are similar to ``doc``."""
        size = self.sizes[doc]
        least = -(-self.percent * size // 100)
        codes = self.shingles[doc]
        codes = codes[np.argsort(self.lengths[codes], kind="stable")]
        short, long = codes[:size - least + 1], codes[size - least + 1:]
        lists = [self.docs[s:s + n] for s, n in zip(self.starts[short], self.lengths[short]) if n > 1]
        lists = [kept.tolist() for x in lists if len(kept := x[self.left[x]])]
        found = [(d, sum(1 for _ in run)) for d, run in groupby(merge(*lists))]
        if not found:
            return np.zeros(0, np.int64)
        docs, shared = np.array(found).T
        # shared >= percent / 100 * union, with union = both sizes - shared
        needed = -(-self.percent * (size + self.sizes[docs]) // (100 + self.percent))
        for start in range(0, len(long), PROBED_LISTS):
            possible = shared + len(long) - start >= needed
            docs, shared, needed = docs[possible], shared[possible], needed[possible]
            if (shared >= needed).all():
                break
            wanted = long[start:start + PROBED_LISTS, None] * len(self.sizes) + docs
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            shared = shared + (self.keys[at] == wanted).sum(axis=0)
        return docs[shared >= needed]

    def links(self) -> Iterator[tuple[int, int]]:
        """Enough links to reach every document that the similar pairs connect."""
        for first in range(len(self.sizes)):
            if not self.left[first]:
                continue
            self.left[first] = False
            waiting = [first]
            while waiting and self.left.any():
                found = self.partners(waiting.pop())
                self.left[found] = False
                waiting += found.tolist()
                yield from ((first, int(d)) for d in found)

    def partner_counts(self, copies: np.ndarray, part: np.ndarray) -> np.ndarray:
        """For every document the ``copies`` of all similar ones; between two parts, only of those in the other part."""
        counts, one_part = np.zeros(len(self.sizes), np.int64), (part == part[0]).all()
        for doc, codes in enumerate(self.shingles):
            lists = [self.docs[s:s + n] for s, n in zip(self.starts[codes], self.lengths[codes]) if n > 1]
            if not lists:
                continue
            shared = np.bincount(np.concatenate(lists), minlength=len(self.sizes))
            similar = (100 + self.percent) * shared >= self.percent * (self.sizes[doc] + self.sizes)
            similar &= part != part[doc] if not one_part else np.arange(len(part)) != doc
            counts[doc] = copies[similar].sum()
        return counts


def _link_group(table: pa.Table) -> pa.Table:
    """Links (a, b), and for every document a row (a, partners) if its ``copies`` are given."""
    ids = table["doc_id"].to_numpy()
    sets = table["shingles"].combine_chunks()
    ends = np.cumsum(pc.list_value_length(sets).to_numpy(zero_copy_only=False))
    index = OccurrenceIndex(np.split(sets.flatten().to_numpy(), ends[:-1]))
    links = np.array(list(index.links()), np.int64).reshape(-1, 2)
    if "copies" not in table.column_names:
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]], "partners": pa.nulls(len(links), pa.int64())})
    pair = table["pair"][0].as_py()
    whole = pair["first"] == pair["second"] or len(pc.unique(table["part"])) > 1  # else the other part has no documents
    partners = index.partner_counts(table["copies"].to_numpy(), table["part"].to_numpy()) if whole else np.zeros(len(ids), np.int64)
    return pa.table({"a": np.concatenate([ids[links[:, 0]], ids]),
                     "b": pa.chunked_array([pa.array(ids[links[:, 1]]), pa.nulls(len(ids), pa.int64())]),
                     "partners": pa.chunked_array([pa.nulls(len(links), pa.int64()), pa.array(partners)])})


def similar_groups(sets: DataFrame) -> DataFrame:
    """Groups of ``sets`` (doc_id, shingles) that no link crosses, as doc_id and component."""
    size = F.size("shingles")
    prefix = size - F.ceil(size * PERCENT / 100) + 1
    postings = sets.select("doc_id", prefix.alias("prefix"), F.explode("shingles").alias("shingle"))
    spread = postings.groupBy("shingle").agg(F.count("*").alias("documents"))
    rarest = Window.partitionBy("doc_id").orderBy("documents", "shingle")
    keys = stored(postings.join(spread, "shingle").withColumn("rank", F.row_number().over(rarest))
                  .where("rank <= prefix and documents > 1").select("doc_id", "shingle"), "rare-shingles")
    heads = keys.groupBy("shingle").agg(F.min("doc_id").alias("head"))
    return connected_components(keys.join(heads, "shingle").where("doc_id <> head")
                                .select(F.col("doc_id").alias("a"), F.col("head").alias("b")))


def find_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between ``sets`` (doc_id, copies, shingles) that connect all that similar pairs connect.

    Rows without ``b`` say how many ``partners`` the document has, each weighted with its copies.
    There are none if ``sets`` has no copies.
    A group of more than ``GROUP_SHINGLES`` shingles is cut into parts, and
    every pair of parts is searched by a task of its own.
    """
    members = sets.join(similar_groups(sets).withColumnRenamed("node", "doc_id"), "doc_id")
    totals = members.groupBy("component").agg(
        F.ceil(F.sum(F.size("shingles")) / GROUP_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda p: F.struct(F.least(p, own).alias("first"), F.greatest(p, own).alias("second")))
    dealt = members.join(totals, "component").withColumn("part", own).withColumn("pair", F.explode(pairs))
    return (dealt.select("component", "pair", "part", *sets.columns).groupBy("component", "pair")
            .applyInArrow(_link_group, "a long, b long, partners long"))


def near_duplicates(docs: DataFrame, count_links: bool = True) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, ...) its set size and near-duplicate class.

    Returns doc_id, n_shingles, component_id, the smallest doc_id that can
    be reached over links of at least 80 % similarity, and n_links, the number
    of other rows that the text is linked with, equal ones included.  Counting
    takes time that grows with the square of a group of different texts; without ``count_links`` it
    is left out, and so is the column.  Texts without words
    (null, empty, only white space) have no shingles and are linked with
    nothing.  Rows that share a doc_id count as one document.  A null doc_id
    can't name a class: such a row gets its partners' class, or null.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sketch = stored(docs.select("doc_id", "text").mapInArrow(
        _describe(parts), "doc_id long, n_shingles long, set_id long, part int, shingles binary, owners binary"), "shingles")
    rows = sketch.where("part is null").select("doc_id", "n_shingles", "set_id")
    own = (sketch.where("part is not null").select("part", "shingles", "owners", F.lit(parts).alias("parts"))
           .groupBy("part").applyInArrow(_count_own, "bin long, sets binary, own binary")
           .groupBy("bin").applyInArrow(_sum_own, "set_id long, own long"))
    classes = stored(rows.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "classes")
    few = F.coalesce("own", F.lit(0)) <= F.col("n_shingles") - F.ceil(F.col("n_shingles") * PERCENT / 100)
    candidates = (classes.join(own, "set_id", "left").where(few & F.col("doc_id").isNotNull())
                  .select("doc_id", F.col("set_id").alias("wanted"), "copies"))
    sets = stored(docs.select("doc_id", "text").join(candidates, "doc_id")
                  .mapInArrow(_read_sets, "doc_id long, wanted long, copies long, set_id long, shingles array<long>")
                  .where("set_id = wanted").select("doc_id", "copies", "shingles").dropDuplicates(["doc_id"]), "candidates")
    links = stored(find_links(sets if count_links else sets.drop("copies")), "similar")
    reached = connected_components(links.where("b is not null").select("a", "b")).withColumnRenamed("node", "doc_id")
    partners = links.where("b is null").groupBy(F.col("a").alias("doc_id")).agg(F.sum("partners").alias("partners"))
    labels = classes.join(reached, "doc_id", "left").join(partners, "doc_id", "left").select(
        "set_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    found = rows.join(labels, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return found if count_links else found.drop("n_links")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every text of ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
