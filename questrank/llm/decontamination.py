"""Finding benchmark items, also reworded ones, in documents.

Items are cut into passages, weighted by TF-IDF with counts from the whole
corpus, and a randomised singular value decomposition maps them to a small
latent space.  Windows of every document are mapped to the same space and
compared by cosine with the passages of about their length.  Where a document
has the first terms of a passage word for word, it is a candidate whatever
its cosine, so no verbatim copy is missed.  A candidate counts as a leak if the
longest common subsequence covers most of the passage; a loosely worded one
must also hold the item's answer, its last sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored
from .words import WordCoder, text_slices

HALF = 16  # terms in the stretches in which documents' terms are counted
PASSAGE = 48
OPENING = 8  # terms at a passage's start that make a candidate if they follow each other
DIMENSIONS = 128  # at least; large blocks have one for every four passages
BLOCK_ITEMS = 2_000
SLICE_TERMS = 50_000  # documents are searched in slices of about so many terms
WORD = re.compile(r"\w+")


@dataclass
class Passage:
    """A part of an item as term numbers, with those of the item's answer."""

    item_id: int
    terms: np.ndarray
    answer: np.ndarray


def read_passages(items: list[tuple[int, str]]) -> tuple[dict[str, int], list[Passage]]:
    """All words of ``items`` (item_id, text) as terms, and the items' passages; items without a word have none."""
    words = [WORD.findall(text.lower()) for _, text in items]
    terms = {w: i for i, w in enumerate(sorted({w for ws in words for w in ws}))}
    passages = []
    for (item_id, text), ws in zip(items, words, strict=True):
        known = np.array([terms[w] for w in ws], np.int64)
        sentences = [s for s in re.split(r"[.!?\n]+", text.lower()) if WORD.search(s)]
        answer = np.array([terms[w] for w in WORD.findall(sentences[-1])], np.int64) if sentences else known
        parts = max(1, round(len(known) / PASSAGE))
        passages += [Passage(item_id, p, answer) for p in np.array_split(known, parts) if len(p)]
    return terms, passages


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one machine-word step for each element of ``b``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        if match := row & where.get(x, 0):
            row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def coverage(part: np.ndarray, text: np.ndarray) -> float:
    """The largest share of ``part`` that follows in order within any stretch of ``text`` twice its length."""
    if not len(part):
        return 1.0
    step = max(1, len(part) // 2)
    starts = range(0, max(1, len(text) - len(part)), step)
    return max(common_length(part, text[s:s + 2 * len(part)]) for s in starts) / len(part)


def latent_axes(spark: SparkSession, passages: list[Passage], weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors (terms x dimensions) of the passages' TF-IDF matrix.

    Randomised: every task multiplies its passages with the same random
    directions and back; the sum spans the leading vectors.
    """
    width = min(dimensions, len(passages), len(weights))
    rng = np.random.default_rng(11)
    axes = np.linalg.qr(rng.standard_normal((len(weights), min(width + 8, len(weights)))))[0]
    shared = spark.sparkContext.broadcast((axes * weights[:, None], weights))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions, idf = shared.value
        total = np.zeros_like(directions)
        for batch in batches:
            for terms in batch["terms"].to_pylist():
                np.add.at(total, terms, idf[terms, None] * directions[terms].sum(axis=0))
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    rows = pa.table({"terms": pa.array([p.terms for p in passages], pa.list_(pa.int64()))})
    parts = spark.createDataFrame(rows).repartition(max(1, len(passages) // 1000)).mapInArrow(multiply, "total binary")
    spanned = sum(np.frombuffer(r["total"]).reshape(axes.shape) for r in parts.toLocalIterator())
    shift = 1e-7 * np.linalg.norm(spanned) + 1e-12
    spanned = spanned + shift * axes
    inner = axes.T @ spanned
    root = np.linalg.cholesky((inner + inner.T) / 2)
    return np.linalg.svd(np.linalg.solve(root, spanned.T).T, full_matrices=False)[0][:, :width]


def _half_windows(ends: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all half windows of the texts that end at ``ends``, and the text of each."""
    lengths = np.diff(ends, prepend=0)
    halves = -(-lengths // half)
    text = np.repeat(np.arange(len(ends)), halves)
    within = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves)
    return (ends - lengths)[text] + within * half, text


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _runs(terms: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` terms from each position on."""
    runs = np.zeros(max(0, len(terms) - length + 1), np.uint64)
    for i in range(length):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + terms[i:i + len(runs)].astype(np.uint64)
    return runs


class PassageIndex:
    """Finds stretches of documents that may hold one of ``passages``."""

    def __init__(self, passages: list[Passage], axes: np.ndarray):
        self.passages, self.axes = passages, axes.astype(np.float32)
        self.targets = _unit(np.array([axes[p.terms].sum(axis=0) for p in passages])).astype(np.float32)
        sizes = np.array([len(p.terms) for p in passages])
        halves = 1 << np.maximum(0, np.round(np.log2(sizes / 2))).astype(int)
        self.by_half = {int(h): np.flatnonzero(halves == h) for h in np.unique(halves)}
        self.by_opening = {}
        for length in np.unique(np.minimum(sizes, OPENING)).tolist():
            at = np.flatnonzero(np.minimum(sizes, OPENING) == length)
            runs = np.concatenate([_runs(passages[p].terms[:length], length) for p in at])
            order = np.argsort(runs, kind="stable")
            self.by_opening[length] = runs[order], at[order]

    def candidates(self, flat: np.ndarray, ends: np.ndarray, least_cosine: float) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, start, end, passage and cosine of every candidate in the texts that end at ``ends``."""
        for length, (runs, passages) in self.by_opening.items():
            found = _runs(flat, length)
            first, last = np.searchsorted(runs, found), np.searchsorted(runs, found, "right")
            for start in np.flatnonzero(last > first).tolist():
                text = int(np.searchsorted(ends, start, "right"))
                for p in passages[first[start]:last[start]].tolist():
                    end = start + len(self.passages[p].terms)
                    if start + length <= ends[text]:
                        own = _unit(self.axes[flat[start:min(end, ends[text])]].sum(axis=0))
                        yield text, start, end, p, float(own @ self.targets[p])
        least = min(self.by_half)
        starts, text = _half_windows(ends, least)
        sizes = np.diff(np.append(starts, len(flat)))
        fine, fine_ends = self.axes[flat[starts]], np.cumsum(np.bincount(text, minlength=len(ends)))
        for i in range(1, least):  # much faster than reduceat over all terms
            longer = np.flatnonzero(sizes > i)
            fine[longer] += self.axes[flat[starts[longer] + i]]
        for half, passages in self.by_half.items():
            starts, text = _half_windows(ends, half)
            part = np.add.reduceat(fine, _half_windows(fine_ends, half // least)[0], axis=0) if half > least else fine
            follows = np.append(text[1:] == text[:-1], False)
            cosine = _unit(part + follows[:, None] * np.roll(part, -1, axis=0)) @ self.targets[passages].T
            for w, p in np.argwhere(cosine >= least_cosine).tolist():
                yield int(text[w]), int(starts[w]), int(starts[w]) + 2 * half, int(passages[p]), float(cosine[w, p])


def find_leaks(docs: DataFrame, items: list[tuple[int, str]], least_cosine: float = 0.55, loose: float = 0.6,
               close: float = 0.85, dimensions: int = DIMENSIONS) -> DataFrame:
    """Leaks of ``items`` in ``docs``: doc_id, item_id, cosine, overlap and answer (shares found in order)."""
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, cosine double, overlap double, answer double"
    terms, passages = read_passages(items)
    if not passages:
        return spark.createDataFrame([], schema)
    known = spark.sparkContext.broadcast(terms)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        coder = WordCoder(lambda words: [np.array([numbers[x] for x in WORD.findall(w.lower()) if x in numbers],
                                                  np.uint32).tobytes() for w in words])
        for batch in batches:
            for piece in text_slices(batch):
                ids, sizes = coder(piece["text"])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece["doc_id"], "terms": pa.ListArray.from_arrays(offsets, ids.astype(np.int32))})

    found = stored(docs.select("doc_id", "text").mapInArrow(extract, "doc_id long, terms array<int>")
                   .where(F.size("terms") > 0), "item-terms")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many half windows every term occurs; the last number is that of half windows."""
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            flat, ends = batch["terms"].flatten().to_numpy(), np.cumsum(batch["terms"].value_lengths().to_numpy())
            starts, _ = _half_windows(ends, HALF)
            half = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(flat))))
            total[:-1] += np.bincount(np.unique(half * len(terms) + flat) % len(terms), minlength=len(terms))
            total[-1] += len(starts)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": at.astype(np.int32), "n": total[at]})

    counts = np.zeros(len(terms) + 1)
    for row in found.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["term"]] = row["n"]
    weights = np.log((counts[-1] + 2) / (counts[:-1] + 1))
    axes = latent_axes(spark, passages, weights, max(dimensions, len(passages) // 4)) * weights[:, None]
    model = spark.sparkContext.broadcast(PassageIndex(passages, axes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = model.value
        present = np.zeros(len(index.axes), bool)
        for whole in batches:
            done = np.cumsum(whole["terms"].value_lengths().to_numpy()) // SLICE_TERMS
            cuts = [0, *(np.flatnonzero(np.diff(done)) + 1).tolist(), whole.num_rows]
            for batch in (whole.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                flat, ends = batch["terms"].flatten().to_numpy(), np.cumsum(batch["terms"].value_lengths().to_numpy())
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for doc, start, end, p, cosine in index.candidates(flat, ends, least_cosine):
                    passage = index.passages[p]
                    first = ends[doc - 1] if doc else 0
                    reach = max(len(passage.terms), len(passage.answer))
                    near = flat[max(first, start - reach):min(ends[doc], end + reach)]
                    present[near] = True
                    possible = np.count_nonzero(present[passage.terms])
                    present[near] = False
                    if possible < loose * len(passage.terms) or (overlap := coverage(passage.terms, near)) < loose:
                        continue
                    answer = coverage(passage.answer, near)
                    if overlap >= close or answer >= loose:
                        key, score = (doc, passage.item_id), (overlap, answer, cosine)
                        best[key] = max(best.get(key, score), score)
                if best:
                    ids = batch["doc_id"].to_pylist()
                    rows = [(ids[d], item, c, o, a) for (d, item), (o, a, c) in best.items()]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)],
                                                     ["doc_id", "item_id", "cosine", "overlap", "answer"])

    return found.mapInArrow(search, schema)


def contaminated(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """All leaks of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text, ...), one row for each document and item.

    Every distinct text is searched once and reported for all items that have
    it.  The texts are searched in blocks of ``BLOCK_ITEMS``, each against all
    documents, so their number doesn't matter to a task's memory.  Null and
    empty texts on either side match nothing; repeated items and rows are
    reported once.  Empty tables give an empty result.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    texts = stored(items.select("text").distinct().withColumn("text_id", F.monotonically_increasing_id()), "item-texts")
    leaks, block = None, []

    def searched(block: list) -> DataFrame:
        new = find_leaks(docs, block, **limits)
        return new if leaks is None else leaks.unionByName(new)

    for row in texts.orderBy("text").toLocalIterator():
        block.append((row["text_id"], row["text"]))
        if len(block) == BLOCK_ITEMS:
            leaks, block = searched(block), []
    if block or leaks is None:
        leaks = searched(block)
    named = items.join(texts, "text").select("text_id", F.col("item_id").alias("named"))
    return (leaks.join(named, leaks["item_id"] == named["text_id"]).groupBy("doc_id", F.col("named").alias("item_id"))
            .agg(*(F.max(c).alias(c) for c in ("cosine", "overlap", "answer"))))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold items of ``benchmark``, with the items."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
