"""Periodic runs of words: stretches in which the same words come round again and again.

Words are appended one after the other (here many at a time) and squares, two
equal halves in a row, are caught as they arise.  Completed blocks of 1, 2, 4,
... words are the catchers.  The left half of a square with a period of 2 to 4
blocks holds a whole block, so each appended word is compared with the ends of
the blocks that lie so far behind it: two for each block size.  Where it is the
same word, the block is compared with the latest words; where these agree too,
the agreement is followed to both sides.  It stays open as long as new words go
on with it.  Squares with the same ends are one run, and the smallest period is
the run's own.

Blocks are compared by hash values.  Those can only make a run too long, so the
runs found are compared word by word, and found anew with other values if one
is wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_slices

PRIME = 2**31 - 1
WORDS_AT_ONCE = 1 << 20


class SquareCatcher:
    """Catches the squares in a growing array of words (integers from 0 to 2**31 - 3)."""

    def __init__(self, exponent: int, base: int = 1_000_003, longest: int | None = None):
        self.exponent, self.longest = exponent, longest
        self.words, self.sums, self.powers = np.zeros(0, np.int64), np.zeros(1, np.int64), np.array([1, base])
        self.open = np.zeros((0, 2), np.int64)  # start and period of what still goes on
        self.found = [np.zeros((0, 3), np.int64)]

    def equal(self, left: np.ndarray, right: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether the ``size`` words from ``left`` have the same hash value as those from ``right``."""
        a, b = (self.sums[x + size] - self.sums[x] for x in (left, right))
        return a % PRIME * self.powers[right - left] % PRIME == b % PRIME

    def common(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from ``left`` and ``right`` on (``back``: before them), ``most`` at most."""
        done = np.zeros(len(left), np.int64)
        for power in range(int(most.max(initial=0)).bit_length())[::-1]:
            size = 1 << power
            may = np.flatnonzero(done + size <= most)
            at = -done[may] - size if back else done[may]
            done[may[self.equal(left[may] + at, right[may] + at, size)]] += size
        return done

    def append(self, words: np.ndarray) -> None:
        old, new = len(self.words), len(self.words) + len(words)
        while len(self.powers) <= new:
            self.powers = np.append(self.powers, self.powers * (self.powers[-1] * self.powers[1] % PRIME) % PRIME)
        self.words = np.append(self.words, words)
        terms = (words + 1) * self.powers[old:new] % PRIME
        self.sums = np.append(self.sums, self.sums[-1] + np.cumsum(terms))

        open_, self.open = self.open, self.open[:0]
        self.follow(open_[:, 0], np.full(len(open_), old), open_[:, 1])
        end = np.arange(old + 1, new + 1)
        for power in count():
            size = 1 << power
            if size > 1 and (3 * size > new or self.longest is not None and 2 * size * self.exponent > self.longest):
                break
            for behind in (1, 2, 3) if size == 1 else (2, 3):
                late = end[max(0, (behind + 1) * size - old - 1):]
                block = ((late >> power) - behind) << power  # where the catcher ends
                hit = np.flatnonzero(self.words[block - 1] == self.words[late - 1])
                left, right = block[hit] - size, late[hit] - size
                hit = self.equal(left, right, size)
                left, right = left[hit], right[hit]
                # The block before speaks for this one if it agrees as well.
                first = left < size
                first[~first] = ~self.equal(left[~first] - size, right[~first] - size, size)
                left, right = left[first], right[first]
                start = left - self.common(left, right, np.minimum(left, size), back=True)
                self.follow(start, right + size, right - left)

    def follow(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """Go on with agreements up to ``end`` and sort out those that have come to an end."""
        end = end + self.common(end - period, end, len(self.words) - end)
        going = end == len(self.words)
        self.open = np.concatenate([self.open, np.stack([start, period], axis=1)[going]])
        long = ~going & (end - start >= self.exponent * period)
        self.found.append(np.stack([start, end, period], axis=1)[long])

    def runs(self) -> np.ndarray:
        """Start, end (the word after the last) and period of each run so far, by start and period."""
        start, period = self.open.T
        last = np.stack([start, np.full(len(start), len(self.words)), period], axis=1)
        found = np.concatenate([*self.found, last[last[:, 1] - start >= self.exponent * period]])
        found = found[np.lexsort(found.T[::-1])]
        same = (found[1:, :2] == found[:-1, :2]).all(axis=1)
        found = found[np.append(True, ~same)[:len(found)]]
        return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(words: np.ndarray, exponent: int = 4, longest: int | None = None) -> np.ndarray:
    """All runs of ``exponent`` periods or more; none is longer than ``longest``, if that is known."""
    for base in count(1_000_003, 2):
        catcher = SquareCatcher(exponent, base, longest)
        for at in range(0, len(words), WORDS_AT_ONCE):
            catcher.append(words[at:at + WORDS_AT_ONCE])
        runs = catcher.runs()
        if all(np.array_equal(words[s:e - p], words[s + p:e]) for s, e, p in runs.tolist()):
            return runs


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between spaces and the control characters from tab to carriage return, and how many there are up to each text's end."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = np.append(True, ~inside)[:len(data)]
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & inside)
    offsets = np.append(np.append(0, np.cumsum(inside))[starts], inside.sum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.searchsorted(starts, bounds[1:])


def _collapse(texts: pa.Array, exponent: int, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repeats."""
    words, done = split_words(texts)
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    # A word of its own after each text keeps runs inside texts.
    marks = len(ids) + np.arange(len(done))
    sizes = np.diff(done, prepend=0)
    runs = find_runs(np.insert(ids, done, marks), exponent, int(sizes.max(initial=0)))
    start, end, period = runs[runs[:, 1] - runs[:, 0] >= shortest].T
    text = np.searchsorted(done + np.arange(len(done)), start)
    start, end = start - text, end - text  # counted without the marks
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    left = np.append(0, np.append(0, np.cumsum(kept))[done]).astype(np.int32)
    found = pa.StructArray.from_arrays([start - (done - sizes)[text], end - start, period], ["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(done) + 1)).astype(np.int32)
    return (pa.ListArray.from_arrays(offsets, found),
            pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " "))


def collapse_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """The periodic runs in every whole text of ``docs`` (doc_id, text, ...), and the texts without the repeats.

    A run is a stretch of at least ``shortest`` words and ``exponent`` (2 or
    more) periods in which every word equals the one a period before it, and
    which goes on to neither side.  Returns doc_id, runs (start, length and
    period in words, by start and period) and collapsed: the words without
    those that a run holds after its first period, joined by single spaces.

    Null and empty texts have no runs and give an empty text.  Repeated rows
    and null ids stay as they are; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch):
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *_collapse(piece["text"], exponent, shortest)], ["doc_id", "runs", "collapsed"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def described_runs(docs: DataFrame) -> DataFrame:
    """For each text the number of runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    # Fractions are compared as whole numbers; of equal ones the first stays.
    most = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                    lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], F.concat(r["period"].cast("string"), F.lit("\n")))), "")
    found = collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                                       F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
