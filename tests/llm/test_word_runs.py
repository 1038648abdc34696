"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from questrank.llm import word_runs
from questrank.llm.word_runs import SquareCatcher, collapse_runs, described_runs, find_runs


def plain_runs(words: list, exponent: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= exponent * period:
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((s, e, p) for (s, e), p in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=6), st.sampled_from([2, 3, 4]), st.integers(1, 40))
def test_runs_match_a_plain_search(parts, exponent, portion):
    words = [w for part, times in parts for w in part * times]
    want = plain_runs(words, exponent)
    assert sorted(map(tuple, find_runs(np.array(words, np.int64), exponent).tolist())) == want
    catcher = SquareCatcher(exponent)
    for at in range(0, len(words), portion):
        catcher.append(np.array(words[at:at + portion], np.int64))
    assert sorted(map(tuple, catcher.runs().tolist())) == want


def test_wrong_hash_values_are_found_out(monkeypatch):
    words = np.array([1, 2, 3, 4] * 5 + [1, 2, 9, 4] * 3)
    first, equal = [], SquareCatcher.equal

    def careless(self, left, right, size):
        first.append(self.powers[1])
        return equal(self, left, right, size) | (self.powers[1] == first[0])
    monkeypatch.setattr(SquareCatcher, "equal", careless)
    assert find_runs(words, 4).tolist() == [[0, 22, 4]] and len(set(first)) == 2


# Made-up texts with odd white space, repeats next to each other and repeats of repeats.
TEXTS = ["a b a b a b a b c", "\x0b x\tx\nx  x x\rx\x0c", "x x x x x", None, "", " \n ", "é\xa0é é\xa0é é\xa0é é\xa0é é\xa0é é\xa0é", "a a a a a a b a a a a a a b " * 5,
         "one " * 30_000, "ends with a b " + "a b " * 9, "a b a b starts the next"]


@pytest.mark.parametrize("portion", [7, 1 << 20])
def test_texts_without_their_repeats(spark, monkeypatch, portion):
    monkeypatch.setattr(word_runs, "WORDS_AT_ONCE", max(portion, 1000))
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "z", 1), (0, texts[0], 1)], "doc_id long, text string, runs int").repartition(3)
    collapsed = {r.doc_id: r for r in collapse_runs(docs).collect()}
    described = {r.doc_id: r for r in described_runs(docs).collect()}
    assert described_runs(docs).count() == len(texts) + 2 and described_runs(docs.limit(0)).count() == 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = [(s, e - s, p) for s, e, p in ([(0, len(words), 1)] if len(words) > 1000 else plain_runs(words, 4)) if e - s >= 6]
        assert [tuple(r) for r in collapsed[i].runs] == want
        gone = {w for s, n, p in want for w in range(s + p, s + n)}
        short = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert collapsed[i].collapsed == short
        got = described[i]
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (got.n_runs, got.start, got.length, got.period) == (len(want), *best)
        assert got.exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert got.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(short.encode()).hexdigest()
