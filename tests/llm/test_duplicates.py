"""Exact and near duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from questrank.llm import ngram_join
from questrank.llm.exact_dedup import deduplicate
from questrank.llm.graph import connected_components
from questrank.llm.ngram_join import OccurrenceIndex, near_duplicates

DOCS = "doc_id long, text string, digest string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("cells", [1 << 18, 1 << 20])
def test_exact_duplicates_match_grouping(spark, cells):
    texts = ["Same text", "same TEXT", "other", None, "", "École", "école", "  other", "x" * 100_000, "X" * 100_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts * 3)] + [(100, "alone", None)]
    got = {r.doc_id: r for r in deduplicate(spark.createDataFrame(rows, DOCS), cells).collect()}
    groups = {}
    for i, text, _ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (
                max(ids), len(ids), i == max(ids), digest)


def test_one_copy_of_a_repeated_row_stays(spark):
    rows = deduplicate(spark.createDataFrame([(1, "a", "")] * 3 + [(None, "a", "")], DOCS), 1 << 18).collect()
    assert [r.keep_id for r in rows] == [1] * 4 and sum(r.kept for r in rows) == 1


def test_exact_duplicates_of_nothing(spark):
    assert deduplicate(spark.createDataFrame([], DOCS), 1 << 18).count() == 0


def test_components_of_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, 49), (50, 49)]
    nodes = {n for link in links for n in link}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in _components(nodes, links).items()}


def _similar(a, b):
    return len(a & b) * 100 >= 80 * len(a | b)


def test_occurrence_search_finds_all_links():
    rng = random.Random(5)
    for _ in range(30):
        base = [set(rng.sample(range(60), rng.randint(1, 30))) for _ in range(4)]
        sets = [{x if rng.random() > 0.08 else rng.randrange(60) for x in rng.choice(base)} for _ in range(25)]
        index = OccurrenceIndex([np.array(sorted(s)) for s in sets])
        links = [(a, b) for a, b in combinations(range(25), 2) if _similar(sets[a], sets[b])]
        assert _components(range(25), index.links()) == _components(range(25), links)


@pytest.mark.parametrize("group_shingles", [4_000_000, 500])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, group_shingles):
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", group_shingles)  # small ones cut groups into parts
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    common = " ".join(rng.choices(words, k=40))
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "one two"), (1004, "ONE  two"), (1005, "one three"),
            (1006, "a b c d e"), (1007, "a b c d e"), (1008, "a b c\xa0d e")]
    for group in range(12):
        base = rng.choices(words, k=rng.choice([8, 60, 400]))
        for _ in range(rng.randint(1, 9)):
            edited = [w if rng.random() > 0.012 else rng.choice(words) for w in base]
            rows.append((len(rows), " ".join(edited) + (f"\n{common}" if group % 3 == 0 else "")))
    rows += [(2000 + i, text) for i, (_, text) in enumerate(rows[9:30:2])]
    rng.shuffle(rows)
    sets = {}
    for i, text in rows:
        ws = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(ws[k:k + 5]) for k in range(max(1, len(ws) - 4))} if ws else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and _similar(sets[a], sets[b])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_duplicates(docs).collect()}
    partners = Counter(i for link in links for i in link)
    assert got == {i: (len(sets[i]), c, partners[i]) for i, c in _components(sets, links).items()}
    uncounted = near_duplicates(docs, count_links=False).collect()
    assert {tuple(r) for r in uncounted} == {(i, n, c) for i, (n, c, _) in got.items()}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
