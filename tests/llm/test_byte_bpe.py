"""Byte-level BPE against the tiktoken library, and the way back."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from questrank.llm.byte_bpe import PATTERN, decode_ids, encode_texts, load_tokenizer, read_ranks, text_encoder, text_of

# Made-up texts with odd white space, split characters and long words.
TEXTS = ["It's  1 024\n\n\tcafé ", None, "", "😀 🏳️‍🌈", "　 \xa0 x", "x\x85 y", "<|endoftext|>", "ab" * 30_000, "Ещё раз,   и ещё", "a \n b"]


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def exact(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


@pytest.mark.parametrize("parts", [[*"ab -'sé1.\n\t\x0b\x1c\x85\xa0　 ", "  ", "'s"], ["a", "an", "ana", "ана", "на", "--", "-", "==="]])
def test_ids_match_on_random_texts(ranks, exact, parts):
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(20_000)]
    ids, _, _, done = text_encoder(ranks)(pa.array(texts).slice(5))
    assert [x.tolist() for x in np.split(ids, done)[:-1]] == exact.encode_ordinary_batch(texts[5:])


def test_texts_go_there_and_back(spark, ranks, exact):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "x", ""), (0, TEXTS[0], "")], "doc_id long, text string, ids string")
    rows = encode_texts(docs.repartition(3), ranks)
    back = {r.doc_id: bytes(r.decoded) for r in decode_ids(rows.select("ids", "doc_id"), ranks).collect()}
    found = {r.doc_id: r for r in rows.collect()}
    assert rows.count() == len(TEXTS) + 2 and encode_texts(docs.limit(0), ranks).count() == 0
    for i, text in enumerate(t or "" for t in TEXTS):
        ids = exact.encode_ordinary(text)
        assert bytes(found[i].ids) == np.array(ids, "<u4").tobytes() and back[i] == text.encode() and text_of(back[i]) == text
        whole = load_tokenizer(ranks).encode(text, add_special_tokens=False)
        assert list(zip(found[i].starts, found[i].ends)) == whole.offsets


def test_ids_cut_inside_a_character(spark, ranks, exact):
    ids = exact.encode_ordinary("🏳")
    assert len(ids) > 1
    parts = [(0, np.array(ids[:1], "<u4").tobytes()), (1, np.array(ids[1:], "<u4").tobytes()), (2, None)]
    got = {r.part: bytes(r.decoded) for r in decode_ids(spark.createDataFrame(parts, "part int, ids binary"), ranks).collect()}
    assert got[0] + got[1] == "🏳".encode() and "�" in text_of(got[0]) and got[2] == b""
