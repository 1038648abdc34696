"""Token files, chat formatting, surrogates, decontamination, toxicity and mixing."""

from __future__ import annotations

import io
import os
import random
import zlib
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from questrank.llm import decontamination, token_files
from questrank.llm.chat_format import (END, SAYS, TURN, default_tokenizer, escape, format_chats, formatted_chats,
                                       learned_texts, load_tokenizer, mask_tokens, parse, render, unescape)
from questrank.llm.decontamination import common_length, contaminated
from questrank.llm.source_mixing import mix_sources
from questrank.llm.surrogates import assign_surrogates, replace_personal_data
from questrank.llm.toxicity import toxicity_scores

ODD = ["a<|startoftext|>b <|endoftext|>", "e\u0301\tq\r\nw", "ΑΣ ΑΣ. İstanbul", "", None, "   ", "it's\x85a", "word " * 40_000]


def test_token_files_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame([(7 - i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, start int")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.tokenize_documents(docs).collect()}
    start = 0
    for doc_id, text in enumerate(reversed(ODD)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.tokenize_documents(docs.limit(0)).count() == 0
    unnamed = token_files.tokenize_documents(spark.createDataFrame([(5, "a"), (None, "b c"), (None, None)], "doc_id long, text string"))
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in unnamed.collect()) == [(0, None, 1), (1, None, 3), (4, 5, 2)]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_file_round_trip(monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    file = io.BytesIO()
    writer = token_files.TokenFileWriter(file)
    docs = [np.arange(n, dtype="<u4") * 70_001 for n in (1, 5, 2, 9, 1)]
    writer.add(np.array([3, 4]), np.array([1, 5]), np.concatenate(docs[:2]))
    writer.add(np.array([5, 6, 6]), np.array([2, 9, 1]), np.concatenate(docs[2:]))
    writer.close()
    file.size = lambda: len(file.getvalue())
    read = [(i, part.tolist()) for ids, sizes, flat in token_files.read_token_file(file)
            for i, part in zip(ids.tolist(), np.split(flat, np.cumsum(sizes)[:-1]))]
    assert read == [(i, d.tolist()) for i, d in zip((3, 4, 5, 6, 6), docs)]


# Made-up chat turns, many of them close to control strings.
TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "<|says|>"]),
                           st.text(st.sampled_from("<|\\>end says\nü😀"), max_size=12)), max_size=5)


@settings(max_examples=150, deadline=None)
@given(TURNS)
def test_chats_are_read_back_exactly(turns):
    tokenizer = load_tokenizer(default_tokenizer())
    text, spans = render(turns)
    assert parse(text) == turns
    coded = tokenizer.encode(text, add_special_tokens=False)
    mask = mask_tokens(np.array(coded.offsets).reshape(-1, 2), spans)
    assert learned_texts(tokenizer, np.array(coded.ids), mask) == [t for r, t in turns if r == "assistant" and t]


@given(st.text(st.sampled_from("<|\\a")))
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(x in escape(text + "<|end|>") for x in (TURN, SAYS, END))


def test_chat_order_and_nulls(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (None, 0, None, "x"), (1, 1, "assistant", "b")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in formatted_chats(chats).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[None].n_turns, got[None].loss_chars) == (3, 2, 1, 0)
    assert format_chats(chats.limit(0)).count() == 0


# Made-up personal data.
PRIVATE = [(1, "Mr John Smith met Mrs. Anna Smith. Mr Smith paid 4111 1111 1111 1111."), (2, "+1 (017) 555-7713, +1 017 5557713; Bob.Lee@Mail.example.com"),
           (3, None), (4, ""), (5, "10.0.0.1 and 10.0.0.1"), (6, "BOB.LEE@MAIL.EXAMPLE.COM"), (7, "Nothing in 2024, 3.14 or 1,000,000."), (7, "10.0.0.1")]


def test_surrogates_keep_identity_and_format(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in PRIVATE], "doc_id long, text string, new string")
    got = defaultdict(list)
    for r in replace_personal_data(docs, "key").orderBy("doc_id", "n_replaced").collect():
        got[r.doc_id].append(r.text)
    words = got[1][0].replace(".", "").split()
    assert words[0] == "Mr" and words[2] == words[6] == words[8] != "Smith" and words[1] != words[5]
    card = [int(c) for c in got[1][0] if c.isdigit()]
    assert len(card) == 16 and sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(card)) % 10 == 0
    first, second, mail = got[2][0].replace(";", ",").split(", ")[0], got[2][0].split(", ")[1].split(";")[0], got[2][0].split("; ")[1]
    assert [c for c in first if c.isdigit()] == [c for c in second if c.isdigit()] and first[2:4] == " (" and second[2] == " "
    assert got[6][0] == mail.upper() and mail.endswith(".com") and "example" not in mail
    assert got[3] == [None] and got[4] == [""] and got[7][0] == PRIVATE[6][1]
    assert got[5][0] == f"{got[7][1]} and {got[7][1]}" != PRIVATE[4][1]
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_surrogates_for_odd_values(spark):
    # Made-up values: a very long address, a name without its title, a national number, and long numbers that are no cards.
    texts = ["a@b" + ".c" * 20_000, "Mr John Smith came. John Smith paid, Smithers didn't.", "Call 555-123-4567 now.", "9870157079875996 or 978-3-16-148410-0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    assert got[0].text != texts[0] and got[0].text.endswith(".c") and got[0].n_replaced == 1
    words = got[1].text.replace(".", "").replace(",", "").split()
    assert words[1:3] == words[4:6] and not {"John", "Smith"} & set(words) and "Smithers" in words
    assert got[2].text[5:9].endswith("-") and "555-123-4567" not in got[2].text
    assert (got[3].text, got[3].n_replaced) == (texts[3], 0)


def test_surrogates_are_distinct(spark):
    # More given names than the list holds, so that many first draws collide.
    names = spark.createDataFrame([("female latin", f"Name{i}") for i in range(200)] + [("female latin", "Ada")], "kind string, value string")
    got = assign_surrogates(names, "key").collect()
    assert len(got) == 201 == len({r.surrogate for r in got}) and not {r.surrogate for r in got} & {r.value for r in got}


def test_surrogates_suffice_where_all_of_one_length_are_taken(spark):
    # Made-up addresses: one has nothing to replace, and all those with one letter are in use.
    values = [("email", "_@-.com")] + [("email", f"{c}@b.org") for c in "abcdefghijklmnopqrstuvwxyzé"]
    got = assign_surrogates(spark.createDataFrame(values, "kind string, value string"), "key").collect()
    assert len(got) == 28 == len({r.surrogate for r in got}) and not {r.surrogate for r in got} & {r.value for r in got}


def test_common_length():
    assert common_length(np.array([1, 2, 3, 2, 4]), np.array([2, 9, 3, 4, 2, 4])) == 4
    assert common_length(np.array([1]), np.array([], int)) == 0


def test_benchmark_items_are_found_also_reworded(spark):
    item = "the quick copper kettle boiled beside seven sleepy gardeners while heavy rain crossed the valley. the answer is plum jam"
    loose = item.replace("boiled", "cooked").replace("heavy", "strong")
    half = " ".join(item.split()[:8])
    filler = " ".join(f"word{i}" for i in range(400))
    docs = [(1, f"{filler} {item.upper()}! {filler}"), (2, loose), (3, half), (4, filler), (5, None), (6, ""), (1, item)]
    items = [(i, " ".join(f"topic{i}x{j}" for j in range(12))) for i in range(30)] + [(99, item), (100, None), (101, "")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contaminated(docs, items).collect()) == [(1, 99), (2, 99)]
    assert contaminated(docs.limit(0), items).count() == 0 and contaminated(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_inside_long_texts(spark):
    # Many items share few words, and the text around a copy is made of the words of other items.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 5, 9, 14, 50, 130])))) for i in range(300)]
    docs = [(i, " ".join([*rng.choices(words, k=60), text, *rng.choices(words, k=60)])) for i, text in items]
    docs, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert {(i, i) for i, _ in items} <= found


def test_repeated_benchmark_items_and_frequent_words_are_found(spark, monkeypatch):
    copied = "seven sleepy gardeners boiled the quick copper kettle"
    items = [(i, copied) for i in range(20)] + [(20 + i, f"which of the two is it then topic{i}") for i in range(39)] + [(59, "is it the two of which then")]
    filler = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(1, f"{filler} {copied} {filler}"), (2, f"{filler} {items[-1][1]} {filler}"), (3, filler)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000, 25):
        monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
        found = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
        assert {(1, i) for i in range(20)} | {(2, 59)} <= found and not any(d == 3 or d == 1 and i >= 20 for d, i in found)


def test_toxicity_on_held_out_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity_scores(docs, labels)
    assert scored.count() == docs.count() and set(docs.columns) < set(scored.columns)
    test = scored.where("held_out").join(labels, "doc_id").select("toxic", "predicted").toPandas()
    found = test[test.predicted == 1]
    assert (found.toxic == 1).mean() > 0.85 and (found.toxic == 1).sum() > 0.6 * (test.toxic == 1).sum()
    # Scores of all texts, not only of those without a toxic label, average to the share of toxic ones.
    learned = labels.join(scored.where("not held_out"), "doc_id", "left_semi").agg({"toxic": "avg"}).first()[0]
    assert scored.agg({"score": "avg"}).first()[0] == pytest.approx(learned, abs=1e-4)


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "text")], "doc_id long, text string")
    scores = [r.score for r in toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()]
    assert len(scores) == 3 and scores == pytest.approx([0.1] * 3)


def test_mixing_reaches_entropy_and_budget(spark):
    rows = [(i, "a b c", "big") for i in range(900)] + [(1000 + i, "a b c", f"small{i % 4}") for i in range(100)] + [(5000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, min_evenness=0.8, max_repetition=1e6, block_tokens=400).collect()
    tokens = Counter()
    for r in got:
        tokens[r.source] += r.n_tokens
    total = sum(tokens.values())
    entropy = -sum(n / total * log(n / total) for n in tokens.values())
    assert abs(total - 4001) < 40 and entropy / log(6) == pytest.approx(0.8, abs=0.02)
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got) == len({(r.block, r.position) for r in got})
    in_first = Counter(r.source for r in got if r.block == 0)
    assert in_first["big"] * 4 / 400 == pytest.approx(tokens["big"] / total, abs=0.03)


def test_mixing_limits_repetition_and_keeps_all(spark):
    rows = [(i, "a", "big") for i in range(900)] + [(1000 + i, "a", "small") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = Counter(r.source for r in mix_sources(docs, min_evenness=1.0, max_repetition=2.0).collect())
    assert uses["small"] == pytest.approx(200, abs=2)
    kept = mix_sources(docs, min_evenness=1.0, max_repetition=2.0, keep_all=True)
    assert kept.select("doc_id").distinct().count() == 1000
    assert mix_sources(docs.limit(0)).count() == 0
