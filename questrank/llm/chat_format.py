"""Chat formatting with a loss mask that is exact to the token.

A conversation is rendered as one text, encoded once with the character
offsets of its tokens, and the offsets are matched with the sorted spans of
the assistant's turns by binary search.  The control strings are tokens of
their own, so no token reaches across the edge of a turn.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``, and one more where there are some, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The conversation as one text, and the spans (start, end) of what the model shall learn to say."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def mask_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens (start, end) lie within one of the sorted ``spans``."""
    if not len(spans) or not len(offsets):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(spans[:, 0], offsets[:, 0], "right") - 1
    return (at >= 0) & (offsets[:, 1] <= spans[at, 1])


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = [part.split(SAYS) for part in formatted.replace(END, "").split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def load_tokenizer(path: str):
    """A byte-level tokenizer that knows the control strings, each as one new id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(x, special=True, normalized=False) for x in (TURN, SAYS, END)])
    return tokenizer


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def format_chats(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text): conv_id, formatted, token_ids and loss_mask.

    Turns are put in order of ``turn``; equal numbers by role and text, so
    repeated rows stay as repeated turns.  Null roles and texts are empty.  The
    turns of a null conv_id form one conversation.  Only assistant texts carry
    loss.  An empty table gives an empty result.
    """
    path = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_tokenizer(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                rendered = [render([(t["role"], t["text"]) for t in c]) for c in part["turns"].to_pylist()]
                coded = coder.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                masks = [mask_tokens(np.array(c.offsets, np.int64).reshape(-1, 2), spans)
                         for c, (_, spans) in zip(coded, rendered)]
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], pa.array([text for text, _ in rendered], pa.string()),
                     pa.array([c.ids for c in coded], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "token_ids", "loss_mask"])

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(encode, "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>")


def learned_texts(tokenizer, ids: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the loss mask, one for each unbroken run of tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    runs = [ids[a:b].tolist() for a, b in edges.reshape(-1, 2)]
    return [unescape(x) for x in tokenizer.decode_batch(runs, skip_special_tokens=False)]


def summarize_chats(chats: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Read formatted ``chats`` back and sum them up, one row each.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break for each turn), loss_chars and loss_sha256 (of all text under the
    mask, decoded from the token ids), and formatted_chars.
    """
    path = tokenizer or default_tokenizer()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_tokenizer(path)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, formatted, ids, mask in zip(
                    *(batch[c] for c in ("conv_id", "formatted", "token_ids", "loss_mask"))):
                turns = parse(formatted.as_py())
                learned = "".join(learned_texts(coder, ids.values.to_numpy(), np.array(mask.as_py(), bool)))
                rows.append((conv_id.as_py(), len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                             len(learned), digest(learned), len(formatted.as_py())))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)

    return chats.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format all conversations in ``turns``, store them, and sum up what the stored table holds."""
    return summarize_chats(stored(format_chats(turns), "chats"))
