"""Byte-level BPE: texts to token ids with their places in the text, and back to bytes.

The vocabulary is a file of ranks: tokens are strings of bytes, and of all
neighbouring parts the pair whose joined bytes have the lowest rank is merged
first.  The tokenizers library works on characters, so each byte is written as
a printable character of its own, and the ranks become a list of merges.

Words come back again and again.  Texts are therefore cut where no token can
span the cut, and every distinct piece is encoded once.

A token may hold only some bytes of a character.  It then covers that whole
character in the text, and ids decode to bytes first: joined with the bytes of
their neighbours they make characters again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import text_slices

# Each match is encoded by itself: contractions, letters, digits and other signs, with a space before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_SPACES = [*"\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]
REMEMBERED, TOGETHER = 200_000, 200


@cache
def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is printable, else the next one from U+0100 on."""
    spare = iter(range(256, 512))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@cache
def load_tokenizer(path: str):
    """A tokenizer of the tokenizers library that merges by the ranks in the file at ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks, shown = read_ranks(path), byte_characters()
    names = {token: "".join(shown[b] for b in token) for token in ranks}
    # Any two parts may make a token, not just the two that it was first made of.
    merges = [(names[token[:i]], names[token[i:]]) for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE({names[t]: rank for t, rank in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


@cache
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens one after the other, and where those of each id start (with the end of the last)."""
    ranks = read_ranks(path)
    by_id = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    return np.frombuffer(b"".join(by_id), np.uint8), np.cumsum([0, *map(len, by_id)])


def joined(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` with these starts and lengths, one after the other."""
    done = np.cumsum(lengths)
    return values[np.arange(done[-1] if len(done) else 0) + np.repeat(starts - done + lengths, lengths)]


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Where a space follows anything but white space: no match of ``PATTERN`` spans these places in UTF-8 ``data``."""
    spaces = np.flatnonzero(data == 0x20)
    spaces = spaces[spaces > 0]
    last = data[spaces - 1]
    wide = [int.from_bytes(c.encode(), "big") for c in WIDE_SPACES]
    code = last.astype(np.int64)
    for back in (2, 3):
        code |= np.where(spaces >= back, data[np.maximum(spaces - back, 0)], 0).astype(np.int64) << 8 * (back - 1)
    return spaces[(last > 0x20) & ~np.isin(code, wide) & ~np.isin(code & 0xFFFF, wide)]


class TextEncoder:
    """Encodes arrays of texts, remembering pieces from one to the next."""

    def __init__(self, path: str):
        self.tokenizer, self.known = load_tokenizer(path), {}
        self.sizes = np.diff(token_bytes(path)[1])

    def encode(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of each piece; as the cuts between pieces are safe again, many are encoded as one text."""
        rows = []
        for piece in pieces:
            if not rows or len(rows[-1]) == TOGETHER or piece[:1] != " " or rows[-1][-1][-1:].isspace():
                rows.append([])
            rows[-1].append(piece)
        for row, coded in zip(rows, self.tokenizer.encode_batch_fast(["".join(row) for row in rows], add_special_tokens=False)):
            ids = np.array(coded.ids, "<u4")
            sizes = np.fromiter((len(piece.encode()) for piece in row), np.int64, len(row))
            ends, packed = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes), "right") * 4, ids.tobytes()
            yield from (packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, the first character and the one after the last of each token, and tokens before each text's end."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = cut[safe_cuts(data)] = True
        cuts = np.flatnonzero(cut).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in distinct if p not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))
        coded = [*map(self.known.__getitem__, distinct)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        order = pieces.indices.to_numpy()
        ids = joined(np.frombuffer(b"".join(coded), "<u4"), (np.cumsum(lengths) - lengths)[order], lengths[order])

        ends = np.cumsum(self.sizes[ids])
        done = np.searchsorted(ends, bounds[1:], "right")
        begun = np.cumsum((data & 0xC0) != 0x80)  # characters begun up to each byte
        before = np.repeat(np.append(0, begun)[bounds[:-1]], np.diff(done, prepend=0))
        return ids, begun[ends - self.sizes[ids]] - 1 - before, begun[ends - 1] - before, done


@cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process for the ranks at ``path``."""
    return TextEncoder(path)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text, ...): doc_id, ids, starts, ends.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``starts`` and
    ``ends`` are the first character of each token and the one after its last;
    tokens that share a character both cover it.  A null or empty text has no
    tokens.  Repeated rows and null ids stay as they are; an empty table gives
    an empty result.  ``ranks`` is a file that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            for piece in text_slices(batch):
                encode = encode or text_encoder(ranks)
                ids, starts, ends, done = encode(piece["text"])
                bounds = np.append(0, done).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(done), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], packed, *(pa.ListArray.from_arrays(bounds, x.astype(np.int32)) for x in (starts, ends))],
                    ["doc_id", "ids", "starts", "ends"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, starts array<int>, ends array<int>")


def decode_ids(tokens: DataFrame, ranks: str) -> DataFrame:
    """Replace the column ``ids`` of ``tokens`` by ``decoded``, the bytes that the ids stand for.

    Ids cut out of a text may start or end inside a character, which ``text_of`` shows as a replacement sign.
    """
    schema = ", ".join(["decoded binary", *(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, starts = token_bytes(ranks)
        for batch in batches:
            for piece in text_slices(batch, "ids"):
                packed = pc.fill_null(piece["ids"], b"")
                ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
                sizes = np.diff(starts)[ids]
                data = joined(values, starts[:-1][ids], sizes)
                tokens_before = np.cumsum(np.append(0, pc.binary_length(packed).to_numpy(zero_copy_only=False) // 4))
                bounds = np.append(0, np.cumsum(sizes))[tokens_before].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
                rest = [n for n in piece.schema.names if n != "ids"]
                yield pa.RecordBatch.from_arrays([decoded, *(piece[n] for n in rest)], ["decoded", *rest])
    return tokens.mapInArrow(run, schema)


def text_of(decoded: bytes) -> str:
    """The text of decoded bytes, with a replacement sign for each character that is cut off."""
    return decoded.decode("utf-8", "replace")


def encoded_documents(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Tokens of all ``documents`` and what they decode to, as digests, with the number of tokens that split a character."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode_texts(read_table(spark, data_dir, "documents"), ranks)
    shared = F.size("ends") - F.size(F.array_distinct("ends"))
    described = tokens.select("doc_id", F.size("ends").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                              shared.alias("n_split"), "ids")
    return decode_ids(described, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "n_split")
