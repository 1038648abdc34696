"""Token-id files: byte planes of fixed-size id blocks, compressed with zstandard.

The low bytes of token ids look random while the high bytes hardly vary.
Storing each byte of a block's ids in a plane of its own lets the compressor
see long similar runs.  A file holds, one after the other:

* the blocks of ids: for each block four planes (lowest byte first), each compressed;
* the documents: their ids and numbers of tokens as two compressed arrays of signed 64-bit integers;
* the footer (JSON): where every plane and both arrays start and how long they are, the number of ids in each block,
  and how many documents, the first ones, have no id;
* the footer's length as an unsigned 32-bit integer, and the four bytes ``TPLN``.

Any block can be read without the others.  Documents follow each other in
ascending ``doc_id`` order, from file to file; those without an id come first.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from .words import WordCoder, text_slices

MAGIC = b"TPLN"
BLOCK_IDS = 1 << 18
END_ID = 2
WORDS_AT_ONCE = 200


@cache
def word_encoder(path: str) -> WordCoder:
    """Encodes whole texts with a tokenizer that drops white space, word by word.

    No token of such a tokenizer spans white space, so a text's ids are those
    of its words.  Words new to this process are encoded together, with a
    special token between them to find their ends.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    mark_id, mark = next((i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special)

    def encode(words: list[str]) -> list[bytes]:
        marked = [w + mark if mark not in w else mark for w in words]
        rows = ["".join(marked[i:i + WORDS_AT_ONCE]) for i in range(0, len(marked), WORDS_AT_ONCE)]
        found = [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(rows, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        ends, data = np.flatnonzero(ids == mark_id) * 4, ids.tobytes()
        pieces = [data[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())]
        for i, word in enumerate(words):
            if mark in word:
                pieces[i] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        return pieces

    return WordCoder(encode, END_ID)


class TokenFileWriter:
    """Writes one token file; ids may arrive in any portions."""

    def __init__(self, out):
        self.out, self.at, self.rest, self.unnamed = out, 0, np.zeros(0, "<u4"), 0
        self.blocks: list[dict] = []
        self.docs: list[np.ndarray] = []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def _put(self, data: bytes) -> list[int]:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.at += len(packed)
        return [self.at - len(packed), len(packed)]

    def _block(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
        self.blocks.append({"ids": len(ids), "planes": [self._put(p.tobytes()) for p in planes]})

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, unnamed: int = 0) -> None:
        """Add documents, the first ``unnamed`` of them without an id."""
        self.unnamed += unnamed
        self.docs.append(np.stack([doc_ids.astype("<i8"), lengths.astype("<i8")]))
        self.rest = np.concatenate([self.rest, ids])
        while len(self.rest) >= BLOCK_IDS:
            self._block(self.rest[:BLOCK_IDS])
            self.rest = self.rest[BLOCK_IDS:]

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        docs = np.concatenate(self.docs, axis=1)
        footer = json.dumps({"blocks": self.blocks, "documents": [self._put(row.tobytes()) for row in docs],
                             "unnamed": self.unnamed}).encode()
        self.out.write(footer + len(footer).to_bytes(4, "little") + MAGIC)


def read_token_file(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Doc ids (masked if there are none), lengths and ids of the documents that end in each block, block by block."""
    unpack = zstandard.ZstdDecompressor().decompress

    def get(at: int, length: int) -> bytes:
        source.seek(at)
        return source.read(length)

    size = source.size()
    tail = get(size - 8, 8)
    if tail[4:] != MAGIC:
        raise ValueError("not a token file")
    length = int.from_bytes(tail[:4], "little")
    footer = json.loads(get(size - 8 - length, length))
    doc_ids, lengths = (np.frombuffer(unpack(get(*x)), "<i8") for x in footer["documents"])
    doc_ids = np.ma.array(doc_ids, mask=np.arange(len(doc_ids)) < footer["unnamed"])
    ends, first, taken, rest = np.cumsum(lengths), 0, 0, []
    total = 0
    for block in footer["blocks"]:
        planes = [np.frombuffer(unpack(get(*x)), np.uint8) for x in block["planes"]]
        rest.append(np.stack(planes, axis=1).reshape(-1).view("<u4"))
        total += block["ids"]
        last = int(np.searchsorted(ends, total, "right"))
        if last > first:
            ids = np.concatenate(rest)
            used = int(ends[last - 1]) - taken
            yield doc_ids[first:last], lengths[first:last], ids[:used]
            rest, taken, first = [ids[used:]], int(ends[last - 1]), last


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text, ...) into token files in ``folder`` and return their list.

    Documents are dealt to files by ranges of ``doc_id``.  Every attempt of a
    task writes a file of its own name; the returned list (part, path,
    documents, ids), kept as Parquet in the same folder, names only those of
    the attempts that counted, so a repeated task leaves nothing wrong behind.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        encode, writer, n_docs, n_ids = None, None, 0, 0
        name = f"{uuid.uuid4().hex}.tokens"
        for batch in batches:
            for piece in text_slices(batch):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(f"{root}/{name}")
                    encode, writer = word_encoder(tokenizer), TokenFileWriter(stream)
                ids, sizes = encode(piece["text"])
                writer.add(piece["doc_id"].fill_null(0).to_numpy(), sizes, ids, piece["doc_id"].null_count)
                n_docs, n_ids = n_docs + piece.num_rows, n_ids + len(ids)
        if writer is not None:
            writer.close()
            stream.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"],
                                              "documents": [n_docs], "ids": [n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id")
    files = (ordered.sortWithinPartitions("doc_id", "text")
             .mapInArrow(write, "part long, path string, documents long, ids long"))
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of the listed files: doc_id, start (ids of all documents before it) and ids.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                start = row["start"]
                with store.open_input_file(path) as source:
                    for doc_ids, lengths, ids in read_token_file(source):
                        ends = np.cumsum(lengths)
                        offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype("<i4"))
                        data = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.tobytes())])
                        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids.data, mask=doc_ids.mask), "start": start + ends - lengths, "ids": data})
                        start += int(ends[-1])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))  # one row for each file
    return (listed.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 2, "path")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write ``docs`` to token files and describe every document as read back from them.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32.  A null or
    empty text is written as its end id alone.  Repeated ids are written once
    for each row; rows without a doc_id come first.  An empty table gives no
    files and an empty result.

    ``tokenizer`` is a file of the tokenizers library whose pre-tokenizer drops
    white space, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(docs, folder or scratch_path(docs.sparkSession, "token-files"), tokenizer)
    return read_token_files(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` as token files, described per document."""
    return tokenize_documents(read_table(spark, data_dir, "documents"))
