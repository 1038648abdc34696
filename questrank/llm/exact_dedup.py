"""Exact deduplication with a two-pass Bloom filter.

The first pass counts text digests in a counting filter whose cells saturate
at two.  The second pass looks every digest up: a text whose cells were not
all hit twice is certainly unique and passes straight through.  Only the rest,
true repeats and a few false alarms, are shuffled and grouped by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored

HASHES = 3
CHUNK = 1 << 18  # cells in one row while filters are merged


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with A-Z lower-cased; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256))


def _cells(digests: pa.Array, cells: int) -> np.ndarray:
    """``HASHES`` cell numbers for each 32-byte digest (rows x hashes)."""
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)
    return (words[:, :HASHES] % np.uint64(cells)).astype(np.int64)


def _count_cells(cells: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(cells, bool), np.zeros(cells, bool)
        for batch in batches:
            if not batch.num_rows:
                continue
            for column in _cells(batch["digest"], cells).T:
                hit, times = np.unique(column, return_counts=True)
                twice[hit] |= once[hit] | (times > 1)
                once[hit] = True
        for start in range(0, cells, CHUNK):
            part = slice(start, start + CHUNK)
            if once[part].any():
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([start // CHUNK], pa.int32()),
                    "once": [np.packbits(once[part]).tobytes()], "twice": [np.packbits(twice[part]).tobytes()]})
    return count


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = (np.frombuffer(row[k], np.uint8) for k in ("once", "twice"))
            seen, repeated = merged.get(row["chunk"], (np.zeros_like(once), np.zeros_like(once)))
            merged[row["chunk"]] = seen | once, repeated | twice | (seen & once)
    for chunk, (once, twice) in merged.items():
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()),
                                          "once": [once.tobytes()], "twice": [twice.tobytes()]})


def repeated_cells(digests: DataFrame, cells: int) -> np.ndarray:
    """Packed bits of the cells that at least two rows hit (``cells`` / 8 bytes, whatever the input)."""
    schema = "chunk int, once binary, twice binary"
    chunks = (digests.select("digest").mapInArrow(_count_cells(cells), schema)
              .repartition("chunk").mapInArrow(_merge_chunks, schema))
    bits = np.zeros(cells // 8, np.uint8)
    for row in chunks.select("chunk", "twice").toLocalIterator():
        start = row["chunk"] * CHUNK // 8
        bits[start:start + CHUNK // 8] = np.frombuffer(row["twice"], np.uint8)
    return bits


def deduplicate(docs: DataFrame, cells: int = 1 << 25) -> DataFrame:
    """Say for every row of ``docs`` (doc_id, text, ...) which row of its text stays.

    Texts are equal when they are identical after lower-casing A-Z; null is the
    empty text, and all empty texts are equal.  The row with the largest
    ``doc_id`` stays (a null id is smallest); if a whole row is repeated,
    exactly one of its copies stays.  An empty table gives an empty result.

    ``cells`` (a multiple of 2**18) sets the filter's size: it is sent to every
    task as ``cells`` / 8 bytes.  Beyond about ``cells`` / 4 documents more
    unique rows take part in the shuffle; the result stays exact.
    """
    rows = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "text-digests")
    bits = docs.sparkSession.sparkContext.broadcast(repeated_cells(rows, cells))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _cells(batch["digest"], cells)
            hit = ((bits.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)
            yield batch.append_column("maybe_repeated", pa.array(hit, pa.bool_()))

    marked = stored(rows.mapInArrow(look_up, "doc_id long, digest binary, row long, maybe_repeated boolean"),
                    "marked-digests")
    suspects = marked.where("maybe_repeated")
    # Read from files, the groups are dealt out anew for the join, in which Spark can then split a large group's rows.
    groups = stored(suspects.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                                   F.count("*").alias("group_size")), "groups")
    repeated = suspects.join(groups, "digest").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    unique = marked.where("not maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    return unique.unionByName(repeated).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the equal texts in ``documents`` stay, one row per document."""
    return deduplicate(read_table(spark, data_dir, "documents"))
