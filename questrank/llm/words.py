"""Turning the words of many texts into ids, looking every distinct word up once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 2_000_000


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``SLICE_CHARS`` bytes of text each, to bound memory."""
    done = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(done // SLICE_CHARS)) + 1), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


class WordCoder:
    """Ids of texts as the joined ids of their words.

    ``encode`` gives the ids of each of a list of words, as the bytes of
    unsigned 32-bit integers.  Words end at spaces
    and line breaks; all other characters stay inside them.  ``end`` is added
    to every text.  At most ``most`` words are remembered from text to text.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], end: int | None = None, most: int = 500_000):
        self.encode, self.most = encode, most
        self.end = np.array([] if end is None else [end], np.uint32).tobytes()
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids of each text."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > self.most:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))
        pieces = [*map(self.known.__getitem__, distinct), self.end]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        starts, ids = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(pieces), np.uint32)
        ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        order = np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(distinct))
        sizes = lengths[order]
        done = np.cumsum(sizes)
        # The position of every id: where its word starts, plus how far into the word it is.
        flat = ids[np.arange(done[-1] if len(done) else 0) + np.repeat(starts[order] - (done - sizes), sizes)]
        return flat, np.diff(done[ends + np.arange(len(ends))], prepend=0)
