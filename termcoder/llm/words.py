"""Word positions and hashes of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is taken alone.
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Ranges:
    """Polynomial hashes (modulo 2 ** 64) of any range of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _powers(BASE, n), out=self.sums[1:])
        self.inverse = _powers(pow(BASE, -1, 1 << 64), n + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Words:
    """The words of several texts, split at ASCII white space and numbered through."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
        lengths = np.array([len(t) for t in texts])
        self.text_start = np.cumsum(lengths + 1) - lengths
        space = SPACES[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.start, self.end = edges[::2], edges[1::2]
        self.count = len(self.start)
        #: The text of each word, and the first word of each text.
        self.doc = np.searchsorted(self.text_start, self.start, side="right") - 1
        self.first_word = np.searchsorted(self.doc, np.arange(len(texts)))
        self._ranges = _Ranges(_Ranges(data.astype(np.uint64) + np.uint64(1)).hashes(self.start, self.end))
        # continuation bytes of UTF-8 are not characters of their own
        self._chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))

    def hashes(self, first: np.ndarray, count) -> np.ndarray:
        """Hashes of the ``count`` words from each of ``first``."""
        return self._ranges.hashes(first, first + count)

    def char(self, word: np.ndarray, start: bool) -> np.ndarray:
        """Where each word starts, or else ends, in its text, in characters."""
        at = self.start[word] if start else self.end[word]
        return self._chars[at] - self._chars[self.text_start[self.doc[word]]]


def chunks(batches: Iterator[pa.RecordBatch], extra: str | None = None) -> Iterator[tuple]:
    """``keys, words`` (and the values of column ``extra``) for a bounded number of rows at a time."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text")).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1])
        keys = batch.column(batch.schema.get_field_index("doc"))
        at = 0
        while at < len(sizes):
            n = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), CHUNK_BYTES, side="right")))
            words = Words([t or b"" for t in texts.slice(at, n).to_pylist()])
            more = (batch.column(batch.schema.get_field_index(extra)).slice(at, n),) if extra else ()
            yield (keys.slice(at, n), words, *more)
            at += n
