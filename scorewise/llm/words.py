"""Words of Arrow text columns as 64-bit hashes, computed with array operations over the raw UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that are no part of an alphanumeric word once A-Z are lower case; every byte of a non-ASCII character is.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """hashes, starts and ends have an item per word; offsets[i]:offsets[i + 1] are the words of row i.

    starts and ends are positions in data, the bytes of all rows with A-Z in lower case.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the row offsets into them; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class WordHasher:
    """Splits texts at separator bytes, lower-cases A-Z and hashes each word.

    A word's hash is a polynomial of its bytes modulo 2^64, taken from prefix sums over spans of
    about span bytes, so the cost doesn't depend on the number of words or rows.
    """

    def __init__(self, separators: bytes = SPACES, span: int = 1 << 18):
        self.span = span
        self.lower = bytes(range(256)).lower()
        self.is_word = bytes(b not in separators for b in self.lower)
        self._grow(span + 64)

    def _grow(self, n: int) -> None:
        base = 0x5851F42D4C957F2D
        powers = lambda b: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
        self.powers, self.inverse = powers(base), powers(pow(base, -1, 1 << 64))

    def __call__(self, column) -> Words:
        data, rows = text_bytes(column)
        n, raw = len(data), data.tobytes()
        data = np.frombuffer(raw.translate(self.lower), np.uint8)
        word = np.frombuffer(raw.translate(self.is_word), bool)
        begins, stops = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
        if n:
            begins[0], begins[1:n] = word[0], word[1:] & ~word[:-1]
            stops[n], stops[1:n] = word[-1], word[:-1] & ~word[1:]
            inner = rows[(rows > 0) & (rows < n)]
            begins[inner] = word[inner]
            stops[inner] = word[inner - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        hashes, first = np.empty(len(starts), np.uint64), 0
        while first < len(starts):
            low = starts[first]
            last = max(first + 1, int(np.searchsorted(ends, low + self.span, side="right")))
            size = int(ends[last - 1] - low)
            if size >= len(self.powers):
                self._grow(size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(data[low:low + size] * self.powers[:size], out=sums[1:])
            s, e = starts[first:last] - low, ends[first:last] - low
            hashes[first:last] = (sums[e] - sums[s]) * self.inverse[s]
            first = last
        return Words(mix(hashes), np.searchsorted(starts, rows), starts, ends, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of size consecutive words and their row offsets; fewer words are one shingle, no words none."""
    counts = np.diff(words.offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    first = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], made)
    end = np.repeat(words.offsets[1:], made)
    out = np.full(len(first), 0x2545F4914F6CDD1D, np.uint64)
    for k in range(size):
        inside = first + k < end
        step = mix(out * np.uint64(3) + words.hashes[np.minimum(first + k, max(len(words.hashes) - 1, 0))]) if len(first) else out
        out = np.where(inside, step, out)
    return out, offsets


def distinct_sets(items: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct items of each row in ascending order, and their offsets."""
    sets = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        row = np.sort(items[a:b])
        sets.append(row[np.concatenate([[True], row[1:] != row[:-1]])] if b - a > 1 else row)
    return (np.concatenate(sets) if sets else items[:0]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def small_batches(batches, column: str, size: int = 1 << 21):
    """Arrow batches cut so that column holds about size bytes in each; a longer row is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, done + size, side="right")))
            yield batch.slice(first, last - first)
            first = last
