"""Vectorised word splitting and hashing over Arrow string columns.

Used inside Arrow tasks by the operators that compare texts by their words.
All functions take whole texts; work is cut into pieces by bytes, so that a
batch with long texts needs no more memory than one with short texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
SEGMENT = 1 << 15
CHUNK = 1 << 20


def _odd_power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 1 << 64)
    powers = np.full(size, base, np.uint64)
    inverses = np.full(size, inverse, np.uint64)
    powers[0] = inverses[0] = 1
    return np.cumprod(powers), np.cumprod(inverses)


_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_POWERS, _INVERSES = _odd_power_tables(2 * SEGMENT)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on all of them."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def slices(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Starts and lengths of runs of texts that hold about `size` bytes each (a longer text stands alone)."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(texts):
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + size, "right")))
        yield start, stop - start
        start = stop


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `size` bytes of text."""
    for start, length in slices(batch.column(column), size):
        yield batch.slice(start, length)
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of some texts: `bounds[i]:bounds[i + 1]` are those of text i."""

    data: np.ndarray  # the texts' UTF-8 bytes, one text after another
    text_starts: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, exact: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, the same for A-Z and a-z unless exact."""
        values = _BYTE_VALUES if exact else _LOWER_VALUES
        out = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(out):
            base = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, base + SEGMENT, "right")))
            length = int(self.ends[last - 1] - base)
            powers, inverses = (_POWERS, _INVERSES) if length <= len(_POWERS) else _odd_power_tables(length)
            sums = np.zeros(length + 1, np.uint64)
            np.cumsum(values[self.data[base : base + length]] * powers[:length], out=sums[1:])
            at = self.starts[first:last] - base
            out[first:last] = (sums[self.ends[first:last] - base] - sums[at]) * inverses[at]
            first = last
        return mix(out)

    def text_of_word(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array, is_word: np.ndarray = _IS_WORD) -> Words:
    """Split texts at the bytes that are no word bytes (white space by default); null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.empty(0, np.uint8)
    text_starts = offsets - offsets[0]
    inside = is_word[data]
    filled = text_starts[:-1][np.diff(text_starts) > 0]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[filled] = inside[filled]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[filled[1:] - 1] = inside[filled[1:] - 1]
    starts = np.flatnonzero(first)
    return Words(data, text_starts, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, text_starts))


def shingles(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words within a text, and their bounds.

    A text with fewer words, but any, gives one shingle of all its words.
    """
    counts = np.diff(bounds)
    whole = counts >= n
    made = np.where(whole, counts - n + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    if not len(hashes):
        return np.empty(0, np.uint64), out_bounds
    rolling = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        shifted = hashes[k:]
        rolling[: len(shifted)] = rolling[: len(shifted)] * np.uint64(0x9E3779B97F4A7C15) + shifted
    firsts = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], made)
    out = mix(rolling[firsts])
    for text in np.flatnonzero(~whole & (counts > 0)):
        own = hashes[bounds[text] : bounds[text + 1]]
        out[out_bounds[text]] = mix((own * _POWERS[1 : len(own) + 1]).sum(keepdims=True) + np.uint64(len(own)))[0]
    return out, out_bounds
