"""Words of whole Arrow columns as numpy arrays.

A column of texts is one buffer of UTF-8 bytes, so its words are found, lower-cased
(A to Z) and hashed for all rows at once. A word's hash is a polynomial over its bytes
modulo 2**64, taken from running sums, then mixed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarry.session import checkpoint_dir

# Rows are taken together up to this many bytes; a longer text is taken alone.
SLICE_BYTES = 2 << 20

# Bytes that belong to words: all but ASCII white space; and ASCII letters, digits and
# every byte of a character above ASCII.
NOT_SPACE = [b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D]
ALPHANUMERIC = [b for b in range(256) if b >= 0x80 or chr(b).isalnum()]


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(column: pa.Array, most: int = SLICE_BYTES):
    """(first row, number of rows) of the runs that a column is worked through in."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    first = total = 0
    for row, size in enumerate(sizes):
        if total and total + size > most:
            yield first, row - first
            first, total = row, 0
        total += size
    if len(sizes) > first:
        yield first, len(sizes) - first


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows' offsets and their bytes, end to end; a null row has none."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


class Words(NamedTuple):
    hashes: np.ndarray  # of every word, in order
    bounds: np.ndarray  # row r has the words bounds[r] to bounds[r + 1]
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def rows(self) -> np.ndarray:
        """Each word's row."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class WordHasher:
    """Finds and hashes the words made of the given bytes."""

    def __init__(self, word_bytes):
        self.is_word = np.zeros(256, bool)
        self.is_word[list(word_bytes)] = True
        self.value = np.arange(1, 257, dtype=np.uint64)
        self.value[ord("A") : ord("Z") + 1] += np.uint64(32)
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n >= len(self.power):
            base = 0x9E3779B97F4A7C15
            size = max(n + 1, SLICE_BYTES + 1)
            for name, factor in (("power", base), ("inverse", pow(base, -1, 1 << 64))):
                table = np.full(size, factor, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))

    def words(self, column: pa.Array) -> Words:
        offsets, data = text_bytes(column)
        self._grow(len(data))
        inside = self.is_word[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        if len(data):
            before[1:], after[:-1] = inside[:-1], inside[1:]
            before[offsets[:-1][offsets[:-1] < len(data)]] = False
            after[offsets[1:] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.power[: len(data)], out=sums[1:])
        bounds = np.searchsorted(starts, offsets)
        return Words(self._hash(sums, starts, ends), bounds, starts, ends, sums)

    def _hash(self, sums, starts, ends) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverse[starts])

    def prefixes(self, words: Words, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes, apart from those of whole words."""
        ends = np.minimum(words.starts + length, words.ends)
        return self._hash(words.sums, words.starts, ends) ^ np.uint64(length)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of a row, and the rows' bounds.

    A row of fewer words has one shingle, of all its words; one without words has none.
    """
    count = len(words.hashes)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    firsts = np.repeat(words.bounds[:-1], np.diff(words.bounds))
    left = ends - np.arange(count)
    value = np.zeros(count, np.uint64)
    factor = 1
    for j in range(width):
        factor = factor * 0xD1342543DE82EF95 % (1 << 64)
        moved = np.zeros(count, np.uint64)
        moved[: max(0, count - j)] = words.hashes[j:]
        value += np.where(left > j, moved * np.uint64(factor), np.uint64(0))
    kept = (left >= width) | (np.arange(count) == firsts)
    bounds = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    return mix(value[kept]), bounds
