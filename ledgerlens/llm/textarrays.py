"""Words and shingles of many texts at once, as arrays.

A Spark task hands over Arrow string columns.  These helpers work on the
column's bytes directly: word borders, word hashes and shingle hashes of a
slice of texts are a few vector operations, with no Python object per word.

Hashes are 64 bits wide, the same in every process and release, and blind to
the case of A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 19

#: Texts that Spark hands to a Python worker at a time.
ROWS_PER_BATCH = 1_000

_ODD = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def small_batches(spark: SparkSession) -> None:
    """Let this session hand over ROWS_PER_BATCH rows at a time.

    Spark's default of 10,000 suits numbers; with whole texts it takes
    hundreds of megabytes in every task, in Python and in Spark's own buffers.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    byte = np.arange(256, dtype=np.uint64)
    byte[65:91] += np.uint64(32)
    return mix((byte + np.uint64(1)) * np.uint64(_ODD))


_BYTE_VALUES = _byte_values()
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


@dataclass(frozen=True)
class Words:
    """Words of a slice of texts: ``doc`` is the text's row, ``start`` and ``end`` are byte offsets in ``data``."""

    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: Word offsets of each text: text i has words first[i] to first[i + 1].
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, equal for words that differ only in the case of A-Z."""
        size = len(self.data) + 1
        sums = np.zeros(size, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_table(_BASE, size)[: size - 1], out=sums[1:])
        own = (sums[self.end] - sums[self.start]) * _power_table(_BASE_INVERSE, size)[self.start]
        return mix(own + (self.end - self.start).astype(np.uint64) * np.uint64(_ODD))


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges that cover ``texts`` in order, each of about SLICE_BYTES or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin, done = 0, 0
    while begin < len(texts):
        stop = max(begin + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield begin, stop
        begin, done = stop, int(ends[stop - 1])


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array and the offsets of each text; null counts as empty."""
    flat = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    held = flat.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held is not None and held.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(texts: pa.Array) -> Words:
    """Runs of bytes other than white space (blank, tab to carriage return) in each text."""
    data, offsets = raw_bytes(texts)
    inside = ~_SPACE[data]
    filled = offsets[:-1] < offsets[1:]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    at = offsets[:-1][filled]
    opens[at] = inside[at]
    at = offsets[1:][filled] - 1
    closes[at] = inside[at]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, np.repeat(np.arange(len(texts)), np.diff(first)), start, end, first)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and their offsets per text; a shorter text is one shingle."""
    own, counts = found.hashes(), np.diff(found.first)

    def run(at: np.ndarray | slice, length: int) -> np.ndarray:
        total = np.full(1, length, np.uint64)
        for k in range(length):
            total = total * np.uint64(_BASE) + (own[k : len(own) - size + 1 + k] if isinstance(at, slice) else own[at + k])
        return mix(total)

    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.zeros(int(per_text.sum()), np.uint64)
    offsets = np.concatenate([[0], np.cumsum(per_text)])
    if len(own) >= size:
        whole = found.doc[: len(own) - size + 1] == found.doc[size - 1 :]
        out[np.repeat(counts >= size, per_text)] = run(slice(None), size)[whole]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            out[offsets[short]] = run(found.first[short], length)
    return out, offsets
