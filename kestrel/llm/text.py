"""Vectorised access to the words of Arrow text columns, shared by the operators that run in tasks.

Words are runs of characters other than space and the control characters 9 to 13.  All of them are
single bytes in UTF-8, so boundaries are found on the raw bytes of a whole block of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java pattern of one word.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes of text whose temporary arrays are held at once by a task.
BLOCK_BYTES = 2 << 20


def documents(spark, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows (NULL reads as empty)."""
    col = column.cast(pa.large_string())
    if col.null_count:
        col = col.fill_null("")
    _, offsets, data = col.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[col.offset:col.offset + len(col) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(col) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about `size` bytes of text each (at least one row)."""
    if not batch.num_rows:
        return
    _, at = utf8(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (n + 1 values)."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(at), dtype=np.int64)
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]          # a word never runs on into the next text
    ends[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at)


def joined_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, first: np.ndarray, gone: np.ndarray) -> list[str]:
    """For each text its words that aren't `gone`, joined by one blank; words as found by `word_bounds`."""
    # bytes of kept words, and a blank after each
    stays = np.zeros(len(data) + 1, np.int8)
    stays[begins[~gone]] += 1
    stays[ends[~gone]] -= 1
    stays = np.cumsum(stays, dtype=np.int8).astype(bool)
    apart = np.append(data, 32)
    size = np.where(gone, 0, ends - begins + 1)
    out = np.full(size.sum(), 32, np.uint8)
    into = np.cumsum(size) - size
    place = np.arange(len(data) + 1)[stays]
    word = np.repeat(np.arange(len(begins))[~gone], (ends - begins)[~gone])
    out[place - begins[word] + into[word]] = apart[place]
    stops = np.append(into, len(out))[first]
    raw = out.tobytes()
    return [raw[a:max(a, b - 1)].decode() for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """64-bit hashes of any ranges of a sequence, from one prefix sum (arithmetic modulo 2**64)."""

    BASE = 0x9E3779B97F4A7C15 | 5
    _up = np.ones(1, dtype=np.uint64)
    _down = np.ones(1, dtype=np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(RollingHash._up) < n:
            for name, base in (("_up", self.BASE), ("_down", pow(self.BASE, -1, 1 << 64))):
                powers = np.full(n, base, dtype=np.uint64)
                powers[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(powers))
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(values * self._up[:n - 1], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RollingHash(BYTE_VALUES[data]).ranges(starts, ends)
