"""Numpy helpers for many short sequences stored back to back in one flat array."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

_BASE = 0x9E3779B97F4A7C15 | 1                      # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), dtype=np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """Powers of the hash base (row 0) and of its inverse (row 1), modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n * 5 // 4, 1 << 16)), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def segment_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``symbols[start:end]``, from one running sum over the whole array."""
    up, down = _power_tables(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[:len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def ragged_indexes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every segment, concatenated."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    if not len(values):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a batch into runs of rows holding about ``limit`` symbols (a longer row stands alone)."""
    begin, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield slice(begin, i)
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield slice(begin, len(sizes))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without copying, and its row offsets; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most ``rows`` rows at a time to Python in this session.

    Spark's default of 10,000 suits short rows; as many whole documents fill an executor's memory
    several times over, in the JVM's Arrow buffers and in each Python worker.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def evaluated_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """A Python function that Spark does not work out again in filters on its result.

    Spark moves such filters below a deterministic function and repeats it there, also those that it
    derives from a join or ``inline``. Each task then computes everything twice, in two Python workers.
    """
    return function.asNondeterministic()


class Words(NamedTuple):
    """Words of a slice of a batch; those of its row ``i`` are ``offsets[i]:offsets[i + 1]``."""

    rows: slice
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray          # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray            # the UTF-8 bytes of the slice's texts
    bounds: np.ndarray          # where each text begins in ``data``, and the end


def hashed_words(texts: pa.Array, separators: bytes = WHITE_SPACE,
                 limit: int = 1 << 19) -> Iterator[Words]:
    """Hashes of the words of whole texts, with A-Z read as a-z, for successive slices.

    Words are the longest runs of bytes that are not in ``separators`` (ASCII only, so UTF-8
    characters stay whole).
    """
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    data, offsets = text_bytes(texts)
    for rows in slices_by_size(np.diff(offsets), limit):
        bounds = offsets[rows.start:rows.stop + 1]
        part = data[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = in_word[part]
        first = inside[1:] & ~inside[:-1]
        last = inside[:-1] & ~inside[1:]
        # A text that ends inside a word does not continue into the next text.
        cuts = bounds[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        first[cuts] = True
        last[cuts] = True
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        yield Words(rows, segment_hashes(lower[part], starts, ends),
                    np.searchsorted(starts, bounds), starts, ends, part, bounds)
