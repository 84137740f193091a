"""Word shingles of texts as sets of 64-bit hashes, and their one-permutation MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fareline.llm.flat import hashed_words, mix, run_starts, segment_hashes


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The distinct shingles of whole texts, sorted within each text.

    A text of fewer words counts as one shingle; a text without words, or null, has none. Yields
    ``(rows, hashes, offsets)`` for successive slices of the batch.
    """
    for rows, tokens, offsets, *_ in hashed_words(texts):
        counts = np.diff(offsets)
        shingles = np.where(counts > words, counts - words + 1, np.minimum(counts, 1))
        bounds = np.append(0, np.cumsum(shingles))
        text = np.repeat(np.arange(len(counts)), shingles)
        starts = np.arange(len(text)) - bounds[text] + offsets[text]
        hashes = segment_hashes(tokens, starts, np.minimum(starts + words, offsets[text + 1]))
        cuts = bounds.tolist()
        for a, b in zip(cuts, cuts[1:]):
            hashes[a:b].sort()
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield rows, hashes[new], np.append(0, np.cumsum(new))[bounds]


def signatures(hashes: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash: a row of ``bins`` minima for each non-empty sorted set.

    ``bins`` is a power of two; the top bits of a hash choose its bin. A bin without a hash
    copies one that has some, tried in a pseudo-random order that depends on the bin alone
    (optimal densification), so equal sets agree everywhere and similar sets as often as they
    overlap. Rows of empty sets stay zero.
    """
    sets = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = sets * bins + (hashes >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)
    first = run_starts(place)
    minima = np.zeros((len(offsets) - 1) * bins, dtype=np.uint64)
    filled = np.zeros(len(minima), dtype=bool)
    minima[place[first]] = hashes[first]
    filled[place[first]] = True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, bins))
    attempt = 0
    while len(empty):
        attempt += 1
        tried = mix((empty % bins).astype(np.uint64) + np.uint64(attempt * bins))
        source = empty - empty % bins + (tried % np.uint64(bins)).astype(np.int64)
        found = filled[source]
        minima[empty[found]] = minima[source[found]]
        empty = empty[~found]
    return minima.reshape(-1, bins)


def band_hashes(minima: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` neighbouring minima; equal bands mark candidates."""
    bands = minima.shape[1] // rows
    parts = minima[:, :bands * rows].reshape(-1, bands, rows)
    hashes = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return hashes
