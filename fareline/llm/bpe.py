"""Byte-level BPE: encode whole texts to token ids and decode ids back to text.

Words are split off a batch of texts in one flat array of characters, each distinct word is
encoded once, and the encoding works in rounds over the symbols of all words together: every
round looks up the neighbouring pairs by binary search over the sorted pair keys and merges each
word's lowest-ranked pair. Results equal those of the ``tokenizers`` library for byte-level BPE
files without a normaliser.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fareline.llm.flat import (
    ragged_indexes, run_starts, segment_hashes, slices_by_size, text_bytes)

_LETTER, _NUMBER, _OTHER, _SPACE, _BREAK = range(5)
_NO_RANK = np.iinfo(np.int64).max
_LONG_WORD = 256            # characters; longer words are keyed by the string itself
_CHUNK = 1 << 19            # bytes or tokens worked on at once
_KEPT_WORDS = 1 << 20       # distinct words remembered between batches


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(i))[0], _OTHER)
                        for i in range(sys.maxunicode + 1)], dtype=np.uint8)
    # White space by the Unicode property; str.isspace() adds the separators 0x1C to 0x1F.
    classes[[i for i in range(0x3001) if chr(i).isspace() and not 0x1C <= i <= 0x1F]] = _SPACE
    return classes


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """One tokenizer file, ready to encode and decode batches."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self._pair_keys, self._pair_ranks = keys[order], order
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)

        of_character = _byte_characters()
        self._of_byte = np.zeros(256, dtype=np.int64)
        for character, byte in of_character.items():
            self._of_byte[byte] = vocabulary[character]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        spelled = {i: bytes(of_character[c] for c in token) for token, i in vocabulary.items()}
        spelled |= {i: token.encode() for token, i in added.items()}
        self._spelled = [spelled.get(i, b"") for i in range(max(spelled) + 1)] + [b""]
        self._spelled_bytes = np.frombuffer(b"".join(self._spelled), np.uint8)
        self._spelled_length = np.array([len(x) for x in self._spelled], dtype=np.int64)
        self._spelled_start = np.cumsum(self._spelled_length) - self._spelled_length

        self._added = added
        self._added_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self._forget()

    def _forget(self) -> None:
        """Empty the table of known words: their sorted hashes and where their ids lie."""
        self._known = np.zeros(0, dtype=np.uint64)
        self._start = np.zeros(0, dtype=np.int64)
        self._count = np.zeros(0, dtype=np.int64)
        self._ids = np.array(list(self._added.values()), dtype=np.uint32)

    # -- encoding ---------------------------------------------------------------------------

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back (uint32), and the offsets of each text (null: no ids)."""
        ids, counts = [], []
        for rows in slices_by_size(np.diff(text_bytes(texts)[1]), _CHUNK):
            part = [text or "" for text in texts[rows].to_pylist()]
            part_ids, part_counts = self._encode_chunk(part)
            ids.append(part_ids)
            counts.append(part_counts)
        offsets = np.concatenate([np.zeros(1, np.int64), *counts]).cumsum()
        return np.concatenate([np.zeros(0, np.uint32), *ids]), offsets

    def _encode_chunk(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Every text, and every added token inside one, ends a segment; a break marks the end.
        segments, breaks, last_segments = [], [], []
        for text in texts:
            parts = self._added_pattern.split(text) if self._added else [text]
            segments += parts[::2]
            breaks += [list(self._added).index(token) for token in parts[1::2]] + [-1]
            last_segments.append(len(segments) - 1)
        joined = "\n".join(segments) + "\n"
        characters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        break_at = np.cumsum([len(segment) + 1 for segment in segments]) - 1
        starts = self._word_starts(characters, break_at)
        lengths = np.diff(np.append(starts, len(characters)))
        first, count = self._lookup(joined, characters, starts, lengths)

        at = np.searchsorted(starts, break_at)
        breaks = np.array(breaks)
        first[at], count[at] = np.maximum(breaks, 0), breaks >= 0
        ids = self._ids[ragged_indexes(first, count)]
        totals = np.append(0, np.cumsum(count))[at[last_segments] + 1]
        return ids, np.diff(totals, prepend=0)

    @staticmethod
    def _word_starts(characters: np.ndarray, break_at: np.ndarray) -> np.ndarray:
        """Where words begin: runs of letters, numbers or other marks, each with one blank before
        it; English contractions; and the white space left over."""
        kind = _character_classes()[characters]
        kind[break_at] = _BREAK
        start = np.ones(len(kind), dtype=bool)
        start[1:] = kind[1:] != kind[:-1]
        start[break_at] = True

        # White space before a word gives up its last character: a blank joins the word.
        word = np.flatnonzero((kind[1:] < _SPACE) & (kind[:-1] == _SPACE)) + 1
        start[word - 1] = True
        start[word[characters[word - 1] == 0x20]] = False

        mark = np.flatnonzero((characters[:-1] == ord("'")) & start[:-1] & (kind[1:] == _LETTER))
        if len(mark):
            one = characters[mark + 1]
            two = characters[np.minimum(mark + 2, len(characters) - 1)]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.zeros(len(mark), dtype=bool)
            for a, b in ("re", "ve", "ll"):
                long |= (one == ord(a)) & (two == ord(b))
            start[mark[short | long] + 1] = False
            start[mark[short] + 2] = True
            start[mark[long] + 3] = True
        return np.flatnonzero(start)

    def _lookup(self, joined: str, characters: np.ndarray, starts: np.ndarray,
                lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and count, in the table of known words, of each word's ids."""
        keys = segment_hashes(characters, starts, starts + lengths)
        for i in np.flatnonzero(lengths > _LONG_WORD).tolist():
            keys[i] = hash(joined[starts[i]:starts[i] + lengths[i]]) & 0xFFFFFFFFFFFFFFFF
        distinct, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._known) + len(distinct) > _KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != distinct[inside]
        if new.any():
            picked = sample[new]
            ids, counts = self._encode_words(characters, starts[picked], lengths[picked])
            where = at[new]
            begins = np.cumsum(counts) - counts + len(self._ids)
            self._known = np.insert(self._known, where, distinct[new])
            self._start = np.insert(self._start, where, begins)
            self._count = np.insert(self._count, where, counts)
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
            at = np.searchsorted(self._known, distinct)
        return self._start[at][which], self._count[at][which]

    def _encode_words(self, characters: np.ndarray, starts: np.ndarray,
                      lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        picked = characters[ragged_indexes(starts, lengths)]
        text = picked.tobytes().decode("utf-32-le", "surrogatepass")
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        width = 1 + (picked > 0x7F) + (picked > 0x7FF).astype(np.int64) + (picked > 0xFFFF)
        sizes = np.add.reduceat(width, np.cumsum(lengths) - lengths)
        return self._merge(self._of_byte[data], np.repeat(np.arange(len(sizes)), sizes))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], _NO_RANK)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over the symbols of all words; ``word`` numbers each symbol's word."""
        words = int(word[-1]) + 1
        rank = np.full(len(symbols), _NO_RANK)
        pairs = np.flatnonzero(word[1:] == word[:-1])
        rank[pairs] = self._ranks(symbols[pairs], symbols[pairs + 1])
        done_symbols, done_words = [], []
        while len(symbols):
            begins = run_starts(word)
            sizes = np.diff(np.append(begins, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            ended = lowest == _NO_RANK
            if ended.any():
                done_symbols.append(symbols[ended])
                done_words.append(word[ended])
                open_ = ~ended
                symbols, word, rank, lowest = (x[open_] for x in (symbols, word, rank, lowest))
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == lowest)
            # In a run such as "aaa" the pairs overlap: take every other one from its start.
            begins = run_starts(hit - np.arange(len(hit)))
            place = np.arange(len(hit)) - np.repeat(begins, np.diff(np.append(begins, len(hit))))
            hit = hit[place % 2 == 0]
            symbols[hit] = self._merged[rank[hit]]
            stale = np.zeros(len(symbols) + 1, dtype=bool)
            stale[hit] = True
            keep = np.ones(len(symbols), dtype=bool)
            keep[hit + 1] = False
            symbols, word, rank, stale = symbols[keep], word[keep], rank[keep], stale[:-1][keep]
            stale[:-1] |= stale[1:]
            look = np.flatnonzero(stale)
            rank[look] = _NO_RANK
            look = look[look < len(word) - 1]
            look = look[word[look] == word[look + 1]]
            rank[look] = self._ranks(symbols[look], symbols[look + 1])
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=words)

    # -- decoding ---------------------------------------------------------------------------

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of flat ids cut at ``offsets``; unknown ids are left out, and bytes that are not
        UTF-8 become U+FFFD."""
        texts = []
        for rows in slices_by_size(np.diff(offsets), _CHUNK):
            bounds = offsets[rows.start:rows.stop + 1]
            part = ids[bounds[0]:bounds[-1]].astype(np.int64)
            part[(part < 0) | (part >= len(self._spelled))] = len(self._spelled) - 1
            sizes = self._spelled_length[part]
            data = self._spelled_bytes[ragged_indexes(self._spelled_start[part], sizes)].tobytes()
            cuts = np.append(0, np.cumsum(sizes))[bounds - bounds[0]].tolist()
            texts += [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
        return texts


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, loaded once in each Python process."""
    return ByteBpe(path)


def encode_text(text: Column, tokenizer_file: str) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts give an empty array.

    ``tokenizer_file`` is a byte-level BPE file in the JSON format of the ``tokenizers`` library,
    readable under the same path on every executor. Special tokens written out in a text are
    encoded as those tokens; none are added.
    """
    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = load_bpe(tokenizer_file).encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))
    return encode(text)


def decode_ids(ids: Column, tokenizer_file: str) -> Column:
    """Text of an array<int> column of token ids, special tokens included; null gives ''."""
    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = batch.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
        return pa.array(load_bpe(tokenizer_file).decode(flat, offsets), pa.string())
    return decode(ids)
