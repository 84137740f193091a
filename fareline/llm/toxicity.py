"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word of a sentence as clean or toxic. Its training tokens come from labelled
documents: a word counts as toxic where its document is labelled toxic and the word is found in
toxic documents far more often than chance allows. Forward-backward marginals give the toxic
spans, and the chance that a document holds any toxic word, calibrated on the labels, its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.flat import NOT_ALPHANUMERIC, Words, hashed_words, ragged_indexes
from fareline.llm.learning import bounded_sample, fit_in_task
from fareline.llm.shingles import band_hashes, shingle_sets, signatures

_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
_STRETCH = 256                  # words; longer sentences are worked on in linked stretches of this length


class ToxicityModel(NamedTuple):
    """Log-odds of the tag toxic for each known word, and between neighbouring tags."""

    words: np.ndarray           # sorted hashes
    weights: np.ndarray         # one per word, then that of all other words
    transitions: np.ndarray     # [from, to]; 0 clean, 1 toxic
    calibration: tuple[float, float]


def _sentences(words: Words) -> np.ndarray:
    """Where each sentence begins among the words of a slice, and the end."""
    count = len(words.starts)
    ended = np.cumsum(_SENTENCE_END[words.data], dtype=np.int64)[words.starts]
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    new = np.ones(count, dtype=bool)
    new[1:] = (ended[1:] != ended[:-1]) | (text[1:] != text[:-1])
    return np.append(np.flatnonzero(new), count)


def _emissions(words: np.ndarray, weights: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index into the weights for each word; the last index stands for unknown words."""
    if not len(words):
        return np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, len(words))


def _in_step(begins: np.ndarray, ends: np.ndarray, first: int) -> Iterator[tuple[slice, np.ndarray]]:
    """From word ``first`` on, the next word of every stretch that has one; longest stretches first."""
    lengths = ends - begins
    for step in range(first, int(lengths[0]) if len(lengths) else 0):
        active = slice(np.searchsorted(-lengths, -step, side="left"))
        yield active, begins[active] + step


def _forward(scores: np.ndarray, cuts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Log-odds of the tag toxic at every word, given the words before it in its sentence.

    All sentences advance in step. To keep the steps few, those above ``_STRETCH`` words are cut into
    stretches. What a stretch does to either tag before it is worked out first, then passed along the
    sentence, so the result is that of one unbroken chain.
    """
    (stay, enter), (leave, remain) = transitions

    def move(before: np.ndarray) -> np.ndarray:
        return np.logaddexp(enter, remain + before) - np.logaddexp(stay, leave + before)

    def advance(begins: np.ndarray, ends: np.ndarray) -> None:
        for _, at in _in_step(begins, ends, 1):
            forward[at] += move(forward[at - 1])

    forward = scores.copy()
    pieces = -(-np.diff(cuts) // _STRETCH)
    place = ragged_indexes(np.zeros_like(pieces), pieces)
    begins = np.repeat(cuts[:-1], pieces) + place * _STRETCH
    ends = np.minimum(begins + _STRETCH, np.repeat(cuts[1:], pieces))
    order = np.argsort(begins - ends, kind="stable")
    place, begins, ends = place[order], begins[order], ends[order]
    head = place == 0
    advance(begins[head], ends[head])
    if head.all():
        return forward

    place, begins, ends = place[~head], begins[~head], ends[~head]
    paths = np.full((2, 2, len(begins)), -np.inf)       # [tag before, tag at the end, stretch]
    paths[0, 0] = paths[1, 1] = 0
    for active, at in _in_step(begins, ends, 0):
        clean, toxic = paths[:, 0, active], paths[:, 1, active]
        paths[:, :, active] = np.stack([np.logaddexp(clean + stay, toxic + leave), np.logaddexp(
            clean + enter, toxic + remain) + scores[at]], axis=1)
    last = forward.copy()                               # right at the last word of finished stretches
    by_place = np.argsort(place, kind="stable")
    for own in np.split(by_place, np.flatnonzero(np.diff(place[by_place])) + 1):
        before = last[begins[own] - 1]
        clean, toxic = np.logaddexp(paths[0][:, own], before + paths[1][:, own])
        last[ends[own] - 1] = toxic - clean
    forward[begins] += move(last[begins - 1])
    advance(begins, ends)
    return forward


def _messages(scores: np.ndarray, cuts: np.ndarray,
              transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of the tag toxic at every word; their sum is its marginal."""
    back = _forward(scores[::-1], len(scores) - cuts[::-1], transitions.T)[::-1]
    return _forward(scores, cuts, transitions), back - scores


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit_field(kind: np.ndarray, tags: np.ndarray, cuts: np.ndarray,
               kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with a small penalty: observed minus expected counts, step by step."""
    toxic = np.bincount(kind, tags, minlength=kinds)
    weights = np.log((toxic + 0.1) / (np.bincount(kind, minlength=kinds) - toxic + 0.1))
    transitions = np.zeros((2, 2))
    inner = np.ones(len(kind), dtype=bool)
    inner[cuts[:-1]] = False
    right = np.flatnonzero(inner)
    observed = np.bincount(kind[tags], minlength=kinds)
    moves = np.bincount(2 * tags[right - 1] + tags[right], minlength=4).reshape(2, 2)
    scale = np.bincount(kind, minlength=kinds) + 1.0
    for _ in range(60):
        scores = weights[kind]
        forward, backward = _messages(scores, cuts, transitions)
        expected = np.bincount(kind, _sigmoid(forward + backward), minlength=kinds)
        pair = np.stack([np.stack([transitions[i, j] + i * forward[right - 1]
                                   + j * (scores + backward)[right] for j in (0, 1)])
                         for i in (0, 1)])
        pair = np.exp(pair - pair.max(axis=(0, 1)))
        expected_moves = (pair / pair.sum(axis=(0, 1))).sum(axis=2)
        weights += 2 * (observed - expected - 0.01 * weights) / scale
        transitions += 2 * (moves - expected_moves - 0.01 * transitions) / (len(right) + 1)
    return weights, transitions


def _toxic_words(hashes: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words whose share of toxic documents is too high for chance (G-test over all words)."""
    order = np.lexsort((text, hashes))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    words, which = np.unique(hashes[new], return_inverse=True)
    inside = np.bincount(which, toxic[text[new]], minlength=len(words))
    total = np.bincount(which, minlength=len(words))
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        score = 2 * (np.nan_to_num(inside * np.log(inside / total / share))
                     + np.nan_to_num((total - inside) * np.log((1 - inside / total) / (1 - share))))
    return words[(score > 2 * np.log(max((total > 2).sum(), 1)) + 4) & (inside > total * share)]


def _without_copies(texts: pa.Array) -> np.ndarray:
    """True for texts that resemble no earlier one; copies would make chance words look telling."""
    minima = np.concatenate([signatures(hashes, offsets, 128)
                             for _, hashes, offsets in shingle_sets(texts)])
    new = np.ones(len(minima), dtype=bool)
    for band in band_hashes(minima, 2).T:
        first = np.zeros(len(band), dtype=bool)
        first[np.unique(band, return_index=True)[1]] = True
        new &= first
    return new


def _telling_sentences(cuts: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Sentences with a known word, and as many others from the whole sample."""
    telling = np.add.reduceat(known, cuts[:-1]) > 0
    others = np.flatnonzero(~telling)
    telling[others[::max(1, len(others) // (telling.sum() + 1000))]] = True
    return np.flatnonzero(telling)


def _any_toxic(chance: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log-odds that a text has at least one toxic word, from the marginals of its words."""
    none = np.diff(np.append(0, np.cumsum(np.log1p(-np.minimum(chance, 1 - 1e-12))))[offsets])
    return np.log(np.expm1(np.clip(-none, 1e-9, 30)))


def _calibrate(odds: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and shift of a logistic fit, moved from the sample's share of toxic to ``prior``."""
    rows = np.stack([odds, np.ones(len(odds))])
    line = np.zeros(2)
    for _ in range(50):
        guess = _sigmoid(line @ rows)
        curve = (rows * (guess * (1 - guess) + 1e-6)) @ rows.T + np.diag([1.0, 1e-3])
        line += np.linalg.solve(curve, rows @ (toxic - guess) - [line[0], 1e-3 * line[1]])
    logit = np.log(np.clip([prior, toxic.mean()], 1e-6, 1 - 1e-6) /
                   (1 - np.clip([prior, toxic.mean()], 1e-6, 1 - 1e-6)))
    return max(float(line[0]), 0.0), float(line[1] + logit[0] - logit[1])


def _fit_model(table: pa.Table, share: float) -> ToxicityModel:
    """Fit on texts with their labels, where ``share`` of all labels say toxic."""
    rows = table.filter(pa.array(_without_copies(table["text"].combine_chunks()))) if len(
        table) else table
    toxic = np.array(rows["toxic"].to_pylist(), dtype=np.float64)
    if not 0 < toxic.sum() < len(toxic):
        empty = np.zeros(0, np.uint64)
        return ToxicityModel(empty, np.full(1, -20.0), np.zeros((2, 2)),
                             (0.0, 20.0 if toxic.any() else -20.0))
    slices = list(hashed_words(rows["text"].combine_chunks(), NOT_ALPHANUMERIC))
    hashes = np.concatenate([words.hashes for words in slices])
    lengths = np.concatenate([np.diff(words.offsets) for words in slices])
    text = np.repeat(np.arange(len(toxic)), lengths)
    begins = np.cumsum([0, *(len(words.hashes) for words in slices)])
    cuts = np.concatenate([_sentences(words)[:-1] + begin
                           for words, begin in zip(slices, begins)] + [begins[-1:]])
    known = _toxic_words(hashes, text, toxic)
    kind = _emissions(known, known, hashes)
    tags = (kind < len(known)) & (toxic[text] > 0)
    chosen = _telling_sentences(cuts, kind < len(known))
    sizes = np.diff(cuts)[chosen]
    words = ragged_indexes(cuts[chosen], sizes)
    weights, transitions = _fit_field(kind[words], tags[words], np.append(0, np.cumsum(sizes)),
                                      len(known) + 1)

    forward, backward = _messages(weights[kind], cuts, transitions)
    odds = _any_toxic(_sigmoid(forward + backward), np.append(0, np.cumsum(lengths)))
    return ToxicityModel(known, weights, transitions, _calibrate(odds, toxic, share))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 2000) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Fits on about ``per_label`` labelled documents of each kind, read whole by one task, however large
    the tables are. Null labels and texts take no part.
    """
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null")
    counts = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    chosen = bounded_sample(labels, "toxic", per_label)
    sample = documents.where("text is not null").select("doc_id", "text").join(
        F.broadcast(chosen), "doc_id").select("text", "toxic")
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_in_task(sample, lambda table: _fit_model(table, share))


def _spans(words: Words, chance: np.ndarray) -> Iterator[list[tuple[int, int]]]:
    """Character positions of the words that are toxic rather than not, text by text."""
    found = np.flatnonzero(chance >= 0.5)
    characters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    base = characters[words.bounds]
    cuts = np.searchsorted(found, words.offsets)
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        own = found[a:b]
        yield list(zip((characters[words.starts[own]] - base[i]).tolist(),
                       (characters[words.ends[own]] - base[i]).tolist()))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans`` (start and end of each toxic word).

    Positions count characters from 0, the end is exclusive. A text without words, or null, has
    the score of a text in which nothing toxic was found.
    """
    slope, shift = model.calibration

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def tag(texts: pa.Array) -> pa.Array:
        scores, spans = [np.zeros(0)], []
        for words in hashed_words(texts, NOT_ALPHANUMERIC):
            kind = _emissions(model.words, model.weights, words.hashes)
            forward, backward = _messages(model.weights[kind], _sentences(words),
                                          model.transitions)
            chance = _sigmoid(forward + backward)
            scores.append(_sigmoid(slope * _any_toxic(chance, words.offsets) + shift))
            spans += [[{"start": a, "end": b} for a, b in own] for own in _spans(words, chance)]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)),
                                           pa.array(spans, kind)], names=["score", "spans"])
    return tag(text)
