"""Language identification in two steps: the family first, then the language within it.

Closely related languages share most of their letter sequences, so one classifier for all of them
is dominated by the easy distinctions. Here one-versus-one linear support vector machines first
choose the family, and others, trained on that family alone, choose the language.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.flat import evaluated_once, slices_by_size, text_bytes
from fareline.llm.learning import bounded_sample, fit_in_task, fit_linear_svm

#: Languages by family (ISO 639-1); a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "celtic": "ga gd cy br",
    "turkic": "tr az kk uz ky",
    "indic": "hi ur bn mr ne pa gu",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_BUCKETS = 4096


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of texts, and the offsets of each text's.

    A-Z count as a-z, and every run of ASCII marks, digits and blanks as one blank.
    """
    symbol = np.arange(256, dtype=np.uint8)
    symbol[ord("A"):ord("Z") + 1] += 32
    symbol[[b for b in range(128) if not chr(b).isalpha()]] = 0
    text = symbol[data]
    keep = np.ones(len(text), dtype=bool)
    keep[1:] = (text[1:] != 0) | (text[:-1] != 0)
    offsets = np.append(0, np.cumsum(keep))[bounds]
    text = np.concatenate([text[keep], np.zeros(2, np.uint8)]).astype(np.uint16)
    mixed = text[:-2] * np.uint16(40503) + text[1:-1] * np.uint16(30011) + text[2:] * np.uint16(7019)
    return mixed >> np.uint16(4), offsets


def _features(texts: pa.Array) -> np.ndarray:
    """Share of each trigram bucket in each text, scaled to unit length."""
    data, bounds = text_bytes(texts)
    grams, offsets = _trigrams(data, bounds)
    counts = np.stack([np.bincount(grams[a:b], minlength=_BUCKETS)
                       for a, b in zip(offsets, offsets[1:])]).astype(np.float32)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


class Choice(NamedTuple):
    """One-versus-one votes between the options; column ``i`` decides between ``pairs[i]``."""

    options: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray


def _fit_choice(features: np.ndarray, labels: np.ndarray) -> Choice:
    options = sorted(set(labels))
    pairs = list(combinations(range(len(options)), 2))
    weights = np.zeros((features.shape[1] + 1, len(pairs)), np.float32)
    for i, (a, b) in enumerate(pairs):
        own = (labels == options[a]) | (labels == options[b])
        weights[:, i] = fit_linear_svm(features[own], labels[own] == options[a])
    return Choice(options, pairs, weights)


def _decide(choice: Choice, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The option with most votes, ties broken by total margin, and its smallest own margin."""
    votes = np.zeros((len(margins), len(choice.options)))
    least = np.full(votes.shape, np.inf)
    for i, (a, b) in enumerate(choice.pairs):
        bounded = np.tanh(margins[:, i])
        votes[:, a] += (bounded > 0) + 1e-3 * bounded
        votes[:, b] += (bounded <= 0) - 1e-3 * bounded
        least[:, a] = np.minimum(least[:, a], margins[:, i])
        least[:, b] = np.minimum(least[:, b], -margins[:, i])
    best = votes.argmax(axis=1)
    return best, least[np.arange(len(best)), best]


class LanguageModel(NamedTuple):
    family: Choice
    languages: list[Choice]     # in the order of ``family.options``


def _fit_model(table: pa.Table) -> LanguageModel:
    labels = np.array(table["lang"].to_pylist(), dtype=object)
    features = table["features"].combine_chunks()
    features = np.frombuffer(features.buffers()[2] or b"", np.float32, len(features) * _BUCKETS)
    features = features.reshape(-1, _BUCKETS)
    families = np.array([_FAMILY_OF.get(label, label) for label in labels], dtype=object)
    family = _fit_choice(features, families)
    return LanguageModel(family, [_fit_choice(features[families == f], labels[families == f])
                                  for f in family.options])


def fit_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``.

    Fits on about ``per_language`` whole texts of each language, whatever the size of the table. One task
    gathers their trigram shares. Rows where either column is null take no part.
    """
    @F.arrow_udf("binary")
    def share(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in _features(texts)], pa.binary())

    rows = bounded_sample(labelled.select("text", "lang").where("text is not null"), "lang",
                          per_language)
    return fit_in_task(rows.select("lang", share("text").alias("features")), _fit_model)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A text that is null or has no letter gives ``und`` with score 0. If the model has seen no language,
    all others give null with score 0.
    """
    choices = [model.family, *model.languages]
    weights = np.concatenate([choice.weights for choice in choices], axis=1)
    cuts = np.cumsum([0, *(len(choice.pairs) for choice in choices)])

    @evaluated_once
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        names, scores = [], []
        for rows in slices_by_size(np.diff(offsets), 1 << 19):
            bounds = offsets[rows.start:rows.stop + 1]
            grams, cut = _trigrams(data[bounds[0]:bounds[-1]], bounds - bounds[0])
            margins = np.empty((len(bounds) - 1, weights.shape[1]))
            lengths = np.array([np.linalg.norm(np.bincount(grams[a:b]))
                                for a, b in zip(cut, cut[1:])])
            for i in range(weights.shape[1]):
                sums = np.append(0, np.cumsum(weights[grams, i], dtype=np.float64))[cut]
                margins[:, i] = np.diff(sums) / np.maximum(lengths, 1) + weights[-1, i]
            family, margin = _decide(choices[0], margins[:, :cuts[1]])
            found = np.empty(len(family), dtype=object)
            for f, languages in enumerate(model.languages):
                own = np.flatnonzero(family == f)
                chosen, closer = _decide(languages, margins[own, cuts[f + 1]:cuts[f + 2]])
                margin[own] = np.minimum(margin[own], closer)
                found[own] = np.array(languages.options, dtype=object)[chosen]
            names += found.tolist()
            scores.append(1 / (1 + np.exp(-3 * np.clip(margin, -10, 10))))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
            names=["lang_pred", "score"])

    def unsure(name: str | None) -> Column:
        return F.struct(F.lit(name).cast("string").alias("lang_pred"), F.lit(0.0).alias("score"))

    found = predict(text) if model.family.options else unsure(None)
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unsure("und"))
