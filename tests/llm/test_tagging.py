"""The chain behind toxic spans, against plain versions of it."""

from itertools import product

import numpy as np
import pytest

from fareline.llm.toxicity import _messages, _sigmoid

TRANSITIONS = np.array([[0.3, -1.2], [-0.4, 1.1]])


def chain_marginals(scores):
    """Chance of the tag toxic at each word, one word after the other over a whole sentence."""
    moves = np.exp(TRANSITIONS)
    words = np.stack([np.ones(len(scores)), np.exp(scores)], axis=1)
    ahead, back = words.copy(), np.ones_like(words)
    for i in range(1, len(scores)):
        ahead[i] *= ahead[i - 1] @ moves
        ahead[i] /= ahead[i].sum()
    for i in range(len(scores) - 2, -1, -1):
        back[i] = moves @ (words[i + 1] * back[i + 1])
        back[i] /= back[i].sum()
    return (ahead * back)[:, 1] / (ahead * back).sum(axis=1)


def marginals(scores, cuts):
    return _sigmoid(sum(_messages(scores, np.array(cuts), TRANSITIONS)))


def test_marginals_equal_all_taggings():
    scores = np.random.default_rng(1).normal(size=9)
    weight = np.zeros((2, 9))
    for tags in product((0, 1), repeat=9):
        total = np.exp(scores @ tags + sum(TRANSITIONS[a, b] for a, b in zip(tags, tags[1:])))
        weight[tags, range(9)] += total
    assert marginals(scores, [0, 9]) == pytest.approx(weight[1] / weight.sum(axis=0))


def test_long_sentences_are_one_unbroken_chain():
    lengths = [3, 300, 256, 1, 257, 2000, 40, 512, 513]
    cuts = np.cumsum([0, *lengths])
    scores = np.random.default_rng(2).normal(scale=3, size=cuts[-1])
    expected = np.concatenate([chain_marginals(scores[a:b]) for a, b in zip(cuts, cuts[1:])])
    assert marginals(scores, cuts) == pytest.approx(expected, abs=1e-9)


def test_no_words_give_no_marginals():
    assert len(marginals(np.zeros(0), [0])) == 0
