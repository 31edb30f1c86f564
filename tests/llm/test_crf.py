"""The random field against sums and maxima over all labellings."""

from __future__ import annotations

import itertools

import numpy as np

from creditlens.llm.crf import Chain, decode, fit_chain, scores, stretches


def _score(own, moves, labels):
    return sum(own[i, y] for i, y in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))


def test_decoding_finds_the_best_labelling():
    draw = np.random.default_rng(0)
    for _ in range(60):
        kinds = int(draw.integers(2, 4))
        first = np.concatenate([[0], np.cumsum(draw.integers(0, 7, 5))])
        own, moves = draw.normal(0, 3, (first[-1], kinds)), draw.normal(0, 1, (kinds, kinds))
        found = decode(Chain(np.zeros((1, kinds)), moves), own, first)
        for lo, hi in zip(first, first[1:]):
            if hi > lo:
                best = max(itertools.product(range(kinds), repeat=int(hi - lo)), key=lambda y: _score(own[lo:hi], moves, y))
                assert tuple(found[lo:hi]) == best


def test_fitted_weights_make_expected_counts_equal_the_observed_ones():
    draw = np.random.default_rng(1)
    first = np.array([0, 3, 3, 7, 11, 15, 18])
    features, labels = draw.integers(0, 3, (18, 1)), draw.integers(0, 2, 18)
    chain = fit_chain(features, labels, first, 3, 2, steps=3000, decay=0.0)
    own = scores(chain, features)
    expected = np.zeros((2, 2))
    for lo, hi in zip(first, first[1:]):
        ways = list(itertools.product(range(2), repeat=int(hi - lo)))
        weights = np.exp([_score(own[lo:hi], chain.moves, y) for y in ways])
        for way, weight in zip(ways, weights / weights.sum()):
            for a, b in zip(way, way[1:]):
                expected[a, b] += weight
    observed = np.zeros((2, 2))
    for lo, hi in zip(first, first[1:]):
        for a, b in zip(labels[lo : hi - 1], labels[lo + 1 : hi]):
            observed[a, b] += 1
    assert np.allclose(expected, observed, atol=0.05)


def test_stretches_spread_over_long_sequences():
    used, begins = stretches(np.array([0, 3, 3, 23]), length=2, most=3)
    assert np.flatnonzero(used).tolist() == [0, 1, 2, 3, 4, 11, 12, 19, 20]
    assert np.flatnonzero(used & begins).tolist() == [0, 2, 3, 11, 19]
