"""Linear-chain conditional random fields over many short or long sequences at once.

An item is described by one feature number per slot. The score of a
labelled sequence is the sum of its items' feature weights and of the
weights of neighbouring labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    weights: np.ndarray  # features x labels
    moves: np.ndarray  # label x next label


def scores(chain: Chain, features: np.ndarray) -> np.ndarray:
    """The items' own scores, items x labels."""
    out = np.zeros((len(features), chain.weights.shape[1]))
    for slot in range(features.shape[1]):
        out += chain.weights[features[:, slot]]
    return out


def stretches(first: np.ndarray, length: int = 256, most: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Which items to learn from, and which of them begin a stretch.

    Sequences are cut into stretches of ``length`` items. Of each sequence
    at most ``most`` stretches are used, evenly spread, so that one very long
    text neither slows the fit down nor outweighs the others.
    """
    lengths = np.diff(first)
    place = np.arange(first[-1]) - np.repeat(first[:-1], lengths)
    every = np.maximum(-(-lengths // (length * most)), 1)
    return place // length % np.repeat(every, lengths) == 0, place % length == 0


def _padded(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Item numbers by place and sequence, longest first, and how many sequences reach each place."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    places = np.arange(lengths.max(initial=0))
    reach = np.searchsorted(-lengths[order], -places, "left")
    return first[:-1][order], reach


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(1)
    return top + np.log(np.exp(x - top[:, None]).sum(1))


def fit_chain(features: np.ndarray, labels: np.ndarray, first: np.ndarray, n_features: int, n_labels: int, steps: int = 150, decay: float = 0.02) -> Chain:
    """Weights that make the given labels likely, by Adam on the whole regularized likelihood.

    Sequence i has the items first[i] up to first[i + 1].
    """
    begin, reach = _padded(first)
    n, size = len(labels), n_features * n_labels
    theta = np.zeros(size + n_labels**2)
    mean, power = np.zeros_like(theta), np.zeros_like(theta)
    joined = np.ones(n, bool)
    joined[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(joined)
    observed = np.zeros_like(theta)
    for slot in range(features.shape[1]):
        observed[:size] += np.bincount(features[:, slot] * n_labels + labels, minlength=size)
    observed[size:] = np.bincount(labels[at - 1] * n_labels + labels[at], minlength=n_labels**2)
    for step in range(1, steps + 1):
        chain = Chain(theta[:size].reshape(n_features, n_labels), theta[size:].reshape(n_labels, n_labels))
        own = scores(chain, features)
        ahead, back = np.zeros_like(own), np.zeros_like(own)
        for place, k in enumerate(reach):
            now = begin[:k] + place
            ahead[now] = own[now]
            if place:
                ahead[now] += np.stack([_log_sum(ahead[now - 1] + chain.moves[:, y]) for y in range(n_labels)], 1)
        for place in range(len(reach) - 2, -1, -1):
            now = begin[: reach[place + 1]] + place
            after = own[now + 1] + back[now + 1]
            back[now] = np.stack([_log_sum(after + chain.moves[y]) for y in range(n_labels)], 1)
        whole = _log_sum(ahead + back)
        share = np.exp(ahead + back - whole[:, None])
        expected = np.zeros_like(theta)
        for y in range(n_labels):
            for slot in range(features.shape[1]):
                expected[y:size:n_labels] += np.bincount(features[:, slot], share[:, y], n_features)
            for z in range(n_labels):
                pair = ahead[at - 1, y] + chain.moves[y, z] + own[at, z] + back[at, z] - whole[at]
                expected[size + y * n_labels + z] = np.exp(pair).sum()
        slope = (observed - expected) / max(n, 1) - decay / max(n, 1) * theta
        mean = 0.9 * mean + 0.1 * slope
        power = 0.99 * power + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return Chain(theta[:size].reshape(n_features, n_labels), theta[size:].reshape(n_labels, n_labels))


def decode(chain: Chain, own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best labels by Viterbi's algorithm; ``own`` are the items' scores.

    An item whose best label leads by more than its neighbours' moves can
    ever make up for has that label on every best path. It cuts its
    sequence in two, so only the stretches between such items are searched.
    """
    labels = own.argmax(1)
    ordered = np.sort(own, 1)
    sure = ordered[:, -1] - ordered[:, -2] > 2 * np.ptp(chain.moves)
    heads = np.zeros(len(own), bool)
    heads[first[:-1][np.diff(first) > 0]] = True
    open_items = np.flatnonzero(~sure)
    if not len(open_items):
        return labels
    new = np.ones(len(open_items), bool)
    new[1:] = (np.diff(open_items) > 1) | heads[open_items[1:]]
    starts = np.flatnonzero(new)
    bounds = np.append(starts, len(open_items))
    best = own[open_items]
    # The sure neighbours on both sides have their say through the moves.
    left = starts[~heads[open_items[starts]]]
    best[left] += chain.moves[labels[open_items[left] - 1]]
    last = bounds[1:] - 1
    last = last[open_items[last] + 1 < len(own)]
    last = last[~heads[open_items[last] + 1]]
    best[last] += chain.moves[:, labels[open_items[last] + 1]].T
    begin, reach = _padded(bounds)
    came = np.zeros(best.shape, np.int8)
    for place, k in enumerate(reach[1:], 1):
        now = begin[:k] + place
        paths = best[now - 1][:, :, None] + chain.moves
        came[now] = paths.argmax(1)
        best[now] += paths.max(1)
    found = best.argmax(1)
    for place in range(len(reach) - 1, 0, -1):
        now = begin[: reach[place]] + place
        found[now - 1] = came[now, found[now]]
    labels[open_items] = found
    return labels
