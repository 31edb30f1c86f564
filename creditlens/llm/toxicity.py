"""Toxicity by a factorization machine over hashed terms.

Terms are words and their first letters, so inflected insults share a
term. Besides a weight for each term, the machine learns a short vector
per term; the products of two vectors score pairs, such as an insult next
to the name of a group, that are worse together than apart.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.text import ALPHANUMERIC, LOWER, Hasher, find_words, map_texts

BUCKET_BITS = 20
PREFIXES = (4, 5)
FACTORS = 4


class Machine(NamedTuple):
    number: np.ndarray  # by bucket: the term's row in the weights, or -1
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _terms(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word and prefix."""
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    ends = [words.end, *(np.minimum(words.end, words.start + size) for size in PREFIXES)]
    hashes = hasher(data, np.tile(words.start, len(ends)), np.concatenate(ends))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    return np.tile(text, len(ends)), (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _distinct(text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((text << BUCKET_BITS) | term)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _term_lists():
    hasher = Hasher()

    def compute(data, offsets):
        text, term = _distinct(*_terms(data, offsets, hasher))
        ends = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(term.astype(np.int32)))]

    return compute


def _raw_scores(machine: Machine, text: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each text, and the sum of its terms' vectors."""
    vectors = machine.vectors[term]
    sums = np.stack([np.bincount(text, v, n) for v in vectors.T], 1)
    pairs = (sums**2).sum(1) - np.bincount(text, (vectors**2).sum(1), n)
    return machine.bias + np.bincount(text, machine.weights[term], n) + pairs / 2, sums


def _telling(text: np.ndarray, term: np.ndarray, toxic: np.ndarray, least: float) -> np.ndarray:
    """Buckets whose share of toxic texts is ``least`` standard errors away from that of all texts."""
    size = 1 << BUCKET_BITS
    seen, bad, rate = np.bincount(term, minlength=size), np.bincount(term[toxic[text] == 1], minlength=size), toxic.mean()
    error = np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    return np.flatnonzero((seen >= 3) & (np.abs(bad - seen * rate) >= least * error))


def _fit(text: np.ndarray, term: np.ndarray, toxic: np.ndarray, least: float, steps: int = 400) -> Machine:
    n, telling = len(toxic), _telling(text, term, toxic, least)
    number = np.full(1 << BUCKET_BITS, -1, np.int32)
    number[telling] = np.arange(len(telling))
    known = number[term] >= 0
    text, term = text[known], number[term[known]]
    size = len(telling)
    theta = np.concatenate([[0.0], np.zeros(size), np.random.default_rng(5).normal(0, 0.05, size * FACTORS)])
    # Pairs must earn their say: few labelled texts hold any given one.
    decay = np.concatenate([[0.0], np.full(size, 1e-5), np.full(size * FACTORS, 1e-3)])
    mean, power = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        machine = Machine(number, theta[0], theta[1 : size + 1], theta[size + 1 :].reshape(size, FACTORS))
        raw, sums = _raw_scores(machine, text, term, n)
        miss = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic) / n
        by_term = miss[text]
        pull = [np.bincount(term, by_term * (sums[text, k] - machine.vectors[term, k]), size) for k in range(FACTORS)]
        slope = np.concatenate([[miss.sum()], np.bincount(term, by_term, size), np.stack(pull, 1).ravel()])
        slope += decay * theta
        mean = 0.9 * mean + 0.1 * slope
        power = 0.99 * power + 0.01 * slope**2
        theta = theta - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-10)
    return Machine(number, theta[0], theta[1 : size + 1], theta[size + 1 :].reshape(size, FACTORS))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 6_000, least: float = 4.0
) -> Machine | None:
    """Fits the machine on at most ``sample`` labelled documents, chosen by their key's hash.

    Equal texts count once, as toxic if any of them is. Without labels of both kinds there is nothing
    to learn, and the result is None.
    """
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("label")).filter("label in (0, 1)")
    known = known.groupBy("key").agg(F.max("label").alias("label")).orderBy(F.xxhash64("key"), "key").limit(sample)
    chosen = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).join(F.broadcast(known), "key")
    chosen = chosen.groupBy("text").agg(F.max("label").alias("label"))
    rows = map_texts(chosen, "text", ["label"], _term_lists, {"terms": "array<int>"})
    rows = rows.select("row.label", "terms").toPandas()
    if rows["label"].nunique() < 2:
        return None
    counts = rows["terms"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), counts)
    return _fit(owner, np.concatenate(rows["terms"].to_numpy()), rows["label"].to_numpy(float), least)


def _scorer(machine: Machine | None):
    def prepare():
        hasher = Hasher()

        def compute(data, offsets):
            n = len(offsets) - 1
            if machine is None:
                return [np.zeros(n)]
            text, term = _terms(data, offsets, hasher)
            known = machine.number[term] >= 0
            text, term = _distinct(text[known], term[known])
            raw, _ = _raw_scores(machine, text, machine.number[term], n)
            return [1 / (1 + np.exp(-np.clip(raw, -30, 30)))]

        return compute

    return prepare


def toxicity_scores(docs: DataFrame, machine: Machine | None, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` as ``row``, and ``score``, the chance from 0 to 1 that a text is toxic, for every row of ``docs``.

    Null and empty texts get the score of a text without telling terms. If
    the machine had nothing to learn from, every score is 0.
    """
    return map_texts(docs, text, keep, _scorer(machine), {"score": "double"})
