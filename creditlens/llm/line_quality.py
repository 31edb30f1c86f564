"""Content and boilerplate lines, told apart by a linear-chain conditional random field.

The field is trained on lines of labelled documents: those of good ones
count as content, those of bad ones as boilerplate, and a second fit lets
the first one correct the lines of the bad ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.crf import Chain, decode, fit_chain, scores, stretches
from creditlens.llm.text import NOT_SPACE, Hasher, Words, find_words, map_texts

SYMBOLS = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
_NOT_BREAK = np.array([b != 0x0A for b in range(256)])
_UPPER = np.array([0x41 <= b <= 0x5A for b in range(256)])
_DIGIT = np.array([0x30 <= b <= 0x39 for b in range(256)])
_SHOUT = np.array([chr(b) in "!?" for b in range(256)])
_CLOSING = np.array([chr(b) in ".!?:;\"')" for b in range(256)])
_LETTER_HEAD = np.array([b & 0xC0 != 0x80 for b in range(256)])

LEVELS = 8
SLOTS = 9


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags)])


def _seen_before(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks values that an earlier place of the same text has."""
    order = np.lexsort([hashes, text])
    again = np.zeros(len(order), bool)
    again[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return again


def _level(share: np.ndarray) -> np.ndarray:
    """0 for nothing, then steps up to 1 that are finer near 0."""
    return np.where(share > 0, 1 + np.minimum((np.sqrt(share) * (LEVELS - 1)).astype(int), LEVELS - 2), 0)


class Lines:
    """The lines with at least one word of a slice of texts, and what is known of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words: Words, hasher: Hasher) -> None:
        lines = find_words(data, offsets, _NOT_BREAK)
        n_words = np.diff(np.searchsorted(words.start, np.append(lines.start, len(data))))
        # A word belongs to the last line that begins before it; empty lines have none.
        filled = n_words > 0
        start, end = lines.start[filled], lines.end[filled]
        self.first = np.searchsorted(start, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.n_words = n_words[filled]
        self.again = _seen_before(hasher(data, start, end), self.text)
        size = np.maximum(end - start, 1)
        sums = [_sums(flags[data]) for flags in (SYMBOLS, _UPPER, _DIGIT, _SHOUT)]
        shares = [(total[end] - total[start]) / size for total in sums]
        length = np.minimum(np.log2(self.n_words + 1).astype(int), LEVELS - 1)
        letters = size / self.n_words
        levels = [
            length,
            *(_level(share) for share in shares),
            np.minimum((letters / 3).astype(int), LEVELS - 1),
            self.again.astype(int),
            _CLOSING[data[end - 1]].astype(int) if len(end) else length,
            np.minimum(np.diff(self.first), LEVELS - 1)[self.text],
        ]
        self.features = (np.stack(levels, 1) + np.arange(SLOTS) * LEVELS).astype(np.int16)


def _line_features():
    """Features of the lines to learn from; a leading 1 begins a new stretch."""
    hasher = Hasher()

    def compute(data, offsets):
        lines = Lines(data, offsets, find_words(data, offsets, NOT_SPACE), hasher)
        used, begins = stretches(lines.first)
        rows = np.column_stack([begins, lines.features]).astype(np.int16)[used]
        ends = _sums(used)[lines.first].astype(np.int32) * (SLOTS + 1)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))]

    return compute


def fit_lines(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 4000) -> Chain:
    """Fits the field on at most ``sample`` labelled documents, chosen by their key's hash.

    At most 4,096 lines of each are used. Without labels of both kinds there is nothing to tell
    apart, and every line counts as content.
    """
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("label")).filter("label in (0, 1)")
    known = known.groupBy("key").agg(F.min("label").alias("label")).orderBy(F.xxhash64("key"), "key").limit(sample)
    chosen = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).join(F.broadcast(known), "key")
    rows = map_texts(chosen, "text", ["key", "label"], _line_features, {"features": "array<smallint>"})
    rows = rows.select("row.label", "features").filter(F.size("features") > 0).toPandas()
    if rows["label"].nunique() < 2:
        return Chain(np.tile([0.0, 1.0], (LEVELS * SLOTS, 1)), np.zeros((2, 2)))
    table = np.concatenate(rows["features"].to_numpy()).reshape(-1, SLOTS + 1).astype(int)
    features, first = table[:, 1:], np.append(np.flatnonzero(table[:, 0]), len(table))
    counts = rows["features"].map(len).to_numpy() // (SLOTS + 1)
    good = np.repeat(rows["label"].to_numpy(), counts).astype(int)
    # Taken one by one, the plain lines of bad documents look like content, so they are corrected.
    alone = fit_chain(features, good, np.arange(len(good) + 1), LEVELS * SLOTS, 2)
    corrected = np.where(good == 1, 1, scores(alone, features).argmax(1))
    return fit_chain(features, corrected, first, LEVELS * SLOTS, 2)


def _judge(chain: Chain) -> Callable:
    def prepare():
        hasher = Hasher()

        def compute(data, offsets):
            n = len(offsets) - 1
            words = find_words(data, offsets, NOT_SPACE)
            counts = np.diff(words.first)
            heads = _sums(_LETTER_HEAD[data])
            chars = _sums(heads[words.end] - heads[words.start])
            symbols = _sums(SYMBOLS[data])
            lines = Lines(data, offsets, words, hasher)
            content = decode(chain, scores(chain, lines.features), lines.first)
            return [
                counts,
                chars[words.first[1:]] - chars[words.first[:-1]],
                symbols[offsets[1:]] - symbols[offsets[:-1]],
                np.bincount(lines.text, lines.again, n).astype(np.int64),
                _repeat_words(hasher(data, words.start, words.end), words.first),
                np.bincount(lines.text, lines.n_words * content, n) / np.maximum(counts, 1),
            ]

        return compute

    return prepare


def _repeat_words(hashes: np.ndarray, first: np.ndarray, width: int = 3) -> np.ndarray:
    """Words of each text inside runs of ``width`` words that occur in it at least twice."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(np.arange(len(hashes)) + width <= first[text + 1]) if len(hashes) else np.zeros(0, int)
    value = np.zeros(len(at), np.uint64)
    for step in range(width):
        value = value * np.uint64(Hasher.BASE) + hashes[at + step]
    order = np.lexsort([value, text[at]])
    same = (value[order][1:] == value[order][:-1]) & (text[at[order]][1:] == text[at[order]][:-1])
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    inside = np.zeros(len(hashes), bool)
    for step in range(width):
        inside[at[twice] + step] = True
    sums = _sums(inside)
    return sums[first[1:]] - sums[first[:-1]]


def judge_lines(docs: DataFrame, chain: Chain, keep: list[str], text: str = "text") -> DataFrame:
    """For every row of ``docs``, the columns ``keep`` as ``row``, counts of its text, and ``content_share``.

    ``n_words`` words are separated by ASCII whitespace and have
    ``word_chars`` characters; ``n_symbols`` counts the characters
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words in runs of three that occur
    at least twice. ``content_share`` is the share of words in lines that
    the field marks as content. All are 0 for a null text or one without
    words.
    """
    fields = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "bigint")
    return map_texts(docs, text, keep, _judge(chain), fields | {"content_share": "double"})
