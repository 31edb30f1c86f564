"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that learns from them.

The field tags each token as the beginning or inside of a secret, or as
outside, by its shape, its neighbours and the kind of text around it. It
never sees the patterns, so it also finds secrets that have no known form.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.crf import Chain, decode, fit_chain, scores, stretches
from creditlens.llm.scratch import saved
from creditlens.llm.text import LOWER, Hasher, find_words, map_texts

# Kinds in the order in which spans with the same start are listed. What the
# field alone finds has the last one.
KINDS = ("assign", "access", "hex", "learned")
_NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_ASSIGN = re.compile(_NAMED + "([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Texts with a match of any kind, for Spark's own search.
_ANY = rf"{_NAMED}[A-Za-z0-9+/_.=-]{{12}}|AKIA[A-Z0-9]{{14}}|[0-9a-f]{{16}}"
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"

_TOKEN = np.array([not (b <= 0x20 or chr(b) in "=:\"',;()[]{}<>|") for b in range(256)])
_CLASS = np.array([1 if 0x61 <= b <= 0x7A or b >= 0x80 else 2 if 0x41 <= b <= 0x5A else 4 if 0x30 <= b <= 0x39 else 8 for b in range(256)])
_HEX_DIGIT = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x66 for b in range(256)])
_BEFORE = np.array([" \n=:\"'".find(chr(b)) + 1 for b in range(256)])
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
WORD_BUCKETS = 512
# Values of each slot: length, classes, share of digits, of hex digits and of
# class changes, character before, classes of both neighbours, word before,
# and share of odd characters in the text.
SLOTS = (12, 16, 8, 8, 8, 8, 16, 16, WORD_BUCKETS, 8)
_OFFSETS = np.concatenate([[0], np.cumsum(SLOTS)])


def known_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of each pattern match, kinds by number."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m.start(1)) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


class Tokens:
    """The tokens of a slice of texts and the features of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> None:
        tokens = find_words(data, offsets, _TOKEN)
        self.start, self.end, self.first = tokens
        size = self.end - self.start
        kind = _CLASS[data]
        changes = np.zeros(len(data), bool)
        changes[1:] = kind[1:] != kind[:-1]

        def count(flags: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags)])
            return sums[self.end] - sums[self.start]

        counts = [count(kind == c) for c in (1, 2, 4, 8)]
        self.has_digit = counts[2] > 0
        shape = sum((n > 0).astype(int) << i for i, n in enumerate(counts))
        edge = np.zeros(len(shape) + 2, int)
        edge[1:-1] = shape
        inner = np.ones(len(shape), bool)
        inner[self.first[:-1][np.diff(self.first) > 0]] = False
        words = hasher(LOWER[data], self.start, self.end) % np.uint64(WORD_BUCKETS)
        odd = np.concatenate([[0], np.cumsum(kind >= 4)])
        odd = (odd[offsets[1:]] - odd[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        levels = [
            np.minimum((2 * np.log2(np.maximum(size, 1))).astype(int), 11),
            shape,
            *(np.minimum(8 * n // np.maximum(size, 1), 7) for n in (counts[2], count(_HEX_DIGIT[data]), count(changes))),
            np.where(self.start > offsets[text], _BEFORE[data[self.start - 1]], 7) if len(text) else text,
            np.where(inner, edge[:-2], 0),
            np.where(np.append(inner[1:], False), edge[2:], 0),
            np.where(inner, np.roll(words, 1), 0).astype(int),
            np.minimum((16 * odd).astype(int), 7)[text],
        ]
        self.features = np.stack(levels, 1) + _OFFSETS[:-1]


def _texts(data: np.ndarray, offsets: np.ndarray):
    joined = data.tobytes()
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield joined[lo:hi].decode("utf-8", "replace")


def _characters(data: np.ndarray) -> np.ndarray:
    """For each byte position, the characters before it."""
    return np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])


def _examples():
    """Features and tags of the tokens near numbers and known secrets; a leading 1 begins a new stretch."""
    hasher = Hasher()

    def compute(data, offsets):
        tokens, chars = Tokens(data, offsets, hasher), _characters(data)
        tags = np.zeros(len(tokens.start), int)
        for i, text in enumerate(_texts(data, offsets)):
            lo, hi = tokens.first[i], tokens.first[i + 1]
            starts = chars[tokens.start[lo:hi]] - chars[offsets[i]]
            for _, _, end, begin in known_secrets(text):
                a, b = lo + np.searchsorted(starts, [begin, end])
                a = max(lo, a - 1) if a == b else a
                tags[a:b] = INSIDE
                tags[a : a + 1] = BEGIN
        near = np.flatnonzero(tokens.has_digit | (tags > 0))
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(tokens.first))
        near = np.unique(np.clip(near[:, None] + np.arange(-5, 6), 0, max(len(tags) - 1, 0)))
        new = np.ones(len(near), bool)
        new[1:] = (np.diff(near) > 1) | (np.diff(text[near]) > 0)
        first = np.searchsorted(text[near], np.arange(len(offsets)))
        used, begins = stretches(first)
        rows = np.column_stack([new | begins, tags[near], tokens.features[near]]).astype(np.int16)[used]
        ends = np.concatenate([[0], np.cumsum(used)])[first].astype(np.int32) * rows.shape[1]
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))]

    return compute


def fit_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 20_000) -> Chain | None:
    """Fits the field to the pattern matches in at most ``sample`` documents; None without any match.

    Half of them are documents with a match, however rare those are, and
    half are others, both chosen by their key's hash. At most 4,096 tokens
    of each are used.
    """
    has = F.coalesce(F.col(f"`{text}`").cast("string").rlike(_ANY), F.lit(False))
    keys = saved(docs.select(F.col(f"`{key}`").alias("key"), has.alias("has")).groupBy("key").agg(F.max("has").alias("has")), "secret-keys")
    order = [F.xxhash64("key"), "key"]
    chosen = keys.filter("has").orderBy(*order).limit(sample // 2).union(keys.filter("not has").orderBy(*order).limit(sample // 2)).select("key")
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).join(F.broadcast(chosen), "key")
    rows = map_texts(texts, "text", ["key"], _examples, {"tokens": "array<smallint>"}).select("tokens")
    found = [np.asarray(t) for t in rows.filter(F.size("tokens") > 0).toPandas()["tokens"]]
    table = np.concatenate(found).reshape(-1, 2 + len(SLOTS)).astype(int) if found else np.zeros((0, 2), int)
    if not table[:, 1].any():
        return None
    first = np.append(np.flatnonzero(table[:, 0]), len(table))
    return fit_chain(table[:, 2:], table[:, 1], first, int(_OFFSETS[-1]), 3)


def _apart(spans: list[tuple[int, int, int, int]], known: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The spans that touch no known one; ``known`` is ordered by start."""
    if not known or not spans:
        return spans
    starts, ends = np.array([k[0] for k in known]), np.maximum.accumulate([k[2] for k in known])
    before = np.searchsorted(starts, [x[2] for x in spans])
    return [x for x, n in zip(spans, before) if n == 0 or ends[n - 1] <= x[0]]


def _finder(chain: Chain | None):
    def prepare():
        hasher = Hasher()

        def compute(data, offsets):
            spans, chars = [], _characters(data)
            learned: list[list[tuple[int, int, int, int]]] = [[] for _ in offsets[1:]]
            if chain is not None:
                tokens = Tokens(data, offsets, hasher)
                tags = decode(chain, scores(chain, tokens.features), tokens.first)
                inside = np.flatnonzero(tags != OUTSIDE)
                text = np.searchsorted(tokens.first, inside, "right") - 1
                new = np.ones(len(inside), bool)
                new[1:] = (np.diff(inside) > 1) | (np.diff(text) > 0) | (tags[inside[1:]] == BEGIN)
                heads = np.flatnonzero(new)
                tails = np.append(heads[1:], len(inside))[: len(heads)] - 1
                for i, a, b in zip(text[heads], tokens.start[inside[heads]], tokens.end[inside[tails]]):
                    learned[i].append((int(chars[a] - chars[offsets[i]]), 3, int(chars[b] - chars[offsets[i]]), 0))
            for known, more in zip(map(known_secrets, _texts(data, offsets)), learned):
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b, _ in sorted(known + _apart(more, known))])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            return [pa.array(spans, kind)]

        return compute

    return prepare


def find_secrets(docs: DataFrame, chain: Chain | None, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` as ``row``, and ``spans``, the secrets in a text, for every row of ``docs``.

    A span has a kind and its first character and end, counted from 0 with
    the end exclusive. Spans are ordered by start, then as in ``KINDS``.
    ``learned`` ones come from the field and touch no pattern match. A
    null or empty text has no spans.
    """
    return map_texts(docs, text, keep, _finder(chain), {"spans": SPANS})
