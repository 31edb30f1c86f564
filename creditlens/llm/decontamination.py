"""Verbatim benchmark passages in training texts, found with suffix arrays.

Each task sorts the suffixes of its shard of the corpus and looks up every
suffix of every benchmark item in them by binary search. A suffix can only
match if it begins with words that the benchmark uses, so the others are
never sorted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.scratch import saved
from creditlens.llm.text import ALPHANUMERIC, LOWER, Hasher, find_words, map_texts, text_slices

# Bytes of benchmark text that travel to the tasks at a time.
BLOCK_BYTES = 4_000_000
MATCHES = "array<struct<item_id: string, word: bigint, item_word: bigint, words: bigint>>"


class Passages(NamedTuple):
    """Benchmark passages of one block, in the order of their keys."""

    vocabulary: np.ndarray  # word hashes, sorted
    low: np.ndarray  # smallest and largest suffix key that begins with the passage
    high: np.ndarray
    length: np.ndarray  # in words
    item: np.ndarray  # index into item_ids
    at: np.ndarray  # first word within the item
    item_ids: np.ndarray
    shortest: int


def _hashed_words(column: pa.Array, hasher: Hasher):
    for _, _, data, offsets in text_slices(column):
        data = LOWER[data]
        words = find_words(data, offsets, ALPHANUMERIC)
        yield hasher(data, words.start, words.end), words.first


def _suffix_keys(ids: np.ndarray, at: np.ndarray, stop: np.ndarray, window: int, fill: int) -> np.ndarray:
    """The word numbers from ``at`` on as byte strings that sort like the suffixes."""
    steps = at[:, None] + np.arange(window)
    words = np.where(steps < stop[:, None], ids[np.minimum(steps, len(ids) - 1)], fill)
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * window}").ravel()


def _passages(item_ids: list, texts: list, window: int) -> Passages | None:
    hasher, hashes, counts = Hasher(), [], []
    for found, first in _hashed_words(pa.array(texts, pa.string()), hasher):
        hashes.append(found)
        counts.append(np.diff(first))
    hashes, counts = np.concatenate(hashes), np.concatenate(counts)
    if not len(hashes):
        return None
    vocabulary, ids = np.unique(hashes, return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(counts)])
    starts = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    item = np.repeat(np.arange(len(counts)), starts)
    at = np.arange(len(item)) - np.concatenate([[0], np.cumsum(starts)])[item]
    length = np.minimum(counts[item], window)
    place, stop = begin[item] + at, begin[item] + at + length
    low = _suffix_keys(ids + 1, place, stop, window, 0)
    high = _suffix_keys(ids + 1, place, stop, window, 0xFFFFFFFF)
    return Passages(vocabulary, low, high, length, item, at, np.array(item_ids, object), int(length.min()))


def _expand(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begin[i], begin[i] + 1, ... for counts[i] values of each i, joined."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - counts), counts)


def find_passages(hashes: np.ndarray, first: np.ndarray, passages: Passages, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a shard's words where a passage begins, and the index of that passage."""
    ids = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
    ids = np.where(passages.vocabulary[ids] == hashes, ids + 1, 0)
    # Each word's distance to the next one that no passage has, or to its text's end.
    breaks = np.unique(np.concatenate([np.flatnonzero(ids == 0), first[1:]]))
    stop = breaks[np.searchsorted(breaks, np.arange(len(ids)), "right")] if len(ids) else ids
    stop = np.where(ids == 0, np.arange(len(ids)), stop)
    suffixes = np.flatnonzero(stop - np.arange(len(ids)) >= passages.shortest)
    if not len(suffixes):
        return suffixes, suffixes
    keys = _suffix_keys(ids, suffixes, stop[suffixes], window, 0)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    low = np.searchsorted(keys, passages.low, "left")
    counts = np.searchsorted(keys, passages.high, "right") - low
    return suffixes[_expand(low, counts)], np.repeat(np.arange(len(counts)), counts)


def _matches(hashes: np.ndarray, first: np.ndarray, passages: Passages, window: int):
    """The longest verbatim matches, as (text, item, word of the text, word of the item, words)."""
    place, passage = find_passages(hashes, first, passages, window)
    text = np.searchsorted(first, place, "right") - 1
    item, at, length = passages.item[passage], passages.at[passage], passages.length[passage]
    # Matches of one item that follow each other word by word are one longer match.
    order = np.lexsort([place, place - at, item, text])
    text, item, place, at, length = (x[order] for x in (text, item, place, at, length))
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1) | (at[1:] != at[:-1] + 1)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(text))[: len(head)] - 1
    return text[head], item[head], place[head] - first[text[head]], at[head], place[tail] + length[tail] - place[head]


def _finder(passages: Passages | None, window: int):
    def prepare():
        hasher = Hasher()

        def find(data, offsets):
            data = LOWER[data]
            words = find_words(data, offsets, ALPHANUMERIC)
            n = len(offsets) - 1
            if passages is None:
                text = item = word = at = length = np.zeros(0, np.int64)
                ids = np.zeros(0, object)
            else:
                text, item, word, at, length = _matches(hasher(data, words.start, words.end), words.first, passages, window)
                ids = passages.item_ids[item]
            parts = [pa.array(ids, pa.string()), *(pa.array(x, pa.int64()) for x in (word, at, length))]
            rows = pa.StructArray.from_arrays(parts, names=["item_id", "word", "item_word", "words"])
            ends = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
            return np.diff(words.first), pa.ListArray.from_arrays(pa.array(ends), rows)

        return find

    return prepare


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """For every row of ``docs``: the columns ``keep`` as ``row``, ``n_words`` and ``matches``.

    ``matches`` lists the longest verbatim matches of at least ``window``
    words with a benchmark item: item_id (as text), first word in the text
    and in the item, and number of words, all counted from 0. An item with
    fewer words matches as a whole. Words are runs of letters, digits and
    non-ASCII characters, compared with A-Z in lower case. A null or empty
    text has no words and no matches; an item without words matches
    nothing. The benchmark is read in blocks of bounded size, each of
    which passes once over the corpus.
    """
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").cast("string").alias("text"))
    items = items.filter("text <> ''")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_BYTES) + 1
    if blocks > 1:
        items = saved(items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))), "benchmark")
    kept = F.struct(*[F.col(f"`{c}`") for c in keep])
    found = docs.select(kept.alias("row"), F.col(f"`{text}`").alias("text"), F.array().cast(MATCHES).alias("matches"))
    for block in range(blocks):
        rows = (items.filter(F.col("block") == block) if blocks > 1 else items).select("item", "text").collect()
        passages = _passages([r[0] for r in rows], [r[1] for r in rows], window) if rows else None
        carried = ["row", "matches", "text"] if block < blocks - 1 else ["row", "matches"]
        found = map_texts(found, "text", carried, _finder(passages, window), {"n_words": "bigint", "found": MATCHES})
        rest = [F.col(f"row.{c}") for c in carried if c != "matches"]
        found = found.select(*rest, "n_words", F.concat("row.matches", "found").alias("matches"))
    return found


def hit_words(matches: Column) -> Column:
    """How many words of a text lie in at least one of its matches."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(state: Column, match: Column) -> Column:
        end = F.greatest(state["end"], match["word"] + match["words"])
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(state["end"], F.least(match["word"], end))).alias("n"))

    by_word = F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("word"), m["words"].alias("words"))))
    return F.aggregate(by_word, start, add, lambda state: state["n"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has no benchmark match of ``window`` words."""
    found = benchmark_matches(docs, benchmark, docs.columns, text, window=window)
    return found.filter(F.size("matches") == 0).select("row.*")
