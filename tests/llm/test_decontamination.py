"""Benchmark matches against a search for every passage."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from creditlens.llm import decontamination
from creditlens.llm.decontamination import benchmark_matches, hit_words, without_benchmark
from tests.llm.conftest import prose

ITEMS = [(1, " ".join(prose(50, 30))), (2, "Short item"), (3, None), (4, " .. "), (None, " ".join(prose(51, 12))), (5, " ".join(prose(50, 30)[8:25]))]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        passage = _words(passage)
        size = min(10, len(passage))
        for i in range(len(passage) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == passage[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(None if item is None else str(item))
    return len(words), len(hit), found


def _corpus():
    draw, rows = random.Random(5), []
    for i in range(60):
        words = prose(i, draw.randint(0, 80))
        for _ in range(draw.choice([0, 1, 2])):
            source = _words(draw.choice([t for _, t in ITEMS if t]))
            a = draw.randint(0, max(0, len(source) - 9))
            at = draw.randint(0, len(words))
            words[at:at] = source[a : a + draw.randint(8, 25)]
        rows.append((i, ", ".join(words).title() if i % 3 else " ".join(words)))
    return rows


def _check(spark):
    rows = _corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = benchmark_matches(docs, items, ["doc_id"]).withColumn("hit", hit_words(F.col("matches"))).collect()
    for r in found:
        text = dict(rows)[r.row.doc_id]
        assert (r.n_words, r.hit, {m.item_id for m in r.matches}) == _expected(text, ITEMS), text
        for m in r.matches:
            if m.item_id:
                passage = _words(dict(ITEMS)[int(m.item_id)])[m.item_word : m.item_word + m.words]
                assert _words(text)[m.word : m.word + m.words] == passage
    assert {r.doc_id for r in without_benchmark(docs, items).collect()} == {r.row.doc_id for r in found if r.hit == 0}


def test_matches_equal_a_plain_search(spark):
    _check(spark)


def test_a_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 150)
    _check(spark)


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "two three"), (2, "")], "item_id long, text string")
    found = benchmark_matches(odd_docs, items, ["doc_id"]).collect()
    assert len(found) == odd_docs.count() and sum(len(r.matches) for r in found) == 3
    kept = without_benchmark(odd_docs, items)
    assert kept.columns == odd_docs.columns and kept.count() == len(found) - 3
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert without_benchmark(odd_docs, nothing).count() == len(found)
    assert without_benchmark(no_docs, items).count() == 0
