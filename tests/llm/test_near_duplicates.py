"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from creditlens.llm.components import connected_components
from creditlens.llm.near_duplicates import linked_sets, near_duplicates, without_near_duplicates
from tests.llm.conftest import prose


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _linked(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    edges = spark.createDataFrame([*path, *star, (200, 200), (None, 7), (41, 60)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    nodes = [*range(42), 60, *range(100, 130)]
    assert found == _roots(nodes, [*path, *star, (41, 60)])


def test_linked_sets_follow_chains():
    draw = random.Random(3)
    sets = [set(range(i * 2, i * 2 + 20)) for i in range(12)] + [{500, 501}, {500, 501}, {900}]
    draw.shuffle(sets)
    values = np.concatenate([np.array(sorted(s), np.uint64) for s in sets])
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    found = linked_sets(values, first, 80)
    links = [(i, j) for i in range(len(sets)) for j in range(i) if _linked(sets[i], sets[j])]
    expected = _roots(range(len(sets)), links)
    same = lambda labels: {frozenset(i for i in range(len(sets)) if labels[i] == x) for x in set(labels)}
    assert same(found.tolist()) == same([expected[i] for i in range(len(sets))])


def _corpus():
    """Chains of ever more edited copies, exact copies, and texts with one passage in common."""
    draw, texts = random.Random(7), []
    passage = prose(99, 25)
    for family in range(25):
        words = prose(family, draw.randint(5, 150))
        for _ in range(draw.choice([1, 3, 8])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 40)):
                words[draw.randrange(len(words))] = "edit"
        texts += [" ".join(prose(1000 + family, 40) + passage)] * 2
    draw.shuffle(texts)
    return [(i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("bucket_block", [2, 4096])
def test_groups_equal_those_of_all_pairs(spark, bucket_block):
    rows = _corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: _shingles(text) for i, text in rows}
    expected = _roots(sets, [(i, j) for i in sets for j in range(i) if _linked(sets[i], sets[j])])
    found = {r.doc_id: r for r in near_duplicates(docs, bucket_block=bucket_block).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == expected[i]) for i, r in found.items())
    kept = without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_the_pipeline_compares_runs_of_five_words(spark):
    words = [f"w{i}" for i in range(200)]
    # Five edits leave 82% of the runs of four words in common, but 77% of those of five.
    edited = [f"edit{i}" if i % 40 == 20 else word for i, word in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join([*words[:-1], "end"]))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_odd_rows(spark, odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert by_id[1].component_id == 1 and by_id[1].kept
    assert all(by_id[i].n_shingles == 0 and by_id[i].kept for i in (2, 3, 4))
    assert by_id[7].n_shingles == 1
    # The copy of document 1 without an id belongs to it, the null text without an id is on its own.
    assert sorted((r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is None) == [(0, None, True), (3, 1, False)]
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.filter(F.col("doc_id") == 1).count() == 1 and kept.count() == odd_docs.count() - 2
    assert near_duplicates(no_docs).count() == 0 and without_near_duplicates(no_docs).count() == 0
