"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from creditlens.llm.spelling import one_letter_apart, spelling_variants, word_counts


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _words(seed, count, letters="abé", sizes=(7, 8, 9, 14, 15)):
    """Words made up for the test, over few letters, so that many are close."""
    draw = random.Random(seed)
    return sorted({"".join(draw.choice(letters) for _ in range(draw.choice(sizes))) for _ in range(count)} | {"a" * n for n in range(7, 12)})


def _expected(texts, shortest=7, least=2, times=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = [run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= shortest and n >= least}
    near = {w: sorted((-m, v) for v, m in counts.items() if _near(w, v)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= times * n else None for w, n in counts.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_pairs_one_letter_apart():
    for words in (_words(1, 300), ["a"], ["ab", "ba", "b", "a", "abc", "bc", "xabc"], ["x" * 300, "x" * 301, "x" * 299 + "y", "y" + "x" * 300]):
        found = one_letter_apart(words)
        expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if _near(a, b)}
        assert len(found[0]) == len(expected) and set(zip(*(ends.tolist() for ends in found))) == expected


@pytest.mark.parametrize("block", [3, 4096])
def test_variants_equal_those_of_all_pairs(spark, block):
    draw = random.Random(2)
    words = _words(3, 150) + _words(4, 80, "abcdefghijklmnopqrstuvwxyz")
    often = lambda: draw.choice([1, 2, 3, 25, 40, 300])
    bag = [word.upper() if draw.random() < 0.1 and word.isascii() else word for word in words for _ in range(often())]
    bag += ["Information"] * 2500 + ["informaton"] * 100 + ["informatn"] * 3
    draw.shuffle(bag)
    texts = [" ".join(bag[i : i + 50]) + draw.choice([".", "1", "\n"]) for i in range(0, len(bag), 50)]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    found = spelling_variants(docs, block=block).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == _expected(texts)
    assert ("informatn", "informaton", "information", 3) in {tuple(r)[:4] for r in found}


def test_odd_rows(spark, odd_docs, no_docs):
    texts = [r.text for r in odd_docs.select("text").collect()]
    assert {tuple(r) for r in spelling_variants(odd_docs, shortest=11, least=1).collect()} == _expected(texts, 11, 1)
    assert spelling_variants(no_docs).count() == 0
    assert word_counts(no_docs).count() == 0
