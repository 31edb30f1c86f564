"""Fingerprints and their groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from creditlens.llm import fingerprints as module
from creditlens.llm.fingerprints import fingerprint, fingerprint_groups
from tests.llm.conftest import prose


def _fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(values, differing=4):
    """The smallest key reachable from each key of {key: fingerprint}, by comparing all pairs."""
    found = {}
    for key in sorted(values):
        if key in found:
            continue
        queue = [key]
        while queue:
            centre = queue.pop()
            found[centre] = key
            queue += [k for k in values if k not in found and k not in queue and (values[k] ^ values[centre]).bit_count() <= differing]
    return found


def test_fingerprint_of_texts_in_pieces(monkeypatch):
    texts = ["", " \n", "One", "one two  THREE", "a b c d", " a b c d e\t", " ".join(prose(4, 400)), "é " * 50 + "x" * 300]
    for piece in (1, 7, 1_000_000):
        monkeypatch.setattr(module, "PIECE", module.re.compile(rb"(?s).{1,%d}[^\x20\x09-\x0D]*" % piece))
        for text in texts:
            for width in (1, 4):
                assert fingerprint(text.encode(), width) % (1 << 64) == _fingerprint(text, width)


@pytest.mark.parametrize("block", [4, 16384])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    """Fingerprints made for the test: chains and balls of near ones, copies, and others far away."""
    draw, values = random.Random(11), []
    for _ in range(30):
        value = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 12])):
            values.append(value)
            value ^= sum(1 << bit for bit in draw.sample(range(64), draw.choice([0, 1, 4, 4, 5])))
    ball = draw.getrandbits(64)
    values += [ball ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)] + [0, 1, (1 << 64) - 1]
    draw.shuffle(values)
    table = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "key long, fingerprint long")
    monkeypatch.setattr(module, "fingerprints", lambda *_: table)
    found = fingerprint_groups(table, block=block).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == dict(enumerate(values))
    assert {r.doc_id: r.component_id for r in found} == _groups(dict(enumerate(values)))


def test_documents(spark, odd_docs, no_docs):
    found = fingerprint_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.filter("doc_id is not null").select("doc_id", "text").collect()}
    expected = {i: _fingerprint(text) for i, text in texts.items()}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found if r.doc_id is not None} == expected
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == _groups(expected)
    # The rows without an id belong to document 1 and to the texts without words.
    assert sorted(r.component_id for r in found if r.doc_id is None) == [1, 2]
    assert fingerprint_groups(no_docs).count() == 0
    nameless = odd_docs.filter("doc_id is null").select("doc_id", "text")
    assert {r.component_id for r in fingerprint_groups(nameless).filter(F.col("fingerprint") == "0" * 16).collect()} == {None}


def test_star_links_reach_all():
    values = np.array([0, 0b1111, 0b11111111, 1 << 40, (1 << 40) + 1, (1 << 64) - 1], np.uint64)
    ends, roots = module._star_links(values, 4)
    assert dict(zip(ends.tolist(), roots.tolist())) == {0b1111: 0, 0b11111111: 0, 1 << 40: 0, (1 << 40) + 1: 0}
