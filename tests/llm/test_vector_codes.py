"""Vector codes against plain integer arithmetic in Python."""

from __future__ import annotations

import math
import random

import numpy as np

from creditlens.llm.vector_codes import encode, exact_products, fit_codebooks, whole_vectors


def _by_hand(rows, parts=2, entries=3, rounds=4, scale=4096):
    """Codes, errors and codebooks of (key, vector) rows, one part at a time."""
    whole = [(key, [math.floor(scale * x) for x in vector]) for key, vector in sorted(rows)]
    size = len(whole[0][1]) // parts
    codes, errors, books = {k: "" for k, _ in whole}, {k: 0 for k, _ in whole}, []
    for part in range(parts):
        cut = {key: vector[part * size : (part + 1) * size] for key, vector in whole}
        book = [cut[key] for key, _ in whole[:entries]]
        far = lambda v, e: sum((a - b) ** 2 for a, b in zip(v, book[e]))
        nearest = lambda v: min(range(len(book)), key=lambda e: (far(v, e), e))
        for _ in range(rounds):
            chosen = {key: nearest(v) for key, v in cut.items()}
            groups = [[cut[key] for key in cut if chosen[key] == e] for e in range(len(book))]
            book = [[sum(xs) // len(group) for xs in zip(*group)] if group else old for group, old in zip(groups, book)]
        for key, v in cut.items():
            codes[key] += f"{nearest(v):02x}"
            errors[key] += far(v, nearest(v))
        books.append(book)
    return codes, errors, books


def test_products_are_exact_beyond_the_range_of_floats():
    draw = random.Random(5)
    for size in (1, 8, 100):
        a = [[draw.randint(-(2**30), 2**30) if draw.random() < 0.7 else -(2**30) for _ in range(size)] for _ in range(6)]
        b = [[draw.choice([draw.randint(-(2**25), 2**25), 2**25, 0, -1]) for _ in range(3)] for _ in range(size)]
        expected = [[sum(x * row[j] for x, row in zip(line, b)) for j in range(3)] for line in a]
        assert exact_products(np.array(a, np.int64), np.array(b, np.int64)).tolist() == expected


def test_codes_equal_those_worked_out_in_python(spark):
    draw = random.Random(8)
    for spread in (1, 10_000):
        rows = [(i, [spread * draw.choice([-0.5, 0.25, draw.uniform(-1, 1)]) for _ in range(6)]) for i in range(60)]
        codes, errors, books = _by_hand(rows)
        table = spark.createDataFrame(draw.sample(rows, 60), "id long, v array<double>").repartition(5)
        whole = whole_vectors(table, "v", parts=2)
        fitted = fit_codebooks(whole, "id", parts=2, entries=3, rounds=4)
        assert fitted.tolist() == books
        found = {r.id: (r.code, r.error) for r in encode(whole, fitted).select("row.id", "code", "error").collect()}
        assert found == {key: (codes[key], errors[key]) for key in codes}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.0, 1.0], "x"),
        (1, [0.0, 1.0], "x"),
        (None, [0.5, 0.5], None),
        (2, None, "x"),
        (3, [None, 1.0], "x"),
        (4, [nan, 1.0], "x"),
        (5, [-inf, 1.0], "x"),
        (6, [1e30, 1.0], "x"),
        (7, [1.0], "x"),
        (8, [], "x"),
    ]
    table = spark.createDataFrame(rows, "row long, units array<float>, code string")
    whole = whole_vectors(table, "units", parts=2)
    books = fit_codebooks(whole, "row", parts=2)
    assert books.shape == (2, 3, 1)
    found = sorted((str(r.row), r.code, r.error) for r in encode(whole, books).select("row.row", "code", "error").collect())
    # Rows 2 to 5 have no usable vector; 6 to 8 can't be coded.
    assert found == [("1", "0000", 0), ("1", "0000", 0), ("6", None, None), ("7", None, None), ("8", None, None), ("None", "0202", 0)]
    none = whole_vectors(table.limit(0), "units")
    assert encode(none, fit_codebooks(none, "row")).count() == 0
    # Only vectors that can't be coded.
    far = whole_vectors(table.filter("row > 5"), "units", parts=2)
    assert {r.code for r in encode(far, fit_codebooks(far, "row", parts=2)).collect()} == {None}
