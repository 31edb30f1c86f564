"""Apportionment against the plain highest-quotient rule, and the mix against its limits."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from creditlens.llm.mixing import apportion, capped_targets, mix_sources, mixed


def _by_quotient(claims, seats, most):
    won = [0] * len(claims)
    for _ in range(seats):
        free = [i for i in range(len(claims)) if claims[i] > 0 and won[i] < most[i]]
        if not free:
            break
        won[max(free, key=lambda i: (claims[i] / (2 * won[i] + 1), -i))] += 1
    return won


def test_apportionment_goes_by_highest_quotients():
    draw = random.Random(2)
    for _ in range(200):
        claims = [draw.choice([0, 1, 5, 40, draw.random() * 100]) for _ in range(draw.randint(1, 9))]
        seats = draw.randint(0, 60)
        most = [draw.choice([0, 3, 1000]) for _ in claims]
        assert apportion(claims, seats, most) == _by_quotient(claims, seats, most)
    assert apportion([53, 24, 23], 7) == [3, 2, 2]


def test_targets_stop_at_three_times_the_size():
    assert capped_targets([100, 100, 5], [5, 2, 1], 3) == [190 / 7 * 5, 190 / 7 * 2, 15.0]
    assert capped_targets([10, 10], [5, 2], 3) == [20 / 7 * 5, 20 / 7 * 2]
    assert capped_targets([0, 7], [5, 2], 3) == [0.0, 7.0]
    assert capped_targets([], [], 3) == []


def test_the_mix_keeps_its_targets_and_limits(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), "w " * draw.randint(0, 300)) for i in range(400)] + [(900, "tiny", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mix_sources(docs, (5, 2, 1)).withColumnRenamed("doc_id", "id").join(docs.select(F.col("doc_id").alias("id"), "source"), "id").toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all() and (found["taken"] >= 0).all()
    sums = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert ((sums["taken"] - sums["target"]).abs() <= 1).all()
    assert abs(sums["target"].sum() - sums["size"].sum()) < 1e-6
    again = mix_sources(docs.repartition(5), (5, 2, 1)).toPandas().sort_values("doc_id")
    assert again["taken"].tolist() == found.sort_values("id")["taken"].tolist()


def test_small_sources_keep_their_share_of_a_large_corpus(spark):
    large = spark.range(60).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("w "), 100_000).alias("text"))
    small = spark.createDataFrame([(100, "b", "w"), (101, "c", "w w w"), (102, "c", "w w")], "doc_id long, source string, text string")
    taken = {r.doc_id: r.taken for r in mixed(large.union(small), (5, 2, 1)).select("doc_id", "taken").collect()}
    assert {i: taken.get(i) for i in (100, 101, 102)} == {100: 3, 101: 9, 102: 6}
    assert sum(taken.values()) == 6_000_006


def test_odd_rows(odd_docs, no_docs):
    found = mix_sources(odd_docs, (5, 2, 1))
    assert found.count() == odd_docs.count()
    used = mixed(odd_docs, (5, 2, 1))
    assert sorted(used.columns) == sorted(odd_docs.columns)
    assert used.filter("taken < 1 or text is null").count() == 0 and used.count() > 0
    assert mix_sources(no_docs, (5, 2, 1)).count() == 0 and mixed(no_docs, (1,)).count() == 0
