"""Mixing sources to target weights by Sainte-Laguë apportionment.

The words of the mix are dealt out one by one, so that the smallest source
gets its share in a corpus of any size. Sources, and then the shards of each
source, win words by highest quotients. Within a shard the documents are put
in a seeded order, and the words are taken from it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.scratch import saved
from creditlens.llm.text import NOT_SPACE, find_words, map_texts


def shards_of(size: int) -> int:
    """Number of shards of a source; shards and their size both grow with the root of its words, so neither gets out of hand."""
    return max(1, math.isqrt(size) // 100)


def apportion(claims: Sequence[float], seats: int, most: Sequence[int] | None = None) -> list[int]:
    """Seats by highest quotients claim / 1, claim / 3, claim / 5, ...; no claimant gets more than its ``most``.

    Ties go to the earlier claimant. Seats that nobody may take are left over.
    """
    limit = [math.inf] * len(claims) if most is None else list(most)
    won = [0] * len(claims)
    total = sum(claims)
    if total > 0 and seats > len(claims):
        # Every seat whose quotient is above this divisor is won in any case.
        divisor = total / (seats - len(claims) / 2)
        won = [int(min(top, math.floor(claim / divisor + 0.5))) for claim, top in zip(claims, limit)]
    queue = [(-claim / (2 * n + 1), i) for i, (claim, n, top) in enumerate(zip(claims, won, limit)) if claim > 0 and n < top]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        won[i] += 1
        if won[i] < limit[i]:
            heapq.heappush(queue, (-claims[i] / (2 * won[i] + 1), i))
    return won


def capped_targets(sizes: Sequence[int], weights: Sequence[float], repeats: int) -> list[float]:
    """Words per source that add up to all words, in proportion to the weights.

    A source is used at most ``repeats`` times over; what it can't supply
    goes to the others by weight, until nobody is above that limit.
    """
    targets = [0.0] * len(sizes)
    open_sources, rest = {i for i, w in enumerate(weights) if w > 0 and sizes[i] > 0}, float(sum(sizes))
    while open_sources:
        share = rest / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * share > repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(repeats * sizes[i]) if full else weights[i] * share
        rest -= sum(targets[i] for i in full)
        open_sources = open_sources - full if full else set()
    return targets


def _count_words():
    def count(data: np.ndarray, offsets: np.ndarray):
        return [np.diff(find_words(data, offsets, NOT_SPACE).first)]

    return count


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """``key``, ``size``, ``source_size``, ``target`` and ``taken`` for every row of ``docs``.

    Sources in code point order, null last, have the given weights in turn,
    which start again after the last. ``size`` counts the words of a text
    between ASCII whitespace, 0 if it is null or empty; ``target`` is the
    source's share of all words; ``taken`` says how many of the document's
    words the mix takes, repeats counted: whole passes over its shard, and
    one more up to where the shard's quota ends. No document is used more
    than ``repeats`` times over. The same rows and seed give the same mix;
    equal rows may swap their shares. Other columns are ignored.

    The driver plans with one row per source and one per shard.
    """
    named = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").cast("string").alias("source"), F.col(f"`{text}`").alias("text"))
    sized = map_texts(named, "text", ["key", "source"], _count_words, {"size": "bigint"})
    sized = saved(sized.select("row.key", "row.source", "size"), "sizes")

    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in found]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], repeats)
    words = apportion(targets, round(sum(targets)), [repeats * size for size in sizes])
    plan = [
        (r["source"], r["size"], float(target), shards_of(r["size"]), won)
        for r, target, won in zip(found, targets, words)
    ]
    spark = docs.sparkSession
    by_source = spark.createDataFrame(plan, "of string, source_size bigint, target double, shards bigint, words bigint")
    order = F.xxhash64("key", F.lit(seed))
    placed = sized.join(by_source, F.col("source").eqNullSafe(F.col("of")))
    placed = placed.withColumn("order", order).withColumn("shard", F.pmod(F.xxhash64("order", "size"), "shards"))

    held: dict = {}
    for r in placed.groupBy("of", "words", "shard").agg(F.sum("size").alias("size")).collect():
        held.setdefault((r["of"], r["words"]), []).append((r["shard"], r["size"]))
    quotas = []
    for (name, won), shards in held.items():
        shards.sort()
        most = [repeats * size for _, size in shards]
        for (shard, size), quota in zip(shards, apportion([size for _, size in shards], won, most)):
            quotas.append((name, shard, size, quota))
    by_shard = spark.createDataFrame(quotas, "name string, number bigint, shard_size bigint, quota bigint")
    same = F.col("of").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("number"))
    before = Window.partitionBy("of", "shard").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum("size").over(before), F.lit(0))
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    more = F.col("quota") - passes * F.col("shard_size") - begin
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), more))
    return placed.join(by_shard, same).select(
        F.col("key").alias(key), "size", "source_size", "target", taken.cast("bigint").alias("taken")
    )


def mixed(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", source: str = "source", text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that the mix uses, with all columns and ``taken``, the words it takes of each, repeats counted.

    Rows that repeat a key and text share their words equally. A column
    ``taken`` that ``docs`` already has is replaced.
    """
    docs = docs.drop("taken")
    name = F.struct(F.col(f"`{key}`").alias("key"), F.unhex(F.md5(F.col(f"`{text}`").cast("string"))).alias("copy"))
    named = docs.select(name.alias("name"), F.col(f"`{source}`").alias("source"), F.col(f"`{text}`").alias("text"))
    plan = mix_sources(named, weights, "name", **settings).groupBy("name").agg(F.floor(F.avg("taken")).alias("taken"))
    plan = saved(plan.filter("taken > 0"), "mix")
    return docs.select(F.struct("*").alias("row"), name.alias("name")).join(plan, "name").select("row.*", "taken")
