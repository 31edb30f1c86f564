"""Lets all members of a bucket meet, however large the bucket is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meetings(members: DataFrame, member: str, limit: int, alone: bool = True) -> DataFrame:
    """``members`` with the columns ``meeting``, ``block`` and ``home``.

    Every two members of a ``bucket`` meet in some group of equal
    ``bucket`` and ``meeting``. A bucket of at most ``limit`` rows is one
    group. A larger one is dealt into blocks of about ``limit`` rows by the
    hash of the column ``member``, and every two blocks form a group, so no
    task ever needs a whole bucket. Members of different blocks meet once.
    Those of the same block meet several times, but only once at ``home``.
    Members that are alone in their bucket are left out unless ``alone``.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members"))
    if alone:
        # Few buckets pass the limit, so this join seldom moves the members.
        placed = members.join(sizes.filter(F.col("members") > limit), "bucket", "left")
    else:
        placed = members.join(sizes.filter("members > 1"), "bucket")
    placed = placed.withColumn("blocks", F.coalesce(F.ceil(F.col("members") / limit), F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")))
    pair = lambda other: F.least("block", other) * F.col("blocks") + F.greatest("block", other)
    placed = placed.withColumn("meeting", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)))
    home = F.col("meeting") == F.col("block") * (F.col("blocks") + 1)
    return placed.withColumn("home", home).drop("members", "blocks")
