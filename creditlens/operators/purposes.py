"""One spelling for loan purposes that differ only in case, accents, spaces or punctuation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded(text: str | Column) -> Column:
    """A text without accents, in lower case, with one space for each run of characters that are neither letters nor digits."""

    @F.pandas_udf("string")
    def without_accents(texts: pd.Series) -> pd.Series:
        plain = lambda t: None if t is None else "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn")
        return pd.Series([plain(t) for t in texts], dtype=object)

    return F.trim(F.regexp_replace(F.lower(without_accents(text)), r"[^\p{L}\p{Nd}]+", " "))


def purpose_spellings(loans: DataFrame, col: str = "purpose") -> DataFrame:
    """Each distinct purpose with ``merged_purpose``, the most frequent spelling of the same purpose, and its ``rows``.

    Of equally frequent spellings the smallest by code point is taken. A
    null purpose stays null. Only distinct texts are folded, so Python
    sees each text once, however many loans have it.
    """
    counts = loans.groupBy(F.col(col).alias("purpose")).agg(F.count("*").alias("rows"))
    keyed = counts.filter("purpose is not null").withColumn("_key", folded("purpose"))
    best = F.min(F.struct((-F.col("rows")).alias("n"), F.col("purpose").alias("merged"))).alias("_best")
    merged = keyed.groupBy("_key").agg(best)
    known = keyed.join(merged, "_key").select("purpose", F.col("_best.merged").alias("merged_purpose"), "rows")
    return known.unionByName(counts.filter("purpose is null").select("purpose", F.col("purpose").alias("merged_purpose"), "rows"))


def with_merged_purpose(features: DataFrame, spellings: DataFrame) -> DataFrame:
    """``features`` with the column ``merged_purpose``."""
    return features.join(spellings.select("purpose", "merged_purpose"), "purpose", "left").select(*features.columns, "merged_purpose")
