"""From raw documents to a training mix: toxicity, near duplicates, benchmark passages, personal data, source weights.

``STAGES`` lists the steps in order. Each takes the session, what the step
before it kept, and the folder with the corpus tables. ``run`` applies
them to the documents and writes every step's result, so that a lost
executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import without_benchmark
from creditlens.llm.jobs import SOURCE_WEIGHTS, training_labels
from creditlens.llm.mixing import mixed
from creditlens.llm.near_duplicates import without_near_duplicates
from creditlens.llm.personal_data import masked
from creditlens.llm.scratch import saved
from creditlens.llm.toxicity import fit_toxicity, toxicity_scores
from creditlens.sources import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    machine = fit_toxicity(docs, training_labels(spark, tables_dir))
    return toxicity_scores(docs, machine, docs.columns).filter("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, which have four fifths of their runs of five words in common."""
    return without_near_duplicates(docs, width=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with the benchmark."""
    return without_benchmark(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal identifiers replaced; ``n_chars`` counts the new text."""
    return masked(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with the number of words taken from each."""
    return mixed(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix made from the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
