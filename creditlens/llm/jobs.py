"""Jobs over the corpus tables: each takes (spark, tables_dir) and returns its result over all rows."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import benchmark_matches, hit_words
from creditlens.llm.fingerprints import fingerprint_groups
from creditlens.llm.line_quality import fit_lines, judge_lines
from creditlens.llm.mixing import mix_sources
from creditlens.llm.near_duplicates import near_duplicates
from creditlens.llm.personal_data import KINDS as PERSONAL
from creditlens.llm.personal_data import personal_data
from creditlens.llm.quality_classifier import quality_scores
from creditlens.llm.scratch import saved
from creditlens.llm.secrets import KINDS, find_secrets, fit_secrets
from creditlens.llm.toxicity import fit_toxicity, toxicity_scores
from creditlens.llm.url_reputation import path_of, url_verdicts
from creditlens.llm.vector_codes import encode, fit_codebooks, whole_vectors
from creditlens.llm.web_archive import read_captures, write_archives
from creditlens.session import checkpoint_root
from creditlens.sources import table_path

# The first sources of the corpus count most; the pattern repeats.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _held_out() -> Column:
    """Every fifth document, by its id's checksum, is kept from training to test the classifiers."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that classifiers may learn from."""
    return _table(spark, tables_dir, "labels").filter(~_held_out())


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _number_of(kind: str, spans: str = "spans") -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays?"""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of each document does?

    ``items_sha256`` is the digest of the matched item ids, sorted as text
    and joined by commas.
    """
    found = benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    hit = hit_words(F.col("matches"))
    return found.select(
        "row.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words does each document give to a mix of as many words as the corpus has?"""
    return mix_sources(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document of good quality, judged by statistics of its text?"""
    scored = quality_scores(_table(spark, tables_dir, "documents"), training_labels(spark, tables_dir))
    return _with_prediction(scored, 0.3)


def content_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are mostly content? Short and repetitive ones fail at once; for the others the line labels decide."""
    docs = _table(spark, tables_dir, "documents")
    chain = fit_lines(docs, training_labels(spark, tables_dir))
    judged = judge_lines(docs, chain, ["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = ~failed & (F.col("content_share") >= 0.5)
    return judged.select("row.doc_id", *counts, failed.alias("base_failed"), kept.alias("kept"), "content_share")


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic, judged by its words?"""
    docs = _table(spark, tables_dir, "documents")
    machine = fit_toxicity(docs, training_labels(spark, tables_dir))
    return _with_prediction(toxicity_scores(docs, machine, ["doc_id"]).select("row.doc_id", "score"), 0.5)


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where do documents hold passwords, keys and tokens?

    ``base_sha256`` is the digest of the pattern matches alone, written
    like ``spans``.
    """
    docs = _table(spark, tables_dir, "documents")
    found = find_secrets(docs, fit_secrets(docs), ["doc_id"])
    counts = [_number_of(kind) for kind in KINDS[:3]]
    base = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select("row.doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives and reads them back: which page was stored, and which revisits another?"""
    path = f"{checkpoint_root(spark)}/llm/archives-{uuid.uuid4().hex}"
    write_archives(_table(spark, tables_dir, "pages"), path)
    captures = read_captures(spark, path)
    about = F.col("metadata")
    return captures.select(
        about["capture"].cast("bigint").alias("page_id"),
        about["payload-bytes"].cast("bigint").alias("payload_bytes"),
        F.substring_index("response.digest", ":", -1).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        about["refers-to"].cast("bigint").alias("refers_to"),
    )


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages should be fetched, by fixed rules and else by the reputation of their host?

    The number in a page's path names the document made from it. A page is
    bad if that document is labelled toxic or of low quality.
    """
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    pages = pages.withColumn("document", F.regexp_extract(path_of(F.col("url")), "/([0-9]+)", 1).try_cast("bigint"))
    labels = _table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("document"))
    labels = labels.agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    return url_verdicts(pages.join(labels, "document", "left"), URL_RULES)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where do documents hold e-mail addresses, IP addresses, card and phone numbers?

    The counts and ``base_sha256`` cover the matches of the fixed patterns,
    ``spans`` also what learned contexts add.
    """
    found = personal_data(_table(spark, tables_dir, "documents"), ["doc_id"])
    counts = [_number_of(kind, "known") for kind in PERSONAL]
    return found.select("row.doc_id", *counts, F.sha2(_joined(F.col("known")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which short code stands for each embedding, and how much is lost by it, here and over its label?

    ``codebooks_sha256`` is the digest of all codebook numbers by part,
    entry and component, joined by commas.
    """
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    whole = whole_vectors(vectors, "embedding")
    books = fit_codebooks(whole, "vec_id")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = saved(encode(whole, books).select("row.vec_id", "code", "error", "row.label"), "codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def fingerprint_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have nearly the same fingerprint as others?"""
    return fingerprint_groups(_table(spark, tables_dir, "documents"))
