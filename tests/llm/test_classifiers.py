"""Quality, toxicity and line labels: learned from made-up documents, judged on others."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from creditlens.llm.line_quality import fit_lines, judge_lines
from creditlens.llm.quality_classifier import quality_scores
from creditlens.llm.toxicity import fit_toxicity, toxicity_scores
from tests.llm.conftest import prose

LABELS = "doc_id long, quality int, toxic int"


def _lines(seed, words):
    parts = prose(seed, words)
    return "\n".join(" ".join(parts[i : i + 12]).capitalize() + "." for i in range(0, len(parts), 12))


def _markup(text):
    return "\n".join(" | ".join(line.upper().split()) + " ###" for line in text.split("\n"))


@pytest.fixture(scope="module")
def corpus(spark):
    """Every fifth text is markup, every fourth insults somebody; both are made up."""
    draw, rows = random.Random(8), []
    for i in range(600):
        text = _lines(i, draw.randint(60, 200))
        good, toxic = i % 5 != 0, i % 4 == 0
        if not good:
            text = _markup(text)
        if toxic:
            words = text.split(" ")
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(["zonkface", "zonkhead", "blurgh", "snivelling"]))
            text = " ".join(words)
        rows.append((i, text, int(good), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, g, x) for i, _, g, x in rows], LABELS)
    return docs, labels


def _accuracy(scored, labels, label):
    held = scored.join(labels, "doc_id").filter("doc_id % 7 = 0").toPandas()
    assert held["score"].between(0, 1).all()
    return ((held["score"] >= 0.5) == (held[label] == 1)).mean()


def test_quality_on_held_out_documents(corpus):
    docs, labels = corpus
    scored = quality_scores(docs, labels.filter("doc_id % 7 <> 0"))
    assert scored.count() == docs.count()
    assert _accuracy(scored, labels, "quality") > 0.97


def test_toxicity_on_held_out_documents(corpus):
    docs, labels = corpus
    machine = fit_toxicity(docs, labels.filter("doc_id % 7 <> 0"))
    scored = toxicity_scores(docs, machine, ["doc_id"]).select("row.doc_id", "score")
    assert _accuracy(scored, labels, "toxic") > 0.97


def test_equal_texts_with_different_labels_count_as_toxic(spark, corpus):
    docs, labels = corpus
    again = docs.selectExpr("doc_id + 10000 as doc_id", "text")
    harmless = labels.selectExpr("doc_id + 10000 as doc_id", "quality", "0 as toxic")
    machine = fit_toxicity(docs.union(again), labels.union(harmless))
    assert _accuracy(toxicity_scores(docs, machine, ["doc_id"]).select("row.doc_id", "score"), labels, "toxic") > 0.97


def test_line_labels_find_the_markup_inside_a_good_document(spark, corpus):
    docs, labels = corpus
    chain = fit_lines(docs, labels.filter("doc_id % 7 <> 0"))
    junk = _markup(_lines(5002, 80))
    mixed = [(1, _lines(5000, 120)), (2, junk), (3, _lines(5001, 60) + "\n" + junk), (4, None)]
    judged = judge_lines(spark.createDataFrame(mixed, "doc_id long, text string"), chain, ["doc_id"])
    share = {r.row.doc_id: r.content_share for r in judged.collect()}
    assert share[1] > 0.95 and share[2] < 0.05 and 0.2 < share[3] < 0.8 and share[4] == 0


def test_every_line_is_content_without_labels_of_both_kinds(spark, corpus):
    docs, labels = corpus
    for known in (labels.limit(0), labels.filter("quality = 0")):
        judged = judge_lines(docs, fit_lines(docs, known), ["doc_id"])
        assert judged.filter("content_share < 1").count() == 0


def test_a_labelled_text_with_very_many_lines(spark, corpus):
    docs, labels = corpus
    long_docs = docs.union(spark.createDataFrame([(9000, _markup(_lines(7, 2400)) * 500)], docs.schema))
    long_labels = labels.union(spark.createDataFrame([(9000, 0, 0)], LABELS))
    judged = judge_lines(long_docs, fit_lines(long_docs, long_labels), ["doc_id"]).filter("row.doc_id in (1, 2, 9000)").collect()
    share = {r.row.doc_id: r.content_share for r in judged}
    assert share[1] > 0.95 and share[2] > 0.95 and share[9000] < 0.05


def test_line_counts(spark):
    rows = [(1, "a b c a b c\na b c a b c\n \n \n# é|"), (2, "x\nx\r\nx\n\nx"), (3, ""), (4, "a a a a")]
    chain = fit_lines(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], LABELS))
    judged = judge_lines(spark.createDataFrame(rows, "doc_id long, text string"), chain, ["doc_id"]).collect()
    counts = {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged}
    assert counts == {1: (14, 15, 2, 1, 12), 2: (4, 4, 0, 2, 4), 3: (0, 0, 0, 0, 0), 4: (4, 4, 0, 0, 4)}


def test_odd_rows_and_labels(spark, odd_docs, no_docs, corpus):
    odd_labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (1, None, None), (None, 1, 1), (5, 0, 1), (99, 7, 7)], LABELS)
    none = spark.createDataFrame([], LABELS)
    for labels in (odd_labels, none):
        for docs in (odd_docs, no_docs):
            n = docs.count()
            scores = quality_scores(docs, labels)
            assert scores.count() == n and scores.filter("score between 0 and 1").count() == n
            scores = toxicity_scores(docs, fit_toxicity(docs, labels), docs.columns)
            assert scores.count() == n and scores.filter("score between 0 and 1").count() == n
            lines = judge_lines(docs, fit_lines(docs, labels), docs.columns)
            assert lines.count() == n and lines.filter(F.col("content_share").between(0, 1)).count() == n
