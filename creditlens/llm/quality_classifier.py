"""Document quality from text statistics: random Fourier features, ridge regression and isotonic calibration.

Cosines of random projections approximate a Gaussian kernel, so a linear
fit on them bends with the data. Spark sums the normal equations over the
partitions, and an isotonic fit turns the ridge scores into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.scratch import saved
from creditlens.llm.text import NOT_SPACE, Hasher, find_words, map_texts

COSINES = 256
STEPS = 1000

_CLASSES = {
    "upper": [0x41 <= b <= 0x5A for b in range(256)],
    "digit": [0x30 <= b <= 0x39 for b in range(256)],
    "line end": [b == 0x0A for b in range(256)],
    "markup": [chr(b) in "#*$%&|<>{}=_~^\\" for b in range(256)],
    "shout": [chr(b) in "!?" for b in range(256)],
    "stop": [chr(b) in ".,;:" for b in range(256)],
    "letter": [chr(b).isalpha() and b < 128 or b >= 0x80 for b in range(256)],
}
STATISTICS = (*_CLASSES, "words", "word length", "long words", "repeated words", "repeated lines", "lines without stop")


def _text_statistics():
    """Per text: shares of character classes, and of long, repeated and unfinished parts; all between 0 and about 10."""
    hasher = Hasher()
    classes = [np.array(flags) for flags in _CLASSES.values()]
    line_break = ~np.array(_CLASSES["line end"])
    stops = np.array(_CLASSES["stop"]) | np.array(_CLASSES["shout"])

    def compute(data, offsets):
        n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
        out = np.zeros((n, len(STATISTICS)), np.float32)
        for i, flags in enumerate(classes):
            sums = np.concatenate([[0], np.cumsum(flags[data])])
            out[:, i] = 10 * np.sqrt((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
        words = find_words(data, offsets, NOT_SPACE)
        counts = np.diff(words.first)
        many = np.maximum(counts, 1)
        text = np.repeat(np.arange(n), counts)
        length = words.end - words.start
        out[:, -6] = np.log1p(counts)
        out[:, -5] = np.bincount(text, length, n) / many / 2
        out[:, -4] = 10 * np.bincount(text, length > 15, n) / many
        out[:, -3] = 10 * _repeated(hasher(data, words.start, words.end), text, n) / many
        lines = find_words(data, offsets, line_break)
        counts = np.diff(lines.first)
        many = np.maximum(counts, 1)
        text = np.repeat(np.arange(n), counts)
        out[:, -2] = 10 * _repeated(hasher(data, lines.start, lines.end), text, n) / many
        out[:, -1] = 10 * np.bincount(text, ~stops[data[lines.end - 1]], n) / many
        ends = np.arange(n + 1, dtype=np.int32) * out.shape[1]
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))]

    return compute


def _repeated(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many parts of each text have occurred in it before."""
    order = np.lexsort([hashes, text])
    again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][again], minlength=n)


def _cosines(statistics: np.ndarray, centre: np.ndarray, spread: np.ndarray, width: float) -> np.ndarray:
    random = np.random.default_rng(20)
    project = random.normal(0, 1 / width, (len(centre), COSINES))
    shift = random.uniform(0, 2 * np.pi, COSINES)
    scaled = np.clip((statistics - centre) / spread, -8, 8)
    return np.cos(scaled @ project + shift) * np.sqrt(2 / COSINES)


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _with_cosines(centre: np.ndarray, spread: np.ndarray, width: float):
    def run(batches):
        for batch in batches:
            found = _cosines(_rows(batch.column(0), len(centre)), centre, spread, width)
            ends = np.arange(len(found) + 1, dtype=np.int32) * COSINES
            cosines = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([cosines, batch.column(1)], names=["cosines", "label"])

    return run


def _scorer(centre: np.ndarray, spread: np.ndarray, width: float, weights: np.ndarray, intercept: float, curve: tuple):
    def run(batches):
        for batch in batches:
            raw = _cosines(_rows(batch.column(1), len(centre)), centre, spread, width) @ weights + intercept
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.interp(raw, *curve))], names=["row", "score"])

    return run


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    width: float = 6.0,
    ridge: float = 1e-5,
) -> DataFrame:
    """``key`` and ``score`` for every row of ``docs``: the chance, from 0 to 1, that its label is 1.

    ``labels`` holds ``key`` and ``label`` (0 or 1; other values are
    ignored) for the documents to learn from. Only statistics of the text
    enter a score. ``width`` is that of the Gaussian kernel, in standard
    deviations of the statistics. A null text counts as empty, and empty
    texts are scored like others. Without any usable label all scores are
    0.5. Other columns are ignored.
    """
    measured = saved(map_texts(docs, text, [key], _text_statistics, {"statistics": "array<float>"}), "statistics")
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("double").alias("label")).filter("label in (0, 1)")
    known = measured.join(known, F.col(f"row.`{key}`") == F.col("key")).select("statistics", "label")
    moments = [F.count("*"), *(f(F.get("statistics", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS)))]
    n, *found = known.agg(*moments).first()
    if n == 0:
        return measured.select(F.col(f"row.`{key}`").alias(key), F.lit(0.5).alias("score"))
    centre, spread = np.array(found).reshape(2, -1)
    scale = (centre, np.maximum(spread, 1e-3), width)

    rows = known.mapInArrow(_with_cosines(*scale), "cosines array<double>, label double")
    rows = rows.select(array_to_vector("cosines").alias("features"), "label")
    linear = LinearRegression(solver="normal", regParam=ridge, standardization=False).fit(rows)
    # The isotonic fit sees one row per step of the ridge score, however many documents there are.
    step = (F.greatest(F.lit(-1.0), F.least(F.lit(2.0), F.col("prediction"))) * STEPS).cast("int")
    steps = linear.transform(rows).groupBy((step / STEPS).alias("raw")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(steps)
    curve = (curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1))
    schema = measured.select("row").schema.add("score", "double")
    scored = measured.mapInArrow(_scorer(*scale, linear.coefficients.toArray(), linear.intercept, curve), schema)
    return scored.select(F.col(f"row.`{key}`").alias(key), "score")
