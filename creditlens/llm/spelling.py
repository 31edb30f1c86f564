"""Groups rare spellings with the common word that they differ from in one letter.

The vocabulary is stored as bits: for every position and letter, one bit
for each word that has this letter there. Reading a word letter by letter,
a few operations on whole machine words keep track of all words that have
matched so far without an error and with one. Only words that share the
first or last half of their letters are compared, because one changed,
missing or added letter leaves one of these halves as it was.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.buckets import meetings
from creditlens.llm.near_duplicates import runs_of
from creditlens.llm.scratch import saved

# Distinct words that a task counts before it passes them on, words of a
# bucket that form a block, and letters of the words that share an index.
COUNTED = 1 << 18
BLOCK = 4096
INDEX_LETTERS = 1 << 16


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for runs of at least ``shortest`` letters a-z, A-Z and U+00C0 to U+00FF.

    A-Z count as lower case; accented letters stay as they are. Null texts have no words.
    """
    pattern = "[a-zÀ-ÿ]{%d,}" % shortest
    texts = docs.select(F.col(f"`{text}`").cast("string").cast("binary").alias("text"))

    def run(batches):
        words, counts = re.compile(pattern), Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for value in batch.column(0).drop_null():
                counts.update(words.findall(value.as_buffer().to_pybytes().lower().decode("utf-8", "replace")))
                if len(counts) > COUNTED:
                    yield as_batch()
                    counts.clear()
        yield as_batch()

    return texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def one_letter_apart(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (i, j), in both directions, of distinct words that differ by one changed, missing or added letter."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    width = int(length.max()) + 2
    letters = np.zeros((len(words), width), np.int64)
    letters[np.arange(width) < length[:, None]] = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    # Zero stands for the end of a word, and behind it for nothing.
    place = np.arange(width) << 8
    known, slot = np.unique(letters + place, return_inverse=True)
    there = np.zeros((len(known) + 1, -(-len(words) // 64) * 64), bool)
    there[slot.reshape(letters.shape), np.arange(len(words))[:, None]] = True
    index = np.packbits(there, axis=1, bitorder="little").view(np.uint64)
    # The same letter one place further on, as in a word with a letter added before it.
    shifted = letters[:, :-1] + place[1:]
    moved = np.minimum(np.searchsorted(known, shifted), len(known) - 1)
    moved = np.where(known[moved] == shifted, moved, len(known))

    found, step = [], max(1, (1 << 15) // index.shape[1])
    for low in range(0, len(words), step):
        same, further = slot.reshape(letters.shape)[low : low + step], moved[low : low + step]
        exact = np.full((len(same), index.shape[1]), ~np.uint64(0))
        changed, longer = np.zeros_like(exact), np.zeros_like(exact)
        for i in range(width - 1):
            here = index[same[:, i]]
            longer = (longer | exact) & index[further[:, i]]
            changed = (changed & here) | (exact & ~here)
            exact &= here
        one, other = np.nonzero(np.unpackbits((changed | longer).view(np.uint8), axis=1, count=len(words), bitorder="little"))
        found.append((one + low, other))
    one, other = (np.concatenate(ends) for ends in zip(*found))
    keep = (one != other) & (length[other] >= length[one])
    one, other = one[keep], other[keep]
    added = length[other] > length[one]
    return np.concatenate([one, other[added]]), np.concatenate([other, one[added]])


def _near_words(batches):
    """Pairs of near words of the same group, each pair in one place only."""
    for table in runs_of(batches, 3):
        half, bucket, meeting, block, home = (column.combine_chunks().to_numpy(zero_copy_only=False) for column in table.columns[:5])
        words, n = table.column("word"), table.column("n")
        texts = words.to_pylist()
        fresh = np.append(True, (bucket[1:] != bucket[:-1]) | (meeting[1:] != meeting[:-1]) | (half[1:] != half[:-1]))
        group = np.cumsum(fresh) - 1
        # Whole groups share an index until these have enough letters; words of very different lengths never do.
        letters = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))[fresh]
        part = letters // INDEX_LETTERS * 64 + np.frexp(np.abs(half[fresh]).astype(float))[1]
        cuts = np.append(True, part[1:] != part[:-1])
        bounds = np.append(np.flatnonzero(fresh)[cuts], len(texts))
        for low, high in zip(bounds[:-1], bounds[1:]):
            one, other = one_letter_apart(texts[low:high])
            one, other = one + low, other + low
            keep = (group[one] == group[other]) & (home[one] | (block[one] != block[other]))
            one, other = one[keep], other[keep]
            keep = np.fromiter((_belongs(texts[i], texts[j], int(half[i])) for i, j in zip(one, other)), bool, len(one))
            one, other = pa.array(one[keep]), pa.array(other[keep])
            columns = [words.take(one), words.take(other), n.take(other)]
            yield pa.RecordBatch.from_arrays([column.combine_chunks() for column in columns], names=["word", "near", "near_n"])


def _belongs(one: str, other: str, half: int) -> bool:
    """Whether the pair counts here: where its first halves are equal, or else where the last ones are, by the length of the shorter word."""
    shorter = min(len(one), len(other))
    size = shorter // 2
    return shorter == abs(half) and (half > 0 or one[:size] != other[:size])


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, times: int = 10, block: int = BLOCK) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word with at least ``least`` occurrences.

    Words are those of ``word_counts``. ``n_near`` counts the words one
    letter apart. ``form`` is the one among these with the most
    occurrences (of equal ones the smallest by code point), ``form_n``, if
    these are at least ``times`` those of the word; else both are null.
    ``root`` is the last word that is reached from form to form, or the
    word itself. Other columns are ignored.
    """
    words = saved(word_counts(docs, text, shortest).filter(F.col("n") >= least), "words")
    # A word meets those of its own length and those one letter longer or shorter. Positive
    # numbers stand for first halves, negative ones for last halves, of words this long.
    length = F.char_length("word")
    halves = F.filter(F.array(length, -length, length - 1, 1 - length), lambda half: F.abs(half) >= shortest)
    members = words.withColumn("half", F.explode(halves)).withColumn("size", F.floor(F.abs("half") / 2).cast("int"))
    part = F.when(F.col("half") > 0, F.substring("word", F.lit(1), F.col("size"))).otherwise(F.expr("right(word, size)"))
    met = meetings(members.withColumn("bucket", F.xxhash64("half", part)), "word", block)
    met = met.select("half", "bucket", "meeting", "block", "home", "word", "n").repartition("half", "bucket", "meeting")
    pairs = met.sortWithinPartitions("half", "bucket", "meeting").mapInArrow(_near_words, "word string, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)

    found = words.join(near, "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)))
    common = -F.col("best.n") >= times * F.col("n")
    found = saved(found.select("word", "n", "n_near", F.when(common, F.col("best")).alias("best")), "forms")
    roots = found.filter("best is not null").select("word", F.col("best.form").alias("root"))
    moved = True
    while moved:
        # Each form has several times the occurrences of the last, so chains are short; every round halves them.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.expr("further is not null").alias("moved")), "roots")
        moved = not roots.filter("moved").isEmpty()
        roots = roots.drop("moved")
    found = found.join(roots, "word", "left")
    return found.select("word", "best.form", F.coalesce("root", "word").alias("root"), "n", "n_near", (-F.col("best.n")).alias("form_n"))
