"""Groups of near-duplicate texts by circulant MinHash.

A text is the set of its distinct word shingles. Two fixed permutations
of the 32-bit integers give all coordinates of its signature: the first
scatters the shingles, the second is applied after shifting them by 0, 1,
2, ... around the circle, and each shift keeps the smallest value (Li and
Li, 2022). Texts that agree on a band of coordinates, and then on enough
of the whole signature, fall into one candidate group. Within candidate
groups the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.buckets import meetings
from creditlens.llm.components import connected_components
from creditlens.llm.scratch import saved
from creditlens.llm.text import LOWER, NOT_SPACE, Hasher, find_words, map_texts, shingles, text_slices

BANDS = 32
BAND_WIDTH = 6
COORDINATES = BANDS * BAND_WIDTH
# Members of a bucket that form a block, and shingles of a candidate group
# that one task holds. Larger ones are cut into blocks, of which every two meet.
BUCKET_BLOCK = 4096
GROUP_SHINGLES = 2_000_000


def _permuted(x: np.ndarray, spare: np.ndarray, factors: tuple[int, int]) -> None:
    """A permutation of the 32-bit integers, applied to ``x`` in place."""
    for shift, factor in zip((16, 15), factors):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        np.multiply(x, np.uint32(factor), out=x)
    np.right_shift(x, np.uint32(15), out=spare)
    np.bitwise_xor(x, spare, out=x)


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``COORDINATES`` bytes per text: the low byte of each minimum; zeros for a text without shingles."""
    out = np.zeros((len(first) - 1, COORDINATES), np.uint8)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return out
    scattered = (values >> np.uint64(32)).astype(np.uint32)
    shifted, spare = np.empty_like(scattered), np.empty_like(scattered)
    _permuted(scattered, spare, (0x7FEB352D, 0x846CA68B))
    for k in range(COORDINATES):
        np.add(scattered, np.uint32(k), out=shifted)
        _permuted(shifted, spare, (0x21F0AAAD, 0xD35A2D97))
        out[filled, k] = np.minimum.reduceat(shifted, first[filled]).astype(np.uint8)
    return out


def _sketcher(width: int):
    def prepare():
        hasher = Hasher()

        def sketch(data, offsets):
            data = LOWER[data]
            words = find_words(data, offsets, NOT_SPACE)
            values, first = shingles(hasher(data, words.start, words.end), words.first, width)
            rows = signatures(values, first)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * COORDINATES
            binary = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])
            return np.diff(first), binary

        return sketch

    return prepare


def runs_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by their first ``keys`` columns.

    A group that goes on in the next batch is held back until it is whole.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if table.num_rows == 0:
            continue
        last = 0
        for column in table.columns[:keys]:
            values = column.combine_chunks().to_numpy(zero_copy_only=False)
            changes = np.flatnonzero(values[1:] != values[:-1])
            last = max(last, int(changes[-1]) + 1 if len(changes) else 0)
        held = table.slice(last)
        if last:
            yield table.slice(0, last).combine_chunks()
    if held is not None and held.num_rows:
        yield held.combine_chunks()


def _starts(table: pa.Table, keys: int) -> np.ndarray:
    fresh = np.zeros(table.num_rows, bool)
    fresh[0] = True
    for column in table.columns[:keys]:
        values = column.combine_chunks().to_numpy(zero_copy_only=False)
        fresh[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(fresh), table.num_rows)


def _alike_in_buckets(least: int):
    """Star edges between the members of a bucket whose signatures agree in ``least`` coordinates, directly or through others."""

    def run(batches):
        for table in runs_of(batches, 2):
            bounds = _starts(table, 2)
            nodes = table.column("copy").combine_chunks()
            joined = table.column("sketch").combine_chunks()
            sketch = np.frombuffer(joined.buffers()[2], np.uint8, len(joined) * COORDINATES, joined.offset * COORDINATES)
            sketch = sketch.reshape(-1, COORDINATES)
            root = np.repeat(bounds[:-1], np.diff(bounds))
            close = np.concatenate(
                [(sketch[i : i + 65536] == sketch[root[i : i + 65536]]).sum(1) >= least for i in range(0, len(root), 65536)]
            )
            root = np.where(close, root, -1)
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if close[lo:hi].all():
                    continue
                # Whoever is not like the first member may still be like one of the others.
                queue, left = [i for i in range(lo + 1, hi) if close[i]], np.flatnonzero(~close[lo:hi]) + lo
                while len(left):
                    if not queue:
                        queue, root[left[0]], left = [left[0]], left[0], left[1:]
                    centre = queue.pop()
                    same = (sketch[left] == sketch[centre]).sum(1) >= least
                    root[left[same]] = root[centre]
                    queue.extend(left[same])
                    left = left[~same]
            rows = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(rows)), nodes.take(pa.array(root[rows]))], names=["a", "b"])

    return run


def linked_sets(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the index of the first set it is linked with, directly or through others.

    Sets are linked if 100 * intersection >= percent * union. Each search
    step compares one set with all that have no group yet.
    """
    sizes = np.diff(first)
    distinct, flat = np.unique(values, return_inverse=True)
    marked = np.zeros(len(distinct), bool)
    root = np.full(len(sizes), -1)
    left, rest, begin = np.arange(len(sizes)), flat, first[:-1]
    queue: list[int] = []
    while len(left):
        if not queue:
            root[left[0]] = left[0]
            queue.append(int(left[0]))
        else:
            centre = queue.pop()
            mine = flat[first[centre] : first[centre + 1]]
            marked[mine] = True
            shared = np.add.reduceat(marked[rest], begin, dtype=np.int64)
            marked[mine] = False
            near = 100 * shared >= percent * (sizes[left] + sizes[centre] - shared)
            near &= root[left] < 0
            root[left[near]] = root[centre]
            queue.extend(left[near].tolist())
        open_sets = root[left] < 0
        if not open_sets.any():
            break
        if open_sets.sum() * 2 < len(left) or not queue:
            rest = rest[np.repeat(open_sets, sizes[left])]
            left = left[open_sets]
            begin = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
    return root


def _linked_in_groups(width: int, percent: int):
    """Star edges between the texts of a candidate group that are linked on their full shingle sets."""

    def run(batches):
        hasher = Hasher()
        for table in runs_of(batches, 2):
            bounds = _starts(table, 2)
            nodes = table.column("copy").combine_chunks()
            parts, sizes = [], []
            for _, _, data, offsets in text_slices(table.column("text").combine_chunks()):
                data = LOWER[data]
                words = find_words(data, offsets, NOT_SPACE)
                values, first = shingles(hasher(data, words.start, words.end), words.first, width)
                parts.append(values)
                sizes.append(np.diff(first))
            values, first = np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            root = np.concatenate(
                [lo + linked_sets(values[first[lo] : first[hi]], first[lo : hi + 1] - first[lo], percent) for lo, hi in zip(bounds[:-1], bounds[1:])]
            )
            rows = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(rows)), nodes.take(pa.array(root[rows]))], names=["a", "b"])

    return run


def _components(docs: DataFrame, key: str, text: str, width: int, percent: int, bucket_block: int = BUCKET_BLOCK) -> tuple[DataFrame, DataFrame]:
    """The rows as ``key``, ``copy`` (the text's digest) and ``n_shingles``, and the component of every text that has shingles.

    A component is named by ``root``, the digest of one of its texts, and
    has the smallest key of its rows as ``component_id``.
    """
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    source = source.withColumn("copy", F.unhex(F.md5("text")))
    sketched = map_texts(source, "text", ["key", "copy"], _sketcher(width), {"n_shingles": "bigint", "sketch": "binary"})
    rows = saved(sketched.select("row.key", "row.copy", "n_shingles", "sketch"), "sketches")

    texts = rows.filter("n_shingles > 0").groupBy("copy").agg(
        F.min("key").alias("key"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch")
    )
    texts = saved(texts, "texts")
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("sketch", i * BAND_WIDTH + 1, F.lit(BAND_WIDTH))),
    )
    member = texts.select("copy", F.explode(bands).alias("bucket"))
    # At a similarity of 0.8 a signature agrees in 0.8 of its bytes, give or
    # take 0.03; four such deviations below still count as a candidate.
    share = percent / 100
    least = int(COORDINATES * (share - 4 * (share * (1 - share) / COORDINATES) ** 0.5))
    met = meetings(member, "copy", bucket_block, alone=False).join(texts.select("copy", "sketch"), "copy")
    met = met.select("bucket", "meeting", "copy", "sketch").repartition("bucket", "meeting").sortWithinPartitions("bucket", "meeting")
    binary = "a binary, b binary"
    groups = connected_components(met.mapInArrow(_alike_in_buckets(least), binary))

    groups = saved(groups.join(texts.drop("sketch").withColumnRenamed("copy", "node"), "node"), "groups")
    sizes = groups.groupBy("root").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("blocks"))
    # Every two blocks of a large group meet in one task, and each block meets itself.
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    placed = groups.join(sizes, "root").select(F.col("node").alias("copy"), "key", "root", F.explode(meets).alias("block"))
    # The list of wanted texts grows with the corpus, so it is never broadcast.
    wanted = source.withColumnRenamed("key", "own").join(placed.hint("merge"), "copy").filter(F.col("own").eqNullSafe(F.col("key")))
    wanted = wanted.select(F.xxhash64("root").alias("group"), "block", "copy", "text")
    wanted = wanted.repartition("group", "block").sortWithinPartitions("group", "block")
    links = connected_components(wanted.mapInArrow(_linked_in_groups(width, percent), binary))

    linked = links.withColumnRenamed("node", "copy")
    found = texts.select("copy", "key").join(linked, "copy", "left").withColumn("root", F.coalesce("root", "copy"))
    smallest = found.groupBy("root").agg(F.min("key").alias("component_id"))
    return rows.select("key", "copy", "n_shingles"), found.join(smallest, "root").select("copy", "root", "component_id")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, percent: int = 80, bucket_block: int = BUCKET_BLOCK
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Words are separated by ASCII whitespace and compared with A-Z in lower
    case. Documents are linked when their shingle sets of ``width`` words
    have a Jaccard similarity of at least ``percent`` / 100;
    ``component_id`` is the smallest key that can be reached over links.
    A link is found unless its signatures fail in all bands or on the
    whole, which happens to fewer than one in ten thousand pairs at a
    similarity of 0.8, and to fewer above.

    A text without words, or null, has no shingles and is its own
    component. Rows that repeat a key and text share their result. A null
    key is never the smallest unless all keys of the component are null.
    Other columns are ignored.
    """
    rows, found = _components(docs, key, text, width, percent, bucket_block)
    component_id = F.when(F.col("n_shingles") == 0, F.col("key")).otherwise(F.col("component_id"))
    return rows.join(found, "copy", "left").select(
        F.col("key").alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("key").eqNullSafe(component_id).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, percent: int = 80) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of near duplicates.

    It is a row with the smallest key of the group. Texts without words
    have no duplicates and all stay.
    """
    rows, found = _components(docs, key, text, width, percent)
    rows = rows.filter("n_shingles > 0").groupBy("key", "copy").agg(F.count("*").alias("times")).join(found, "copy")
    named = F.when(F.col("key").eqNullSafe(F.col("component_id")), F.col("copy"))
    first = rows.groupBy("root").agg(F.min(named).alias("first"))
    stays = named.eqNullSafe(F.col("first"))
    # Rows to drop, and those to keep only one of.
    marked = rows.join(first, "root").select(F.col("key").alias("marked_key"), F.col("copy").alias("marked_copy"), stays.alias("once"), "times")
    # Their number grows with the corpus, so they are never broadcast.
    marked = saved(marked.filter("not once or times > 1").drop("times"), "duplicates").hint("merge")
    source = docs.select(F.struct("*").alias("row"), F.col(f"`{key}`").alias("key"), F.unhex(F.md5(F.col(f"`{text}`").cast("string"))).alias("copy"))
    same = F.col("copy").eqNullSafe(F.col("marked_copy")) & F.col("key").eqNullSafe(F.col("marked_key"))
    single = source.join(marked, same, "left_anti")
    repeated = source.join(marked.filter("once"), same, "left_semi").dropDuplicates(["key", "copy"])
    return single.union(repeated).select("row.*")
