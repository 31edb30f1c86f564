"""Groups of near-duplicate texts by 64-bit fingerprints (SimHash).

Similar texts have fingerprints that differ in few bits. To find these
without comparing all, fingerprints are cut into so few segments that one
of them differs in at most one bit. Each segment is stored once for each
of its bits with that bit left out, so two segments that differ in one
bit have a variant in common. Fingerprints that share a variant are then
compared as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.buckets import meetings
from creditlens.llm.components import connected_components
from creditlens.llm.near_duplicates import runs_of
from creditlens.llm.scratch import saved

BITS = 64
SEED = 42
# Up to a million bytes, and then on to the end of the word.
PIECE = re.compile(rb"(?s).{1,1000000}[^\x20\x09-\x0D]*")
# Members of a bucket that form a block, and of a group whose pairs are all looked at together.
BLOCK = 16384
FEW = 32


def fingerprint(text: bytes, width: int) -> int:
    """The signed 64-bit fingerprint of a text: each bit is that of most hashes of its runs of ``width`` words."""
    ones, runs, carried = np.zeros(BITS, np.int64), 0, []
    for piece in PIECE.finditer(text):
        words = carried + piece.group().lower().split()
        # The next piece's runs begin with the last words of this one.
        carried = words[max(len(words) - width + 1, 0) :]
        if len(words) < width:
            continue
        joined, size = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
        end = np.cumsum(size + 1) - 1
        spans = zip((end - size).tolist(), end[width - 1 :].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        runs += len(hashes) // 8
    if carried and not runs:
        ones += np.unpackbits(np.frombuffer(xxhash.xxh64_digest(b" ".join(carried), SEED), np.uint8))
        runs = 1
    return int.from_bytes(np.packbits(2 * ones > runs).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4) -> DataFrame:
    """``key`` and ``fingerprint`` (a signed 64-bit number) for every row of ``docs``; zero for texts without words."""
    source = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary"))

    def run(batches):
        for batch in batches:
            found = [fingerprint(value.as_buffer().to_pybytes(), width) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["key", "fingerprint"])

    return source.mapInArrow(run, source.select("key").schema.add("fingerprint", "long"))


def _variants(differing: int) -> Column:
    """One bucket for each bit of the fingerprint: the segment around the bit, without it."""
    cuts = [round(i * BITS / (differing // 2 + 1)) for i in range(differing // 2 + 2)]
    masks = [(((1 << hi) - (1 << lo)) ^ (1 << bit)) for lo, hi in zip(cuts, cuts[1:]) for bit in range(lo, hi)]
    signed = F.array(*[F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask) for mask in masks])
    return F.transform(signed, lambda mask, bit: F.xxhash64(bit, F.col("fingerprint").bitwiseAND(mask)))


def _star_links(values: np.ndarray, differing: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each value to the first that can be reached from it over steps of at most ``differing`` bits."""
    left, queue, ends, roots = values, [], [], []
    while len(left):
        if not queue:
            root, left = left[0], left[1:]
            queue = [root]
        near = np.bitwise_count(left ^ queue.pop()) <= differing
        if near.any():
            ends.append(left[near])
            roots.append(np.full(len(ends[-1]), root))
            queue.extend(ends[-1])
            left = left[~near]
    empty = [values[:0]]
    return np.concatenate(ends or empty), np.concatenate(roots or empty)


def _linked_in_buckets(differing: int):
    def run(batches):
        for table in runs_of(batches, 2):
            bucket, meeting, stored = (column.combine_chunks().to_numpy() for column in table.columns[:3])
            values = stored.view(np.uint64)
            fresh = np.flatnonzero((bucket[1:] != bucket[:-1]) | (meeting[1:] != meeting[:-1])) + 1
            bounds = np.concatenate([[0], fresh, [len(values)]])
            sizes = np.diff(bounds)
            found = [_star_links(values[lo:hi], differing) for lo, hi in zip(bounds[:-1][sizes > FEW], bounds[1:][sizes > FEW])]
            # Small groups, together: each row with the next one of its group, then with the one after that, and so on.
            last = np.repeat(bounds[1:], sizes)
            at = np.flatnonzero(np.repeat(sizes <= FEW, sizes))
            for step in range(1, FEW):
                at = at[at + step < last[at]]
                near = at[np.bitwise_count(values[at] ^ values[at + step]) <= differing]
                found.append((values[near + step], values[near]))
            a, b = (np.concatenate(ends).view(np.int64) for ends in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def fingerprint_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, differing: int = 4, block: int = BLOCK
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs``.

    Words are separated by ASCII whitespace and compared with A-Z in lower
    case. All runs of ``width`` words count, also repeated ones; a text
    with fewer words is one run. Documents are linked when their
    fingerprints differ in at most ``differing`` bits, and ``component_id``
    is the smallest key that can be reached over links. No link is missed.

    Null texts and texts without words have the fingerprint zero and are
    linked like others. A null key is never the smallest unless all keys
    of the component are null. Other columns are ignored.
    """
    rows = saved(fingerprints(docs, key, text, width), "fingerprints")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct")
    members = distinct.select("fingerprint", F.explode(_variants(differing)).alias("bucket"))
    met = meetings(members, "fingerprint", block).select("bucket", "meeting", "fingerprint")
    met = met.repartition("bucket", "meeting").sortWithinPartitions("bucket", "meeting", "fingerprint")
    links = connected_components(met.mapInArrow(_linked_in_buckets(differing), "a bigint, b bigint"))

    found = distinct.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    found = found.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = found.groupBy("root").agg(F.min("key").alias("component_id"))
    found = found.join(smallest, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return rows.join(found, "fingerprint").select(F.col("key").alias(key), digits.alias("fingerprint"), "component_id")
