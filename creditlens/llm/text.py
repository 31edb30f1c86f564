"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

Texts are handled as UTF-8 bytes in slices of about a megabyte, so that
the arrays of a slice stay in the processor's cache. A text longer than
that is a slice of its own and is still read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 1 << 20
SLICE_TEXT_BITS = 12

# ASCII whitespace separates words: space and the controls 9 to 13.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
# Lower-case letters, digits and everything outside ASCII form words.
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
# Maps A-Z to a-z and leaves every other byte, so UTF-8 stays valid.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


class Words(NamedTuple):
    """Byte ranges of the words; those of text i are first[i] up to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``lo`` to ``hi`` with their joined bytes and the offsets of each text; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    joined = column.buffers()[2]
    data = np.frombuffer(joined, np.uint8) if joined else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1
        hi = min(max(hi, lo + 1), lo + (1 << SLICE_TEXT_BITS))
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def find_words(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> Words:
    """The maximal runs of bytes that ``alphabet`` marks; no run crosses texts."""
    inside = alphabet[data]
    before = np.empty_like(inside)
    after = np.empty_like(inside)
    if len(inside):
        before[0] = after[-1] = False
        before[1:] = inside[:-1]
        after[:-1] = inside[1:]
        cuts = offsets[1:-1]
        before[cuts[cuts < len(inside)]] = False
        after[cuts[cuts > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """64-bit hashes of byte ranges from one running polynomial sum per slice.

    The same bytes have the same hash in every slice, task and run.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.letters = mix(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(0, np.uint64)

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.powers) < len(data):
            size = max(len(data), 2 * SLICE_BYTES)
            self.powers = np.full(size, self.BASE, np.uint64)
            self.inverses = np.full(size, pow(self.BASE, -1, 1 << 64), np.uint64)
            for table in (self.powers, self.inverses):
                table[0] = 1
                np.cumprod(table, out=table)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.powers[: len(data)], out=sums[1:])
        nonempty = np.minimum(start, max(len(data) - 1, 0))
        factor = self.inverses[nonempty] if len(data) else np.ones(len(start), np.uint64)
        return mix((sums[end] - sums[start]) * factor + (end - start).astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``width`` words of each text, as sorted 64-bit values, and the index of each text's first.

    A text with fewer words has one run, all its words; without words it
    has none. The values keep 52 bits of the hash; the other bits number
    the texts of a slice while it is sorted.
    """
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), runs)
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = first[owner] + np.arange(len(owner)) - begin[owner]
    value = np.zeros(len(owner), np.uint64)
    for step in range(width):
        there = at + step < first[owner + 1]
        word = np.where(there, hashes[np.minimum(at + step, max(len(hashes) - 1, 0))], np.uint64(0)) if len(at) else value
        value = value * np.uint64(Hasher.BASE) + word
    bits = np.uint64(SLICE_TEXT_BITS)
    keyed = np.sort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (mix(value) >> bits))
    fresh = np.ones(len(keyed), bool)
    fresh[1:] = keyed[1:] != keyed[:-1]
    keyed = keyed[fresh]
    owner = (keyed >> (np.uint64(64) - bits)).astype(np.int64)
    return keyed << bits, np.searchsorted(owner, np.arange(len(counts) + 1))


def map_texts(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    prepare: Callable[[], Callable[[np.ndarray, np.ndarray], Sequence]],
    fields: dict[str, str],
) -> DataFrame:
    """The columns ``keep`` as the struct ``row``, and beside it what is computed from each text.

    ``prepare`` runs once per task and returns the function that turns a
    slice (bytes, offsets) into one array per field of ``fields``, which
    maps names to SQL types. Columns of ``docs`` may have any names.
    """
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))

    def run(batches):
        compute = prepare()
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(data, offsets)]
                names = ["row", *(f"c{i}" for i in range(len(found)))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *found], names=names)

    schema = StructType([source.schema["row"]])
    for i, kind in enumerate(fields.values()):
        schema = schema.add(f"c{i}", DataType.fromDDL(kind))
    found = source.mapInArrow(run, schema)
    return found.select("row", *[F.col(f"c{i}").alias(name) for i, name in enumerate(fields)])
