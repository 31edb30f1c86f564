"""Short codes for vectors by product quantization, exact to the last bit.

Vectors become integers and are cut into equal parts. Each part position
has a codebook of a few entries, found by rounds of k-means over all rows,
and a vector's code names the nearest entry of each part. Distances are
matrix products in floating point, which the processor does fastest. To
keep them exact, integers are broken into limbs so small that no product
passes 2**53, and the products are put together again in 64-bit integers.
So results don't depend on how rows are dealt to tasks, or on the machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.scratch import saved

# Integers of this size have squared distances within 64 bits, for parts of up to 512 components.
LARGEST = 1 << 26


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as the sum of limb i times 2**(bits * i); only the last limb can be negative."""
    found = []
    while np.abs(x).max(initial=0) >= 1 << bits:
        found.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*found, x.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two (stacks of) int64 matrices, exact wherever the result fits 64 bits."""
    bits = (53 - a.shape[-1].bit_length()) // 2
    total = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    for i, low in enumerate(_limbs(a, bits)):
        for j, high in enumerate(_limbs(b, bits)):
            total += (low @ high).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part of each vector, the first of the nearest entries and the squared distance to it.

    ``vectors`` has the shape (parts, rows, components) and ``books``
    (parts, entries, components).
    """
    far = (books**2).sum(2)[:, None, :] - 2 * exact_products(vectors, books.transpose(0, 2, 1))
    entry = far.argmin(2)
    return entry, np.take_along_axis(far, entry[:, :, None], 2)[:, :, 0] + (vectors**2).sum(2)


def _in_parts(column: pa.Array, parts: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def _sums_by_entry(books: np.ndarray):
    """One row per number of a task's totals: the components summed over the parts of each entry, and then how many these are."""

    def run(batches):
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            vectors = _in_parts(batch.column(0), len(books))
            entry, _ = nearest_entries(vectors, books)
            chosen = (entry[:, None, :] == np.arange(books.shape[1])[:, None]).astype(np.int64)
            totals[:, :, :-1] += exact_products(chosen, vectors)
            totals[:, :, -1] += chosen.sum(2)
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], names=["slot", "total"])

    return run


def _encoder(books: np.ndarray):
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)

    def run(batches):
        for batch in batches:
            entry, error = nearest_entries(_in_parts(batch.column(1), len(books)), books)
            letters = np.stack([digits[entry.T >> 4], digits[entry.T & 15]], 2).reshape(len(batch), 2 * len(books))
            ends = pa.py_buffer(np.arange(len(batch) + 1, dtype=np.int32) * letters.shape[1])
            code = pa.StringArray.from_buffers(len(batch), ends, pa.py_buffer(np.ascontiguousarray(letters)))
            yield pa.RecordBatch.from_arrays([batch.column(0), code, pa.array(error.sum(0))], names=["row", "code", "error"])

    return run


def whole_vectors(df: DataFrame, vector: str, parts: int = 8, scale: int = 4096) -> DataFrame:
    """The rows of ``df`` as the struct ``row``, and beside it ``units``, the components times ``scale``, rounded down.

    Rows without a vector, or with null, NaN or infinite components, are
    left out. ``units`` is null where a vector can't be coded: where a
    component passes the range of exact distances, or where the length
    isn't the most common one that ``parts`` divides.
    """
    rows = df.select(F.struct("*").alias("row"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.filter(F.col("vector").isNotNull() & ~unusable)
    near = F.forall("vector", lambda x: F.abs(x) * scale < LARGEST)
    units = F.when(near, F.transform("vector", lambda x: F.floor(x * scale).cast("int")))
    rows = saved(rows.select("row", units.alias("units")), "vectors")
    size = F.size("units")
    common = rows.filter((size > 0) & (size % parts == 0)).groupBy(size.alias("size")).agg(F.count("*").alias("n"))
    common = common.orderBy(F.desc("n"), F.desc("size")).first()
    return rows.withColumn("units", F.when(size == (common["size"] if common else -1), F.col("units")))


def fit_codebooks(whole: DataFrame, key: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as an array of shape (parts, entries, components), fitted on all rows of ``whole_vectors`` that have ``units``.

    The vectors with the smallest keys are the first entries (null keys
    come last, ties go to the smaller vector). Each round moves every
    entry to the mean, rounded down, of the parts nearest to it; entries
    without any stay. There are fewer entries if there are fewer vectors.
    """
    usable = whole.filter("units is not null")
    first = usable.select("units", F.col(f"row.`{key}`").alias("key")).orderBy(F.asc_nulls_last("key"), "units").limit(entries).collect()
    books = np.array([row["units"] for row in first], np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        sums = usable.select("units").mapInArrow(_sums_by_entry(books), "slot bigint, total bigint")
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        # One number per component and entry, however many rows there are.
        for slot, total in sums.groupBy("slot").agg(F.sum("total")).collect():
            totals.flat[slot] = total
        count = totals[:, :, -1:]
        books = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``row``, ``code`` and ``error`` for each row of ``whole_vectors``.

    ``code`` has two hexadecimal digits for each part, the index of its
    nearest entry; ``error`` is the squared distance to these entries.
    Both are null where ``units`` is null.
    """
    usable, rest = whole.filter("units is not null"), whole.filter("units is null")
    schema = whole.select("row").schema.add("code", "string").add("error", "long")
    left_over = rest.selectExpr("row", "cast(null as string) as code", "cast(null as bigint) as error")
    return usable.mapInArrow(_encoder(books), schema).union(left_over)
