"""Writers for job outputs.

Every output is written with ``mode('overwrite')`` through Spark's file
committer: a rerun replaces the previous files, and a failed write leaves
no partial table behind for readers of the committed output.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from creditlens.session import checkpoint_root

# Text keeps its outer spaces and line breaks. Null is an empty field, as BI tools expect, and empty text a pair of quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Stands for a pair of quotes while a file is read; no text holds this code point.
EMPTY_TEXT = "\uffff"


def read_report(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A CSV report that ``write_table`` wrote, with exactly the values and column names it had.

    Only in a table whose single column is text, null comes back as empty text.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    # Names that differ only by case can't be read, so columns are read by position.
    by_place = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)])
    options = CSV_OPTIONS | {"emptyValue": EMPTY_TEXT, "multiLine": True}
    found = spark.read.schema(by_place).options(**options).csv(path)
    text = lambda f: F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name))
    return found.select([text(f).alias(f.name) if f.dataType == StringType() else f.name for f in by_place]).toDF(*[f.name for f in fields])


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there, and read it back.

    ``single_file`` is for small, bounded reports that a BI tool opens as
    one CSV; it must not be used for loan-grain tables. The returned frame
    reads the written files, which also cuts the lineage of later steps.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # A line can't be empty, so a single column has quotes for null too.
        alone = {"nullValue": '""'} if len(df.columns) == 1 else {}
        writer.options(**CSV_OPTIONS | alone).csv(path)
        return read_report(df.sparkSession, path, df.schema)
    writer.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path).select(*df.columns)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    For rows that several passes share: they read these few columns and
    don't repeat the work behind them, also when an executor is lost.
    """
    path = f"{checkpoint_root(df.sparkSession)}/creditlens/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
