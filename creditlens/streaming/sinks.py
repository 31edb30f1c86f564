"""Exactly-once batch logs for ``foreachBatch`` sinks, read as tables.

Each micro-batch writes its rows into its own partition ``batch_id=N``
with dynamic partition overwrite. Spark replays a batch after a failure
with the same id and the same rows, so the replay rewrites that one
partition and nothing is lost or doubled. A table is what a job's own
``merge`` makes of all batches; no state is kept between them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators.model import path_exists


def batch_writer(
    path: str, per_batch: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch as partition ``batch_id``.

    ``per_batch`` is an optional batch transformation applied first, for
    aggregates that need no state across batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if per_batch is not None:
            batch = per_batch(batch)
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of a log; no rows when nothing was written yet, or only empty batches."""
    full = f"{schema}, batch_id long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _snapshots_dir(path: str) -> str:
    return path.rstrip("/") + "__snapshots"


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Highest batch id covered by a complete snapshot of the log, if any."""
    root = _snapshots_dir(path)
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            upto = int(name[len("upto=") :])
            best = upto if best is None or upto > best else best
    return best


def read_merged(spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``merge`` over the newest complete snapshot and the batches after it.

    ``merge`` keeps the columns, and merging parts first must give the same.
    """
    log = read_log(spark, path, schema)
    upto = latest_snapshot(spark, path)
    if upto is None:
        return merge(log.drop("batch_id"))
    snapshot = spark.read.schema(schema).parquet(f"{_snapshots_dir(path)}/upto={upto}")
    return merge(snapshot.unionByName(log.filter(F.col("batch_id") > upto).drop("batch_id")))


def compact_log(spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Write the merged log as of the last batch into ``upto=<batch>``.

    Later reads start from it and scan only newer batch partitions. Old
    batch partitions stay in place; expiring them is a retention choice
    left to the table's owner.
    """
    last = read_log(spark, path, schema).agg(F.max("batch_id")).first()[0]
    if last is not None and last != latest_snapshot(spark, path):
        read_merged(spark, path, schema, merge).write.mode("overwrite").parquet(f"{_snapshots_dir(path)}/upto={last}")
    return last


def run_to_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str,
    available_now: bool = True,
    processing_time: str | None = None,
    per_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start ``stream`` into the log at ``path``; with ``available_now`` run
    until the source is drained and return the finished query."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(path, per_batch))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
