"""WARC archives of web pages: written from a table, and read back as one row per capture.

Every capture is a transaction of three records: the request, the response
(or a revisit, which says that an earlier capture had the same payload),
and metadata. ``WARC-Concurrent-To`` ties the records of a capture to one
of them, and following it puts the capture together again. The reader
takes archives of other tools as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.scratch import saved

END = "\r\n"
# Every record begins with this text and the rest of the format's version.
START = "WARC/1."
# What a revisit record refers to: a capture whose payload has the same digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads below this size are always stored, since a revisit record would save nothing.
LEAST_REVISIT = 100
# The fields of a record that the reader returns, beside its payload.
FIELDS = {
    "type": "warc-type",
    "id": "warc-record-id",
    "concurrent_to": "warc-concurrent-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "digest": "warc-payload-digest",
}


def _urn(uuid: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def _record(kind: str, fields: dict[str, Column], body: Column) -> Column:
    lines = [F.lit(f"{START}1{END}WARC-Type: {kind}{END}")]
    for name, value in fields.items():
        lines.append(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)), F.lit("")))
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit(END + END), body)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", compression: str = "gzip") -> None:
    """Writes three records for each row of ``pages`` to WARC 1.1 files below ``path``.

    The payload is the html in UTF-8, empty if null. Of the captures with
    equal payloads of at least ``LEAST_REVISIT`` bytes, that with the
    smallest key is stored, and the others revisit it. Rows that repeat
    the smallest key are all stored. Line breaks and other controls in a
    url are replaced by ``%20``, as a header takes one line; a null url
    gives records without a target. The records' date is the time of
    writing. ``compression`` packs each file as a whole; use ``none`` for
    tools that seek to single records.
    """
    now = F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    payload = F.coalesce(F.col(f"`{html}`").cast("string"), F.lit(""))
    address = F.regexp_replace(F.col(f"`{url}`").cast("string"), r"[\x00-\x20\x7F]", "%20")
    source = pages.select(F.col(f"`{key}`").alias("key"), address.alias("url"), payload.alias("payload"))
    source = source.withColumn("digest", F.sha2("payload", 256))
    known = F.when(F.col("key").isNotNull(), F.struct("key", "url"))
    first = source.filter(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min(known).alias("first"), F.count("*").alias("copies"))
    # Written out first, so the join knows its real size: few repeats are broadcast, and the pages stay where they are.
    first = saved(first.filter("copies > 1").drop("copies"), "repeats")
    rows = source.join(first, "digest", "left")
    for name in ("request", "response", "metadata"):
        rows = rows.withColumn(name, F.uuid())
    revisit = F.col("first").isNotNull() & ~F.col("first.key").eqNullSafe(F.col("key"))

    def record(kind: str, name: str, content: str, fields: dict[str, Column], body: Column) -> Column:
        named = {"WARC-Record-ID": _urn(F.col(name)), "WARC-Date": now, "WARC-Target-URI": F.col("url"), "Content-Type": F.lit(content)}
        named |= {"WARC-Concurrent-To": _urn(F.col("request"))} if name != "request" else {}
        return _record(kind, named | fields, body)

    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest"))}
    earlier = {"WARC-Profile": F.lit(SAME_PAYLOAD), "WARC-Refers-To-Target-URI": F.col("first.url"), "WARC-Refers-To-Date": now}
    size = F.octet_length("payload").cast("string")
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), size, F.lit(END + END))
    about = F.concat(
        F.coalesce(F.concat(F.lit("capture: "), F.col("key").cast("string"), F.lit(END)), F.lit("")),
        F.concat(F.lit("payload-bytes: "), size, F.lit(END)),
        F.when(revisit, F.concat(F.lit("refers-to: "), F.col("first.key").cast("string"), F.lit(END))).otherwise(""),
    )
    response = "application/http;msgtype=response"
    records = F.array(
        record("request", "request", "application/http;msgtype=request", {}, F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.0{END}{END}"))),
        F.when(revisit, record("revisit", "response", response, digest | earlier, answer)).otherwise(
            record("response", "response", response, digest, F.concat(answer, F.col("payload")))
        ),
        record("metadata", "metadata", "application/warc-fields", {}, about),
    )
    # A record ends with two line ends, which Spark writes as its line separator.
    lines = rows.select(F.explode(records).alias("value"))
    lines.write.option("lineSep", END + END).option("compression", compression).text(path)


def _parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a record, by their names in lower case, and all that follows its blank line."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split(END)[1:])
    fields: dict[str, str] = {}
    for name, _, value in lines:
        fields.setdefault(name.strip().lower(), value.strip())
    return fields, rest


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the pieces between record starts until each record has its ``Content-Length``, and takes it apart."""
    start = START.encode()
    names = [*FIELDS, "payload"]
    open_file, pieces, missing = None, [], 0
    for batch in batches:
        found: list[tuple] = []
        for file, piece in zip(batch.column("file").to_pylist(), batch.column("piece").to_pylist()):
            if missing > 0 and file == open_file:
                # The payload itself holds the text that begins a record.
                pieces.append(piece)
                missing -= len(start) + len(piece)
            elif missing > 0:
                raise ValueError(f"a record in {open_file} is cut off")
            elif piece.strip():
                fields, rest = _parsed(piece)
                if "content-length" not in fields:
                    raise ValueError(f"{file} holds text that is no record; compress plain files whose payloads quote other archives")
                open_file, pieces, missing = file, [piece], int(fields["content-length"]) - len(rest)
            if pieces and missing <= 0:
                fields, rest = _parsed(start.join(pieces))
                block = rest[: int(fields["content-length"])]
                if fields.get("content-type", "").startswith("application/http"):
                    block = block.partition(b"\r\n\r\n")[2]
                values = [fields.get(name) for name in FIELDS.values()]
                found.append((*values, block))
                pieces = []
        columns = list(zip(*found)) or [()] * len(names)
        types = [pa.string()] * len(FIELDS) + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
    if missing > 0:
        raise ValueError(f"a record in {open_file} is cut off")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files below ``path``, one row each, whoever wrote them.

    ``payload`` is binary: the record's content, for HTTP messages what
    follows their headers. A field that a record lacks is null. A record
    that is cut off is an error, and so is a response whose payload doesn't
    fit its SHA-256 digest in hex; other digests are not checked. One task
    reads a gzip file; plain files are split.
    """
    # Split where records begin. Payloads may hold the same text, so the lengths decide what is a record.
    parts = spark.read.option("lineSep", START).text(path)
    parts = parts.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    records = parts.mapInArrow(_records, ", ".join(f"{name} string" for name in FIELDS) + ", payload binary")
    checked = (F.col("type") == "response") & F.col("digest").rlike("^sha256:[0-9a-f]{64}$")
    damaged = F.coalesce(checked, F.lit(False)) & (F.col("digest") != F.concat(F.lit("sha256:"), F.sha2("payload", 256)))
    digest = F.when(damaged, F.raise_error(F.lit("damaged payload in a response record"))).otherwise(F.col("digest"))
    return records.withColumn("digest", digest)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: ``url`` and the nested records ``request``, ``response`` and ``metadata``.

    Records belong together if they name the same record as concurrent, or
    are that record. ``response`` has the type response or revisit; a
    revisit has no payload of its own. ``metadata`` is a map of its fields.
    A missing record is null. Of several records of a kind in one capture,
    that with the smallest id counts.
    """
    records = read_records(spark, path).filter("type in ('request', 'response', 'revisit', 'metadata')")
    whole = F.struct("id", "type", "date", "digest", "url", "payload")
    of_kind = {
        "request": F.col("type") == "request",
        "response": F.col("type").isin("response", "revisit"),
        "metadata": F.col("type") == "metadata",
    }
    # All kinds are gathered in one pass: the archive is read and shuffled once.
    captures = records.groupBy(F.coalesce("concurrent_to", "id").alias("capture")).agg(
        *(F.min(F.when(kind, whole)).alias(name) for name, kind in of_kind.items())
    )
    lines = F.rtrim(F.col("metadata.payload").cast("string"), F.lit(END))
    return captures.select(
        F.coalesce("response.url", "request.url", "metadata.url").alias("url"),
        F.col("request").dropFields("type", "digest", "url").alias("request"),
        F.col("response").dropFields("url").alias("response"),
        F.str_to_map(lines, F.lit(END), F.lit(": ")).alias("metadata"),
    )
