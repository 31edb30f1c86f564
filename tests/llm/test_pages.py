"""Web archives there and back, and URL verdicts."""

from __future__ import annotations

import gzip
import random
import re

import pytest

from creditlens.llm.url_reputation import host_reputation, url_verdicts
from creditlens.llm.web_archive import read_captures, write_archives

PAGES = "page_id long, url string, html string"


def test_archives_come_back_whole(spark, tmp_path):
    trap = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" + "é\U0001f600" * 40
    rows = [(3, "http://a/ b\r\nx", trap), (2, None, trap), (7, "u", trap), (4, "u", None), (5, "u", ""), (6, "u", "\r\n" * 3000)]
    rows += [(None, "n", "q" * 200), (8, "s", "small"), (9, "s", "small"), (10, "r", "z" * 100), (10, "r", "z" * 100)]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as digest", "2 as request", "3 as first")
    path = str(tmp_path / "archives")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        write_archives(pages.repartition(2), path)
        captures = read_captures(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    number = lambda text: None if text is None else int(text)
    found = sorted(
        (number(c.metadata.get("capture")) or 0, c.response.type, c.response.payload.decode(), number(c.metadata.get("refers-to"))) for c in captures
    )
    revisits = {3: 2, 7: 2}
    assert found == sorted((i or 0, "revisit", "", revisits[i]) if i in revisits else (i or 0, "response", html or "", None) for i, _, html in rows)
    assert all(int(c.metadata["payload-bytes"]) == len(c.response.payload) for c in captures if c.response.type == "response")


def test_an_empty_table_makes_an_empty_archive(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([], PAGES), path)
    assert read_captures(spark, path).count() == 0


def test_records_carry_the_fields_of_the_format(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([(1, "http://a/1", "x" * 100), (2, "http://a/2", "x" * 100)], PAGES), path, compression="none")
    records = []
    for file in sorted((tmp_path / "archives").glob("part-*")):
        rest = file.read_bytes()
        # A plain reader of the format: a header, a blank line, as many bytes as the header says, two line ends.
        while rest:
            head, _, rest = rest.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            records.append((fields, rest[:size]))
            assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
            rest = rest[size + 4 :]
    assert len(records) == 6 and len({fields["WARC-Record-ID"] for fields, _ in records}) == 6
    assert all(re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"]) for fields, _ in records)
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"]) for fields, _ in records)
    (revisit,) = (fields for fields, _ in records if fields["WARC-Type"] == "revisit")
    assert revisit["WARC-Profile"].endswith("/revisit/identical-payload-digest") and revisit["WARC-Refers-To-Target-URI"] == "http://a/1"
    (page,) = (block for fields, block in records if fields["WARC-Type"] == "response")
    assert page.startswith(b"HTTP/1.1 200 OK\r\n") and page.endswith(b"\r\n\r\n" + b"x" * 100)


def _foreign(kind: str, number: int, fields: str, block: bytes) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:uuid:{number}>\r\n{fields}Content-Length:{len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_archives_of_other_tools_are_read(spark, tmp_path):
    # Made-up records in another order and spelling: each packed by itself, the request naming the response, bytes that are no text.
    image = b"\x89PNG\xff\x00\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n" * 3
    http = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n"
    records = [
        _foreign("warcinfo", 1, "", b"software: other\r\n"),
        _foreign("response", 2, "WARC-Target-URI: http://a/i.png\r\nContent-Type: application/http; msgtype=response\r\n", http + image),
        _foreign("request", 3, "WARC-Concurrent-To: <urn:uuid:2>\r\n", b"GET /i.png HTTP/1.1\r\n\r\n"),
        _foreign("response", 4, "WARC-Target-URI: http://a/empty\r\n", b""),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = {c.url: c for c in read_captures(spark, str(tmp_path)).collect()}
    assert set(found) == {"http://a/i.png", "http://a/empty"}
    assert bytes(found["http://a/i.png"].response.payload) == image and found["http://a/i.png"].request.id == "<urn:uuid:3>"
    empty = found["http://a/empty"]
    assert bytes(empty.response.payload) == b"" and empty.request is None and empty.metadata is None
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(b"".join(records)[:-60]))
    with pytest.raises(Exception, match="cut off|no record"):
        read_captures(spark, str(tmp_path)).collect()


def test_rules_and_reputation(spark):
    draw, rows = random.Random(3), []
    for host, rate, n in (("bad.foo.com", 0.95, 200), ("good.foo.com", 0.05, 200), ("fine.org", 0.1, 300), ("once.org", 1, 1)):
        rows += [(len(rows) + i, f"https://{host}/en/{i}", int(draw.random() < rate)) for i in range(n)]
    more = [
        "HTTP://X.Example.NET/en/1?q=/fr/",
        "http://example.net/de/",
        "http://anet/en/",
        "http://example.net?x",
        "nowhere",
        None,
        "a://b.ORG/fr/x://c.net/",
        "http://new.bad.foo.com/",
    ]
    rows += [(9000 + i, url, None) for i, url in enumerate(more)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad int").selectExpr("*", "'x' as host", "'y' as key")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    found = {r.page_id: r for r in url_verdicts(pages, rules).collect()}
    assert len(found) == len(rows)
    verdicts = {r.host: r.verdict for i, r in found.items() if i < 9000}
    assert verdicts == {"bad.foo.com": "block", "good.foo.com": "allow", "fine.org": "allow", "once.org": "allow"}
    assert [tuple(found[9000 + i])[1:] for i in range(len(more))] == [
        ("x.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/de/", "net/", "block"),
        ("anet", "/en/", None, "allow"),
        ("example.net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("b.org", "/fr/x://c.net/", "org/fr/", "allow"),
        ("new.bad.foo.com", "/", None, "allow"),
    ]


def test_sites_below_a_two_part_suffix_are_domains_of_their_own(spark):
    rows = [("www.a.co.uk", 1)] * 90 + [("www.b.co.uk", 0)] * 90 + [("new.a.co.uk", None), ("new.b.co.uk", None), ("co.uk", None), ("", None)]
    outcomes = spark.createDataFrame(rows, "host string, bad int")
    found = {r.host: r.a / (r.a + r.b) for r in host_reputation(outcomes).collect()}
    assert found["new.a.co.uk"] > 0.8 > 0.2 > found["new.b.co.uk"] and len(found) == 6
    # With one-part suffixes only, both sites are one domain.
    found = {r.host: r.a / (r.a + r.b) for r in host_reputation(outcomes, suffixes=()).collect()}
    assert found["new.a.co.uk"] == found["new.b.co.uk"]


def test_small_hosts_lean_on_their_domain(spark):
    rows = [("a.x.com", 1)] * 90 + [("b.x.com", 1)] * 80 + [("c.y.com", 0)] * 90 + [("d.x.com", None), ("d.y.com", None), ("e.com", 1)]
    found = {r.host: r.a / (r.a + r.b) for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["d.x.com"] > 0.9 > 0.1 > found["d.y.com"] and found["e.com"] < found["a.x.com"]
    nothing = spark.createDataFrame([], "page_id long, url string, bad int")
    assert url_verdicts(nothing, {"net/": "block"}).count() == 0
