"""Personal data patterns against plain searches, learned contexts, and masking. All data are made up."""

from __future__ import annotations

import random
import re

from creditlens.llm.personal_data import KINDS, masked, personal_data
from tests.llm.conftest import prose


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def _plain(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in sorted(found, key=lambda x: (KINDS.index(x[0]), x[1].start()))]


def test_pattern_matches_equal_plain_searches(spark):
    texts = [
        "é a.b@c.de, x@y.z%w@q.r \U0001f600 @a.b c@d a@b..c a@b.c@d.e",
        "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255 99999999999999999999.1.1.1 1.1.1",
        "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 00000000000000000000",
        "+1 (414) 555-7134. +49 30 1234 +1(((2 ++12345678901 +1234567890123456",
        "",
        None,
    ]
    draw = random.Random(1)
    texts += ["".join(draw.choices("a1.@+-( 9é\n", k=400)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.row.doc_id: [tuple(s)[:3] for s in r.known] for r in personal_data(docs, ["doc_id"]).collect()}
    assert found == {i: _plain(text or "") for i, text in enumerate(texts)}


def test_contexts_reveal_numbers_without_a_known_form(spark):
    rows = [(i, f"{' '.join(prose(i, 9))} telephone: +1 (414) 555-{1000 + i}. invoice {10_000_000 + i}") for i in range(30)]
    rows += [(100, "é lo telephone 414.555.9999, ba"), (101, "invoice 414.555.8888")]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    extra = {r.row.doc_id: [tuple(s) for s in r.spans] for r in found if len(r.spans) > len(r.known)}
    assert extra == {100: [("phone", 15, 27)]}


def test_contexts_reveal_spaced_numbers_and_lists(spark):
    rows = [(i, f"{' '.join(prose(i, 9))} telephone: +1 (414) 555-{1000 + i}. e-mail: a{i}@lo.de. invoice {10_000_000 + i}") for i in range(30)]
    cases = {
        "ba telephone 414 555 9999, lo": "ba telephone [phone], lo",
        "ba telephone 030 123 45 67.": "ba telephone [phone].",
        "ba telephone (414) 555-9999 lo": "ba telephone [phone] lo",
        "ba telephone 030-12345 67 lo": "ba telephone [phone] lo",
        "ba telephone 4145559999 12 lo": "ba telephone [phone] 12 lo",
        "ba telephone 4145559999, 4145558888 / 414 555 7777; lo": "ba telephone [phone], [phone] / [phone]; lo",
        "ba telephone +1 414 555 1234, 414 555 8888 lo": "ba telephone [phone], [phone] lo",
        "ba e-mail anna1@müller.de, 2bo@müller.de": "ba e-mail [email], [email]",
        "ba telephone 414 lo 555 9999": "ba telephone 414 lo 555 9999",
        "invoice 414 555 8888, 4145558888": "invoice 414 555 8888, 4145558888",
    }
    rows += list(enumerate(cases, 100))
    clean = {r.doc_id: r.text for r in masked(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id >= 100").collect()}
    assert {text: clean[i] for i, text in enumerate(cases, 100)} == cases


def test_masking(spark):
    rows = [(1, "é a@b.cd and +1 414 555 7134!"), (2, "nothing"), (3, None), (4, "a@1.2.3.4 x")]
    clean = {r.doc_id: r.text for r in masked(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean == {1: "é [email] and [phone]!", 2: "nothing", 3: None, 4: "[email] x"}


def test_odd_rows(odd_docs, no_docs):
    found = personal_data(odd_docs, odd_docs.columns)
    assert found.count() == odd_docs.count()
    clean = masked(odd_docs)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    assert personal_data(no_docs, ["doc_id"]).count() == 0 and masked(no_docs).count() == 0


def test_a_text_with_very_many_matches(spark):
    """Comparing every match with every other would take hours here."""
    n = 100_000
    text = "".join(f"ba {i % 200}.7.8.9, lo 1234567{i:06d};\n" for i in range(n))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    clean = masked(docs).first().text
    assert clean.count("[ip]") == n and clean.startswith("ba [ip], lo ") and clean.endswith(";\n")
