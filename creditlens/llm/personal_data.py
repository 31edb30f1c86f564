"""Personal data in texts: fixed patterns, and contexts that learn from them.

What the patterns find are the seeds. The words before them become lexical
patterns, whose trust depends on how many of the identifiers behind them
are known. Unknown identifiers inherit trust from the words before them,
and pass it on to other such words, for a few rounds. Words that are
trusted in the end reveal identifiers that no fixed pattern knows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.scratch import saved

KINDS = ("email", "ip", "card", "phone")
# Each pattern starts where its first run of characters does, or right after
# the match before it, and never gives characters back: no text takes more
# than a few steps per character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A quick look tells most texts that have no match.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
SPANS = "array<struct<kind: string, start: bigint, end: bigint, text: string, before: string>>"
_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# What may stand between the digit groups of one number: single spaces, brackets, hyphens, dots and slashes.
_JOIN = r"(?:\x20?[-\u2013./()]){0,3}+\x20?+"
_SEVEN = rf"[0-9](?:{_JOIN}[0-9]){{6}}"
# Digit groups with seven digits or more (a first group of nine is a number of
# its own), four groups with dots, and words with an at sign or at least seven
# digits; all without closing punctuation.
_CANDIDATE = (
    rf"(?:(?<![\p{{L}}\p{{N}}])(?:\+?\(?(?={_SEVEN})[0-9]{{1,8}}+(?![0-9])(?:{_JOIN}[0-9]++)++|[0-9]++(?:\.[0-9]++){{3}})"
    r"|(?<!\S)(?:[^\s@]*+@|[^\s@0-9]*+[0-9](?:[^\s0-9]*+[0-9]){6}))"
    r"(?:\S*[^\s.,;:!?)\]'\"])?"
)
ROUNDS = 3
# Characters in each piece of a text whose identifiers are replaced.
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of ``value``, which is computed only once."""
    return F.transform(F.array(value), use)[0]


def _steps(items: Column) -> Column:
    """The powers of two up to the number of items."""
    return F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(items))) - 1), lambda k: F.pow(F.lit(2), k).cast("int"))


def _running(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each item joined with all before it, in a number of passes that grows with the logarithm of their number.

    ``join`` gets what is before an item, null for the first ones, and the item.
    """

    def scan(items: Column) -> Column:
        return F.aggregate(_steps(items), items, lambda done, step: F.transform(done, lambda x, i: join(F.get(done, i - step), x)))

    return _with(items, scan)


def _matches(text: Column, pattern: str) -> Column:
    """Start, end, text and the word before each match, counted in characters.

    Matches with no word between them are a list, and share the word before the first.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def measured(pair: Column, i: Column) -> Column:
        size = F.char_length(pair["match"]).cast("bigint")
        word = F.lower(F.regexp_extract(F.right(pair["gap"], F.lit(40)), r"([\p{L}\p{N}_-]+)[^\p{L}\p{N}]*$", 1))
        listed = (i > 0) & pair["gap"].rlike(r"^[^\p{L}\p{N}]{0,40}$")
        end = F.char_length(pair["gap"]) + size
        return F.struct(end.alias("end"), size.alias("size"), pair["match"].alias("text"), F.when(~listed, word).alias("before"))

    def after(last: Column, one: Column) -> Column:
        end = one["end"] + F.coalesce(last["end"], F.lit(0))
        return F.struct(end.alias("end"), one["size"], one["text"], F.coalesce(one["before"], last["before"]).alias("before"))

    # The last gap has no match behind it.
    found = _running(F.transform(F.filter(pairs, lambda p: p["match"].isNotNull()), measured), after)
    return F.transform(found, lambda m: F.struct((m["end"] - m["size"]).alias("start"), m["end"], m["text"], m["before"]))


def _furthest(last: Column, one: Column) -> Column:
    """The span ``one``, its end moved to the furthest end so far."""
    return one.withField("end", F.greatest(last["end"], one["end"]))


def _apart(spans: Column, known: Column) -> Column:
    """The spans that touch none of the known ones, each looked up by halving."""

    def lookup(known: Column) -> Column:
        steps = F.reverse(_steps(known))

        def free(span: Column, steps: Column) -> Column:
            before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(known, n + step - 1)["start"] < span["end"], n + step).otherwise(n))
            return F.coalesce(F.get(known, before - 1)["end"] <= span["start"], F.lit(True))

        return _with(steps, lambda steps: F.filter(spans, lambda span: free(span, steps)))

    by_start = F.array_sort(F.transform(known, lambda k: F.struct(k["start"], k["end"])))
    return F.when(F.size(known) == 0, spans).otherwise(_with(_running(by_start, _furthest), lookup))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    backwards = F.split(F.reverse(digits), "")
    value = F.transform(F.filter(backwards, lambda d: d != ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(value, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = _digits(match)
    size = F.length(digits)
    if kind == "ip":
        return match.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    if kind == "card":
        return F.when(size.between(13, 19), _luhn(digits)).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _of_kind(kind: str, text: Column) -> Column:
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["text"]))
    spans = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"], m["text"], m["before"]))
    return F.when(text.rlike(HINTS[kind]), spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _trusted_words(seeds: DataFrame, unknown: DataFrame, trust: float, support: int) -> DataFrame:
    """``before`` and ``kind`` for the words that announce identifiers of one kind.

    ``seeds`` have ``before``, ``text`` and ``kind``, ``unknown`` ones have
    ``before`` and ``text``. In each round a word's trust for a kind is the
    share of that kind among the identifiers behind it, and an unknown
    identifier belongs to a kind as far as the words before it do on
    average.
    """
    seeds = seeds.filter("before <> ''").groupBy("before", "text", "kind").agg(F.lit(1.0).alias("belief"))
    unknown = saved(unknown.filter("before <> ''").select("before", "text").distinct(), "unknown")
    seeds = saved(seeds, "seeds")
    size = seeds.select("before", "text").union(unknown).distinct().groupBy("before").agg(F.count("*").alias("size"))
    size = saved(size, "sizes")
    beliefs = seeds
    for step in range(ROUNDS):
        words = beliefs.groupBy("before", "kind").agg(F.sum("belief").alias("total")).join(size, "before")
        words = saved(words.select("before", "kind", "size", (F.col("total") / F.col("size")).alias("trust")), "words")
        if step < ROUNDS - 1:
            places = unknown.groupBy("text").agg(F.count("*").alias("places"))
            by_text = unknown.join(words, "before").groupBy("text", "kind").agg(F.sum("trust").alias("sum")).join(places, "text")
            by_text = by_text.select("text", "kind", (F.col("sum") / F.col("places")).alias("belief"))
            beliefs = seeds.unionByName(unknown.join(by_text, "text").select("before", "text", "kind", "belief"))
    # Above one half, only one kind can be trusted.
    return words.filter((F.col("trust") >= trust) & (F.col("size") >= support)).select("before", "kind")


def personal_data(docs: DataFrame, keep: list[str], text: str = "text", trust: float = 0.8, support: int = 5) -> DataFrame:
    """The columns ``keep`` as ``row``, ``known`` and ``spans`` for every row of ``docs``.

    Both list kind, start and end (characters counted from 0, end
    exclusive) by kind and then by start. ``known`` has the matches of the
    fixed patterns, ``spans`` also what learned contexts add: words with an
    at sign or many digits, and numbers in groups, behind a word that at
    least ``support`` identifiers follow, of which ``trust`` or more are of
    one kind. They never touch a known match. A null or empty text has no spans.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), body.alias("text"))
    maybe = F.when(F.col("text").rlike(rf"@|[0-9]\S{{6}}|{_SEVEN}"), _matches(F.col("text"), _CANDIDATE))
    rows = rows.select("row", F.concat(*[_of_kind(kind, F.col("text")) for kind in KINDS]).alias("known"), maybe.alias("maybe"))
    free = _apart(F.col("maybe"), F.col("known"))
    rows = saved(rows.select(F.monotonically_increasing_id().alias("number"), "row", "known", free.alias("maybe")), "identifiers")

    seeds = rows.select(F.inline("known"))
    unknown = rows.select("number", F.inline("maybe"))
    words = _trusted_words(seeds, unknown, trust, support)
    more = unknown.join(words, "before").groupBy("number").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    # Usually few rows gain anything; written out, they are broadcast if they are small.
    rows = rows.join(saved(more, "discovered"), "number", "left")
    plain = F.transform("known", lambda s: F.struct(s["kind"], s["start"], s["end"]))
    both = F.concat(plain, F.coalesce("more", F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")))
    by_kind = [F.array_sort(F.filter("all", _is(kind))) for kind in KINDS]
    return rows.select("row", plain.alias("known"), both.alias("all")).select("row", "known", F.concat(*by_kind).alias("spans"))


def masked(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` with all columns, each personal identifier in ``text`` replaced by its kind, as in ``[email]``.

    Identifiers that overlap are replaced by the kind of the first. A null
    text stays null.
    """
    found = personal_data(docs, docs.columns, text, **settings)
    body = F.col(f"row.`{text}`").cast("string")
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def replaced(ends: Column, spans: Column, blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            size = F.floor((end - 1) / BLOCK).cast("int") - first + 1
            joined = F.array_join(F.slice(blocks, first + 1, F.greatest(size, F.lit(0))), "")
            return F.substring(joined, start % BLOCK + 1, end - start)

        def piece(span: Column, i: Column) -> Column:
            at = F.coalesce(F.get(ends, i - 1)["end"], F.lit(0))
            return F.when(span["start"] >= at, F.concat(between(at, span["start"]), F.lit("["), span["kind"], F.lit("]"))).otherwise("")

        rest = between(F.element_at(ends, -1)["end"], F.char_length(body).cast("bigint"))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    # Blocks spare a walk from the start of the text to each identifier.
    blocks = F.regexp_extract_all(body, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    all_replaced = _with(by_start, lambda s: _with(_running(s, _furthest), lambda e: _with(blocks, lambda b: replaced(e, s, b))))
    clean = F.when(F.size("spans") > 0, all_replaced).otherwise(body)
    return found.select("row", clean.alias("clean")).select(*[F.col("clean").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
