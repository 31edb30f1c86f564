"""URL verdicts from fixed rules and from the reputation of hosts.

A host's rate of bad pages is shrunk towards that of its registered
domain, the domain's towards that of its suffix, and the suffix's towards
that of all pages. How strongly depends on how much the members of a level
differ, which is estimated from the data (a beta-binomial model per
level). A host is blocked only if its rate is high beyond doubt.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.scratch import saved

# Common public suffixes of two parts, below which everyone can register a domain.
TWO_PART_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "com.br", "com.cn", "co.il",
    "co.in", "co.jp", "co.kr", "com.mx", "co.nz", "com.sg", "com.tr", "com.tw", "com.ua", "co.za",
)


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url.cast("string"), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url.cast("string"), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the ``rules`` (host, then the beginning of a path) that fits a host or its subdomains; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def domain_of(host: Column, suffixes: Sequence[str] = TWO_PART_SUFFIXES) -> Column:
    """The registered domain of a host: its suffix and the part before it; a host without such a part is its own."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*suffixes), F.substring_index(host, ".", -3)).otherwise(two)


def suffix_of(host: Column, suffixes: Sequence[str] = TWO_PART_SUFFIXES) -> Column:
    """The last part of a host, or the last two if they are among ``suffixes``."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*suffixes), two).otherwise(F.substring_index(host, ".", -1))


def _shrunk(level: DataFrame, parents: DataFrame) -> DataFrame:
    """Adds the posterior beta parameters ``a`` and ``b`` of each member's rate, given its parent's mean.

    The spread of the members around their parents gives the correlation
    of pages within a member (Kleinman's moment estimate), and with it the
    weight of the prior.
    """
    joined = level.join(parents.select(F.col("name").alias("parent"), (F.col("a") / (F.col("a") + F.col("b"))).alias("mean")), "parent")
    rate = F.col("bad") / F.col("seen")
    spread = F.col("seen") * (rate - F.col("mean")) ** 2 / (F.col("mean") * (1 - F.col("mean")))
    total = joined.filter("seen > 0").agg(F.sum(spread).alias("spread"), F.count("*").alias("members"), F.sum("seen").alias("seen")).first()
    spare = (total["seen"] or 0) - total["members"]
    within = (total["spread"] - total["members"]) / spare if spare > 0 else 0.5
    prior = 1 / min(max(within, 0.001), 0.999) - 1
    return joined.select(
        "name",
        (F.col("mean") * prior + F.col("bad")).alias("a"),
        ((1 - F.col("mean")) * prior + F.col("seen") - F.col("bad")).alias("b"),
    )


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = TWO_PART_SUFFIXES) -> DataFrame:
    """``host`` and the parameters ``a`` and ``b`` of the beta distribution of its rate of bad pages.

    ``outcomes`` has one row per page: ``host``, and ``bad``, which is 1, 0
    or null for a page without a known outcome. Hosts without any known
    outcome take over what is known of their domain and suffix.
    ``suffixes`` lists the public suffixes of two parts.
    """
    known = F.count("bad").cast("double").alias("seen"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad")
    hosts = outcomes.groupBy(F.col("host").alias("name")).agg(*known)
    # Every level is computed from the hosts' counts, so these are written once instead of read from all pages each time.
    hosts = saved(hosts.withColumn("parent", domain_of(F.col("name"), suffixes)), "hosts")
    add = F.sum("seen").alias("seen"), F.sum("bad").alias("bad")
    domains = hosts.groupBy(F.col("parent").alias("name")).agg(*add).withColumn("parent", suffix_of(F.col("name"), suffixes))
    suffixes = domains.groupBy(F.col("parent").alias("name")).agg(*add).withColumn("parent", F.lit("*"))
    # One page of each kind is assumed, so that no rate is 0 or 1.
    everything = suffixes.groupBy(F.col("parent").alias("name")).agg((F.sum("bad") + 1).alias("a"), (F.sum("seen") - F.sum("bad") + 1).alias("b"))
    return _shrunk(hosts, _shrunk(domains, _shrunk(suffixes, everything))).withColumnRenamed("name", "host")


def url_verdicts(
    pages: DataFrame,
    rules: dict[str, str],
    key: str = "page_id",
    url: str = "url",
    bad: str = "bad",
    limit: float = 0.5,
    deviations: float = 2.0,
    suffixes: Sequence[str] = TWO_PART_SUFFIXES,
) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` maps texts like ``example.org/fr/`` to allow or block. A rule
    fits its host and all subdomains if the path begins as the rule's does;
    the longest one decides. Other pages are blocked if their host's rate
    of bad pages lies above ``limit`` even ``deviations`` standard
    deviations below its expected value, and allowed otherwise; ``bad`` is
    the column of known outcomes (1, 0 or null). A url that
    is null or has no ``://`` has an empty host and path, and is judged
    like the others with an empty host. Other columns are ignored.
    """
    rows = pages.select(
        F.col(f"`{key}`").alias("key"), host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"), F.col(f"`{bad}`").alias("bad")
    )
    a, b = F.col("a"), F.col("b")
    lowest = a / (a + b) - deviations * F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
    hosts = host_reputation(rows, suffixes).select("host", F.when(lowest > limit, "block").otherwise("allow").alias("reputation"))
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    decided = F.col("reputation")
    for name, verdict in rules.items():
        decided = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(decided)
    judged = rows.join(hosts, "host").withColumn("rule", rule)
    return judged.select(F.col("key").alias(key), "host", "path", "rule", decided.alias("verdict"))
