"""Status flags and the rule-based risk segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.config import DEFAULT_KEYWORDS, RISK_RULES, RiskRules


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_flag(status: str | Column, keywords: tuple[str, ...] = DEFAULT_KEYWORDS) -> Column:
    """1 when the lower-cased status contains a default keyword, else 0.

    Matching is by substring, so 'CHARGED-OFF' and 'Late (31-120 days)' are
    defaults while 'Written Off' (space, not underscore) is not. A null
    status is 0.
    """
    text = F.lower(_col(status))
    hit = F.lit(False)
    for word in keywords:
        hit = hit | text.contains(word)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def risk_segment(
    flag: str | Column = "default_flag",
    score: str | Column | None = "credit_score",
    dti: str | Column | None = "dti",
    repayment: str | Column | None = "repayment_rate",
    rules: RiskRules = RISK_RULES,
) -> Column:
    """'High', 'Medium' or 'Low'; the first matching rule wins.

    High: defaulted, score below 580 or dti above 40. Medium: score below
    700 or repayment rate below 0.5. A null input never meets a condition,
    and an input passed as None is treated as absent.
    """
    high = _col(flag) == 1
    medium = F.lit(False)
    if score is not None:
        high = high | (_col(score) < rules.high_score_below)
        medium = medium | (_col(score) < rules.medium_score_below)
    if dti is not None:
        high = high | (_col(dti) > rules.high_dti_above)
    if repayment is not None:
        medium = medium | (_col(repayment) < rules.medium_repayment_below)
    return F.when(high, F.lit("High")).when(medium, F.lit("Medium")).otherwise(F.lit("Low"))


def is_rejected(status: str | Column) -> Column:
    """True when the status, trimmed and lower-cased, is 'rejected'."""
    return F.coalesce(F.lower(F.trim(_col(status))) == "rejected", F.lit(False))


def is_approved(status: str | Column) -> Column:
    """True for any other non-null status."""
    text = _col(status)
    return text.isNotNull() & ~is_rejected(text)


def mentions_overdue(status: str | Column) -> Column:
    """True when the status contains 'overdue' in any case; null never matches."""
    return F.coalesce(F.lower(_col(status)).contains("overdue"), F.lit(False))
