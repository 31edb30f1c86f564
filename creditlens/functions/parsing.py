"""Text parsers for the loosely formatted loan fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.config import FEED_NULL_TOKENS, PLACEHOLDER_VALUE, TENURE_NULL_TOKENS

# A run of characters that are not letters, digits or '_' (Unicode aware).
_NAME_JUNK = r"[^\p{L}\p{N}_]+"
_PY_NAME_JUNK = re.compile(r"[^\w]+")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_number(c: str | Column) -> Column:
    """All ASCII digits of the text, in order, read as a double; null if none."""
    text = _col(c)
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, "[^0-9]+", "").try_cast("double"))


def tenure_years(c: str | Column) -> Column:
    """Years in the current job from texts such as '< 1 year' or '10+ years'.

    Unknown markers give null, any text containing '<' is half a year, and
    otherwise the digits are concatenated ('2-3 years' reads as 23).
    """
    text = _col(c)
    marker = F.lower(F.trim(text))
    return (
        F.when(text.isNull() | marker.isin(*TENURE_NULL_TOKENS), F.lit(None).cast("double"))
        .when(text.contains("<"), F.lit(0.5))
        .otherwise(digits_number(text))
    )


def term_months(c: str | Column) -> Column:
    """Loan term in months: the digits of '36 months'; null for 'Short Term'."""
    return digits_number(c)


def null_if_placeholder(c: str | Column, placeholder: float = PLACEHOLDER_VALUE) -> Column:
    """Null for the unknown-amount placeholder and for NaN; other values pass."""
    value = _col(c)
    return F.when(~(F.isnan(value) | (value == F.lit(placeholder))), value)


def feed_null(c: str | Column, tokens: tuple[str, ...] = FEED_NULL_TOKENS) -> Column:
    """Null for an empty field or one of the feed's missing-value tokens."""
    text = _col(c)
    return F.when(~((text == "") | text.isin(*tokens)), text)


def normalize_name_column(c: str | Column) -> Column:
    """Column-name normalization as a Spark expression.

    Each run of characters other than letters, digits and '_' becomes '_',
    repeated '_' collapse, '_' is trimmed at both ends, and the result is
    lower-cased: 'Annual  Income ($)' gives 'annual_income'.
    """
    name = F.regexp_replace(_col(c), _NAME_JUNK, "_")
    name = F.regexp_replace(name, "_+", "_")
    name = F.regexp_replace(name, "^_+|_+$", "")
    return F.lower(name)


def normalize_name(name: str) -> str:
    """The same normalization for a Python string (schema field names)."""
    out = _PY_NAME_JUNK.sub("_", name)
    out = re.sub("_+", "_", out).strip("_")
    return out.lower()
