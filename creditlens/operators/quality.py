"""Validation reports on the raw loan book, run before cleaning.

They show what the parsers and flags do with every distinct raw text,
and where the book holds repeated or conflicting records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.config import PLACEHOLDER_VALUE
from creditlens.functions import default_flag, tenure_years, term_months
from creditlens.operators.cleaning import require_columns
from creditlens.sources.tables import LOAN_BOOK_SCHEMA


def _row_identity(df: DataFrame) -> list:
    # NaN and -0.0 compare equal to themselves in Spark grouping keys, and
    # null groups with null, so grouping by all columns is exact-row equality.
    return [F.col(c) for c in df.columns]


def loan_book_quality_profile(raw: DataFrame, required: tuple[str, ...] = ("loan_id", "customer_id")) -> DataFrame:
    """Per column: rows, nulls, NaNs, placeholder values and distinct values.

    One narrow aggregate per column, unioned into a single job: each
    branch scans only its own column, and its exact distinct count is a
    two-phase aggregate on that one value (map-side dedup, then count),
    instead of one wide expand over every column at once.
    """
    require_columns(raw, list(required), "loan_book_quality_profile")
    parts = []
    for f in raw.schema.fields:
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        parts.append(
            raw.select(F.col(f.name).alias("v")).agg(
                F.lit(f.name).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("v").isNull()).alias("nulls"),
                (F.count_if(F.isnan("v")) if is_double else F.lit(0).cast("long")).alias("nans"),
                (F.count_if(F.col("v") == F.lit(PLACEHOLDER_VALUE)) if is_double else F.lit(0).cast("long")).alias(
                    "placeholders"
                ),
                F.count_distinct(F.when(~F.isnan("v"), F.col("v")) if is_double else F.col("v")).alias("distinct_values"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def distinct_loan_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct record with ``copies``, the number of identical rows."""
    return raw.groupBy(*_row_identity(raw)).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_loan_ids(raw: DataFrame) -> DataFrame:
    """Loan ids held by two or more rows, with row and distinct-version counts.

    Only the id and a 128-bit digest of each row are shuffled. Digests skip
    nulls, so the places of the nulls are part of them.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in raw.columns])
    digest = [F.xxhash64(F.lit(seed), nulls, *_row_identity(raw)).alias(f"_h{seed}") for seed in (1, 2)]
    rows = raw.filter(F.col("loan_id").isNotNull()).select("loan_id", *digest)
    versions = rows.groupBy("loan_id", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("loan_id")
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("rows") >= 2)
    )


def tenure_parse_map(raw: DataFrame) -> DataFrame:
    """Each distinct tenure text, how it parses, and its row count."""
    return (
        raw.groupBy("years_in_current_job")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "years_in_current_job",
            tenure_years("years_in_current_job").alias("years_in_current_job_num"),
            "rows",
        )
    )


def term_parse_map(raw: DataFrame) -> DataFrame:
    """Each distinct term text, its months, and its row count."""
    return (
        raw.groupBy("term")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("term", term_months("term").alias("term_months"), "rows")
    )


def status_default_map(raw: DataFrame) -> DataFrame:
    """Each distinct raw status, whether it counts as a default, and its rows."""
    return (
        raw.groupBy("loan_status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("loan_status", default_flag("loan_status").alias("default_flag"), "rows")
    )


# --- DuckDB statements, over a ``loan_book`` view, for tests. -------------


def _profile_sql() -> str:
    parts = []
    for f in LOAN_BOOK_SCHEMA.fields:
        c = f.name
        if isinstance(f.dataType, T.DoubleType):
            nans = f"count(*) FILTER (WHERE isnan({c}))"
            ph = f"count(*) FILTER (WHERE {c} = 99999999)"
            distinct = f"count(DISTINCT {c}) FILTER (WHERE NOT isnan({c}))"
        else:
            nans = "CAST(0 AS BIGINT)"
            ph = "CAST(0 AS BIGINT)"
            distinct = f"count(DISTINCT {c})"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"{nans} AS nans, {ph} AS placeholders, {distinct} AS distinct_values FROM loan_book"
        )
    return "\nUNION ALL\n".join(parts)


LOAN_BOOK_QUALITY_PROFILE_SQL = _profile_sql()

DISTINCT_LOAN_ROWS_SQL = "SELECT *, count(*) AS copies FROM loan_book GROUP BY ALL"

DUPLICATE_LOAN_IDS_SQL = """
SELECT loan_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM loan_book WHERE loan_id IS NOT NULL GROUP BY ALL)
GROUP BY loan_id HAVING sum(copies) >= 2"""

TENURE_PARSE_MAP_SQL = """
SELECT years_in_current_job,
  CASE WHEN years_in_current_job IS NULL
         OR lower(trim(years_in_current_job)) IN ('n/a', 'na', 'none') THEN NULL
       WHEN contains(years_in_current_job, '<') THEN 0.5
       ELSE TRY_CAST(NULLIF(regexp_replace(years_in_current_job, '[^0-9]', '', 'g'), '') AS DOUBLE)
  END AS years_in_current_job_num,
  count(*) AS rows
FROM loan_book GROUP BY years_in_current_job"""

TERM_PARSE_MAP_SQL = """
SELECT term, TRY_CAST(NULLIF(regexp_replace(term, '[^0-9]', '', 'g'), '') AS DOUBLE) AS term_months,
  count(*) AS rows
FROM loan_book GROUP BY term"""

STATUS_DEFAULT_MAP_SQL = """
SELECT loan_status,
  CAST(CASE WHEN contains(lower(loan_status), 'charged') OR contains(lower(loan_status), 'default')
         OR contains(lower(loan_status), 'collection') OR contains(lower(loan_status), 'late')
         OR contains(lower(loan_status), 'written_off') OR contains(lower(loan_status), 'bad')
       THEN 1 ELSE 0 END AS INTEGER) AS default_flag,
  count(*) AS rows
FROM loan_book GROUP BY loan_status"""
