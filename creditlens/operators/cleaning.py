"""Stage one: clean the raw loan records.

Cleaning is one projection plus a broadcast lookup of the branch
dimension. The dimension is the only aggregate: the distinct branch ids,
which are at most ``n_branches + 1`` rows whatever the table size, so
broadcasting it is safe at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.config import BRANCHES, PLACEHOLDER_VALUE, BranchLayout
from creditlens.functions import branch_id, normalize_name, null_if_placeholder, tenure_years


def require_columns(df: DataFrame, columns: list[str] | tuple[str, ...], operator: str) -> None:
    """Fail while the plan is built when an input column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{operator} needs column(s) {', '.join(missing)}")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name ('Loan ID' -> 'loan_id').

    Two names that normalize alike would silently merge two columns, so
    that raises instead.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both normalize to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Project the numeric columns (``kind='numeric'``) or all others."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    if kind == "numeric":
        return df.select(*numeric)
    if kind == "categorical":
        return df.select(*[c for c in df.columns if c not in numeric])
    raise ValueError("kind must be 'numeric' or 'categorical'")


def fill_issue_date(
    df: DataFrame,
    key_cols: list[str] | tuple[str, ...],
    start: str = "2021-01-01",
    days: int = 365,
    seed: int = 42,
) -> DataFrame:
    """Add a synthetic issue_date when the column is absent.

    Each row gets ``start`` plus a day in [0, days) from a seeded hash of
    its key columns, so the same row always gets the same date. An
    existing issue_date is never touched.
    """
    if "issue_date" in df.columns:
        return df
    offset = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(days)).cast("int")
    return df.withColumn("issue_date", F.date_add(F.lit(start).cast("date"), offset))


def null_placeholders(df: DataFrame, placeholder: float = PLACEHOLDER_VALUE) -> DataFrame:
    """Null the placeholder value and NaN in every double column."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: null_if_placeholder(c, placeholder) for c in doubles})


def with_tenure_years(df: DataFrame) -> DataFrame:
    """Add years_in_current_job_num parsed from the tenure text."""
    if "years_in_current_job" not in df.columns:
        return df
    return df.withColumn("years_in_current_job_num", tenure_years("years_in_current_job"))


def with_branch(df: DataFrame, layout: BranchLayout = BRANCHES) -> DataFrame:
    """Add branch_id, hashed from customer_id exactly as stored."""
    require_columns(df, ["customer_id"], "with_branch")
    return df.withColumn("branch_id", branch_id("customer_id", layout.n_branches))


def branch_dimension(branched: DataFrame, layout: BranchLayout = BRANCHES) -> DataFrame:
    """Observed branches numbered in id order, with synthetic coordinates.

    ``loans`` counts the rows of each branch. The window runs after the
    aggregate, on at most ``n_branches + 1`` rows.
    """
    require_columns(branched, ["branch_id"], "branch_dimension")
    counts = branched.groupBy("branch_id").agg(F.count(F.lit(1)).alias("loans"))
    i = (F.row_number().over(Window.orderBy("branch_id")) - 1).cast("double")
    return counts.select(
        "branch_id",
        (F.lit(layout.origin_lat) + F.lit(layout.step) * i).alias("branch_lat"),
        (F.lit(layout.origin_lon) + F.lit(layout.step) * i).alias("branch_lon"),
        "loans",
    )


def attach_coordinates(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left-join branch_lat and branch_lon; an unknown branch gets nulls.

    The dimension holds one row per branch, bounded by the branch count,
    so it is broadcast and the loan rows are never shuffled.
    """
    dim = dimension.select("branch_id", "branch_lat", "branch_lon")
    return df.join(F.broadcast(dim), "branch_id", "left").select(*df.columns, "branch_lat", "branch_lon")


def clean_loans(raw: DataFrame, layout: BranchLayout = BRANCHES) -> DataFrame:
    """The clean loan table: placeholders nulled, tenure parsed, branches and coordinates added.

    One row per input row; repeated and all-null rows are kept. Loans of a
    table without issue_date get a made-up date.
    """
    dated = fill_issue_date(raw, raw.columns)
    base = with_branch(with_tenure_years(null_placeholders(dated)), layout)
    return attach_coordinates(base, branch_dimension(base, layout))


def duckdb_branch_sql(n: int = BRANCHES.n_branches) -> str:
    """DuckDB expression of the hashed branch id of ``customer_id``."""
    pieces = " + ".join(
        f"((('0x' || substr(sha256(customer_id), {1 + 8 * i}, 8))::BIGINT % {n}) * {pow(2, 32 * (7 - i), n)})"
        for i in range(8)
    )
    return f"CASE WHEN customer_id IS NULL THEN 'BR000' ELSE printf('BR%03d', (({pieces}) % {n}) + 1) END"


def _duckdb_clean_select() -> str:
    from creditlens.config import NUMERIC_INPUTS
    from creditlens.sources.tables import LOAN_BOOK_COLUMNS

    cols = []
    for c in LOAN_BOOK_COLUMNS:
        if c in NUMERIC_INPUTS:
            cols.append(f"CASE WHEN isnan({c}) OR {c} = 99999999 THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return ", ".join(cols)


# DuckDB SQL of the clean loan table over a ``loan_book`` view: the
# independent statement of stage one that the tests compare against.
CLEAN_LOANS_SQL = f"""
WITH branched AS (
  SELECT {_duckdb_clean_select()},
    CASE WHEN years_in_current_job IS NULL
           OR lower(trim(years_in_current_job)) IN ('n/a', 'na', 'none') THEN NULL
         WHEN contains(years_in_current_job, '<') THEN 0.5
         ELSE TRY_CAST(NULLIF(regexp_replace(years_in_current_job, '[^0-9]', '', 'g'), '') AS DOUBLE)
    END AS years_in_current_job_num,
    {duckdb_branch_sql()} AS branch_id
  FROM loan_book
),
dim AS (
  SELECT branch_id,
    19.0::DOUBLE + 0.1::DOUBLE * CAST(row_number() OVER (ORDER BY branch_id) - 1 AS DOUBLE) AS branch_lat,
    72.8::DOUBLE + 0.1::DOUBLE * CAST(row_number() OVER (ORDER BY branch_id) - 1 AS DOUBLE) AS branch_lon,
    loans
  FROM (SELECT branch_id, count(*) AS loans FROM branched GROUP BY branch_id)
)
SELECT b.*, d.branch_lat, d.branch_lon FROM branched b LEFT JOIN dim d USING (branch_id)
"""

# DuckDB SQL of the branch dimension: observed branches, coordinates, rows.
BRANCH_DIMENSION_SQL = f"""
WITH branched AS (SELECT {duckdb_branch_sql()} AS branch_id FROM loan_book)
SELECT branch_id,
  19.0::DOUBLE + 0.1::DOUBLE * CAST(row_number() OVER (ORDER BY branch_id) - 1 AS DOUBLE) AS branch_lat,
  72.8::DOUBLE + 0.1::DOUBLE * CAST(row_number() OVER (ORDER BY branch_id) - 1 AS DOUBLE) AS branch_lon,
  loans
FROM (SELECT branch_id, count(*) AS loans FROM branched GROUP BY branch_id)
"""


def clean_holdout(
    parsed: DataFrame, book_dimension: DataFrame | None = None, layout: BranchLayout = BRANCHES
) -> DataFrame:
    """Clean typed holdout rows like the loan book, with the book's coordinates.

    A branch the loan book never saw gets null coordinates, so holdout
    rows never renumber the book's branches. Without a book dimension the
    holdout's own observed branches are numbered instead.
    """
    base = with_branch(with_tenure_years(null_placeholders(parsed)), layout)
    dim = book_dimension if book_dimension is not None else branch_dimension(base, layout)
    return attach_coordinates(base, dim)
