"""Column expressions: parsers, flags and hashes as native Spark SQL.

Everything here returns a ``Column`` and runs inside whole-stage codegen;
no Python is evaluated per row.
"""

from creditlens.functions.branch import branch_id
from creditlens.functions.flags import (
    default_flag,
    is_approved,
    is_rejected,
    mentions_overdue,
    risk_segment,
)
from creditlens.functions.parsing import (
    digits_number,
    feed_null,
    normalize_name,
    normalize_name_column,
    null_if_placeholder,
    tenure_years,
    term_months,
)

__all__ = [
    "branch_id",
    "default_flag",
    "digits_number",
    "feed_null",
    "is_approved",
    "is_rejected",
    "mentions_overdue",
    "normalize_name",
    "normalize_name_column",
    "null_if_placeholder",
    "risk_segment",
    "tenure_years",
    "term_months",
]
