"""Business constants shared by every operator.

Thresholds and keyword lists are kept here, in one place, so a report and
the model always agree on what a default or a high-risk loan is.
"""

from __future__ import annotations

from dataclasses import dataclass

# Substrings of the lower-cased loan status that mark a defaulted loan.
DEFAULT_KEYWORDS: tuple[str, ...] = (
    "charged",
    "default",
    "collection",
    "late",
    "written_off",
    "bad",
)

# Amount written by upstream systems when the real value is unknown.
PLACEHOLDER_VALUE = 99999999.0

# Job-tenure texts (trimmed, lower-cased) that mean "unknown".
TENURE_NULL_TOKENS: tuple[str, ...] = ("n/a", "na", "none")

# Field texts that the holdout CSV feed uses for a missing value.
FEED_NULL_TOKENS: tuple[str, ...] = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "#N/A",
    "<NA>",
)

# Level that stands in for a missing categorical model input.
UNKNOWN_LEVEL = "Unknown"


@dataclass(frozen=True)
class RiskRules:
    """Thresholds of the rule-based risk segmentation."""

    high_score_below: float = 580.0
    high_dti_above: float = 40.0
    medium_score_below: float = 700.0
    medium_repayment_below: float = 0.5


@dataclass(frozen=True)
class BranchLayout:
    """Synthetic branch network: hashed assignment and made-up coordinates."""

    n_branches: int = 15
    origin_lat: float = 19.0
    origin_lon: float = 72.8
    step: float = 0.1


RISK_RULES = RiskRules()
BRANCHES = BranchLayout()

# The thirteen numeric loan inputs, in loan_book order.
NUMERIC_INPUTS: tuple[str, ...] = (
    "current_loan_amount",
    "credit_score",
    "annual_income",
    "monthly_debt",
    "dti",
    "years_of_credit_history",
    "months_since_last_delinquent",
    "number_of_open_accounts",
    "number_of_credit_problems",
    "current_credit_balance",
    "maximum_open_credit",
    "bankruptcies",
    "tax_liens",
)

# Model inputs: numeric block first, then the categorical block.
MODEL_NUMERIC: tuple[str, ...] = NUMERIC_INPUTS + ("years_in_current_job_num",)
MODEL_CATEGORICAL: tuple[str, ...] = ("term", "home_ownership", "purpose", "risk_segment")
# The same model without risk_segment, which is derived from the label.
MODEL_CATEGORICAL_NO_LEAK: tuple[str, ...] = ("term", "home_ownership", "purpose")

# Columns of the correlation heat map.
CORRELATION_COLUMNS: tuple[str, ...] = NUMERIC_INPUTS + (
    "years_in_current_job_num",
    "branch_lat",
    "branch_lon",
    "term_months",
    "estimated_total_payment",
    "repayment_rate",
    "default_flag",
)

SEED = 42

# Columns whose number of distinct values is bounded by construction: a
# table keyed by them is safe to broadcast whatever the data size.
BOUNDED_KEYS: dict[str, int] = {
    "risk_segment": 3,
    "default_flag": 2,
    "label": 2,
    "branch_id": BRANCHES.n_branches + 1,
}
