"""Readers for the raw tables and writers for the job outputs."""

from creditlens.sources.sinks import write_table
from creditlens.sources.tables import (
    LOAN_BOOK_COLUMNS,
    LOAN_BOOK_SCHEMA,
    STATUS_UPDATES_SCHEMA,
    read_holdout_feed,
    read_loan_book,
    read_status_updates,
    table_path,
)

__all__ = [
    "LOAN_BOOK_COLUMNS",
    "LOAN_BOOK_SCHEMA",
    "STATUS_UPDATES_SCHEMA",
    "read_holdout_feed",
    "read_loan_book",
    "read_status_updates",
    "table_path",
    "write_table",
]
