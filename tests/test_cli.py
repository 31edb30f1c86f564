"""The command line writes a report and refuses unknown names."""

from __future__ import annotations

import os
import tempfile

import pytest

from creditlens.__main__ import main
from tests.conftest import data_dir


def test_report_command_writes_csv(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert main(["report", "portfolio_kpis", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.option("header", True).csv(os.path.join(out, "reports", "portfolio_kpis"))
    assert written.columns == ["total_loans", "default_pct", "avg_amount"] and written.count() == 1


def test_unknown_report_is_refused():
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--tables", "x", "--out", "y"])
