"""Command line: run the batch stages, one report, or a streaming job.

    spark-submit --py-files creditlens.zip -m creditlens full-refresh --tables T --out O
    python -m creditlens report branch_performance --tables T --out O
    python -m creditlens stream loan_status --source S --out O
    python -m creditlens compact loan_status --out O

Reports are written as CSV under ``O/reports/NAME``; streams run with
``availableNow`` and resume from their checkpoints under ``O``.
"""

from __future__ import annotations

import argparse
import sys

from creditlens.plans import analysis_jobs, master_jobs, model_jobs, report_jobs, stages
from creditlens.session import build_session
from creditlens.sources.sinks import write_table
from creditlens.streaming import feature_refresh, status_feed

STREAMS = {
    "loan_status": status_feed.run_latest_loan_status,
    "status_counts": status_feed.run_status_counts,
    "daily_status_events": status_feed.run_daily_status_events,
    "default_alerts": status_feed.run_first_default_alerts,
    "delivery_audit": status_feed.run_late_update_audit,
    "loan_features": feature_refresh.run_incremental_features,
}


def _report_jobs() -> dict:
    jobs = {}
    for module in (report_jobs, analysis_jobs, model_jobs, master_jobs):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="creditlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="run the six batch stages")
    full.add_argument("--tables", required=True)
    full.add_argument("--out", required=True)
    rep = sub.add_parser("report", help="compute and write one report")
    rep.add_argument("name", choices=sorted(_report_jobs()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    stream = sub.add_parser("stream", help="drain a feed into its table")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    stream.add_argument(
        "--every", default=None, help="keep running with this trigger interval (e.g. '1 minute') instead of draining once"
    )
    comp = sub.add_parser("compact", help="snapshot a keyed status table so reads skip old batches")
    comp.add_argument("name", choices=sorted(status_feed.STATUS_JOBS))
    comp.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session("creditlens")
    if args.command == "full-refresh":
        stages.full_refresh_run(spark, args.tables, args.out).show(100, truncate=False)
    elif args.command == "report":
        df = _report_jobs()[args.name](spark, args.tables)
        write_table(df, f"{args.out.rstrip('/')}/reports/{args.name}", fmt="csv")
    elif args.command == "compact":
        print(status_feed.compact(spark, args.name, args.out))
    elif args.every and args.name in status_feed.STATUS_JOBS:
        query = status_feed.start_status_stream(
            spark, args.name, args.source, args.out, args.every, args.max_files_per_trigger
        )
        query.awaitTermination()
    else:
        STREAMS[args.name](spark, args.source, args.out, args.max_files_per_trigger).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
