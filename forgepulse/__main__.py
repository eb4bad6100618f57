"""Command line for the scheduled jobs.

    python -m forgepulse ingest   --archive DIR --table DIR --run-date 2024-03-31 [--loaded-at ISO]
    python -m forgepulse backfill --archive DIR --table DIR --date 2024-03-28 --date 2024-03-29
    python -m forgepulse build    --table DIR --marts DIR

On a cluster, submit ``forgepulse/__main__.py`` with the package on the
Python path (for example ``spark-submit --py-files forgepulse.zip
forgepulse/__main__.py ingest ...``).

``ingest`` loads the previous day of each run date and fails (exit status 1)
when a date could not be loaded, so the scheduler can retry it; ``backfill``
loads the given dates in one job and prints the per-date report; ``build``
publishes the staging view and the marts in dependency order and runs the data
tests, failing when one does not pass.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from forgepulse.operators import ingest as lines
from forgepulse.plans import build, ingest
from forgepulse.session import build_session
from forgepulse.sources.sinks import read_event_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="forgepulse")
    sub = p.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("ingest", help="load the previous day of each run date")
    daily.add_argument("--archive", required=True)
    daily.add_argument("--table", required=True)
    daily.add_argument("--run-date", action="append", required=True)
    daily.add_argument("--loaded-at", default=None)
    daily.add_argument("--cap", type=int, default=None,
                       help="trial load: only the first records of each file")

    back = sub.add_parser("backfill", help="load or re-load many dates in one job")
    back.add_argument("--archive", required=True)
    back.add_argument("--table", required=True)
    back.add_argument("--date", action="append", required=True)
    back.add_argument("--loaded-at", default=None)
    back.add_argument("--cap", type=int, default=None,
                       help="trial load: only the first records of each file")

    models = sub.add_parser("build", help="publish staging and the marts, run the data tests")
    models.add_argument("--table", required=True)
    models.add_argument("--marts", required=True)
    return p


def _loaded_at(text: str | None) -> dt.datetime:
    if text is None:
        return dt.datetime.now(dt.timezone.utc)
    return lines.utc_instant(text)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"forgepulse-{args.command}")
    if args.command == "ingest":
        try:
            outcomes = ingest.daily_archive_ingest(spark, args.archive, args.table, args.run_date,
                                                   _loaded_at(args.loaded_at), args.cap,
                                                   raise_on_failure=True)
        except ingest.LoadFailed as failed:
            ingest.outcome_report(spark, failed.outcomes).show(truncate=False)
            return 1
        ingest.outcome_report(spark, outcomes).show(truncate=False)
        return 0
    if args.command == "backfill":
        outcomes = ingest.load_archive_dates(spark, args.archive, args.table, args.date,
                                             _loaded_at(args.loaded_at), args.cap)
        ingest.outcome_report(spark, outcomes).show(truncate=False)
        return 0 if all(o.status == ingest.LOADED for o in outcomes) else 1
    summary, report, _ = build.model_build(read_event_table(spark, args.table), args.marts)
    summary.show(truncate=False)
    failed = report.where("not passed")
    if failed.count():
        failed.show(truncate=False)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
