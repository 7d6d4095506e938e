"""Command line: run the daily digest, a backfill, or one job into Parquet.

    python -m termwatch.cli daily --tables DIR --outbox DIR [--as-of ISO] [--days N]
    python -m termwatch.cli backfill --tables DIR --outbox DIR --from DATE --to DATE [--run-time HH:MM]
    python -m termwatch.cli job NAME --tables DIR --out DIR [--as-of ISO] [--days N]

Without ``--as-of`` the daily job reports for the current time, read once.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable

from termwatch import catalog
from termwatch.params import DEFAULT_DAYS
from termwatch.plans import digest_jobs
from termwatch.plans.reports import with_display_labels
from termwatch.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termwatch")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="write today's digest to the outbox")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--outbox", required=True)
    daily.add_argument("--as-of")
    daily.add_argument("--days", type=int, default=DEFAULT_DAYS)
    daily.add_argument("--sender", default=digest_jobs.DEFAULT_SENDER)
    daily.add_argument("--recipient", default=digest_jobs.DEFAULT_RECIPIENT)
    daily.add_argument("--subject", default=digest_jobs.DEFAULT_SUBJECT)
    daily.add_argument("--per-address", action="store_true", help="one digest per group address")
    daily.add_argument("--window", action="store_true", help="everything ending before the target day")

    backfill = sub.add_parser("backfill", help="write the digests of a range of days")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--outbox", required=True)
    backfill.add_argument("--from", dest="from_date", required=True)
    backfill.add_argument("--to", dest="to_date", required=True)
    backfill.add_argument("--run-time", default="08:30")
    backfill.add_argument("--days", type=int, default=DEFAULT_DAYS)
    backfill.add_argument("--sender", default=digest_jobs.DEFAULT_SENDER)
    backfill.add_argument("--recipient", default=digest_jobs.DEFAULT_RECIPIENT)
    backfill.add_argument("--subject", default=digest_jobs.DEFAULT_SUBJECT)

    job = sub.add_parser("job", help="run one catalog job and write its rows as Parquet to a new folder")
    job.add_argument("name", choices=sorted(catalog.JOBS))
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--as-of")
    job.add_argument("--days", type=int)
    job.add_argument("--labels", action="store_true", help="name report columns by their display labels")
    return parser


def job_arguments(job: Callable, as_of: str | None, days: int | None) -> dict:
    """``as_of`` (by default now) and the look-ahead, under the names that the job gives them."""
    known = inspect.signature(job).parameters
    arguments = {}
    if "as_of" in known:
        arguments["as_of"] = dt.datetime.fromisoformat(as_of) if as_of else dt.datetime.now().replace(microsecond=0)
    if days is not None:
        name = next((n for n in ("days", "day_shift", "horizon") if n in known), None)
        if name is None:
            raise SystemExit("this job has no look-ahead")
        arguments[name] = days
    return arguments


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "daily":
        as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else dt.datetime.now().replace(microsecond=0)
        common = dict(
            as_of=as_of, days=args.days, sender=args.sender, recipient=args.recipient, subject=args.subject,
            outbox_path=args.outbox,
        )
        if args.per_address:
            digest_jobs.per_recipient_digests(spark, args.tables, **common)
        elif args.window:
            digest_jobs.expiry_digest_within(spark, args.tables, **common)
        else:
            digest_jobs.expiry_digest_run(spark, args.tables, **common)
    elif args.command == "backfill":
        digest_jobs.expiry_backfill(
            spark,
            args.tables,
            from_date=dt.date.fromisoformat(args.from_date),
            to_date=dt.date.fromisoformat(args.to_date),
            run_time=dt.time.fromisoformat(args.run_time),
            days=args.days,
            sender=args.sender,
            recipient=args.recipient,
            subject=args.subject,
            outbox_path=args.outbox,
        )
    else:
        job = catalog.JOBS[args.name]
        result = job(spark, args.tables, **job_arguments(job, args.as_of, args.days))
        if args.labels:
            result = with_display_labels(result)
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
