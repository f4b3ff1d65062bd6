"""Run jobs from the command line.

    python -m temblor list
    python -m temblor run hourly_chart /data/landing --show 24
    python -m temblor run stored_duplicate_ids /data/landing --out /data/reports/duplicates

``run`` runs a job over the folder of landed tables and either writes its result as Parquet to
``--out`` (replacing what is there) or shows its first rows. The other commands work on an event
table and keep their progress in a work folder, which must be the same at every start:

    python -m temblor catch-up /data/events /work/fetch --latest
    python -m temblor catch-up /data/events /work/fetch --start 2026-04-01 --end 2026-05-01
    python -m temblor daily-snapshot /data/events /work/snapshots
    python -m temblor load-documents /data/landing/feed_documents /data/events /work/feeds
    python -m temblor load-messages /data/topic /data/events /work/topic
    python -m temblor merge-files /data/events /work/merge 2026-04-01 2026-04-29

Cluster settings, ``spark.checkpoint.dir`` included, come from ``spark-submit`` or the environment
as usual.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from temblor import jobs
from temblor.functions.text import DAILY_FEED_URL, FEED_SERVICE_BASE
from temblor.plans import catchup, ingest
from temblor.session import build_session
from temblor.sources.event_table import EventTable
from temblor.streaming import loaders


def job_table() -> dict[str, Callable]:
    """Every public job of ``temblor.jobs`` by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def describe(fn: Callable) -> str:
    """The first line of a job's docstring."""
    doc = inspect.getdoc(fn) or ""
    return doc.splitlines()[0] if doc else ""


def utc(text: str) -> dt.datetime:
    """A date or time in ISO form, in UTC unless it names a zone."""
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def run_job(spark, args) -> None:
    result = job_table()[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def catch_up(spark, args) -> None:
    span = catchup.latest_window(dt.datetime.now(dt.timezone.utc)) if args.latest \
        else (args.start, args.end)
    made = catchup.catch_up(spark, args.table, args.work_dir, *span, delay=args.delay,
                            base=args.url)
    made.groupBy("try_number", "state").count().orderBy("try_number", "state").show()


def daily_snapshot(spark, args) -> None:
    print(catchup.daily_snapshot(spark, args.table, args.work_dir, delay=args.delay, url=args.url))


def load_documents(spark, args) -> None:
    new = loaders.load_feed_documents(spark, args.source, args.table, args.work_dir)
    print(f"{new.count()} new events")


def load_messages(spark, args) -> None:
    new = loaders.load_messages(spark, args.source, args.table, args.work_dir,
                                kafka_servers=args.kafka)
    print(f"{new.count()} new events")


def merge_files(spark, args) -> None:
    ingest.merge_small_files(spark, EventTable(spark, args.table), args.work_dir, args.first,
                             args.last)


def parser() -> argparse.ArgumentParser:
    main = argparse.ArgumentParser(prog="python -m temblor", description=__doc__,
                                   formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = main.add_subparsers(dest="command", required=True)

    def command(name: str, work, about: str, *places: str) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=about)
        for place in places:
            added.add_argument(place)
        added.add_argument("--master", help="Spark master, when not set by spark-submit")
        added.set_defaults(work=work)
        return added

    commands.add_parser("list", help="list the jobs")
    run = command("run", run_job, "run one job over a folder of landed tables", "job", "tables_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show without --out")
    fetch = command("catch-up", catch_up, "fetch and load windows that are missing", "table",
                    "work_dir")
    fetch.add_argument("--latest", action="store_true", help="only the last 5-minute window")
    fetch.add_argument("--start", type=utc)
    fetch.add_argument("--end", type=utc)
    fetch.add_argument("--url", default=FEED_SERVICE_BASE)
    day = command("daily-snapshot", daily_snapshot, "fetch and load the whole-day snapshot",
                  "table", "work_dir")
    day.add_argument("--url", default=DAILY_FEED_URL)
    for asking in (fetch, day):
        asking.add_argument("--delay", type=float, default=catchup.RETRY_SECONDS,
                            help="seconds before a failed request is made again")
    command("load-documents", load_documents, "load landed feed documents", "source", "table",
            "work_dir")
    topic = command("load-messages", load_messages, "load the event topic", "source", "table",
                    "work_dir")
    topic.add_argument("--kafka", help="Kafka servers; the source is then a topic's name")
    merge = command("merge-files", merge_files, "merge the small files of a range of days", "table",
                    "work_dir")
    merge.add_argument("first", type=dt.date.fromisoformat)
    merge.add_argument("last", type=dt.date.fromisoformat, help="the last day, itself included")
    return main


def main(argv: list[str] | None = None) -> int:
    commands = parser()
    args = commands.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(job_table().items()):
            print(f"{name:30s} {describe(fn)}")
        return 0
    if args.command == "run" and args.job not in job_table():
        commands.error(f"unknown job {args.job!r}; see: python -m temblor list")
    if args.command == "catch-up" and not args.latest and not (args.start and args.end):
        commands.error("catch-up needs --latest, or --start and --end")
    args.work(build_session(args.master, f"temblor-{args.command}"), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
