"""Command-line interface. With spark-submit, pass this package's ``__main__.py`` as the script."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from presstally import catalog
from presstally.functions.names import NAME_RULES
from presstally.ingest.loading import compact_downloads, load_segments
from presstally.ingest.records import upsert_lines, record_table
from presstally.ingest.validation import write_accepted_and_quarantined
from presstally.plans.daily import PLANS, DailyPlan
from presstally.session import open_session
from presstally.sources.downloads import read_downloads
from presstally.sources.reports import REPORT_STYLES, write_report
from presstally.sources.schema import conform_to_schema
from presstally.sources.versioned import read_snapshot
from presstally.streaming.alerts import WatchAlerts
from presstally.streaming.closing import ClosedDays
from presstally.streaming.episodes import NameEpisodes
from presstally.streaming.feeds import watch_articles, watch_segments
from presstally.streaming.leaders import DailyTopNames, HourlyTopNames
from presstally.streaming.redeliveries import FirstDeliveries, RevisedCounts
from presstally.workspace import scratch

STREAMS = {
    "daily-leaders": DailyTopNames,
    "hourly-leaders": HourlyTopNames,
    "closed-days": ClosedDays,
    "first-deliveries": FirstDeliveries,
    "revised-counts": RevisedCounts,
    "episodes": NameEpisodes,
    "alerts": WatchAlerts,
}

_PATTERN_HELP = "the segment files, such as 'downloads/*.gkg.csv'"
_REPORT_HELP = "a new folder for the report"


class UsageError(Exception):
    """Raised when command-line arguments are invalid or incompatible."""


def rank(args: argparse.Namespace) -> None:
    """Write a report of each day's most mentioned names in segment files."""
    plan = _resolve_plan(args)
    write_report(
        plan.rank(plan.read(_create_session(args), args.pattern)),
        args.output,
        plan.style,
    )


def rank_table(args: argparse.Namespace) -> None:
    """Write a report of each day's most mentioned names in an article table."""
    plan = _resolve_plan(args)
    articles = conform_to_schema(read_snapshot(_create_session(args), args.table))
    write_report(plan.rank(plan.with_day(articles)), args.output, plan.style)


def load(args: argparse.Namespace) -> None:
    """Overwrite a typed article table, partitioned by day, with records from segment files."""
    load_segments(_create_session(args), args.pattern, args.table)


def check(args: argparse.Namespace) -> None:
    """Validate segment lines and split them into accepted and quarantined outputs."""
    with _session_with_cleanup(args) as spark:
        lines = read_downloads(spark, args.pattern)
        write_accepted_and_quarantined(lines, args.accepted, args.quarantine).groupBy(
            "reason"
        ).count().show()


def compact(args: argparse.Namespace) -> None:
    """Compact whole days of small segment files into a few large files."""
    with _session_with_cleanup(args) as spark:
        compact_downloads(read_downloads(spark, args.pattern), args.output).show()


def merge(args: argparse.Namespace) -> None:
    """Upsert records from segment files into a table with one current row per record."""
    with _session_with_cleanup(args) as spark:
        lines = read_downloads(spark, args.pattern)
        upsert_lines(record_table(spark, args.table), lines).groupBy(
            "outcome"
        ).count().show()


def watch(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a directory."""
    job_class = STREAMS[args.stream]
    if (job_class is WatchAlerts) != (args.watchlists is not None):
        raise UsageError("--watchlists goes with the alerts stream, which needs it")
    spark = _create_session(args)
    extra_args = [spark.read.parquet(args.watchlists)] if args.watchlists else []
    job = job_class(spark, args.state, *extra_args)
    read_stream = watch_segments if job_class is DailyTopNames else watch_articles
    job.start(
        read_stream(spark, args.inbox, args.batch_bytes), args.every
    ).awaitTermination()
    job.result().show()


def run(args: argparse.Namespace) -> None:
    """Run one of the listed jobs on a data directory."""
    job = catalog.get_jobs().get(args.job)
    if job is None:
        raise UsageError(f"there is no job {args.job!r}; see the list command")
    options = {
        name: value for name in ("output", "cutoff") if (value := getattr(args, name))
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        raise UsageError(f"{args.job} takes no --{name}")
    with _session_with_cleanup(args) as spark:
        result = job(spark, args.data_dir, **options)
        if args.result:
            result.write.parquet(args.result)
        else:
            result.show(truncate=40)


def list_jobs(args: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in catalog.get_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="presstally", description="Count the names in the news."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, **arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument, help_text in arguments.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    _add_plan_options(
        add_command("rank", rank, pattern=_PATTERN_HELP, output=_REPORT_HELP)
    )
    _add_plan_options(
        add_command("rank-table", rank_table, table="the articles", output=_REPORT_HELP)
    )
    add_command("load", load, pattern=_PATTERN_HELP, table="the table to replace")
    add_command(
        "check",
        check,
        pattern=_PATTERN_HELP,
        accepted="a new folder",
        quarantine="a new folder",
    )
    add_command(
        "compact", compact, pattern=_PATTERN_HELP, output="the folder of compacted days"
    )
    add_command(
        "merge",
        merge,
        pattern=_PATTERN_HELP,
        table="the record table, which may be new",
    )

    watch_parser = add_command("watch", watch)
    watch_parser.add_argument("stream", choices=STREAMS)
    watch_parser.add_argument(
        "inbox", help="segment files for daily-leaders, else Parquet articles"
    )
    watch_parser.add_argument(
        "state", help="the folder of the job's checkpoint and tables"
    )
    watch_parser.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    watch_parser.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of this size"
    )
    watch_parser.add_argument("--watchlists", help="the Parquet table of watches")

    add_command("list", list_jobs)
    run_parser = add_command(
        "run", run, job="the job's name", data_dir="the folder of input tables"
    )
    run_parser.add_argument(
        "--result", help="a new folder for the rows; by default a few are shown"
    )
    run_parser.add_argument(
        "--output", help="where the job stores its own report, table or state"
    )
    run_parser.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="when a model's training ends"
    )
    return parser


def _add_plan_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--plan", choices=PLANS, default="standard", help="the defaults to use"
    )
    parser.add_argument(
        "--name-rule", choices=NAME_RULES, help="how names are read from the list"
    )
    parser.add_argument(
        "--ties", choices=("keep", "cut"), help="what to do with ties at the end"
    )
    parser.add_argument("--length", type=int, help="the number of names a day")
    parser.add_argument(
        "--exclude", help="text that marks a false name; '' excludes nothing"
    )
    parser.add_argument(
        "--style", choices=REPORT_STYLES, help="the layout of the report"
    )
    parser.add_argument(
        "--literal-quotes", action="store_true", help="take double quotes as text"
    )


def _resolve_plan(args: argparse.Namespace) -> DailyPlan:
    options = {
        "rule": NAME_RULES.get(args.name_rule),
        "keep_ties": {"keep": True, "cut": False}.get(args.ties),
        "k": args.length,
        "mark": args.exclude,
        "style": args.style,
        "quoting": not args.literal_quotes,
    }
    overrides = {
        option: value for option, value in options.items() if value is not None
    }
    try:
        return replace(PLANS[args.plan], **overrides)
    except ValueError as error:
        raise UsageError(str(error)) from error


def _create_session(args: argparse.Namespace) -> SparkSession:
    return open_session(f"presstally {args.command}")


@contextmanager
def _session_with_cleanup(args: argparse.Namespace) -> Iterator[SparkSession]:
    spark = _create_session(args)
    with scratch(spark):
        yield spark


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except UsageError as error:
        parser.error(str(error))
