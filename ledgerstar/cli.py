"""Command-line interface with one subcommand per job, exposing each job's optional parameters as options."""

import argparse
import inspect
import os
import sys
import tempfile
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.layout import RELEASE, Release, Span
from ledgerstar.operators.checks import ChecksFailed, require_pass
from ledgerstar.operators.publishing import LOCAL_SCRATCH_ENV_VAR, LoadRefused
from ledgerstar.plans import (
    analysis,
    bank_audits,
    fact_checks,
    facts,
    loads,
    measures,
    pages_from_downloads,
    prices,
    reports,
    revisions,
    series_audits,
    staging,
    staging_checks,
    value_checks,
    warehouse,
)
from ledgerstar.sources import workbooks
from ledgerstar.streaming import deliveries

MODULES = [
    workbooks,
    bank_audits,
    series_audits,
    staging,
    staging_checks,
    facts,
    fact_checks,
    warehouse,
    loads,
    revisions,
    measures,
    value_checks,
    reports,
    pages_from_downloads,
    analysis,
    prices,
    deliveries,
]


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _release(path: str) -> Release:
    """Return the default release with date and date range overrides from a TOML file."""
    overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    for name, value in overrides.items():
        if not hasattr(RELEASE, name):
            raise argparse.ArgumentTypeError(f"a release has no {name}")
        if isinstance(value, list):
            overrides[name] = Span(*value, getattr(RELEASE, name).grain)
    return replace(RELEASE, **overrides)


JOB_OPTIONS = {
    "warehouse": {
        "metavar": "FOLDER",
        "help": "where tables are stored; without it they last for this run only",
    },
    "downloads": {
        "metavar": "FOLDER",
        "help": "read the workbooks in this folder instead of the archived ones",
    },
    "strict": {
        "action": "store_true",
        "help": "refuse the load instead of quarantining rows",
    },
    "month": {"help": "the report month, like 2026-07"},
    "quarter": {"help": "the report quarter, like '2026 Q1'"},
    "banks": {"nargs": "*", "metavar": "CODE", "help": "report on these banks only"},
    "period": {"help": "keep one year, quarter or month, by its label"},
    "by": {
        "nargs": "*",
        "metavar": "COLUMN",
        "help": "group by bank_code and any columns of the calendar",
    },
    "release": {
        "type": _release,
        "metavar": "FILE",
        "help": "a TOML file with the history to expect",
    },
    "series": {
        "type": lambda path: tomllib.loads(Path(path).read_text(encoding="utf-8")),
        "metavar": "FILE",
        "help": "a TOML file that names the national series, with lines like rates.mm_target = 'ID'",
    },
    "cutoff": {
        "type": _instant,
        "help": "rows loaded before this time form the earlier snapshot",
    },
    "as_of": {
        "type": _instant,
        "metavar": "TIME",
        "help": "use only what had been loaded before this time",
    },
    "since": {
        "type": _instant,
        "metavar": "TIME",
        "help": "compare what had been loaded before this time",
    },
    "until": {
        "type": _instant,
        "metavar": "TIME",
        "help": "with what had been loaded before this one, or by now",
    },
    "cutoffs": {
        "type": _instant,
        "nargs": "*",
        "metavar": "TIME",
        "help": "the times at which one load ends",
    },
    "cases": {
        "metavar": "TABLE",
        "help": "a Parquet table of measures, selections and the figures to expect",
    },
    "load": {
        "type": int,
        "metavar": "NUMBER",
        "help": "a load under mart/adopted, or -1 for the first build",
    },
    "rows_per_bucket": {"type": int, "help": "about how many rows go into one file"},
    "table": {"help": "the bank fact to read"},
    "count": {"type": int, "help": "how many to list"},
    "groups": {"type": int, "help": "how many peer groups to learn"},
    "files_per_batch": {"type": int, "help": "the most input files in one micro-batch"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs keyed by name: functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for module in MODULES:
        for name, member in vars(module).items():
            if inspect.isfunction(member) and member.__module__ == module.__name__:
                signature = inspect.signature(member)
                required = [
                    param.name
                    for param in signature.parameters.values()
                    if param.default is param.empty
                ]
                if (
                    required == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = member
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerstar", description="Run one bank and macro reporting job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the raw tables")
        for option, settings in JOB_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **settings,
                )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--require-pass",
            action="store_true",
            help="exit with status 1 if a check fails",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit status 1 if its load is rejected or a required check fails."""
    args = build_parser().parse_args(argv)
    os.environ.setdefault(LOCAL_SCRATCH_ENV_VAR, tempfile.gettempdir())
    spark = (
        SparkSession.builder.appName(f"ledgerstar {args.job.__name__}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    options = {name: value for name, value in vars(args).items() if name in JOB_OPTIONS}
    try:
        result_df = args.job(spark, args.data_dir, **options)
        if args.output:
            result_df.write.parquet(args.output)
            result_df = spark.read.parquet(args.output)
        result_df.show(args.show, truncate=False)
        if args.require_pass:
            require_pass(result_df)
    except (LoadRefused, ChecksFailed, FileExistsError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
