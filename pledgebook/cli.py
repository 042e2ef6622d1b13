"""CLI entry point: `python -m pledgebook <job> --data-dir <folder>`. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.plans import (
    advice,
    audits,
    commitments,
    coverage,
    finance,
    loading,
    purchasing,
    report,
    streams,
    usage,
)
from pledgebook.plans.defaults import LOOKBACK_DAYS
from pledgebook.session import build_session
from pledgebook.sinks.csv_files import write_csv
from pledgebook.sources.inputs import Locations
from pledgebook.sources.offers import STANDARD_TERMS, Terms

Job = Callable[..., DataFrame]

# Maps a job parameter's type annotation to its `add_argument` keyword arguments.
_OPTION_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "str": {"type": str},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[date]": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "nargs": "*",
    },
    "Sequence[str]": {"nargs": "+"},
}
_OPTION_HELP = {
    "all_groups": "use every group of a response, not only its first",
    "all_regions": "give each region a row of its own",
    "arrivals_dir": "take new Parquet files from this folder instead of the input table",
    "closing_day": "the day of the next month on which a billing period closes",
    "cutoffs": "the delivery days on which a new load begins; give none for a single load",
    "fetch_date": "use the responses fetched on this day",
    "file_format": "parquet or csv",
    "horizon_days": "how many days to look ahead",
    "latest_only": "list a commitment for its last billing period only",
    "output_dir": "where the job stores its tables, instead of a new folder under spark.checkpoint.dir",
    "purchase_option": "SavingsPlan or Reserved",
    "services": "the names to look for in product codes",
    "since": "the first day to include",
}


def discover_jobs() -> dict[str, Job]:
    """Return the functions in the job modules whose first two parameters are `spark` and `source`, keyed by name."""
    return {
        name: job
        for module in (
            report,
            loading,
            advice,
            coverage,
            commitments,
            purchasing,
            finance,
            audits,
            usage,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
    }


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pledgebook", description="Cloud commitment analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="the folder with one <table>.parquet per input",
        )
        subparser.add_argument(
            "--catalog-table",
            help="read the billing lines from this catalog table instead",
        )
        roster_group = subparser.add_mutually_exclusive_group()
        roster_group.add_argument(
            "--roster-csv", help="read the roster from this headerless CSV file instead"
        )
        roster_group.add_argument(
            "--accounts",
            nargs="+",
            metavar="ID",
            help="take these accounts as the roster instead",
        )
        subparser.add_argument(
            "--responses-dir",
            help="read the responses from JSON files in this folder instead",
        )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--to-parquet", metavar="FOLDER", help="write the result to this new folder"
        )
        output_group.add_argument(
            "--to-csv",
            metavar="FOLDER",
            help="write the result to this new folder, with a header",
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "window":
        today = datetime.now(UTC).date()
        subparser.add_argument(
            "--as-of",
            default=today,
            help="the report date (default: today)",
            **_OPTION_KWARGS_BY_TYPE["date"],
        )
        subparser.add_argument(
            "--lookback-days",
            type=int,
            default=LOOKBACK_DAYS,
            help="default: %(default)s",
        )
    elif parameter.name == "terms":
        subparser.add_argument(
            "--term-years",
            type=int,
            default=STANDARD_TERMS.years,
            help="default: %(default)s",
        )
        subparser.add_argument(
            "--payment-option",
            default=STANDARD_TERMS.payment_option,
            help="default: %(default)s",
        )
    else:
        option_kwargs = _OPTION_KWARGS_BY_TYPE[
            parameter.annotation.removesuffix(" | None")
        ]
        option = "--" + parameter.name.replace("_", "-")
        show_default = parameter.default and not isinstance(parameter.default, tuple)
        help_text = _OPTION_HELP[parameter.name] + (
            " (default: %(default)s)" if show_default else ""
        )
        subparser.add_argument(
            option, default=parameter.default, help=help_text, **option_kwargs
        )


def _resolve_argument(args: argparse.Namespace, name: str) -> object:
    if name == "window":
        return DateRange.before(args.as_of, args.lookback_days)
    if name == "terms":
        return Terms(args.term_years, args.payment_option)
    return getattr(args, name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result, or show the first rows if no output path is given."""
    args = build_parser().parse_args(argv)
    job_kwargs = {
        parameter.name: _resolve_argument(args, parameter.name)
        for parameter in _get_job_parameters(args.job)
    }
    spark = build_session(f"pledgebook {args.job.__name__}")
    source = Locations(
        **{field.name: getattr(args, field.name) for field in fields(Locations)}
    )
    result_df = args.job(spark, source, **job_kwargs)
    if args.to_parquet:
        result_df.write.parquet(args.to_parquet)
    elif args.to_csv:
        write_csv(result_df, args.to_csv)
    else:
        result_df.show(truncate=False)
