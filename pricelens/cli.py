"""Command-line interface: ``python -m pricelens JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pricelens.jobs import JOBS
from pricelens.schemas import TABLE_SCHEMAS
from pricelens.session import get_session
from pricelens.sources.sinks import write_table
from pricelens.sources.tables import (
    ENCODING_INPUTS,
    FOLDER,
    PAGE_FIELDS_INPUT,
    PROFILE_INPUTS,
    Tables,
)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_named_input(text: str) -> tuple[str, str]:
    name, value = _parse_key_value(text)
    if name not in (
        *TABLE_SCHEMAS,
        PAGE_FIELDS_INPUT,
        *PROFILE_INPUTS,
        *ENCODING_INPUTS,
    ):
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of {', '.join((*TABLE_SCHEMAS, PAGE_FIELDS_INPUT, *PROFILE_INPUTS))}"
        )
    return name, value


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job's keyword-only parameters, which are exposed as CLI flags."""
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="pricelens", description="Catalogue and price comparison jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            metavar="FOLDER",
            help="folder that holds each table as NAME.parquet",
        )
        subparser.add_argument(
            "--input",
            metavar="NAME=PATH",
            type=_parse_named_input,
            action="append",
            default=[],
            help="a table (Parquet, or CSV if the path ends in .csv) or a profile that lies elsewhere; "
            "or NAME.encoding=utf-8 or latin-1 for a CSV table",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            required=True,
            help="folder for the job's tables and result",
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=_parse_key_value,
            action="append",
            default=[],
            help="a Spark setting",
        )
        for option in _get_job_options(job):
            value_type = (get_args(option.annotation) or [option.annotation])[0]
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=value_type,
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to ``results/<job>`` in the output folder."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    inputs = dict(args.input) | ({FOLDER: args.data} if args.data else {})
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "output" in inspect.signature(job).parameters:
        options["output"] = args.output

    spark = get_session(f"pricelens {args.job}", dict(args.conf))
    path = f"{args.output}/results/{args.job}"
    try:
        Tables(spark, inputs).check_columns(
            *(name for name in inputs if name in TABLE_SCHEMAS)
        )
        result = write_table(job(spark, inputs, **options), path)
    except ValueError as error:
        raise SystemExit(f"pricelens {args.job}: {error}") from error
    print(f"{args.job}: {result.count()} rows in {path}")
