"""Command-line interface: `python -m farelane list | run JOB | clean-csv`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException

from farelane.jobs import Job, discover_jobs, get_job_summary
from farelane.plans.history import clean_csv_folder
from farelane.schemas import INPUT_SCHEMAS
from farelane.serving import Slicers
from farelane.session import build_session
from farelane.sources.history_csv import ExportError
from farelane.sources.inputs import INPUT_SETTING
from farelane.streaming.runner import Pace


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelane", description="Ride analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "--input",
        type=_input_place,
        action="append",
        default=[],
        metavar="NAME=PLACE",
        help="read one input table from another Parquet path or a catalog table",
    )
    run.add_argument("--warehouse", help="folder for tables, checkpoints and models")
    run.add_argument("--output", help="write the result to this new Parquet folder")
    run.add_argument(
        "--cut", type=date.fromisoformat, help="first day held out from training"
    )
    slicers = run.add_argument_group("dashboard slicers")
    slicers.add_argument("--first-date", type=date.fromisoformat)
    slicers.add_argument("--last-date", type=date.fromisoformat)
    slicers.add_argument(
        "--since", type=datetime.fromisoformat, help="first instant, in UTC"
    )
    slicers.add_argument(
        "--until", type=datetime.fromisoformat, help="first instant left out"
    )
    slicers.add_argument("--tier", dest="service_tier")
    slicers.add_argument("--source")
    streams = run.add_argument_group("streams")
    streams.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )
    streams.add_argument("--files-per-batch", type=int)
    streams.add_argument(
        "--strict", action="store_true", help="reject incomplete rides"
    )

    clean = subparsers.add_parser(
        "clean-csv", help="clean a folder of raw history CSV files"
    )
    clean.add_argument("input_dir")
    clean.add_argument("output_dir")
    return parser


def _input_place(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in INPUT_SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"NAME must be one of {', '.join(INPUT_SCHEMAS)}"
        )
    return name, location


def build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments, raising ValueError for unsupported options."""
    slicers = Slicers(
        **{field.name: getattr(args, field.name) for field in fields(Slicers)}
    )
    trigger_config = Pace(args.every, args.files_per_batch)
    options = {
        "cut": args.cut,
        "strict": args.strict or None,
        "slicers": slicers if slicers != Slicers() else None,
        "pace": trigger_config if trigger_config != Pace() else None,
    }
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    job_params = inspect.signature(job).parameters
    unsupported = [name for name in job_kwargs if name not in job_params]
    if unsupported:
        raise ValueError(f"{job.__name__} takes no {' or '.join(unsupported)} options")
    # --warehouse is allowed for every job and ignored by reports that don't need it.
    if "warehouse_dir" in job_params:
        job_kwargs["warehouse_dir"] = args.warehouse
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with a message and status 1 if an input is missing or invalid."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelane").setLevel(logging.INFO)
    try:
        if args.command == "list":
            for name, job in sorted(discover_jobs().items()):
                print(f"{name:30} {get_job_summary(job)}")
        elif args.command == "clean-csv":
            clean_csv_folder(build_session(), args.input_dir, args.output_dir)
        else:
            _run(parser, args)
    except (AnalysisException, ExportError, FileNotFoundError) as exc:
        parser.exit(1, f"farelane: {exc}\n")


def _run(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    try:
        job_kwargs = build_job_kwargs(job, args)
    except ValueError as exc:
        parser.error(str(exc))
    input_settings = {
        INPUT_SETTING.format(name): location for name, location in args.input
    }
    spark = build_session(f"farelane {args.job}", settings=input_settings)
    result_df = job(spark, args.data, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
