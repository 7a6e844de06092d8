"""Command-line interface: `python -m tillscope JOB DATA_DIR` runs a job and prints its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from tillscope.catalog import discover_jobs
from tillscope.session import build_session


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters after the SparkSession and data directory. All take strings."""
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser(areas: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillscope", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(*areas).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder that holds the <table>.parquet extracts"
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=option.default, help="default: %(default)s"
            )
        subparser.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
    return parser


def main(argv: Sequence[str] | None = None, areas: Sequence[str] = ()) -> None:
    """Run the job named in `argv`, looking it up in `areas` (all areas by default)."""
    args = _build_parser(areas).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillscope").setLevel(logging.INFO)

    spark = build_session(args.master)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result = args.job(spark, args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=60)
