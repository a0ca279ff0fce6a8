"""Run any job from the command line: ``python -m parcelwatt JOB DATA_DIR``."""

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from parcelwatt.plans import (
    homes,
    ingest,
    learning,
    load,
    maps,
    matching,
    publishing,
    quality,
    refresh,
    report,
    streams,
    upserts,
)
from parcelwatt.session import build_session
from parcelwatt.storage.parquet import write_table

JOB_MODULES = (
    ingest,
    homes,
    quality,
    maps,
    publishing,
    matching,
    load,
    report,
    upserts,
    refresh,
    streams,
    learning,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    jobs = discover_jobs(modules)
    args = _build_parser(jobs).parse_args(argv)
    job, job_kwargs = jobs[args.job], dict(args.set)
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output_dir
    result_df = job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.output_dir:
        result_df = write_table(result_df, f"{args.output_dir}/results", args.job)
    result_df.show(args.show)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("data_dir", help="folder of the input tables")
    common_parser.add_argument(
        "--output-dir", help="folder for the job's tables and, in results/, its result"
    )
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    common_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job as a Python literal, such as seed=7 or zips=\"['78741']\"",
    )
    parser = argparse.ArgumentParser(prog="parcelwatt")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparsers.add_parser(
            name,
            parents=[common_parser],
            help=docstring.splitlines()[0],
            description=docstring,
        )
    return parser


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value
