"""Run any job from the command line. A job's keyword parameters are exposed as CLI options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from sitesieve import plans, streaming
from sitesieve.plans.editions import load_boundary_folder
from sitesieve.plans.loading import append_delivery
from sitesieve.runtime import create_session_builder

Job = Callable[..., DataFrame]

# Ingestion jobs, which take a data delivery instead of the input table directory.
DELIVERY_JOBS = {job.__name__: job for job in (append_delivery, load_boundary_folder)}


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module whose signature starts with ``(spark, data_dir)``, by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_screening_jobs() -> dict[str, Job]:
    """Return all screening jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= discover_jobs(importlib.import_module(module.name))
    return jobs


def _build_argument_parser(offered: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sitesieve", description="Run a job on Spark over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(offered.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            action="append",
            default=[],
            help="a Spark setting",
        )
        type_hints = typing.get_type_hints(job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            arg_type = (
                typing.get_args(type_hints[param.name]) or [type_hints[param.name]]
            )[0]
            if param.default is param.empty:
                subparser.add_argument(param.name, type=arg_type)
            else:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Job] | None = None
) -> None:
    """Run the job named in the arguments, then save its result or show the first rows."""
    args = vars(
        _build_argument_parser(
            offered or get_screening_jobs() | DELIVERY_JOBS
        ).parse_args(argv)
    )
    job = args.pop("job")
    output_path = args.pop("save")
    spark_conf = dict(entry.split("=", 1) for entry in args.pop("conf"))
    spark = (
        create_session_builder(f"sitesieve {job.__name__}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    result_df = job(spark, **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
