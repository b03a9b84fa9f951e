"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from headrace import plans
from headrace.session import build_session, scratch_space


def find_jobs(package: ModuleType = plans) -> dict[str, Callable[..., DataFrame]]:
    """Return the package's public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        for name, function in vars(importlib.import_module(module.name)).items():
            is_defined_in_module = (
                inspect.isfunction(function) and function.__module__ == module.name
            )
            if (
                is_defined_in_module
                and not name.startswith("_")
                and _parameter_names(function)[:2] == ["spark", "data_dir"]
            ):
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None, package: ModuleType = plans) -> None:
    """Run the CLI for the jobs in ``package``."""
    jobs = find_jobs(package)
    parser = argparse.ArgumentParser(
        prog="headrace", description="Run a job, or list the jobs if none is named."
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="a keyword parameter of the job",
    )
    parser.add_argument("--data", help="the folder of input tables")
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    args = parser.parse_intermixed_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(
                f"{job.__module__.split('.')[2]:<11}{name:<34}{inspect.getdoc(job).splitlines()[0]}"
            )
        return
    if args.data is None:
        parser.error("a job needs --data")

    job, valid_options = jobs[args.job], _parameter_names(jobs[args.job])[2:]
    options = dict(option.partition("=")[::2] for option in args.options)
    if not set(options) <= set(valid_options):
        parser.error(
            f"the options of {args.job} are: {', '.join(valid_options) or 'none'}"
        )
    job_kwargs = {
        name: parse_option(text, job.__annotations__[name])
        for name, text in options.items()
    }

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("headrace").setLevel(logging.INFO)
    with scratch_space():
        result = job(build_session(), args.data, **job_kwargs)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=60)


def parse_option(text: str, annotation: str) -> Any:
    """Parse an option value according to its type annotation. Sequences are comma-separated."""
    if text == "None" and annotation.endswith("| None"):
        return None
    if annotation.startswith("Sequence["):
        return [
            parse_option(item, annotation.removeprefix("Sequence[")[:-1])
            for item in text.split(",")
        ]
    parsers = {
        "str": str,
        "date": date.fromisoformat,
        "datetime": datetime.fromisoformat,
    }
    return parsers.get(annotation.removesuffix(" | None"), ast.literal_eval)(text)


def _parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
