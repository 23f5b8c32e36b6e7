"""Command-line interface: python -m ratechart <job> <data_dir> [options]."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import tomllib
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from fractions import Fraction
from typing import Any

from pyspark.sql import SparkSession

from ratechart.jobs import Job, all_jobs
from ratechart.plans.publishing import invalid_chart_points
from ratechart.sources.tables import create_table
from ratechart.spec import ChartSpec

_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    Fraction: Fraction,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job and return the exit code: 1 if a strict publish fails validation, otherwise 0.

    Args:
        jobs: Available jobs by name. Defaults to all batch and streaming jobs.
    """
    options = vars(_build_parser(jobs or all_jobs()).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    if "spec" in options:
        default_spec = inspect.signature(job).parameters["spec"].default
        options["spec"] = read_spec(options["spec"], default_spec)

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("ratechart").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"ratechart {job.__name__}").getOrCreate()
    result_df = job(spark, **options)
    if result_dir:
        create_table(result_df, result_dir)
    else:
        result_df.show()
    return int(job is invalid_chart_points and not result_df.isEmpty())


def read_spec(path: str, default_spec: ChartSpec) -> ChartSpec:
    """Return `default_spec` with overrides applied from a TOML file."""
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    tuple_settings = {
        name: tuple(value)
        for name, value in settings.items()
        if isinstance(value, list)
    }
    return dataclasses.replace(default_spec, **(settings | tuple_settings))


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratechart", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder for the rows; default: preview"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each optional job parameter of a supported type."""
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        param_type, *_ = typing.get_args(hints[name]) or (hints[name],)
        option = f"--{name.replace('_', '-')}"
        if param_type is ChartSpec:
            parser.add_argument(
                option, default=argparse.SUPPRESS, help="a TOML file of settings"
            )
        elif param_type in _PARSERS and parameter.default is not parameter.empty:
            parser.add_argument(
                option,
                type=_PARSERS[param_type],
                default=parameter.default,
                help="default: %(default)s",
            )
