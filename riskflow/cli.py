"""The command line: every job in ``riskflow.plans`` is a subcommand, and its parameters are options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date
from types import ModuleType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from riskflow import plans
from riskflow.sources.files import write_and_reload

Job = Callable[..., DataFrame | None]

_SHORT_OPTIONS = {
    "data_dir": ["--input"],
    "source_dir": ["--input"],
    "output_dir": ["--output"],
}


def discover_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def discover_jobs() -> dict[str, Job]:
    """The jobs of all modules in ``riskflow.plans``."""
    names = (
        f"{plans.__name__}.{module_info.name}"
        for module_info in pkgutil.iter_modules(plans.__path__)
    )
    return dict(
        sorted(
            job
            for name in names
            for job in discover_module_jobs(importlib.import_module(name)).items()
        )
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    arg_type = (get_args(annotation) or [annotation])[0]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_list = get_origin(annotation) is Sequence
        kwargs = {
            "type": date.fromisoformat if arg_type is date else arg_type,
            "nargs": "*" if is_list else None,
        }
    required = default is inspect.Parameter.empty
    parser.add_argument(
        *_SHORT_OPTIONS.get(name, []),
        f"--{name.replace('_', '-')}",
        dest=name,
        required=required,
        default=default,
        help=None if required else "default: %(default)s",
        **kwargs,
    )


def _build_parser(offered: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskflow", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        annotations = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if is_dataclass(parameter.default):
                for field_name, value in asdict(parameter.default).items():
                    _add_option(subparser, field_name, type(value), value)
            else:
                _add_option(
                    subparser,
                    parameter.name,
                    annotations[parameter.name],
                    parameter.default,
                )
        subparser.add_argument(
            "--save-to",
            metavar="PATH",
            help="also write the job's result there as Parquet",
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="result rows to print"
        )
    return parser


def _build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if is_dataclass(parameter.default):
            kwargs[name] = type(parameter.default)(
                **{key: options[key] for key in asdict(parameter.default)}
            )
        else:
            kwargs[name] = options[name]
    return kwargs


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Job] | None = None
) -> None:
    """Run one job. The cluster, memory and other settings come from ``spark-submit``."""
    args = _build_parser(offered or discover_jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"riskflow {args.job.__name__}").getOrCreate()
    result = args.job(spark, **_build_job_arguments(args.job, vars(args)))
    if result is None:
        return
    if args.save_to:
        result = write_and_reload(result, args.save_to)
    if args.show:
        result.show(args.show, truncate=False)
