"""Command-line interface: `python -m somasift JOB --data FOLDER --out-dir FOLDER`.

Each job in `somasift.plans` is exposed as a subcommand. Options are generated from the job's
parameters and config dataclass fields, so the CLI stays in sync with the jobs.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from somasift.errors import SomasiftError
from somasift.plans import (
    calling,
    experiments,
    ingest,
    insights,
    preparation,
    quality,
    regions,
    resources,
    steps,
    stores,
    training,
    watch,
)
from somasift.session import build_session

JOB_MODULES = (
    training,
    calling,
    ingest,
    preparation,
    resources,
    stores,
    regions,
    watch,
    quality,
    insights,
    experiments,
    steps,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in `JOB_MODULES` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="somasift")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        _add_options(command, job)
        command.add_argument(
            "--master", help="such as local[8]; spark-submit sets it otherwise"
        )
        command.add_argument(
            "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the returned rows as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("somasift").setLevel(logging.INFO)
    job = discover_jobs()[options["job"]]
    try:
        job_kwargs = _build_kwargs(job, options)
        spark_conf = dict(
            setting.partition("=")[::2] for setting in options["conf"] or []
        )
        result = job(build_session(options["master"], spark_conf), **job_kwargs)
    except SomasiftError as error:
        parser.exit(1, f"somasift: {error}\n")
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(truncate=80)


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target, eval_str=True).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _add_options(command: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        arg_types = _types_in(parameter.annotation)
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(command, parameter.annotation)
        elif bool in arg_types:
            command.add_argument(flag, action="store_true")
        else:
            command.add_argument(
                flag,
                type=next(
                    arg_type for arg_type in (int, float, str) if arg_type in arg_types
                ),
                nargs="+" if arg_types & {tuple, Sequence} else None,
                required=default is parameter.empty,
                default=default,
                help=(
                    None
                    if default in (None, parameter.empty)
                    else f"default: {default}"
                ),
            )


def _build_kwargs(target: Callable, options: dict[str, object]) -> dict[str, object]:
    def resolve_value(parameter: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(parameter.annotation):
            return parameter.annotation(**_build_kwargs(parameter.annotation, options))
        value = options[parameter.name]
        return tuple(value) if isinstance(value, list) else value

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(target)
    }


def _types_in(annotation: object) -> set[object]:
    nested_types = map(_types_in, typing.get_args(annotation))
    return {typing.get_origin(annotation) or annotation}.union(*nested_types)
