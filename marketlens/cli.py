"""Command-line interface with one subcommand per job and options derived from the job's signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

import marketlens
from marketlens.session import build_session
from marketlens.sources.published import publish
from marketlens.sources.schemas import TABLES_BY_NAME, Table

Job = Callable[..., DataFrame]

# A job is a public function that takes the session and one of these paths, and returns a DataFrame.
INPUT_FOLDERS = ("data_dir", "csv_dir", "csv_file", "facts_dir")


def find_jobs(package: ModuleType = marketlens) -> dict[str, Job]:
    """Return all jobs in the package, keyed and sorted by name."""
    jobs = {}
    for module in _iter_modules(package):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and _is_job(function)
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser(package: ModuleType = marketlens) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=package.__name__, description=package.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(package).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the returned table here"
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="the format for --save",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None, package: ModuleType = marketlens) -> None:
    """Run the selected job, then save or print its result."""
    options = vars(build_parser(package).parse_args(argv))
    job, save_path, file_format, num_rows = (
        options.pop(name) for name in ("job", "save", "format", "show")
    )
    logging.basicConfig()
    logging.getLogger("marketlens").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, **options)
    if save_path:
        result = publish(result, save_path, file_format)
    if num_rows:
        result.show(num_rows, truncate=40)


def _iter_modules(package: ModuleType) -> Iterator[ModuleType]:
    """Recursively yield the package's modules. Subpackages with their own `__main__.py` are not imported."""
    for module_info in pkgutil.iter_modules(package.__path__):
        if not (resources.files(package) / module_info.name / "__main__.py").is_file():
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            yield from _iter_modules(module) if module_info.ispkg else [module]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    leading_params = list(signature.parameters)[:2]
    return signature.return_annotation == "DataFrame" and any(
        leading_params == ["spark", name] for name in INPUT_FOLDERS
    )


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    converters = {
        "int": int,
        "float": float,
        "Mapping": json.loads,
        "Table": _table_named,
    }
    type_name = re.match(r"\w+", parameter.annotation)[0]
    kwargs = {
        "type": converters.get(type_name, str),
        "nargs": "+" if type_name == "Sequence" else None,
    }
    if type_name == "bool":
        kwargs = {"action": "store_true"}
    default = parameter.default
    if default is parameter.empty:
        subparser.add_argument(parameter.name, **kwargs)
    else:
        default_label = (
            " ".join(default)
            if type_name == "Sequence"
            else getattr(default, "name", default)
        )
        help_text = None if default is None else f"default: {default_label}"
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=default,
            help=help_text,
            **kwargs,
        )


def _table_named(name: str) -> Table:
    if name not in TABLES_BY_NAME:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(TABLES_BY_NAME)}")
    return TABLES_BY_NAME[name]
