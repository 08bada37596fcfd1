"""Command-line interface with one subcommand per job, plus ``load`` for bronze layer ingestion."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hashmark import plans
from hashmark.lake.bronze import BRONZE_DATASETS, DEFAULT_FORMAT, load_dataset
from hashmark.lake.tables import Lake
from hashmark.session import build_session
from hashmark.sources.formats import FILE_FORMATS, write_files


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``hashmark.plans`` modules, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, lake_root: str, **request) -> None:
    print(load_dataset(Lake(spark, lake_root), **request))


def _run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    save_to: str | None,
    save_as: str,
    **options,
) -> None:
    result = job(spark, **options)
    if save_to:
        write_files(result, save_to, save_as)
    else:
        result.show()


def _add_command(
    subparsers: argparse.Action, name: str, description: str
) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument("--data-dir", required=True, help="the folder of datasets")
    return subparser


def add_job_subcommands(
    parser: argparse.ArgumentParser, jobs: Iterable[Callable[..., DataFrame]]
) -> argparse.Action:
    """Add a subcommand to ``parser`` for each job, exposing the job's keyword-only arguments as options."""
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        subparser = _add_command(subparsers, job.__name__, inspect.getdoc(job))
        subparser.add_argument(
            "--save-to",
            help="write the result into this new folder instead of showing its start",
        )
        subparser.add_argument("--save-as", choices=FILE_FORMATS, default="parquet")
        for option, default in (job.__kwdefaults__ or {}).items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, default=default, type=int if isinstance(default, int) else str
            )
        subparser.set_defaults(handler=_run, job=job)
    return subparsers


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the football jobs and the ``load`` command."""
    parser = argparse.ArgumentParser(
        prog="hashmark", description="Football lakehouse jobs on Spark."
    )
    load = _add_command(
        add_job_subcommands(parser, find_jobs().values()),
        "load",
        "Load one dataset into the bronze layer.",
    )
    load.add_argument("dataset", choices=BRONZE_DATASETS)
    load.add_argument("--lake-root", required=True)
    load.add_argument(
        "--seasons", nargs="+", help="years, or 'all'; the current season by default"
    )
    load.add_argument(
        "--current-season", type=int, help="follows today's date by default"
    )
    load.add_argument("--file-format", choices=FILE_FORMATS, default=DEFAULT_FORMAT)
    load.add_argument(
        "--dry-run", action="store_true", help="decide, but write nothing"
    )
    load.add_argument(
        "--seasons-per-step",
        type=int,
        help="store plays in steps, so that a stopped load can resume",
    )
    load.set_defaults(handler=_load)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hashmark").setLevel(logging.INFO)
    options.pop("handler")(build_session(), **options)
