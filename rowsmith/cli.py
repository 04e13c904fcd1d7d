"""Run any job from the command line. A job's options are the parameters of its function."""

import argparse
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from rowsmith import plans, streaming
from rowsmith.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in the module whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:1] == ["spark"]
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_jobs() -> Jobs:
    """Discover all jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowsmith", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or find_jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            command.add_argument(
                f"--{param.name.replace('_', '-')}", **_get_argparse_kwargs(param)
            )
        command.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rowsmith").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=200)


def _get_argparse_kwargs(param: inspect.Parameter) -> dict:
    """Build argparse kwargs for a parameter of type ``T``, ``T | None`` or a sequence of ``T``."""
    annotation = param.annotation
    if param.default is param.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": param.default, "help": "default: %(default)s"}
    if annotation is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) in (Sequence, tuple):
        kwargs["nargs"] = "+"
    return kwargs | {"type": next(iter(typing.get_args(annotation)), annotation)}
