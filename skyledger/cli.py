"""Command-line interface. See ``python -m skyledger --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

import skyledger
from skyledger.analysis import run_analysis
from skyledger.plans.catalog import JOBS, JOB_MODULES, Job, discover_jobs
from skyledger.session import build_session
from skyledger.sources.source_tree import import_sources, profile_files

# Commands that read a directory of raw source files rather than Parquet tables.
SOURCE_COMMANDS = {
    "analyse": run_analysis,
    "import": import_sources,
    "profile": profile_files,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    if "function" not in args:
        _list_jobs()
        return
    function, save, show = (args.pop(name) for name in ("function", "save", "show"))
    result = function(build_session(), **args)
    if result is not None:
        _save_or_show(result, save, show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=skyledger.__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, function in SOURCE_COMMANDS.items():
        _add_arguments(
            subparsers.add_parser(name, help=_get_doc_summary(function)), function
        )
    subparsers.add_parser("list", help="List the jobs.")
    run_parser = subparsers.add_parser("run", help="Run a job on a data folder.")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_arguments(job_subparsers.add_parser(name), job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, function: Job) -> None:
    """Add a CLI argument for each parameter after ``spark``; those with defaults become options."""
    parser.description = inspect.getdoc(function)
    parser.set_defaults(function=function, save=None, show=20)
    signature = inspect.signature(function)
    for parameter in list(signature.parameters.values())[1:]:
        default = parameter.default
        option = f"--{parameter.name.replace('_', '-')}"
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            parser.add_argument(
                option,
                type=str if default is None else type(default),
                default=default,
                help=None if default is None else "default: %(default)s",
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save", metavar="PATH", help="store the result as Parquet"
        )
        parser.add_argument(
            "--show", metavar="N", type=int, help="rows to print; default: 20"
        )


def _save_or_show(result: DataFrame, save: str | None, show: int) -> None:
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=False)


def _list_jobs() -> None:
    width = max(map(len, JOBS))
    for module in JOB_MODULES:
        print(_get_doc_summary(module))
        for name, job in discover_jobs(module).items():
            print(f"  {name:{width}}  {_get_doc_summary(job)}")


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
