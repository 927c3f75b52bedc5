"""Run a job from the command line. Arguments and help text are generated from its signature and docstring."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from custometry import plans
from custometry.session import build_session

Job = Callable[..., DataFrame]

PROGRAM = "custometry"
PURPOSE = "Customer, usage and revenue analytics on Spark."


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` that take `spark` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if (
            is_local_public
            and "spark" in signature.parameters
            and signature.return_annotation is DataFrame
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in all modules of `custometry.plans`."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: job
        for info in modules
        for name, job in get_module_jobs(importlib.import_module(info.name)).items()
    }


def _get_argparse_options(annotation) -> dict:
    """Map a type annotation to `add_argument` keyword arguments."""
    if get_origin(annotation) is UnionType:
        (annotation,) = (
            member for member in get_args(annotation) if member is not NoneType
        )
    if get_origin(annotation) is Sequence:
        return {**_get_argparse_options(get_args(annotation)[0]), "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if annotation is date else annotation}


def build_parser(
    jobs: dict[str, Job], program: str = PROGRAM, purpose: str = PURPOSE
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=purpose)
    parser.add_argument(
        "--master", help="Spark master URL; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if it is not saved",
    )
    parser.add_argument(
        "--sort",
        action="append",
        metavar="COLUMN",
        help="sort by COLUMN or COLUMN:desc; repeatable",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, **_get_argparse_options(parameter.annotation)
                )
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                kwargs = _get_argparse_options(parameter.annotation)
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Job] | None = None,
    program: str = PROGRAM,
    purpose: str = PURPOSE,
) -> None:
    """Run the job named in `argv` and print or save its result. `jobs` defaults to those in `custometry.plans`."""
    jobs = jobs or find_jobs()
    args = vars(build_parser(jobs, program, purpose).parse_args(argv))
    job_name, master, save_path, n_rows, sort_specs = (
        args.pop(key) for key in ("job", "master", "save", "show", "sort")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("custometry").setLevel(logging.INFO)

    result_df = jobs[job_name](build_session(master), **args)
    if sort_specs:
        sort_cols = [spec.removesuffix(":desc") for spec in sort_specs]
        result_df = result_df.orderBy(
            sort_cols, ascending=[not spec.endswith(":desc") for spec in sort_specs]
        )
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(n_rows, truncate=False)
