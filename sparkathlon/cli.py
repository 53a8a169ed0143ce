"""Command-line interface: one subcommand per job, built from its ``run`` signature, plus ``query`` to run any query."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from sparkathlon import plans, streaming
from sparkathlon.plans.job import JobResult
from sparkathlon.session import build_session


def _iter_modules(package: ModuleType) -> Iterator[ModuleType]:
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        yield importlib.import_module(module_info.name)


def find_jobs() -> dict[str, ModuleType]:
    """Return all modules that define ``run``, keyed by subcommand name."""
    return {
        prefix + module.__name__.rpartition(".")[2].replace("_", "-"): module
        for package, prefix in ((plans, ""), (streaming, "stream-"))
        for module in _iter_modules(package)
        if hasattr(module, "run")
    }


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions with the signature ``(spark, tables_dir)``, keyed by name."""
    return {
        name: function
        for module in (*_iter_modules(plans), *_iter_modules(streaming))
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "tables_dir"]
    }


def run_query(
    spark: SparkSession, name: str, tables_dir: str, output_dir: str
) -> JobResult:
    """Run the query on the Parquet tables in ``tables_dir`` and write the result to the Parquet table ``rows``."""
    queries = find_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    queries[name](spark, tables_dir).write.parquet(f"{output_dir}/rows")
    result_df = spark.read.parquet(f"{output_dir}/rows")
    return JobResult(result_df, {"rows": result_df.count()})


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands. List and mapping arguments are passed as JSON."""
    parser = argparse.ArgumentParser(
        prog="sparkathlon", description="Run a contest job from files to files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, summary: str, run: Callable[..., JobResult]) -> None:
        subparser = subparsers.add_parser(
            name, help=summary, description=f"{summary} {inspect.getdoc(run)}"
        )
        subparser.set_defaults(run=run)
        for parameter in list(inspect.signature(run).parameters.values())[1:]:
            arg_type = {"str": str, "int": int, "float": float}.get(
                parameter.annotation, json.loads
            )
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )

    add_command("query", "Any query, by its function's name.", run_query)
    for name, module in find_jobs().items():
        add_command(name, module.__doc__.splitlines()[0], module.run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print its report."""
    args = vars(build_parser().parse_args(argv))
    result = args.pop("run")(build_session(), **args)
    print(json.dumps(result.report, indent=2, default=str))
