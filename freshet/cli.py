"""Command-line interface for importing raw files and for listing and running the predefined queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from freshet.plans import (
    census,
    feed,
    fleet,
    fleet_scoring,
    fleet_training,
    images,
    lifecycles,
    quality,
    releases,
    searches,
    serving,
    wine,
)
from freshet.session import build_session
from freshet.sources.data_folder import IMPORTABLE_TABLES, DataFolder

QUERY_MODULES = (
    fleet,
    feed,
    fleet_training,
    fleet_scoring,
    images,
    serving,
    census,
    wine,
    quality,
    searches,
    lifecycles,
)


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given plan modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _parameter(assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON (e.g. numbers and lists) and falling back to a string."""
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def build_query_parser(
    prog: str, modules: Sequence[ModuleType], with_import: bool = False
) -> argparse.ArgumentParser:
    """Build a parser with ``list`` and ``run`` subcommands for the queries in ``modules``, and optionally ``import``."""
    queries = discover_queries(modules)
    parser = argparse.ArgumentParser(prog=prog)
    parser.set_defaults(queries=queries, fail=parser.error)
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser(
        "list", help="name every query and its parameters, and say what it returns"
    )
    list_parser.set_defaults(command=_list_queries)

    if with_import:
        import_parser = subparsers.add_parser(
            "import", help="create a table from raw text or CSV files"
        )
        import_parser.add_argument("table", choices=IMPORTABLE_TABLES)
        import_parser.add_argument("path", help="the file or folder to read")
        import_parser.add_argument("data_dir", help="the folder that holds the tables")
        import_parser.set_defaults(command=_import_table)

    run_parser = subparsers.add_parser("run", help="run a query on a folder of tables")
    run_parser.add_argument("query", choices=queries, metavar="query")
    run_parser.add_argument("data_dir", help="the folder that holds the tables")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    run_parser.add_argument(
        "--job-folder",
        help="where the query keeps its models and progress from run to run",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    run_parser.set_defaults(command=_run_query)
    return parser


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in options.queries.items():
        parameters = "".join(
            f" [{parameter}]"
            for parameter in list(inspect.signature(query).parameters)[2:]
        )
        print(f"{name}{parameters}: {inspect.getdoc(query)}")


def _import_table(options: argparse.Namespace) -> None:
    DataFolder(build_session("freshet import"), options.data_dir).import_files(
        options.table, options.path
    )


def _run_query(options: argparse.Namespace) -> None:
    query = options.queries[options.query]
    parameters = dict(options.set)
    if options.job_folder:
        parameters["job_folder"] = options.job_folder
    try:
        inspect.signature(query).bind(None, options.data_dir, **parameters)
    except TypeError as error:
        options.fail(f"{options.query}: {error}")
    result_df = query(
        build_session(f"freshet {options.query}"), options.data_dir, **parameters
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Configure logging, parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("freshet").setLevel(logging.INFO)
    options = parser.parse_args(argv)
    options.command(options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``freshet`` CLI."""
    run_command(
        build_query_parser("freshet", (*QUERY_MODULES, releases), with_import=True),
        argv,
    )
