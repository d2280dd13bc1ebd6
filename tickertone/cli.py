"""Command-line interface with one subcommand per scheduled job and named query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tickertone.learning import queries as learning
from tickertone.news import queries as news
from tickertone.plans import queries as plans
from tickertone.plans import scheduled
from tickertone.posts import queries as posts
from tickertone.reports import queries as reports
from tickertone.search import queries as search
from tickertone.session import start_session
from tickertone.sources.files import write_parquet
from tickertone.streaming import queries as streaming

_COMMAND_MODULES = (scheduled, plans, search, posts, news, reports, learning, streaming)

# Keyword-only command parameters of these types are exposed as CLI options.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    Sequence[str]: {"action": "append"},
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
}


def discover_commands(
    modules: Sequence[ModuleType] = _COMMAND_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` by name. Each takes (spark, data_dir)."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickertone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands(modules).items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(function=function)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for param in inspect.signature(function).parameters.values():
            if (
                param.kind is param.KEYWORD_ONLY
                and param.annotation in _ARGPARSE_KWARGS_BY_TYPE
            ):
                subparser.add_argument(
                    "--" + param.name.replace("_", "-"),
                    required=param.default is param.empty,
                    default=argparse.SUPPRESS,
                    **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _COMMAND_MODULES
) -> None:
    """Run one command, and save its result or show the first rows."""
    options = vars(_build_parser(modules).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickertone").setLevel(logging.INFO)
    result_df = function(SparkSession.getActiveSession() or start_session(), **options)
    if output_path:
        write_parquet(result_df, output_path)
    else:
        result_df.show()
