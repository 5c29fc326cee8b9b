"""Command-line interface. Each query is a subcommand whose keyword arguments become options."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from secondcart.session import build_session

QUERY_PACKAGES = (
    "sources",
    "quality",
    "plans",
    "exploration",
    "selection",
    "modeling",
    "evaluation",
    "scoring",
    "jobs",
    "streaming",
)


def discover_commands(
    packages: Sequence[str] = QUERY_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"secondcart.{name}.queries") for name in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(packages: Sequence[str] = QUERY_PACKAGES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query in ``packages``."""
    parser = argparse.ArgumentParser(
        "secondcart", description="Repeat-purchase analytics on Spark"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, query in discover_commands(packages).items():
        doc = inspect.getdoc(query)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="the folder that holds the source tables")
        command.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
        for option, option_type, default in _iter_options(query):
            _add_option(command, option, option_type, default)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = QUERY_PACKAGES
) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser(packages).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("secondcart").setLevel(logging.INFO)
    options = _build_kwargs(args.query, args)
    result = args.query(build_session(), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(60, truncate=False)


def _iter_options(target: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each optional parameter of a function or dataclass."""
    type_hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if parameter.default is not parameter.empty:
            yield name, type_hints[name], parameter.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(kind):
        for field, field_type, _ in _iter_options(kind):
            _add_option(parser, field, field_type, getattr(default, field))
    elif kind is bool:
        parser.add_argument(flag, action="store_true")
    else:
        element_type, *_ = typing.get_args(kind) or [kind]
        parser.add_argument(
            flag,
            type=date.fromisoformat if element_type is date else element_type,
            nargs="+" if typing.get_origin(kind) is tuple else None,
            default=default,
            help="default: %(default)s",
        )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for name, option_type, _ in _iter_options(target):
        is_nested = dataclasses.is_dataclass(option_type)
        kwargs[name] = (
            option_type(**_build_kwargs(option_type, args))
            if is_nested
            else getattr(args, name)
        )
    return kwargs
