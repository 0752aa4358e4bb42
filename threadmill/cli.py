"""Command-line interface: ``python -m threadmill QUERY SOURCE [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from threadmill.catalog import Catalog, build_catalog
from threadmill.session import build_session
from threadmill.sources.scratch import scratch_scope
from threadmill.streaming import Arrivals

# Settings for argparse, keyed by the first type in a parameter's annotation.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Mapping[str, str]": {"type": json.loads},
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, **kwargs
) -> None:
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, **_OPTION_TYPES[annotation.partition(" | ")[0]], **kwargs)


def build_parser(queries: Catalog | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, exposing its parameters as options."""
    parser = argparse.ArgumentParser(prog="threadmill")
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in (queries or build_catalog()).items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("source", help="where the input lies")
        subparser.add_argument(
            "--output", help="a new folder for the result; else a sample is shown"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            if parameter.name == "arrivals":
                for field in fields(Arrivals):
                    _add_option(subparser, field.name, field.type)
            elif parameter.default is parameter.empty:
                _add_option(
                    subparser, parameter.name, parameter.annotation, required=True
                )
            else:
                doc = f"default: {parameter.default}"
                _add_option(subparser, parameter.name, parameter.annotation, help=doc)
    return parser


def main(argv: Sequence[str] | None = None, queries: Catalog | None = None) -> None:
    queries = queries or build_catalog()
    parser = build_parser(queries)
    options = vars(parser.parse_args(argv))
    query = queries[options.pop("query")]
    output = options.pop("output", None)
    stream_fields = [field.name for field in fields(Arrivals)]
    stream_options = {
        name: options.pop(name) for name in stream_fields if name in options
    }
    if stream_options:
        if "inbox" not in stream_options:
            parser.error("options for arriving files need --inbox")
        options["arrivals"] = Arrivals(**stream_options)
    with scratch_scope():
        result = query(build_session(), **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=60)
