"""Command-line interface with one subcommand per job, each taking input and output locations.

A command is a function that takes a SparkSession and keyword arguments. Its name, options and help
text are derived from its signature and docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from ticklane.cli import batch, learning, streams
from ticklane.session import build_session
from ticklane.sources.scratch import scratch_scope

COMMANDS = (*streams.COMMANDS, *batch.COMMANDS, *learning.COMMANDS)
_DESCRIPTION = "Collect, score and analyse an exchange's public trades."


def main(
    argv: Sequence[str] | None = None,
    commands: Sequence[Callable] = COMMANDS,
    description: str = _DESCRIPTION,
) -> None:
    """Run a command, awaiting termination if it returns a streaming query."""
    options = vars(build_parser(commands, description).parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ticklane").setLevel(logging.INFO)
    spark = build_session(f"ticklane-{command.__name__}")
    with scratch_scope(spark):
        result = command(spark, **options)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()


def build_parser(
    commands: Sequence[Callable] = COMMANDS, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser("ticklane", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = f"--{_to_kebab_case(parameter.name)}"
        annotation = parameter.annotation
        if annotation is bool:
            parser.add_argument(flag, action="store_true")
            continue
        required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            flag,
            type=int if int in (annotation, *get_args(annotation)) else str,
            choices=get_args(annotation) if get_origin(annotation) is Literal else None,
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
