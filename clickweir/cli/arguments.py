"""Shared helpers for registering subcommands and parsing their arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import SparkSession

from clickweir.schemas import TOPIC
from clickweir.sources.kafka import KafkaTopic
from clickweir.streaming.consumer import AVAILABLE_NOW, ONCE

KAFKA_SCHEME = "kafka://"
TOPIC_HELP = f"{KAFKA_SCHEME}SERVERS/TOPIC, or a folder of Parquet files that stands in for a topic"

LOCATION_ARGUMENTS = {
    "archive": "Parquet files of archived events",
    "checkpoint": "the folder in which progress and state are saved",
    "model": "the folder of the purchase model",
    "output": "the folder to write to",
    "products": "Parquet files of the catalogue",
    "table": "the folder of the result table",
}

Command = Callable[[SparkSession, Namespace], None]


def add_command(subparsers, handler: Command, *location_args: str) -> ArgumentParser:
    """Register a subcommand using the handler's name and docstring.

    Each of `location_args` is a key of `LOCATION_ARGUMENTS` and becomes a required option.
    """
    parser = subparsers.add_parser(
        handler.__name__, help=handler.__doc__, description=handler.__doc__
    )
    for arg_name in location_args:
        parser.add_argument(
            f"--{arg_name}", required=True, help=LOCATION_ARGUMENTS[arg_name]
        )
    parser.set_defaults(command=handler)
    return parser


def name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def topic_or_folder(text: str) -> KafkaTopic | str:
    if not text.startswith(KAFKA_SCHEME):
        return text
    servers, _, topic_name = text.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic.from_environment(servers, topic_name or TOPIC)


def trigger(text: str) -> timedelta | str:
    return text if text in (AVAILABLE_NOW, ONCE) else timedelta(seconds=int(text))
