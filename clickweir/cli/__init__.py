"""Run clickstream jobs, publish events and maintain tables from the command line."""

import argparse
import logging
from collections.abc import Sequence

from clickweir.cli import streams, tables
from clickweir.cli.arguments import name_and_value
from clickweir.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickweir", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    streams.add_commands(subparsers)
    tables.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickweir").setLevel(logging.INFO)
    options.command(
        build_session(master=options.master, settings=dict(options.conf)), options
    )
