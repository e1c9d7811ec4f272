"""Marketplace analytics on Spark: run a job, or ask for a report on what the jobs have stored."""

import argparse
import logging
import sys
from collections.abc import Sequence

from marketmill.cli import jobs, reports
from marketmill.errors import MarketmillError
from marketmill.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketmill", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many cores of this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*jobs.COMMANDS, *reports.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.purpose, description=command.purpose
        )
        for flag, kwargs in command.arguments:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    cores = options.pop("cores")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketmill").setLevel(logging.INFO)
    try:
        handler(build_session(cores), **options)
    except MarketmillError as error:
        print(f"marketmill: {error}", file=sys.stderr)
        return 1
    return 0
