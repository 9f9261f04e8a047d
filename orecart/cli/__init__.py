"""The command line. Each command is one job for a scheduler to start; dates are always arguments."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from orecart.cli.commands import COMMANDS
from orecart.cli.context import Context
from orecart.errors import PipelineError


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orecart", description=__doc__)
    parser.add_argument(
        "--config",
        default="orecart.toml",
        help="configuration file (default: %(default)s)",
    )
    parser.add_argument("--environment", help="overrides the configured environment")
    parser.add_argument(
        "--attempt",
        type=int,
        default=1,
        help="the scheduler's attempt number, kept in receipts",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log every table that is written"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, arguments in COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 on a job failure or configuration error."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orecart").setLevel(
        logging.INFO if args.pop("verbose") else logging.WARNING
    )
    context = Context(args.pop("config"), args.pop("environment"), args.pop("attempt"))
    action = args.pop("action")
    try:
        action(context, **args)
    except PipelineError as error:
        print(f"orecart: {error}", file=sys.stderr)
        return 1
    return 0
