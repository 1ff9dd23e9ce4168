"""Build, validate and serve customer data products. Every command prints its metrics as one JSON line."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from vitrine.cli import consuming, producing, streams
from vitrine.cli.commands import OPTIONS
from vitrine.errors import (
    InvalidStateError,
    PublicationRejectedError,
    reject_unreadable_files,
)
from vitrine.functions.utc import utc_today
from vitrine.session import build_session
from vitrine.sources.warehouse import Warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*producing.commands, *consuming.commands, *streams.commands):
        subparser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.set_defaults(run=command.run)
        for option in ("--warehouse", "--database", *command.options):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if the input is rejected or a check fails."""
    args = _build_parser().parse_args(argv)
    fixed_date = vars(args).get("date")
    args.clock = lambda: fixed_date or utc_today()
    args.date = args.clock()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vitrine").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.warehouse, args.database)
    warehouse.attach()
    try:
        with reject_unreadable_files():
            metrics = args.run(warehouse, args)
    except (PublicationRejectedError, InvalidStateError, FileNotFoundError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    print(json.dumps(metrics, default=str))
    return 0 if metrics.get("passed", True) else 1
