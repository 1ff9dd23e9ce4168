"""Shared CLI helpers for command registration, option definitions and table resolution."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, NamedTuple

from vitrine.cli.saved_reads import SAVED_QUERIES
from vitrine.defaults import WINDOW_DAYS
from vitrine.plans.registry import all_plans
from vitrine.sources.feeds import FEEDS, Feed
from vitrine.sources.folder_tables import FolderTable
from vitrine.sources.keyed_tables import KeyedTable
from vitrine.sources.tables import TableVersion
from vitrine.sources.warehouse import Warehouse

Metrics = dict[str, Any]
CommandHandler = Callable[[Warehouse, Namespace], Metrics]

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

_NAME_VALUE_OPTION = {
    "action": "append",
    "nargs": 2,
    "default": [],
    "metavar": ("NAME", "VALUE"),
}

OPTIONS: dict[str, dict[str, Any]] = {
    "feed": {"choices": FEEDS_BY_NAME},
    "plan": {"choices": all_plans(), "metavar": "PLAN", "help": "one of %(choices)s"},
    "read": {"choices": SAVED_QUERIES, "metavar": "READ", "help": "one of %(choices)s"},
    "query": {
        "help": "Spark SQL, in which the tables of the database go by their plain names"
    },
    "definition": {"help": "a product's definition document on this machine"},
    "name": {"help": "a table in the warehouse"},
    "--warehouse": {"required": True, "help": "folder that holds the domain's tables"},
    "--database": {"required": True, "help": "catalog database of these tables"},
    "--table": {"help": "name of the table to write, if not the usual one"},
    "--target": {"help": "folder of that table, if not in the warehouse"},
    "--save-as": {
        "help": "publish the whole result as this table instead of printing it"
    },
    "--show": {"type": int, "default": 100, "help": "most rows to print; %(default)s"},
    "--source": {"required": True, "help": "folder of the input files"},
    "--policy": {
        "required": True,
        "help": "JSON file or folder of the federated policy",
    },
    "--grants": {
        "required": True,
        "help": "Parquet file or folder of the grants in force",
    },
    "--customers": {
        "help": "curated customers as database.table, if not those of the warehouse"
    },
    "--orders": {
        "help": "curated orders as database.table, if not those of the warehouse"
    },
    "--plain": {
        "dest": "stamped",
        "action": "store_false",
        "help": "the files lack landed_at and landing_seq",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--date": {"type": date.fromisoformat, "help": "snapshot date; today in UTC"},
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first date to rebuild",
    },
    "--window-days": {
        "type": int,
        "default": WINDOW_DAYS,
        "help": "days for which a purchase counts; %(default)s",
    },
    "--reload": {
        "action": "store_true",
        "help": "load the sources again although this date's load finished",
    },
    "--compact": {
        "action": "store_true",
        "help": "first write the table anew in well-sized files",
    },
    "--check-only": {
        "action": "store_true",
        "help": "check the stored product without publishing it",
    },
    "--gated": {
        "action": "store_true",
        "help": "quarantine the rows that break the contract",
    },
    "--property": {
        **_NAME_VALUE_OPTION,
        "dest": "properties",
        "help": "a catalog property of the product, over the defaults",
    },
    "--set": {
        **_NAME_VALUE_OPTION,
        "dest": "settings",
        "help": "one of the plan's own parameters, such as: state RJ",
    },
    "--estado": {"help": "answer for this state only"},
    "--keep-versions": {
        "type": int,
        "default": 2,
        "help": "newest versions that must stay readable; %(default)s",
    },
    "--every": {
        "help": 'keep running with a batch at this interval, such as "5 minutes"'
    },
    "--files-per-batch": {"type": int, "help": "most files that one batch takes"},
}
TARGET_OPTIONS = ("--table", "--target")
STAMPED_CSV_OPTIONS = ("--source", "--multiline")
CSV_OPTIONS = (*STAMPED_CSV_OPTIONS, "--plain")
WINDOW_OPTIONS = ("--date", "--window-days")
SOURCE_TABLE_OPTIONS = ("--customers", "--orders")


class Command(NamedTuple):
    name: str
    options: Sequence[str]
    run: CommandHandler


class CommandRegistry(list[Command]):
    def add(
        self, name: str, *options: str
    ) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a command with the given ``OPTIONS``. Its docstring is the help text."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append(Command(name, options, handler))
            return handler

        return register


def target_table(
    warehouse: Warehouse, args: Namespace, default_name: str
) -> KeyedTable:
    name = args.table or default_name
    return KeyedTable(
        warehouse.spark, args.target or warehouse.path(name), warehouse.database, name
    )


def source_table_name(warehouse: Warehouse, args: Namespace, feed: Feed) -> str:
    """Return the catalog name of the feed's curated table from ``args``, defaulting to the warehouse table."""
    return getattr(args, feed.name) or warehouse.table(feed.name).catalog_name


def append_target_table(warehouse: Warehouse, args: Namespace) -> FolderTable:
    """Return the target table for commands that append to a feed's folders instead of publishing versions."""
    feed = FEEDS_BY_NAME[args.feed]
    target = target_table(warehouse, args, f"{args.feed}_appended")
    return FolderTable(
        target.spark,
        target.folder,
        target.database,
        target.name,
        feed.schema,
        feed.partition_by,
    )


def get_version_metrics(version: TableVersion) -> Metrics:
    return {"version": version.number, **version.metrics}
