"""Streaming commands. Without ``--every``, each processes the available files and then stops."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitrine.cli.commands import (
    CSV_OPTIONS,
    FEEDS_BY_NAME,
    STAMPED_CSV_OPTIONS,
    TARGET_OPTIONS,
    WINDOW_OPTIONS,
    CommandRegistry,
    Metrics,
    append_target_table,
    target_table,
)
from vitrine.sources.deliveries import stream_deliveries
from vitrine.sources.feeds import CUSTOMERS, ORDERS, Feed
from vitrine.sources.folder_tables import FolderTable
from vitrine.sources.inputs import SCHEMAS, stream_input
from vitrine.sources.tables import VersionedTable
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming import curated, monitoring
from vitrine.streaming.products import (
    StreamingActiveCustomers,
    StreamingCustomersByState,
)
from vitrine.streaming.runner import StreamRun

commands = CommandRegistry()

_STREAM_OPTIONS = (*TARGET_OPTIONS, "--every", "--files-per-batch")


def _read_delivery_stream(
    warehouse: Warehouse, args: Namespace, feed: Feed, stamped: bool = True
) -> DataFrame:
    return stream_deliveries(
        warehouse.spark,
        feed,
        args.source,
        stamped,
        args.multiline,
        args.files_per_batch,
    )


def _make_stream_run(table: VersionedTable | FolderTable, args: Namespace) -> StreamRun:
    return StreamRun(f"{table.folder}/_progress", args.every)


def _await_termination(query: StreamingQuery) -> Metrics:
    query.awaitTermination()
    return {"last_batch": query.lastProgress.batchId if query.lastProgress else None}


@commands.add("stream-append", "feed", *CSV_OPTIONS, *_STREAM_OPTIONS)
def append(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Stream CSV deliveries into a table, appending only rows with new keys."""
    feed = FEEDS_BY_NAME[args.feed]
    table = append_target_table(warehouse, args)
    deliveries = _read_delivery_stream(warehouse, args, feed, args.stamped)
    return _await_termination(
        curated.append_new_keys(feed, deliveries, table, _make_stream_run(table, args))
    )


@commands.add("stream-upsert", "feed", *STAMPED_CSV_OPTIONS, *_STREAM_OPTIONS)
def upsert(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Upsert a stream of CSV deliveries into a curated table."""
    feed = FEEDS_BY_NAME[args.feed]
    table = target_table(warehouse, args, args.feed)
    return _await_termination(
        curated.upsert_deliveries(
            feed,
            _read_delivery_stream(warehouse, args, feed),
            table,
            _make_stream_run(table, args),
        )
    )


@commands.add("stream-states", *STAMPED_CSV_OPTIONS, *_STREAM_OPTIONS)
def customers_by_state(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Update customer counts per state from a stream of customer CSV deliveries."""
    product_table = target_table(warehouse, args, "live_customers_by_state")
    job = StreamingCustomersByState(
        warehouse.table(f"{product_table.name}_state"), product_table
    )
    return _await_termination(
        job.follow(
            _read_delivery_stream(warehouse, args, CUSTOMERS),
            _make_stream_run(product_table, args),
        )
    )


@commands.add("stream-active", *STAMPED_CSV_OPTIONS, *WINDOW_OPTIONS, *_STREAM_OPTIONS)
def active_customers(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Update active customers from a stream of order CSV deliveries, recording lapsed customers in <table>_lapses."""
    product_table = target_table(warehouse, args, "live_active_customers")
    state_table, lapses_table = (
        warehouse.table(f"{product_table.name}_{suffix}")
        for suffix in ("state", "lapses")
    )
    job = StreamingActiveCustomers(
        state_table,
        product_table,
        warehouse.table(CUSTOMERS.name),
        lapses_table,
        args.clock,
        args.window_days,
    )
    query = job.follow(
        _read_delivery_stream(warehouse, args, ORDERS),
        _make_stream_run(product_table, args),
    )
    job.keep_up(query)
    return _await_termination(query)


@commands.add("stream-denials", "--source", "--grants", *_STREAM_OPTIONS)
def denials(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Update hourly counts of denied access attempts from a stream of Parquet access logs."""
    counts_table = target_table(warehouse, args, "denied_access")
    events = stream_input(
        warehouse.spark, args.source, "access_log", args.files_per_batch
    )
    grants = warehouse.spark.read.schema(SCHEMAS["access_grants"]).parquet(args.grants)
    return _await_termination(
        monitoring.monitor_denied_access(
            events, grants, counts_table, _make_stream_run(counts_table, args)
        )
    )


@commands.add("stream-requests", "--source", *_STREAM_OPTIONS)
def state_parameters(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Update hourly counts of valid and rejected state parameters from a stream of Parquet request logs."""
    counts_table = target_table(warehouse, args, "state_parameters")
    requests = stream_input(
        warehouse.spark, args.source, "api_requests", args.files_per_batch
    )
    return _await_termination(
        monitoring.monitor_state_parameters(
            requests, counts_table, _make_stream_run(counts_table, args)
        )
    )
