"""Producer commands for the domain team: ingestion, publishing and table maintenance."""

from __future__ import annotations

from argparse import Namespace
from pathlib import Path

from vitrine.cli.commands import (
    CSV_OPTIONS,
    FEEDS_BY_NAME,
    SOURCE_TABLE_OPTIONS,
    STAMPED_CSV_OPTIONS,
    TARGET_OPTIONS,
    WINDOW_OPTIONS,
    CommandRegistry,
    Metrics,
    append_target_table,
    get_version_metrics,
    source_table_name,
    target_table,
)
from vitrine.definitions import Definition
from vitrine.jobs import defined, ingest, publish
from vitrine.jobs.crawl import crawl
from vitrine.jobs.daily import ACTIVE_TABLE, BY_STATE_TABLE, DailyRun
from vitrine.jobs.federate import publish_federation
from vitrine.sources.deliveries import read_deliveries, read_landing_lines
from vitrine.sources.documents import read_policy_documents, read_product_documents
from vitrine.sources.feeds import CUSTOMERS, FEEDS
from vitrine.sources.scratch import materialize, temp_scratch_folder
from vitrine.sources.warehouse import Warehouse

commands = CommandRegistry()


@commands.add("daily", *CSV_OPTIONS, *WINDOW_OPTIONS, "--reload")
def run_day(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Load SOURCE/customers and SOURCE/orders and publish both products, resuming the run if it was interrupted."""
    customers, orders = (
        ingest.curated_from_csv(
            warehouse.spark,
            feed,
            f"{args.source}/{feed.name}",
            args.stamped,
            args.multiline,
        )
        for feed in FEEDS
    )
    daily_run = DailyRun(warehouse, args.date, args.window_days)
    daily_run.run(customers, orders, reload=args.reload)
    return daily_run.figures().first().asDict()


@commands.add("ingest", "feed", *CSV_OPTIONS, *TARGET_OPTIONS)
def ingest_csv(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Overwrite a curated table with CSV deliveries; any malformed file fails the load."""
    target = target_table(warehouse, args, args.feed)
    version = ingest.ingest_csv(
        warehouse.spark,
        FEEDS_BY_NAME[args.feed],
        args.source,
        target.folder,
        target.database,
        target.name,
        stamped=args.stamped,
        multiline=args.multiline,
    )
    return get_version_metrics(version)


@commands.add("ingest-sound-files", "feed", "--source", *TARGET_OPTIONS)
def ingest_sound_files(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Overwrite a curated table with the valid plain CSV files under SOURCE/<feed>, and record rejected files."""
    target = target_table(warehouse, args, args.feed)
    validation_table = warehouse.table(f"{target.name}_file_verdicts")
    with temp_scratch_folder(warehouse.spark) as folder:
        # Validation and loading both read the lines, so materialize them to assign line numbers only once.
        lines_df = materialize(
            read_landing_lines(warehouse.spark, args.source, args.feed), folder
        )
        version = ingest.ingest_sound_files(
            FEEDS_BY_NAME[args.feed], lines_df, target, validation_table
        )
    return {
        **get_version_metrics(version),
        "rejected_files": validation_table.published().metrics["rejected"],
    }


@commands.add("upsert", "feed", *STAMPED_CSV_OPTIONS, *TARGET_OPTIONS)
def upsert(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Upsert CSV deliveries into a curated table."""
    feed = FEEDS_BY_NAME[args.feed]
    deliveries_df = read_deliveries(
        warehouse.spark, feed, args.source, multiline=args.multiline
    )
    table = target_table(warehouse, args, feed.name)
    return get_version_metrics(ingest.upsert(feed, deliveries_df, table))


@commands.add("crawl", "feed", *TARGET_OPTIONS)
def crawl_folders(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Register the partition folders that were appended to a table, and log schema changes."""
    return {
        "findings": [
            finding._asdict() for finding in crawl(append_target_table(warehouse, args))
        ]
    }


@commands.add("publish-states", "--customers", "--date", "--property", *TARGET_OPTIONS)
def publish_states(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Publish customer counts by state."""
    customers_table = source_table_name(warehouse, args, CUSTOMERS)
    target = target_table(warehouse, args, BY_STATE_TABLE)
    version = publish.publish_customers_by_state(
        warehouse.spark,
        customers_table,
        target,
        args.date,
        properties=dict(args.properties),
    )
    return get_version_metrics(version)


@commands.add(
    "publish-active",
    *SOURCE_TABLE_OPTIONS,
    *WINDOW_OPTIONS,
    "--gated",
    "--property",
    *TARGET_OPTIONS,
)
def publish_active(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Publish the active customers."""
    spark = warehouse.spark
    sources = [source_table_name(warehouse, args, feed) for feed in FEEDS]
    target = target_table(warehouse, args, ACTIVE_TABLE)
    kwargs = {
        "snapshot_date": args.date,
        "window_days": args.window_days,
        "properties": dict(args.properties),
    }
    if not args.gated:
        return get_version_metrics(
            publish.publish_active_customers(spark, *sources, target, **kwargs)
        )
    quarantine = warehouse.table(f"{target.name}_quarantine")
    version, quarantine_version = publish.publish_valid_active_customers(
        *map(spark.table, sources), target, quarantine, **kwargs
    )
    return {
        **get_version_metrics(version),
        "quarantined": quarantine_version.metrics["rows"],
    }


@commands.add("publish", "definition", *SOURCE_TABLE_OPTIONS, "--date", "--check-only")
def publish_defined(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Publish a product from its definition and validate the stored table; exit with status 1 if a check fails."""
    path, source_overrides = Path(args.definition), {
        feed.name: vars(args)[feed.name] for feed in FEEDS if vars(args)[feed.name]
    }
    definition = Definition.load(path.parent, path.name).reading(**source_overrides)
    table = defined.get_product_table(definition, warehouse)
    version = (
        table.published()
        if args.check_only
        else defined.publish_defined(definition, warehouse, args.date)
    )
    checks = [
        row.asDict()
        for row in defined.check_defined(
            definition, table.read(version), args.date
        ).collect()
    ]
    return {
        **get_version_metrics(version),
        "passed": all(result["passed"] for result in checks),
        "checks": checks,
    }


@commands.add("refresh-active", *SOURCE_TABLE_OPTIONS, *WINDOW_OPTIONS, *TARGET_OPTIONS)
def refresh_active(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Refresh active customers for a new date, and publish the inserts, deletes and updates as <table>_changes."""
    customers_df, orders_df = (
        warehouse.spark.table(source_table_name(warehouse, args, feed))
        for feed in FEEDS
    )
    product = target_table(warehouse, args, ACTIVE_TABLE)
    changes = warehouse.table(f"{product.name}_changes")
    version = publish.refresh_active_customers(
        customers_df, orders_df, product, changes, args.date, args.window_days
    )
    return get_version_metrics(version)


@commands.add(
    "backfill-states", *STAMPED_CSV_OPTIONS, "--since", "--date", *TARGET_OPTIONS
)
def backfill_states(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Backfill historical customer counts by state from customer CSV deliveries."""
    deliveries_df = read_deliveries(
        warehouse.spark, CUSTOMERS, args.source, multiline=args.multiline
    )
    history = target_table(warehouse, args, f"{BY_STATE_TABLE}_history")
    return get_version_metrics(
        publish.backfill_customers_by_state(
            deliveries_df, history, args.since, args.date
        )
    )


@commands.add("federate", "--source", "--policy")
def federate(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Publish the product documents under SOURCE, the policy, and the rules and grants derived from them."""
    catalog = read_product_documents(warehouse.spark, args.source)
    policy = read_policy_documents(warehouse.spark, args.policy)
    return {
        name: version.metrics["rows"]
        for name, version in publish_federation(catalog, policy, warehouse).items()
    }


@commands.add("tidy", "name", "--compact", "--keep-versions")
def list_expirable_folders(warehouse: Warehouse, args: Namespace) -> Metrics:
    """List the folders of a table that a retention policy may expire."""
    table = warehouse.table(args.name)
    return {
        **get_version_metrics(table.compact() if args.compact else table.published()),
        "superseded_folders": table.superseded_folders(args.keep_versions),
        "abandoned_folders": table.abandoned_folders(),
    }
