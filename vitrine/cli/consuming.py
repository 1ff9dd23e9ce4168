"""Consumer commands for published tables: queries, data quality checks, API response exports and reports."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame

from vitrine.cli.commands import (
    SOURCE_TABLE_OPTIONS,
    TARGET_OPTIONS,
    WINDOW_OPTIONS,
    CommandRegistry,
    Metrics,
    get_version_metrics,
    source_table_name,
    target_table,
)
from vitrine.cli.saved_reads import SAVED_QUERIES
from vitrine.definitions import ACTIVE_CUSTOMERS, CUSTOMERS_BY_STATE
from vitrine.errors import PublicationRejectedError
from vitrine.jobs import export
from vitrine.jobs.daily import ACTIVE_TABLE, BY_STATE_TABLE
from vitrine.jobs.defined import check_defined
from vitrine.operators import product_checks
from vitrine.operators.serving import to_json_lines
from vitrine.plans.registry import all_plans
from vitrine.sources.catalog import quote_identifier
from vitrine.sources.feeds import FEEDS
from vitrine.sources.warehouse import Warehouse

commands = CommandRegistry()

_OUTPUT_OPTIONS = ("--show", "--save-as")

# Parsers for plan parameters passed as strings, keyed by the type of the parameter's default.
_PARSERS = {int: int, date: date.fromisoformat}


def _read_published_tables(warehouse: Warehouse, *names: str) -> list[DataFrame]:
    return [warehouse.table(name).read() for name in names]


def _show_or_save(
    result_df: DataFrame, warehouse: Warehouse, args: Namespace
) -> Metrics:
    if args.save_as:
        return get_version_metrics(warehouse.table(args.save_as).publish(result_df))
    rows = [
        json.loads(row.body)
        for row in to_json_lines(result_df.limit(args.show + 1)).collect()
    ]
    return {"rows": rows[: args.show], "has_more": len(rows) > args.show}


@commands.add("read", "read", *_OUTPUT_OPTIONS)
def run_saved_query(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Run a saved query on the published products."""
    query_fn, table_names = SAVED_QUERIES[args.read]
    return _show_or_save(
        query_fn(*_read_published_tables(warehouse, *table_names)), warehouse, args
    )


@commands.add("sql", "query", *_OUTPUT_OPTIONS)
def sql(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Run a query on the published tables."""
    warehouse.spark.catalog.setCurrentDatabase(quote_identifier(warehouse.database))
    return _show_or_save(warehouse.spark.sql(args.query), warehouse, args)


@commands.add("check", *SOURCE_TABLE_OPTIONS, *WINDOW_OPTIONS)
def check(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Validate both published products against their contracts and sources; exit with status 1 if a check fails."""
    sources = {feed.name: source_table_name(warehouse, args, feed) for feed in FEEDS}
    by_state_df, active_df = _read_published_tables(
        warehouse, BY_STATE_TABLE, ACTIVE_TABLE
    )
    customers_df, orders_df = map(warehouse.spark.table, sources.values())
    active_definition = ACTIVE_CUSTOMERS.with_parameters(window_days=args.window_days)
    reports = [
        check_defined(CUSTOMERS_BY_STATE.reading(**sources), by_state_df, args.date),
        check_defined(active_definition.reading(**sources), active_df, args.date),
        product_checks.states_report(by_state_df, customers_df),
        product_checks.active_customers_report(
            active_df, customers_df, orders_df, args.date, args.window_days
        ),
    ]
    checks = [row.asDict() for report_df in reports for row in report_df.collect()]
    return {"passed": all(result["passed"] for result in checks), "checks": checks}


@commands.add("answer-states", *TARGET_OPTIONS)
def export_states_response(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Write the API response for customer counts by state."""
    target = target_table(warehouse, args, "states_answer")
    response_df = export.write_states_response(
        warehouse.table(BY_STATE_TABLE).read(), target
    )
    return {"files": response_df.inputFiles()}


@commands.add("answer-active", "--estado", *TARGET_OPTIONS)
def export_active_response(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Write the API response for active customers."""
    target = target_table(warehouse, args, "active_answer")
    response_df = export.write_active_response(
        warehouse.table(ACTIVE_TABLE).read(), target, args.estado
    )
    return {"files": response_df.inputFiles()}


@commands.add("answer-all-states", *TARGET_OPTIONS)
def export_all_state_responses(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Write the active customers API response for every state, partitioned by state."""
    target = target_table(warehouse, args, "active_answers_by_state")
    return get_version_metrics(
        export.write_responses_by_state(warehouse.table(ACTIVE_TABLE).read(), target)
    )


@commands.add("export-active", *TARGET_OPTIONS)
def export_active(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Export all active customers as JSON Lines using the API schema."""
    target = target_table(warehouse, args, "active_records")
    version = export.export_active_records(warehouse.table(ACTIVE_TABLE).read(), target)
    return {
        **get_version_metrics(version),
        "folder": f"{target.folder}/{version.folders[0]}",
    }


@commands.add("plan", "plan", "--source", "--date", "--set", *TARGET_OPTIONS)
def run_plan(warehouse: Warehouse, args: Namespace) -> Metrics:
    """Run a predefined plan on the input tables in SOURCE, and publish its result as <plan>_result."""
    plan = all_plans()[args.plan]
    defaults = {
        param.name: param.default
        for param in list(inspect.signature(plan).parameters.values())[2:]
    }
    kwargs = {"warehouse": warehouse, "snapshot_date": args.date}
    configurable_params = sorted(defaults.keys() - kwargs.keys())
    for name, raw_value in args.settings:
        if name not in configurable_params:
            raise PublicationRejectedError(
                f"the parameters of {args.plan} are {configurable_params}, not {name!r}"
            )
        kwargs[name] = _PARSERS.get(type(defaults[name]), str)(raw_value)
    result_df = plan(
        warehouse.spark,
        args.source,
        **{name: kwargs[name] for name in kwargs.keys() & defaults.keys()},
    )
    return get_version_metrics(
        target_table(warehouse, args, f"{args.plan}_result").publish(result_df)
    )
