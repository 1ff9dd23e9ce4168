"""Plans for validating landing files and for loading and upserting the curated tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs.ingest import ingest_sound_files, upsert
from vitrine.operators import landing
from vitrine.operators.changes import (
    with_change_kind,
    compute_upsert_changes,
    count_partition_moves,
)
from vitrine.operators.curation import get_latest_records, landed_before_run
from vitrine.operators.key_filter import build_bloom_filter
from vitrine.plans.shop import WEEK_BEFORE, WITH_SHOP_AND_WEEK_BEFORE, ShopViews
from vitrine.sources.feeds import CUSTOMERS, ORDERS, Feed
from vitrine.sources.inputs import read_input
from vitrine.sources.warehouse import Warehouse, resolve_warehouse

_WITH_LINES = rf"""
WITH lines AS (
    SELECT *, line_no <> 1 AND line_text <> '' AS is_record,
           CASE WHEN starts_with(file_path, 'orders/') THEN {ORDERS.columns} ELSE {CUSTOMERS.columns} END AS declared,
           CASE WHEN regexp_full_match(line_text, '("[^"]*"|[^",]*)(,("[^"]*"|[^",]*))*')
                THEN [trim(f, '"') FOR f IN regexp_extract_all(line_text || ',', '("[^"]*"|[^",]*),', 1)] END AS fields
    FROM landing_lines WHERE starts_with(file_path, 'customers/') OR starts_with(file_path, 'orders/')
),
judged AS (
    SELECT *, CASE WHEN NOT is_record THEN NULL
                   WHEN fields IS NULL THEN 'quotes'
                   WHEN len(fields) <> len(declared) THEN 'field_count'
                   WHEN len([f FOR f IN fields[4:] IF len(declared) = 8 AND f <> '' AND NOT coalesce(
                       regexp_full_match(f, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                       AND try_cast(f AS TIMESTAMP)::VARCHAR = f, false)]) > 0 THEN 'timestamp' END AS reason
    FROM lines
),
verdicts AS (
    SELECT file_path, count(*) FILTER (is_record) AS n_records, count(reason) AS n_malformed,
           CASE WHEN count(*) FILTER (line_no = 1 AND [lower(f) FOR f IN fields] = declared) = 0 THEN 'bad_header'
                WHEN n_records = 0 THEN 'no_records' WHEN n_malformed > 0 THEN 'malformed' ELSE 'ok' END AS verdict
    FROM judged GROUP BY 1
),
accepted AS (
    SELECT file_path, [nullif(f, '') FOR f IN fields] AS f FROM judged JOIN verdicts USING (file_path)
    WHERE verdict = 'ok' AND is_record AND fields[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY declared, fields[1] ORDER BY file_path DESC, line_no DESC) = 1
)"""


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each landing file's header and the declared columns."""
    return landing.detect_header_drift(read_input(spark, data_dir, "landing_lines"))


DETECT_HEADER_DRIFT_SQL = f"""{_WITH_LINES},
headers AS (
    SELECT file_path, declared, any_value(fields) FILTER (line_no = 1 AND line_text <> '') AS found
    FROM lines GROUP BY 1, 2
),
places AS (SELECT *, unnest(generate_series(1, greatest(len(declared), len(found))))::INT AS column_no FROM headers)
SELECT file_path, column_no, declared[column_no] AS expected_name, found[column_no] AS found_name
FROM places WHERE expected_name IS DISTINCT FROM lower(found_name)
"""


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file in the landing zone and report the reason for any rejection."""
    return landing.validate_files(read_input(spark, data_dir, "landing_lines"))


VALIDATE_LANDING_FILES_SQL = f"{_WITH_LINES} SELECT * FROM verdicts"


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine records that would fail strict parsing, with their file path, line number and failure reason."""
    malformed_lines = landing.find_malformed_lines(
        read_input(spark, data_dir, "landing_lines")
    )
    return resolve_warehouse(spark, warehouse).store("malformed_lines", malformed_lines)


QUARANTINE_MALFORMED_LINES_SQL = f"""{_WITH_LINES}
SELECT file_path, line_no, line_text, reason FROM judged WHERE reason IS NOT NULL
"""


def _ingest_files(feed: Feed, data_dir: str, warehouse: Warehouse) -> DataFrame:
    lines = read_input(warehouse.spark, data_dir, "landing_lines")
    table = warehouse.table(feed.name)
    version = ingest_sound_files(
        feed, lines, table, warehouse.table(f"{feed.name}_file_verdicts")
    )
    return table.read(version).select(*feed.columns)


def ingest_customer_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid customer files from the landing zone, record rejected files and return the loaded table."""
    return _ingest_files(CUSTOMERS, data_dir, resolve_warehouse(spark, warehouse))


INGEST_CUSTOMER_FILES_SQL = f"""{_WITH_LINES}
SELECT f[1] AS customer_id, f[2] AS customer_unique_id, f[3] AS customer_zip_code_prefix, f[4] AS customer_city,
       f[5] AS customer_state
FROM accepted WHERE starts_with(file_path, 'customers/')
"""


def ingest_order_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid order files from the landing zone, record rejected files and return the loaded table."""
    return _ingest_files(ORDERS, data_dir, resolve_warehouse(spark, warehouse))


INGEST_ORDER_FILES_SQL = f"""{_WITH_LINES}
SELECT f[1] AS order_id, f[2] AS customer_id, f[3] AS order_status,
       try_cast(f[4] AS TIMESTAMP) AS order_purchase_timestamp,
       try_cast(f[5] AS TIMESTAMP) AS order_approved_at,
       try_cast(f[6] AS TIMESTAMP) AS order_delivered_carrier_date,
       try_cast(f[7] AS TIMESTAMP) AS order_delivered_customer_date,
       try_cast(f[8] AS TIMESTAMP) AS order_estimated_delivery_date
FROM accepted WHERE starts_with(file_path, 'orders/')
"""


def _load_and_merge(
    feed: Feed, data_dir: str, last_load_date: date, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Upsert records that landed since the ``last_load_date`` run, first building that run's table if it is missing.

    Returns the merged table and the changes made by the upsert.
    """
    deliveries = ShopViews(warehouse.spark, data_dir).deliveries(feed)
    table = warehouse.table(feed.name)
    base_version = table.current() or upsert(
        feed, deliveries.where(landed_before_run(last_load_date)), table
    )
    updates = deliveries.where(~landed_before_run(last_load_date))
    candidate_matches = table.read(base_version).transform(
        build_bloom_filter(updates, feed.key)
    )
    return table.read(upsert(feed, updates, table)), compute_upsert_changes(
        candidate_matches, get_latest_records(feed, updates), feed.key
    )


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    last_load_date: date = WEEK_BEFORE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert customer records delivered since the last load and return the table with each row's change kind."""
    return with_change_kind(
        *_load_and_merge(
            CUSTOMERS, data_dir, last_load_date, resolve_warehouse(spark, warehouse)
        ),
        CUSTOMERS.key,
    )


UPSERT_CUSTOMERS_SQL = f"""{WITH_SHOP_AND_WEEK_BEFORE}
SELECT n.*, CASE WHEN o.customer_id IS NULL THEN 'inserted' WHEN o IS DISTINCT FROM n THEN 'updated'
                 ELSE 'unchanged' END AS change_kind
FROM customers n LEFT JOIN old_customers o ON o.customer_id = n.customer_id
"""


def upsert_orders(
    spark: SparkSession,
    data_dir: str,
    last_load_date: date = WEEK_BEFORE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert order records delivered since the last load and count orders by change kind and status transition."""
    merged, changes = _load_and_merge(
        ORDERS, data_dir, last_load_date, resolve_warehouse(spark, warehouse)
    )
    status_transitions = count_partition_moves(merged, changes, ORDERS.partition_by)
    return status_transitions.toDF(
        "change_kind", "old_status", "new_status", "n_orders"
    )


UPSERT_ORDERS_SQL = f"""{WITH_SHOP_AND_WEEK_BEFORE}
SELECT CASE WHEN o.order_id IS NULL THEN 'inserted' WHEN o IS DISTINCT FROM n THEN 'updated'
            ELSE 'unchanged' END AS change_kind,
       o.order_status AS old_status, n.order_status AS new_status, count(*) AS n_orders
FROM orders n LEFT JOIN old_orders o ON o.order_id = n.order_id GROUP BY 1, 2, 3
"""
