"""Readers for the platform's input tables, each a ``<table>.parquet`` file or directory with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.feeds import CUSTOMERS, ORDERS

SCHEMAS = {
    "raw_customers": CUSTOMERS.stamped_schema,
    "raw_orders": ORDERS.stamped_schema,
    "landing_lines": "file_path string, line_no bigint, line_text string",
    "product_records": "record_id bigint, product string, data_referencia date, published_at timestamp, payload string",
    "access_log": (
        "event_id bigint, event_time timestamp, principal string, database_name string, table_name string,"
        " permission string, logged_at timestamp"
    ),
    "api_requests": (
        "request_id bigint, requested_at timestamp, caller string, request_path string, estado string,"
        " latency_ms int, logged_at timestamp"
    ),
    "data_products": (
        "product string, owner_domain string, owner_team string, product_version string, classification string,"
        " source_tables array<string>, sla struct<frequency: string, deadline_utc: string>,"
        " consumers array<string>, contract_json string"
    ),
    "product_policy": "product string, owner_domain string, consumers array<string>",
    "access_grants": "principal string, database_name string, table_name string, permissions array<string>",
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, table) for table in tables]


def stream_input(
    spark: SparkSession,
    source_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a stream, discovering new Parquet files recursively under ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)
