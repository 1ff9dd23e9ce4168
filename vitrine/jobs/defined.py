"""Publish and validate data products using only their definitions."""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from vitrine.definitions import Definition
from vitrine.operators.frames import union_by_name
from vitrine.operators.product_checks import count_row_differences
from vitrine.sources import catalog, files
from vitrine.sources.tables import VersionedTable, TableVersion, require_non_empty
from vitrine.sources.warehouse import Warehouse


def get_product_table(definition: Definition, warehouse: Warehouse) -> VersionedTable:
    location = definition.location
    folder = (
        location
        if location.startswith("/") or urlparse(location).scheme
        else warehouse.path(location)
    )
    return VersionedTable(warehouse.spark, folder, warehouse.database, definition.name)


def _preview_query(definition: Definition, table: VersionedTable) -> str:
    tiebreakers = [
        name for name in definition.columns if name != definition.preview_column
    ]
    sort_keys = [
        f"{catalog.quote_identifier(definition.preview_column)} DESC",
        *map(catalog.quote_identifier, tiebreakers),
    ]
    return f"SELECT * FROM {table.catalog_name} ORDER BY {', '.join(f'{key} NULLS LAST' for key in sort_keys)} LIMIT 100\n"


def publish_defined(
    definition: Definition, warehouse: Warehouse, snapshot_date: date
) -> TableVersion:
    """Publish and register a new product version, unless it is empty or does not match the declared schema.

    The metadata and preview query are stored alongside the data, in ``_about/v<number>``.
    """
    table = get_product_table(definition, warehouse)
    version = table.publish(
        definition.contract.documented(
            definition.declared(definition.rows(table.spark, snapshot_date))
        ),
        definition.partition_by,
        properties=definition.catalog_properties(snapshot_date, table.name),
        check=require_non_empty(f"{definition.name} has no rows for {snapshot_date}"),
    )
    metadata = json.dumps(
        asdict(definition) | {"properties": version.properties}, indent=2
    )
    for filename, content in ("metadata.json", metadata), (
        "preview.sql",
        _preview_query(definition, table),
    ):
        files.create_text_file_atomic(
            table.spark, f"{table.folder}/_about/v{version.number}", filename, content
        )
    return version


def check_defined(
    definition: Definition, actual: DataFrame, snapshot_date: date
) -> DataFrame:
    """Validate a stored product against its contract and reconcile it with its sources.

    Returns the ``violations`` count for each check. A missing column or type mismatch raises
    ``ContractViolationError``; row-level violations are only counted.
    """
    actual = definition.declared(actual)
    rule_checks = definition.contract.summary(actual).withColumn(
        "check_name", concat_ws(" ", "field_name", "rule_name")
    )
    expected = definition.declared(definition.rows(actual.sparkSession, snapshot_date))
    checks = union_by_name(rule_checks, count_row_differences(actual, expected))
    return checks.select(
        lit(definition.name).alias("product"), "check_name", "violations", "passed"
    )


def data_dictionary(table: VersionedTable) -> DataFrame:
    """Return one row per table column, with its catalog metadata and its row, null and distinct counts."""
    column_profiles = [
        struct(
            lit(table.name).alias("product"),
            lit(column.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(column.dataType).alias("data_type"),
            lit(column.isPartition).alias("is_partition"),
            count("*").alias("n_rows"),
            count_if(isnull(column.name)).alias("n_null"),
            count_distinct(column.name).alias("n_distinct"),
        )
        for position, column in enumerate(
            table.spark.catalog.listColumns(table.catalog_name), 1
        )
    ]
    return (
        table.spark.table(table.catalog_name)
        .agg(array(*column_profiles).alias("entries"))
        .select(inline("entries"))
    )
