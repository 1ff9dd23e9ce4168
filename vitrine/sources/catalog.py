"""Catalog DDL helpers for file-based tables.

All tables are external, so these statements only change metadata. Paths, properties and partition values are bound
as parameters and never interpolated into SQL strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from vitrine.errors import PublicationRejectedError

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote_identifier(*parts: str) -> str:
    """Quote a name, or a path for querying files directly, as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def format_column_list(columns: Iterable[str]) -> str:
    return ", ".join(map(quote_identifier, columns))


def normalize_partition_value(value: str | None) -> str | None:
    """Return a partition value as Spark reads it back. Empty strings and nulls share the default partition."""
    return None if value in ("", NULL_PARTITION) else value


def parse_partition_value(folder: str) -> str | None:
    """Parse the partition value from a ``column=value`` folder name, without type inference."""
    return normalize_partition_value(
        unquote(folder.rpartition("/")[2].partition("=")[2])
    )


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION :folder",
        {"folder": folder},
    )


def _build_properties_clause(
    properties: Mapping[str, str],
) -> tuple[str, dict[str, str]]:
    pairs, params = [], {}
    for index, (key, value) in enumerate(properties.items()):
        pairs.append(f":key{index} = :value{index}")
        params |= {f"key{index}": key, f"value{index}": value}
    return f"TBLPROPERTIES ({', '.join(pairs)})" if pairs else "", params


def create_table(
    spark: SparkSession,
    name: str,
    schema: str,
    folder: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    properties: Mapping[str, str] | None = None,
) -> None:
    partition_sql = (
        f"PARTITIONED BY ({format_column_list(partition_by)})" if partition_by else ""
    )
    props_sql, params = _build_properties_clause(properties or {})
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {file_format} {partition_sql} LOCATION :folder {props_sql}",
        {"folder": folder, **params},
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def drop(spark: SparkSession, name: str) -> None:
    """Drop a view or external table. Managed tables are rejected because dropping them would delete their data."""
    table_type = _get_table_type(spark, name)
    if table_type == "MANAGED":
        raise PublicationRejectedError(
            f"{name} is a managed table, which this library does not replace"
        )
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def replace_table_by_rename(spark: SparkSession, staging_table: str, name: str) -> None:
    """Replace ``name`` with an external staging table. Not atomic: ``name`` is missing between the drop and rename."""
    drop(spark, name)
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def list_partitions(spark: SparkSession, name: str) -> set[str]:
    """Return a table's registered partitions in ``column=value`` folder format."""
    return {row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def add_partitions(
    spark: SparkSession,
    name: str,
    folders: Sequence[str],
    values: Mapping[str, Sequence[str | None]],
) -> None:
    """Register folders at any location as partitions, given ``values`` per column. They inherit the table schema."""
    if not folders:
        return
    clauses, params = [], {}
    for index, folder in enumerate(folders):
        markers = {
            column: f"value{index}_{column_index}"
            for column_index, column in enumerate(values)
        }
        partition_spec = ", ".join(
            f"{quote_identifier(column)} = :{marker}"
            for column, marker in markers.items()
        )
        clauses.append(f"PARTITION ({partition_spec}) LOCATION :folder{index}")
        params |= {
            marker: values[column][index] or NULL_PARTITION
            for column, marker in markers.items()
        }
        params[f"folder{index}"] = folder
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}", params)


def create_or_alter_view(
    spark: SparkSession,
    name: str,
    table: str,
    columns: Sequence[str],
    properties: Mapping[str, str],
) -> None:
    """Create or update a view of ``columns``. ALTER VIEW is atomic, whereas CREATE OR REPLACE drops the view first."""
    is_view = _get_table_type(spark, name) == "VIEW"
    if not is_view:
        drop(spark, name)
    spark.sql(
        f"{'ALTER' if is_view else 'CREATE'} VIEW {name} AS SELECT {format_column_list(columns)} FROM {table}"
    )
    props_sql, params = _build_properties_clause(properties)
    spark.sql(f"ALTER VIEW {name} SET {props_sql}", params)
