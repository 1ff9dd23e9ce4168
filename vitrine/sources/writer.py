"""The shared writer for all table data files."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    octet_length,
    raise_error,
    regexp_count,
    spark_partition_id,
    trunc,
    when,
)

COMPRESSION = {"parquet": "snappy", "text": "none"}

CHUNK_COLUMN = "chunk"

_MAX_FOLDER_NAME_BYTES = 255
_ESCAPED_IN_FOLDER_NAMES = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""

Metrics = dict[str, Any]


def _validate_partition_values(df: DataFrame, partition_by: str) -> DataFrame:
    """Fail on partition values that are not valid folder names. The error identifies the row by its first column."""
    value = col(partition_by).cast("string")
    escaped_bytes = octet_length(value) + 2 * regexp_count(
        value, lit(_ESCAPED_IN_FOLDER_NAMES)
    )
    max_value_bytes = _MAX_FOLDER_NAME_BYTES - len(f"{partition_by}=")
    is_invalid = value.contains("\0") | (
        (3 * octet_length(value) > max_value_bytes) & (escaped_bytes > max_value_bytes)
    )
    error_message = format_string(
        f"the {partition_by} of {df.columns[0]} %s cannot be a folder name",
        df.columns[0],
    )
    return df.withColumn(
        partition_by,
        when(is_invalid, raise_error(error_message)).otherwise(col(partition_by)),
    )


def _rebalance_for_write(
    df: DataFrame, partition_by: str, cluster_by: str | None, chunked: bool
) -> DataFrame:
    """Rebalance by partition (and week, if clustered) so that a small group goes to one task and a large one is split."""
    if cluster_by:
        with_week_df = df.withColumn("file_week", trunc(cluster_by, "week"))
        df = with_week_df.hint("rebalance", partition_by, "file_week").drop("file_week")
    else:
        df = df.hint("rebalance", partition_by)
    if chunked:
        df = df.withColumn(CHUNK_COLUMN, spark_partition_id())
    return (
        df.sortWithinPartitions(
            *_get_partition_columns(partition_by, chunked), cluster_by
        )
        if cluster_by
        else df
    )


def _get_partition_columns(partition_by: str, chunked: bool) -> list[str]:
    return [CHUNK_COLUMN, partition_by] if chunked else [partition_by]


def write_rows(
    df: DataFrame,
    output_path: str,
    partition_by: str | None = None,
    cluster_by: str | None = None,
    file_format: str = "parquet",
    metrics: Mapping[str, Column] | None = None,
    mode: str = "errorifexists",
    options: Mapping[str, str] | None = None,
    chunked: bool = False,
) -> Metrics:
    """Write ``df`` and return its row count (as ``rows``) and any extra ``metrics``, all computed in a single pass.

    Partitions are rebalanced into well-sized files. With ``cluster_by``, a time column, rows are clustered by week so
    that filters on that column skip the files and pages of other weeks. With ``chunked``, each task writes its
    partition folders under its own chunk folder. Metrics are observed in the write stage, where retried tasks are not
    double-counted.
    """
    partition_columns = None
    if partition_by:
        df = _rebalance_for_write(
            _validate_partition_values(df, partition_by),
            partition_by,
            cluster_by,
            chunked,
        )
        partition_columns = _get_partition_columns(partition_by, chunked)
    aggregates = {"rows": count(lit(1)), **(metrics or {})}
    observation = Observation()
    observed_df = df.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    observed_df.write.save(
        output_path,
        file_format,
        mode,
        partition_columns,
        compression=COMPRESSION[file_format],
        **options or {},
    )
    return observation.get
