"""Replace a table and purge its old versions so they do not accumulate in long-running jobs."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from vitrine.operators.frames import union_by_name, sum_or_zero
from vitrine.sources import catalog, files
from vitrine.sources.scratch import materialize, temp_scratch_folder
from vitrine.sources.tables import VersionedTable

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("n_before", "n_after", "n_in_folder")


def _is_listed(table: VersionedTable, value: Column) -> Column:
    registered_values = set(
        map(
            catalog.parse_partition_value,
            catalog.list_partitions(table.spark, table.catalog_name),
        )
    )
    return when(value.isNull(), None in registered_values).otherwise(
        value.isin(sorted(registered_values - {None}))
    )


def _purge(table: VersionedTable) -> None:
    table.expire_own_writes(keep_versions=1)
    if (
        unused_folders := table.superseded_folders(keep_versions=1)
        + table.abandoned_folders()
    ):
        log.warning(
            "%s no longer uses these folders, which are left to a retention rule: %s",
            table.name,
            unused_folders,
        )


def replace_and_purge(
    table: VersionedTable, df: DataFrame, partition_by: str, **publish_options: Any
) -> DataFrame:
    """Publish ``df`` with ``VersionedTable.publish``, then delete all other data written by this ``table`` instance.

    Nothing is deleted until the new version is registered in the catalog, so a failure leaves the previous one intact.
    Queries still reading a purged version will fail. Data written by other processes is logged and never deleted.

    Returns one row per ``partition_value`` with the catalog table's row counts before and after, the row count across
    all files under the table location, and whether the partition is registered in the catalog. ``n_in_folder`` exceeds
    ``n_after`` if stale files remain.
    """
    spark = table.spark

    def count_by_partition(table_df: DataFrame, count_column: str) -> DataFrame:
        return table_df.groupBy(
            col(partition_by).cast("string").alias("partition_value")
        ).agg(count("*").alias(count_column))

    with temp_scratch_folder(spark) as scratch_folder:
        if previous_version := table.current():
            table.register(previous_version)
        previous_df = (
            spark.table(table.catalog_name) if previous_version else df.limit(0)
        )
        counts_before = materialize(
            count_by_partition(previous_df, "n_before"), scratch_folder
        )
        version = table.publish(df, partition_by, **publish_options)
        _purge(table)
        all_files_df = spark.read.load(
            files.escape_glob(table.location), version.file_format, version.schema
        )
        return materialize(
            union_by_name(
                counts_before,
                count_by_partition(spark.table(table.catalog_name), "n_after"),
                count_by_partition(all_files_df, "n_in_folder"),
            )
            .groupBy("partition_value")
            .agg(*(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS))
            .withColumn("is_listed", _is_listed(table, col("partition_value")))
            .select(lit(table.name).alias("table_name"), "*")
        )
