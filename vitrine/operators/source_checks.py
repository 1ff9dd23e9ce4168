"""Data quality checks for raw deliveries and the curated tables built from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull, lit, when

from vitrine.operators.curation import clean_deliveries, filter_keyed_deliveries
from vitrine.operators.frames import union_by_name, sum_or_zero
from vitrine.sources.feeds import Feed


def count_missing_values(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Count null or empty values in each of the feed's non-nullable columns, using a single scan."""
    counts = clean_deliveries(feed, deliveries).agg(
        count("*").alias("n_rows"),
        *(count_if(isnull(name)).alias(name) for name in feed.not_null),
    )
    per_column = counts.unpivot(
        "n_rows", list(feed.not_null), "column_name", "n_missing"
    )
    return per_column.select(
        "column_name", "n_rows", "n_missing", (col("n_missing") == 0).alias("passed")
    )


def reconcile_delivery_counts(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Return one row that breaks the raw record count down into missing-key, duplicate, superseded and curated.

    Rows with the same ``landing_seq`` are duplicates. Aggregating per record first spreads a hot key across all tasks.
    """
    key = col(feed.key)
    per_record = (
        clean_deliveries(feed, deliveries)
        .groupBy(key, when(key.isNotNull(), col("landing_seq")))
        .count()
    )
    per_key = per_record.groupBy(key).agg(
        F.sum("count").alias("n_rows"), count(key).alias("n_records")
    )
    n_raw = sum_or_zero("n_rows")
    n_keyed = sum_or_zero(when(key.isNotNull(), col("n_rows")))
    n_records = sum_or_zero("n_records")
    n_keys = count(key)
    return per_key.agg(
        n_raw.alias("n_raw"),
        (n_raw - n_keyed).alias("n_keyless"),
        (n_keyed - n_records).alias("n_repeated"),
        (n_records - n_keys).alias("n_superseded"),
        n_keys.alias("n_curated"),
    )


def find_conflicting_deliveries(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Find keys delivered with conflicting values, and list the columns that differ.

    Distinct versions are computed first with a shuffle on all columns, so a key with many versions causes no skew.
    """

    def has_conflict(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return (F.min(name) != F.max(name)) | is_partially_null

    versions = filter_keyed_deliveries(feed, deliveries).groupBy(*feed.columns).count()
    return (
        versions.groupBy(feed.key)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
            concat_ws(
                ",", *(when(has_conflict(name), name) for name in feed.value_columns)
            ).alias("differing_columns"),
        )
        .where(col("n_versions") > 1)
    )


def compute_partition_stats(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Compute each partition's row count and share of its table.

    ``tables`` maps a table name to its DataFrame and partition column. A DataFrame may be pre-aggregated, with the
    original row counts in ``n_rows``.
    """
    partition_counts = [
        df.groupBy(
            lit(name).alias("table_name"), col(partition_col).alias("partition_value")
        ).agg(
            (F.sum("n_rows") if "n_rows" in df.columns else count("*")).alias("n_rows")
        )
        for name, (df, partition_col) in tables.items()
    ]
    table_row_count = F.sum("n_rows").over(Window.partitionBy("table_name"))
    return union_by_name(*partition_counts).withColumn(
        "row_share", col("n_rows") / table_row_count
    )
