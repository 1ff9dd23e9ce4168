"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    row_number,
    spark_partition_id,
)

from vitrine.functions.utc import explode_date_range

_N_SALT_BUCKETS = 256


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unlike a full outer join, a union followed by an aggregation compares tables in one shuffle, combines on the
    map side and lets null keys match.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def single_row(spark: SparkSession, *columns: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(*columns)


def date_spine(
    spark: SparkSession, first_date: date, last_date: date, date_col: str
) -> DataFrame:
    """Return one row per date. Union it with a table before aggregating to include dates with no data."""
    return single_row(spark, explode_date_range(first_date, last_date).alias(date_col))


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Catalyst does not inline it into each filter."""
    return explode_outer(array(expr))


def explode_distinct(values: Column | str) -> Column:
    """Explode an array into one row per distinct non-null element."""
    return explode(array_distinct(array_compact(values)))


def build_check_report(counts: DataFrame, *keys: str) -> DataFrame:
    """Unpivot per-check violation counts into rows of (keys, check_name, violations, passed)."""
    report = counts.unpivot(
        list(keys), counts.drop(*keys).columns, "check_name", "violations"
    )
    return report.withColumn("passed", col("violations") == 0)


def rank_rows(
    df: DataFrame, order_cols: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_cols``, numbered from 1 in ``rank_no``.

    Each task keeps only its local top rows. Omit the limit only for a table that is small by design, such as
    one with a row per state, because rows are numbered in a single partition.
    """
    if limit is not None:
        df = df.orderBy(*order_cols).limit(limit)
    return df.select(
        row_number().over(Window.orderBy(*order_cols)).alias("rank_no"), *df.columns
    )


def rank_within_groups(
    df: DataFrame, group_col: str, order_cols: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Rows are first ranked within salt buckets, so a group's final ranking sorts a bounded number of rows,
    regardless of the group's size or the number of input partitions.
    """
    salted_window = Window.partitionBy(group_col, "heat").orderBy(*order_cols)
    candidates = (
        df.withColumn("heat", spark_partition_id() % _N_SALT_BUCKETS)
        .withColumn("rank_no", row_number().over(salted_window))
        .where(col("rank_no") <= limit)
    )
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return candidates.select(rank.alias("rank_no"), *df.columns).where(
        col("rank_no") <= limit
    )
