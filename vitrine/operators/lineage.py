"""Table-level lineage of products and the downstream impact of stale products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, lit, substring_index

from vitrine.operators.frames import explode_distinct, union_by_name, sum_or_zero
from vitrine.operators.sla import summarize_snapshots, find_stale_products
from vitrine.sources.scratch import (
    materialize,
    materialize_and_count,
    temp_scratch_folder,
)


def get_direct_dependencies(catalog: DataFrame) -> DataFrame:
    """Return the (product, upstream_table) pairs declared in the catalog, with database prefixes stripped."""
    sources = catalog.select(
        "product", explode_distinct("source_tables").alias("source")
    )
    return sources.select(
        "product", substring_index("source", ".", -1).alias("upstream_table")
    )


def _find_shortest_paths(edges: DataFrame, folder: str) -> DataFrame:
    """Find shortest paths by path doubling: each pass extends the paths at the maximum depth by all known paths."""
    paths = edges.withColumn("depth", lit(1))
    max_depth, has_frontier = 1, True
    while has_frontier:
        prefixes = paths.where(col("depth") == max_depth).select(
            "product", col("upstream_table").alias("via")
        )
        suffixes = paths.withColumnRenamed("product", "via").withColumn(
            "depth", col("depth") + max_depth
        )
        shortest_paths = (
            union_by_name(paths, prefixes.join(suffixes, "via").drop("via"))
            .groupBy("product", "upstream_table")
            .agg(F.min("depth").alias("depth"))
        )
        max_depth *= 2
        paths, has_frontier = materialize_and_count(
            shortest_paths, col("depth") == max_depth, folder
        )
    return paths


def find_upstream_tables(catalog: DataFrame) -> DataFrame:
    """Return each product's transitive dependencies with their minimum depth. A product in a cycle depends on itself.

    A chain of a thousand products takes ten passes, each materialized to shared storage.
    """
    products = catalog.select(
        col("product").alias("upstream_table"), lit(True).alias("is_product")
    )
    with temp_scratch_folder(catalog.sparkSession) as folder:
        paths = _find_shortest_paths(get_direct_dependencies(catalog), folder).join(
            products, "upstream_table", "left"
        )
        return materialize(
            paths.select("product", "upstream_table", "depth", "is_product").fillna(
                False
            )
        )


def compute_staleness_impact(
    catalog: DataFrame, records: DataFrame, access_log: DataFrame, snapshot_date: date
) -> DataFrame:
    """Count each stale product's downstream products, and the reads and readers across it and those products."""
    stale_products = find_stale_products(catalog, records, snapshot_date)
    dependencies = find_upstream_tables(catalog).where(
        col("product") != col("upstream_table")
    )
    affected_tables = union_by_name(
        catalog.select("product", col("product").alias("table_name")),
        dependencies.select(
            col("upstream_table").alias("product"), col("product").alias("table_name")
        ),
    ).join(stale_products, "product", "semi")
    reads = (
        access_log.where(col("permission") == "SELECT")
        .groupBy("table_name", "principal")
        .agg(count_distinct("event_id").alias("n_reads"))
    )
    return (
        affected_tables.join(reads, "table_name", "left")
        .groupBy("product")
        .agg(
            (count_distinct("table_name") - 1).alias("n_downstream"),
            sum_or_zero("n_reads").alias("n_reads"),
            count_distinct("principal").alias("n_readers"),
        )
    )


def find_premature_snapshots(
    catalog: DataFrame, records: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Find snapshots that look fresh although a direct upstream product completed the same date later or not at all."""
    completed = summarize_snapshots(records, first_date, last_date).drop("n_records")
    upstream = completed.withColumnsRenamed(
        {"product": "upstream_table", "completed_at": "upstream_completed_at"}
    )
    products = catalog.select(col("product").alias("upstream_table"))
    return (
        get_direct_dependencies(catalog)
        .distinct()
        .join(products, "upstream_table", "semi")
        .join(completed, "product")
        .join(upstream, ["upstream_table", "data_referencia"], "left")
        .where(
            isnull("upstream_completed_at")
            | (col("upstream_completed_at") > col("completed_at"))
        )
        .select(
            "product",
            "data_referencia",
            "upstream_table",
            "completed_at",
            "upstream_completed_at",
        )
    )
