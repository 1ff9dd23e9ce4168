"""Per-product scorecard for the federated catalog: SLA compliance, data contract violations and usage."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from vitrine.functions.utc import utc_instant
from vitrine.operators.access import authorize_attempts, aggregate_usage
from vitrine.operators.frames import sum_or_zero


def _aggregate_product_reads(
    access_log: DataFrame, grants: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    event_time = col("event_time")
    is_allowed = col("allowed")
    in_period = (event_time >= utc_instant(start_date)) & (
        event_time < utc_instant(end_date + timedelta(1))
    )
    per_principal = authorize_attempts(
        aggregate_usage(access_log.where(in_period & (col("permission") == "SELECT"))),
        grants,
    )
    return (
        per_principal.withColumnsRenamed(
            {"table_name": "product", "database_name": "owner_domain"}
        )
        .groupBy("product", "owner_domain")
        .agg(
            count_if(is_allowed).alias("n_readers"),
            sum_or_zero(when(is_allowed, col("n_events"))).alias("n_reads"),
            sum_or_zero(when(~is_allowed, col("n_events"))).alias("n_denied_reads"),
        )
    )


def product_scorecard(
    catalog: DataFrame,
    compliance: DataFrame,
    violations: DataFrame,
    access_log: DataFrame,
    grants: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Summarize a period's SLA compliance, contract violations and reads for each product in the catalog.

    ``compliance`` comes from ``compute_daily_compliance`` and ``violations`` from ``record_violations``.
    Compliance, violations and reads are each aggregated to one row per product before the joins.
    """
    sla_counts = compliance.groupBy("product").agg(
        *(
            count_if(col("sla_status") == status).alias(f"days_{status}")
            for status in ("met", "late", "missing")
        ),
        F.sum("n_records").alias("n_records"),
    )
    invalid_counts = violations.groupBy("product").agg(
        count_distinct("record_id").alias("n_invalid")
    )
    return (
        catalog.select("product", "owner_domain")
        .join(sla_counts, "product", "left")
        .join(invalid_counts, "product", "left")
        .join(
            _aggregate_product_reads(access_log, grants, start_date, end_date),
            ["product", "owner_domain"],
            "left",
        )
        .fillna(0)
    )
