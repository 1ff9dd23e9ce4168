"""Per-state purchase metrics for consumers with access to aggregates but not customer-level data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from vitrine.defaults import WINDOW_DAYS
from vitrine.operators.frames import sum_or_zero
from vitrine.operators.products import buyer_totals, days_since, recent_buyers

SWEEP_WINDOWS = (30, 60, 90, 180, 365)


def active_customers_by_window(
    customers: DataFrame,
    orders: DataFrame,
    snapshot_date: date,
    windows: Sequence[int] = SWEEP_WINDOWS,
) -> DataFrame:
    """Compute each state's active customer count and share for several activity windows in one aggregation."""
    recency_days = days_since("ultima_compra", snapshot_date)
    window_counts = [
        struct(
            lit(window_days).alias("dias_atividade"),
            count_if(recency_days <= window_days).alias("total_ativos"),
        )
        for window_days in windows
    ]
    return (
        customers.join(
            recent_buyers(orders, snapshot_date, max(windows)), "customer_id", "left"
        )
        .groupBy("customer_state")
        .agg(count("*").alias("customers"), array(*window_counts).alias("per_window"))
        .select("customer_state", "customers", inline("per_window"))
        .withColumn("active_share", col("total_ativos") / col("customers"))
        .drop("customers")
    )


def state_features(
    customers: DataFrame,
    orders: DataFrame,
    snapshot_date: date,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count customers, unique people, buyers, active customers and orders per state, with mean recency in days."""
    recency_days = col("dias_desde_ultima_compra")
    return (
        customers.join(buyer_totals(orders, snapshot_date), "customer_id", "left")
        .groupBy("customer_state")
        .agg(
            count("*").alias("total_clientes"),
            count_distinct("customer_unique_id").alias("n_people"),
            count(recency_days).alias("n_buyers"),
            count_if(recency_days <= window_days).alias("total_ativos"),
            sum_or_zero("n_orders").alias("n_orders"),
            avg(recency_days).alias("mean_days"),
        )
    )
