"""Approximate aggregations using sketches, which have a fixed size and merge map-side regardless of group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    when,
)

from vitrine.functions.utc import explode_date_range, utc_date
from vitrine.operators.frames import date_spine, single_row, union_by_name, sum_or_zero
from vitrine.operators.products import buyer_totals
from vitrine.operators.requests import is_endpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _estimate_quantiles(
    groups: GroupedData,
    value_col: str,
    count_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's exact row count as ``count_col`` and the named quantiles of ``value_col`` from one sketch."""
    quantiles = percentile_approx(
        value_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return groups.agg(
        count("*").alias(count_col),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def estimate_people_by_state(customers: DataFrame) -> DataFrame:
    """Estimate distinct people per state, and nationally by merging the state sketches."""
    per_state = customers.groupBy("customer_state").agg(
        count("*").alias("customers"),
        hll_sketch_agg("customer_unique_id", HLL_PRECISION).alias("people"),
    )
    scoped_sketches = per_state.withColumn("scope", explode(lit(["state", "national"])))
    national_placeholder = single_row(
        customers.sparkSession, lit("national").alias("scope")
    )
    return (
        union_by_name(scoped_sketches, national_placeholder)
        .groupBy(
            "scope",
            when(col("scope") == "state", col("customer_state")).alias(
                "customer_state"
            ),
        )
        .agg(
            sum_or_zero("customers").alias("total_clientes"),
            _estimate_distinct_count(col("people")).alias("approx_people"),
        )
    )


def estimate_rolling_buyers(
    orders: DataFrame,
    first_date: date,
    last_date: date,
    windows: Sequence[int] = (30, 90),
) -> DataFrame:
    """Estimate distinct buyers from ``n`` days before each date through that date, as ``buyers_<n>d``.

    Orders are aggregated into one sketch per day; only the sketches are replicated across the dates they count toward.
    """
    day, max_window_days = col("day"), max(windows)
    daily_sketches = (
        orders.withColumn("day", utc_date("order_purchase_timestamp"))
        .where(day.between(first_date - timedelta(max_window_days), last_date))
        .groupBy("day")
        .agg(hll_sketch_agg("customer_id", HLL_PRECISION).alias("buyers"))
    )
    reference_dates = explode_date_range(
        greatest(day, lit(first_date)),
        least(date_add(day, max_window_days), lit(last_date)),
    )
    all_dates = date_spine(
        orders.sparkSession, first_date, last_date, "data_referencia"
    )

    def estimate_buyers(window_days: int) -> Column:
        is_in_window = datediff("data_referencia", day) <= window_days
        return _estimate_distinct_count(when(is_in_window, col("buyers"))).alias(
            f"buyers_{window_days}d"
        )

    return (
        union_by_name(
            daily_sketches.withColumn("data_referencia", reference_dates), all_dates
        )
        .groupBy("data_referencia")
        .agg(*map(estimate_buyers, windows))
    )


def estimate_recency_quantiles(
    customers: DataFrame, orders: DataFrame, snapshot_date: date
) -> DataFrame:
    """Estimate quantiles of days since last purchase for each state's buyers."""
    recency_col = "dias_desde_ultima_compra"
    buyers = customers.join(
        buyer_totals(orders, snapshot_date).where(isnotnull(recency_col)), "customer_id"
    )
    return _estimate_quantiles(
        buyers.groupBy("customer_state"),
        recency_col,
        "n_buyers",
        {"p25": 0.25, "p50": 0.5, "p90": 0.9},
    )


def estimate_latency_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate latency percentiles per caller and endpoint."""
    groups = (
        requests.where(is_endpoint() & isnotnull("latency_ms"))
        .select("request_id", "caller", "request_path", "latency_ms")
        .distinct()
        .groupBy("caller", "request_path")
    )
    return _estimate_quantiles(
        groups,
        "latency_ms",
        "n_requests",
        {"p50_ms": 0.5, "p90_ms": 0.9, "p95_ms": 0.95},
    )
