"""The two data products: customers per state, and active customers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from vitrine.defaults import WINDOW_DAYS
from vitrine.functions.utc import utc_date, utc_instant
from vitrine.operators.curation import get_latest_records, filter_keyed_deliveries
from vitrine.sources.feeds import ORDERS


def count_by_state(df: DataFrame, count_col: str) -> DataFrame:
    """Count rows per state. Nulls and each misspelled state form separate groups."""
    return df.groupBy("customer_state").agg(count("*").alias(count_col))


def customers_by_state(customers: DataFrame, snapshot_date: date) -> DataFrame:
    """Build the per-state product, which counts registered customer IDs rather than unique people."""
    return count_by_state(customers, "total_clientes").withColumn(
        "data_referencia", lit(snapshot_date)
    )


def last_purchases(orders: DataFrame) -> DataFrame:
    """Return each buyer's latest purchase timestamp across all order statuses, or null if no order has one."""
    orders_by_customer = orders.where(isnotnull("customer_id")).groupBy("customer_id")
    return orders_by_customer.agg(
        F.max("order_purchase_timestamp").alias("ultima_compra")
    )


def days_since(purchase_ts: Column | str, snapshot_date: date) -> Column:
    """Return the calendar days from a purchase to the snapshot date, negative for future-dated purchases."""
    return datediff(lit(snapshot_date), utc_date(purchase_ts))


def buyer_totals(orders: DataFrame, snapshot_date: date) -> DataFrame:
    """Compute each buyer's days since last purchase and order count, including orders without a timestamp."""
    orders_by_customer = orders.where(isnotnull("customer_id")).groupBy("customer_id")
    recency_days = days_since(F.max("order_purchase_timestamp"), snapshot_date)
    return orders_by_customer.agg(
        recency_days.alias("dias_desde_ultima_compra"), count("*").alias("n_orders")
    )


def in_window(purchase_ts: Column, snapshot_date: date, window_days: int) -> Column:
    """Return whether a purchase is in the activity window. Future dates count; the data contract flags them."""
    return purchase_ts >= utc_instant(snapshot_date - timedelta(window_days))


def recent_orders(
    deliveries: DataFrame, snapshot_date: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Deduplicate raw deliveries and return the customer ID and purchase timestamp of orders in the activity window.

    Deliveries outside the window cannot be filtered out first, because they may supersede one inside it. They are
    only needed for deduplication, so their customer ID is set to null to reduce shuffle size.
    """
    is_recent = in_window(col("order_purchase_timestamp"), snapshot_date, window_days)
    pruned_deliveries = deliveries.withColumn(
        "customer_id", when(is_recent, col("customer_id"))
    )
    return (
        get_latest_records(ORDERS, pruned_deliveries)
        .where(is_recent)
        .select("customer_id", "order_purchase_timestamp")
    )


def last_purchases_as_of_and_current(
    deliveries: DataFrame, as_of_filter: Column
) -> DataFrame:
    """Return each buyer's latest ``order_purchase_timestamp``, both point-in-time and current.

    Rows with ``is_now`` false use only deliveries matching ``as_of_filter``; the others use all deliveries.
    A single shuffle of the deliveries computes both versions of each order.
    """

    def get_latest_version(landing_seq: Column, is_current: bool) -> Column:
        return max_by(
            struct(
                "customer_id",
                "order_purchase_timestamp",
                lit(is_current).alias("is_now"),
            ),
            landing_seq,
        )

    versions = array(
        get_latest_version(when(as_of_filter, col("landing_seq")), False),
        get_latest_version(col("landing_seq"), True),
    )
    orders = (
        filter_keyed_deliveries(ORDERS, deliveries)
        .groupBy("order_id")
        .agg(versions.alias("sides"))
        .select(inline("sides"))
    )
    orders_by_customer = orders.where(isnotnull("customer_id")).groupBy(
        "customer_id", "is_now"
    )
    return orders_by_customer.agg(
        F.max("order_purchase_timestamp").alias("order_purchase_timestamp")
    )


def last_orders_by_status(orders: DataFrame) -> DataFrame:
    """Return the latest purchase timestamp and order count (``n_rows``) per customer and status.

    This aggregate yields the same products as the full orders table.
    """
    last_purchase_ts = F.max("order_purchase_timestamp").alias(
        "order_purchase_timestamp"
    )
    return orders.groupBy("customer_id", "order_status").agg(
        last_purchase_ts, count("*").alias("n_rows")
    )


def recent_buyers(
    orders: DataFrame, snapshot_date: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return ``last_purchases`` for customers with a purchase in the activity window.

    Filtering before aggregating gives the same result and keeps older orders out of the shuffle. Where file
    statistics allow data skipping, they are not read at all.
    """
    return last_purchases(
        orders.where(
            in_window(col("order_purchase_timestamp"), snapshot_date, window_days)
        )
    )


def active_customers(
    customers: DataFrame,
    orders: DataFrame,
    snapshot_date: date,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Build the active-customer product: customers with a purchase in the last ``window_days``.

    Orders are aggregated to one row per buyer before the join, so high-volume buyers cause no skew.
    """
    return customers.join(
        recent_buyers(orders, snapshot_date, window_days), "customer_id"
    ).select(
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "ultima_compra",
        days_since("ultima_compra", snapshot_date).alias("dias_desde_ultima_compra"),
        lit(True).alias("ativo"),
        lit(snapshot_date).alias("data_referencia"),
    )


def roll_forward_active_customers(
    active: DataFrame, later_date: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Advance ``active_customers`` to a later date, assuming unchanged orders, so customers can only be removed."""
    return active.where(
        in_window(col("ultima_compra"), later_date, window_days)
    ).withColumns(
        {
            "dias_desde_ultima_compra": days_since("ultima_compra", later_date),
            "data_referencia": lit(later_date),
        }
    )
