"""Quality checks of the orders, which another domain owns and on which the active-customer product rests."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    element_at,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    unix_seconds,
    when,
)

from vitrine.defaults import PUBLISH_TIME
from vitrine.functions.utc import (
    SECONDS_PER_DAY,
    seconds_since_midnight,
    utc_date,
    utc_instant,
    utc_time_on,
)
from vitrine.operators.curation import filter_keyed_deliveries
from vitrine.operators.frames import build_check_report
from vitrine.operators.skew import HotKeys, find_hot_keys, salted_join
from vitrine.sources.feeds import ORDERS

# The statuses that an order passes through, in turn. It may be canceled or become unavailable at any point.
STAGES = ["created", "approved", "processing", "invoiced", "shipped", "delivered"]


def find_orphan_orders(
    orders: DataFrame, customers: DataFrame, hot_buyers: HotKeys | None = None
) -> DataFrame:
    """The orders whose buyer is missing or is no customer.

    The join is salted, because a guest account can hold a great share of the orders. Pass ``hot_buyers`` if they
    can be found more cheaply than by evaluating ``orders``.
    """
    hot_buyers = hot_buyers or find_hot_keys(orders, "customer_id")
    orphans = salted_join(
        orders,
        customers.select("customer_id"),
        "customer_id",
        "anti",
        "order_id",
        hot_buyers,
    )
    reason = when(isnull("customer_id"), "no_customer_id").otherwise("unknown_customer")
    return orphans.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        reason.alias("reason"),
    )


def count_late_orders(deliveries: DataFrame) -> DataFrame:
    """Per purchase day, the orders that first landed too late for the next morning's publication."""
    orders = (
        filter_keyed_deliveries(ORDERS, deliveries)
        .groupBy("order_id")
        .agg(
            utc_date(max_by("order_purchase_timestamp", "landing_seq")).alias(
                "purchase_date"
            ),
            F.min("landed_at").alias("arrival"),
        )
    )
    due = utc_time_on(
        "purchase_date", SECONDS_PER_DAY + seconds_since_midnight(PUBLISH_TIME)
    )
    seconds_late = when(
        col("arrival") >= due, unix_seconds("arrival") - unix_seconds(due)
    )
    return (
        orders.where(isnotnull("purchase_date"))
        .groupBy("purchase_date")
        .agg(
            count("*").alias("n_orders"),
            count(seconds_late).alias("n_late"),
            F.max(seconds_late).alias("max_late_seconds"),
        )
    )


def find_status_regressions(deliveries: DataFrame) -> DataFrame:
    """The orders that the curated table shows at an earlier stage than they once had, because an old export came last.

    Statuses that are no stage are not compared. Stages are numbers in the aggregate, which keeps it hash-based.
    """
    stage = nullif(array_position(lit(STAGES), col("order_status")), lit(0)).cast("int")

    def status(number: str) -> Column:
        return element_at(lit(STAGES), col(number))

    return (
        filter_keyed_deliveries(ORDERS, deliveries)
        .withColumn("stage", stage)
        .groupBy("order_id")
        .agg(
            max_by("stage", "landing_seq").alias("shown"),
            F.max("stage").alias("reached"),
            max_by("landed_at", "landing_seq").alias("landed_at"),
        )
        .where(col("shown") < col("reached"))
        .select("order_id", status("shown"), status("reached"), "landed_at")
        .toDF("order_id", "order_status", "furthest_status", "landed_at")
    )


def timeline_report(orders: DataFrame, snapshot_date: date) -> DataFrame:
    """How many orders have times that cannot be right. A purchase dated ahead keeps its buyer active for too long.

    A step is too early if it lies before any of the earlier steps whose time is known.
    """
    bought = col("order_purchase_timestamp")
    approved = col("order_approved_at")
    shipped = col("order_delivered_carrier_date")
    delivered = col("order_delivered_customer_date")
    faults = {
        "undated": bought.isNull(),
        "bought_in_future": bought >= utc_instant(snapshot_date + timedelta(1)),
        "approved_too_early": approved < bought,
        "shipped_too_early": shipped < greatest(bought, approved),
        "delivered_too_early": delivered < greatest(bought, approved, shipped),
        "delivered_without_date": (col("order_status") == "delivered")
        & delivered.isNull(),
    }
    return build_check_report(
        orders.agg(
            *(count_if(is_faulty).alias(name) for name, is_faulty in faults.items())
        )
    )
