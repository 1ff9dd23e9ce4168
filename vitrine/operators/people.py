"""The persons (``customer_unique_id``) behind the customer ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from vitrine.defaults import WINDOW_DAYS
from vitrine.operators.components import connected_components
from vitrine.operators.curation import filter_keyed_deliveries
from vitrine.operators.products import recent_buyers
from vitrine.operators.skew import find_hot_keys, join_with_lookup, salted_join
from vitrine.sources.feeds import CUSTOMERS


def active_people(
    customers: DataFrame,
    orders: DataFrame,
    snapshot_date: date,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Each person with an active account, once, shown by the account that bought last."""
    account = struct("customer_id", "customer_state", "ultima_compra")
    newest_first = when(
        isnotnull("ultima_compra"), struct(-unix_micros("ultima_compra"), "customer_id")
    )
    return (
        customers.where(isnotnull("customer_unique_id"))
        .join(recent_buyers(orders, snapshot_date, window_days), "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            min_by(account, newest_first).alias("account"),
            count("*").alias("n_accounts"),
            count("ultima_compra").alias("n_active_accounts"),
        )
        .where(col("n_active_accounts") > 0)
        .select("customer_unique_id", "account.*", "n_accounts", "n_active_accounts")
    )


def _build_account_edges(accounts: DataFrame) -> DataFrame:
    """Edges from each account to the smallest account of a person it shares: a star per person, not all pairs."""
    person = "customer_unique_id"
    # Stating both conditions that the join would infer keeps the two uses alike, so that they share one shuffle.
    memberships = accounts.where(
        isnotnull("customer_id") & isnotnull(person)
    ).distinct()
    hubs = (
        memberships.groupBy(person)
        .agg(F.min("customer_id").alias("hub"), count("*").alias("n_accounts"))
        .where(col("n_accounts") > 1)
    )
    spokes = salted_join(
        memberships,
        hubs,
        person,
        "inner",
        "customer_id",
        find_hot_keys(accounts, person),
    )
    return spokes.where(col("customer_id") != col("hub")).select("customer_id", "hub")


def resolve_identities(deliveries: DataFrame) -> DataFrame:
    """Each customer id's group: all ids that a chain of shared person ids, past or present, joins it with."""
    accounts = filter_keyed_deliveries(CUSTOMERS, deliveries).select(
        "customer_id", "customer_unique_id"
    )
    linked = connected_components(_build_account_edges(accounts)).toDF(
        "customer_id", "group_id"
    )
    sizes = linked.groupBy("group_id").agg(count("*").alias("group_size"))
    sized = join_with_lookup(
        linked, sizes, "group_id", "inner", spread_by="customer_id"
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(sized, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
