"""Data quality checks that validate a published product against the curated tables.

The checks accept any version of a product and make no assumptions about it, including key uniqueness. Each
report computes all its checks in one query plan, so one failure never masks another.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    upper,
    when,
)

from vitrine.defaults import WINDOW_DAYS
from vitrine.operators.frames import build_check_report, union_by_name, sum_or_zero
from vitrine.operators.products import in_window, last_purchases, count_by_state


def count_row_differences(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Report the number of missing and extra rows in ``actual`` relative to ``expected``, for any product."""
    signed_dfs = (
        df.select(struct("*").alias("row"), lit(sign).alias("n"))
        for df, sign in [(actual, 1), (expected, -1)]
    )
    row_diffs = union_by_name(*signed_dfs).groupBy("row").agg(F.sum("n").alias("n"))
    count_diff = col("n")
    missing, extra = (
        sum_or_zero(greatest(diff, lit(0))) for diff in (-count_diff, count_diff)
    )
    return build_check_report(
        row_diffs.agg(missing.alias("missing_rows"), extra.alias("extra_rows"))
    )


def find_duplicate_states(by_state: DataFrame) -> DataFrame:
    """Find duplicate states in the per-state product, ignoring case and leading or trailing spaces."""
    is_unnormalized = col("customer_state") != col("state_code")
    return (
        by_state.where(isnotnull("customer_state"))
        .withColumn("state_code", upper(trim("customer_state")))
        .groupBy("state_code")
        .agg(
            count("*").alias("n_rows"),
            F.sum("total_clientes").alias("total_clientes"),
            sum_or_zero(when(is_unnormalized, col("total_clientes"))).alias(
                "n_misfiled"
            ),
        )
        .where(col("n_rows") > 1)
    )


def state_count_reconciliation(by_state: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare each state's published customer count with the source count."""
    return (
        union_by_name(
            by_state.select("customer_state", "total_clientes"),
            count_by_state(customers, "n_source"),
        )
        .groupBy("customer_state")
        .agg(
            sum_or_zero("total_clientes").alias("n_published"),
            sum_or_zero("n_source").alias("n_source"),
        )
        .withColumn("passed", col("n_published") == col("n_source"))
    )


def states_report(by_state: DataFrame, customers: DataFrame) -> DataFrame:
    """Check that the per-state product has at least one state, no duplicates, and a total matching the source."""
    per_state = by_state.groupBy("customer_state").agg(
        count("*").alias("rows"), F.sum("total_clientes").alias("total")
    )
    metrics = union_by_name(
        per_state, customers.agg(count("*").alias("customers"))
    ).agg(
        count("customer_state").alias("states"),
        count_if(col("rows") > 1).alias("duplicates"),
        sum_or_zero("total").alias("total"),
        F.sum("customers").alias("customers"),
    )

    def build_check(
        name: str, observed: Column, expected: Column, at_least: bool = False
    ) -> Column:
        passed = observed >= expected if at_least else observed == expected
        return struct(
            lit(name).alias("check_name"),
            observed.alias("observed"),
            expected.cast("long").alias("expected"),
            passed.alias("passed"),
        )

    checks = array(
        build_check("has_states", col("states"), lit(1), at_least=True),
        build_check("no_duplicate_states", col("duplicates"), lit(0)),
        build_check(
            "sum_total_clientes_matches_source", col("total"), col("customers")
        ),
    )
    return metrics.select(inline(checks))


def _row_rules(window_days: int) -> dict[str, Column]:
    return {
        "window": col("dias_desde_ultima_compra") > window_days,
        "flag": ~col("ativo").eqNullSafe(True),
    }


def find_rule_violations(
    active: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Find published rows older than the activity window or not marked active, returning one row per failed check."""
    failed_checks = array(
        *(
            when(is_violated, name)
            for name, is_violated in _row_rules(window_days).items()
        )
    )
    results = active.select(
        "customer_id",
        explode(failed_checks).alias("check_name"),
        "dias_desde_ultima_compra",
        "ativo",
    )
    return results.where(isnotnull("check_name"))


def find_unregistered_customers(active: DataFrame, customers: DataFrame) -> DataFrame:
    """Return published IDs missing from ``customers``, with the row count and last purchase for each."""
    published = active.groupBy("customer_id").agg(
        count("*").alias("n_rows"), F.max("ultima_compra").alias("ultima_compra")
    )
    return published.join(customers, "customer_id", "anti")


def find_last_purchase_mismatches(active: DataFrame, orders: DataFrame) -> DataFrame:
    """Find published customers whose last purchase differs from, or is no longer present in, ``orders``."""
    published = active.select(
        "customer_id", col("ultima_compra").alias("published_ultima_compra")
    ).distinct()
    current = last_purchases(orders).withColumnRenamed(
        "ultima_compra", "current_ultima_compra"
    )
    is_match = col("published_ultima_compra").eqNullSafe(col("current_ultima_compra"))
    return published.join(current, "customer_id", "left").where(~is_match)


def reconcile_active_customers(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Count the published, expected, missing and extra active customers per state."""

    def tag_source(df: DataFrame, is_published: bool) -> DataFrame:
        return df.select(
            "customer_id", "customer_state", lit(is_published).alias("is_published")
        )

    membership = (
        union_by_name(tag_source(published, True), tag_source(expected, False))
        .groupBy("customer_id", "customer_state")
        .agg(
            bool_or("is_published").alias("published"),
            bool_or(~col("is_published")).alias("expected"),
        )
    )
    return membership.groupBy("customer_state").agg(
        count_if("published").alias("n_published"),
        count_if("expected").alias("n_expected"),
        count_if(~col("published")).alias("n_missing"),
        count_if(~col("expected")).alias("n_extra"),
    )


def active_customers_report(
    active: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    snapshot_date: date,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count the ``violations`` of each check on the active-customer product.

    - window: rows older than the activity window.
    - flag: rows not marked active.
    - orphan: rows with no matching customer.
    - last_purchase: rows whose last purchase does not match the orders.
    - population: absolute difference between the actual and expected row counts.

    The three tables are unioned and aggregated rather than joined, so duplicate customers in the product cause no skew.
    """
    row_count = col("rows")
    violation_conditions = _row_rules(window_days)
    per_purchase = (
        union_by_name(
            active.withColumn("rows", lit(1)),
            last_purchases(orders).withColumn("is_last", lit(True)),
        )
        .groupBy("customer_id", "ultima_compra")
        .agg(
            count(row_count).alias("rows"),
            count_if(violation_conditions["window"]).alias("too_old"),
            count_if(row_count.isNotNull() & violation_conditions["flag"]).alias(
                "unflagged"
            ),
            (count("is_last") > 0).alias("is_last"),
        )
    )
    per_customer = (
        union_by_name(
            per_purchase,
            customers.select("customer_id", lit(True).alias("is_registered")),
        )
        .groupBy("customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", "too_old", "unflagged")),
            F.sum(when(~col("is_last"), row_count)).alias("misdated"),
            bool_or(
                col("is_last")
                & in_window(col("ultima_compra"), snapshot_date, window_days)
            ).alias("bought"),
            (count("is_registered") > 0).alias("is_registered"),
        )
    )
    violation_counts = per_customer.agg(
        sum_or_zero("too_old").alias("window"),
        sum_or_zero("unflagged").alias("flag"),
        sum_or_zero(when(~col("is_registered"), row_count)).alias("orphan"),
        sum_or_zero("misdated").alias("last_purchase"),
        F.abs(
            sum_or_zero(row_count) - count_if(col("is_registered") & col("bought"))
        ).alias("population"),
    )
    return build_check_report(violation_counts)
