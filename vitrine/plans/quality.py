"""Data quality checks for the raw deliveries, the curated tables and the two data products."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitrine.defaults import SNAPSHOT_DATE, WINDOW_DAYS
from vitrine.definitions import active_customers_contract, customers_by_state_contract
from vitrine.operators import order_checks, product_checks, source_checks
from vitrine.operators.curation import landed_before_run
from vitrine.operators.frames import union_by_name
from vitrine.operators.products import (
    active_customers,
    last_purchases_as_of_and_current,
)
from vitrine.operators.skew import find_hot_keys
from vitrine.plans.shop import TODAY, WITH_SHOP, WITH_SHOP_AND_MORNING, ShopViews
from vitrine.sources.feeds import CUSTOMERS, FEEDS, ORDERS, Feed
from vitrine.sources.scratch import materialize


def _for_each_feed(
    shop: ShopViews, check: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    def run_check(feed: Feed) -> DataFrame:
        return check(feed, shop.deliveries(feed)).select(
            lit(f"raw_{feed.name}").alias("table_name"), "*"
        )

    return union_by_name(*map(run_check, FEEDS))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each non-nullable column of the raw deliveries."""
    return _for_each_feed(
        ShopViews(spark, data_dir), source_checks.count_missing_values
    )


COUNT_MISSING_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT 'raw_{feed.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(nullif({column}, '')) AS n_missing, n_missing = 0 AS passed
    FROM raw_{feed.name}
    """ for feed in FEEDS for column in feed.not_null)


def delivery_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw record counts by outcome: missing key, duplicate, superseded or curated."""
    return _for_each_feed(
        ShopViews(spark, data_dir), source_checks.reconcile_delivery_counts
    )


RECONCILE_DELIVERY_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT 'raw_{feed.name}' AS table_name, n AS n_raw, n - keyed AS n_keyless, keyed - records AS n_repeated,
           records - keys AS n_superseded, keys AS n_curated
    FROM (SELECT count(*) AS n, count(k) AS keyed, count(DISTINCT k) AS keys,
                 count(DISTINCT landing_seq) FILTER (k IS NOT NULL) AS records
          FROM (SELECT nullif({feed.key}, '') AS k, landing_seq FROM raw_{feed.name}))
    """ for feed in FEEDS)


def find_conflicting_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting records, where it matters which row deduplication keeps."""
    return source_checks.find_conflicting_deliveries(
        CUSTOMERS, ShopViews(spark, data_dir).deliveries(CUSTOMERS)
    )


FIND_CONFLICTING_CUSTOMERS_SQL = f"""{WITH_SHOP}
SELECT customer_id, count(*) AS n_rows,
       count(DISTINCT [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state]) AS n_versions,
       concat_ws(',', if(count(DISTINCT [customer_unique_id]) > 1, 'customer_unique_id', NULL),
                      if(count(DISTINCT [customer_zip_code_prefix]) > 1, 'customer_zip_code_prefix', NULL),
                      if(count(DISTINCT [customer_city]) > 1, 'customer_city', NULL),
                      if(count(DISTINCT [customer_state]) > 1, 'customer_state', NULL)) AS differing_columns
FROM delivered_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING n_versions > 1
"""


def partition_inventory(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute partition statistics for the three partitioned tables to reveal gaps and skew."""
    shop = ShopViews(spark, data_dir, snapshot_date)
    orders = shop.store_last_orders()
    return source_checks.compute_partition_stats(
        {
            CUSTOMERS.name: (shop.customers, CUSTOMERS.partition_by),
            ORDERS.name: (orders, ORDERS.partition_by),
            "active_customers": (
                active_customers(shop.customers, orders, snapshot_date),
                "customer_state",
            ),
        }
    )


COMPUTE_PARTITION_STATS_SQL = f"""{WITH_SHOP}
SELECT table_name, partition_value, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM (SELECT 'customers' AS table_name, customer_state AS partition_value FROM customers
      UNION ALL SELECT 'orders', order_status FROM orders
      UNION ALL SELECT 'active_customers', customer_state FROM active)
GROUP BY 1, 2
"""


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no matching registered customer."""
    shop = ShopViews(spark, data_dir)
    hot_keys = find_hot_keys(shop.deliveries(ORDERS), "customer_id")
    return order_checks.find_orphan_orders(shop.orders, shop.customers, hot_keys)


FIND_ORPHAN_ORDERS_SQL = f"""{WITH_SHOP}
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       if(customer_id IS NULL, 'no_customer_id', 'unknown_customer') AS reason
FROM orders ANTI JOIN customers USING (customer_id)
"""


def count_late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that arrived too late for the next morning's publication, by purchase date."""
    return order_checks.count_late_orders(ShopViews(spark, data_dir).deliveries(ORDERS))


COUNT_LATE_ARRIVING_ORDERS_SQL = f"""{WITH_SHOP},
delays AS (
    SELECT order_purchase_timestamp::DATE AS purchase_date,
           epoch_us(arrival) - epoch_us(purchase_date + INTERVAL 30 HOUR) AS micros
    FROM orders JOIN (SELECT order_id, min(landed_at) AS arrival FROM delivered_orders GROUP BY 1) USING (order_id)
)
SELECT purchase_date, count(*) AS n_orders, count(*) FILTER (micros >= 0) AS n_late,
       max(micros // 1000000) FILTER (micros >= 0) AS max_late_seconds
FROM delays WHERE purchase_date IS NOT NULL GROUP BY 1
"""


def status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose latest record has regressed to an earlier lifecycle status."""
    return order_checks.find_status_regressions(
        ShopViews(spark, data_dir).deliveries(ORDERS)
    )


FIND_STATUS_REGRESSIONS_SQL = f"""{WITH_SHOP},
seen AS (
    SELECT order_id, max(list_position({order_checks.STAGES}, order_status)) AS reached,
           arg_max(landed_at, landing_seq) AS landed_at
    FROM delivered_orders GROUP BY 1
)
SELECT order_id, order_status, {order_checks.STAGES}[reached] AS furthest_status, landed_at
FROM orders JOIN seen USING (order_id) WHERE list_position({order_checks.STAGES}, order_status) < reached
"""


def check_order_timestamps(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count curated orders with missing, future or out-of-sequence timestamps."""
    return order_checks.timeline_report(
        ShopViews(spark, data_dir).orders, snapshot_date
    )


CHECK_ORDER_TIMESTAMPS_SQL = WITH_SHOP + " UNION ALL ".join(
    f" SELECT '{name}' AS check_name, count(*) AS violations, count(*) = 0 AS passed FROM orders WHERE {predicate}"
    for name, predicate in [
        ("undated", "order_purchase_timestamp IS NULL"),
        ("bought_in_future", f"order_purchase_timestamp::DATE > {TODAY}"),
        ("approved_too_early", "order_approved_at < order_purchase_timestamp"),
        (
            "shipped_too_early",
            "order_delivered_carrier_date < greatest(order_purchase_timestamp, order_approved_at)",
        ),
        (
            "delivered_too_early",
            f"order_delivered_customer_date < greatest({', '.join(ORDERS.time_columns[:3])})",
        ),
        (
            "delivered_without_date",
            "order_status = 'delivered' AND order_delivered_customer_date IS NULL",
        ),
    ]
)


def check_states_contract(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Validate the per-state product against its contract, counting violations and affected customers per rule."""
    summary = customers_by_state_contract().summary(
        ShopViews(spark, data_dir, snapshot_date).by_state, "total_clientes"
    )
    return summary.withColumnRenamed("affected", "customers_affected")


CHECK_STATES_CONTRACT_SQL = WITH_SHOP + " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field_name, '{rule}' AS rule_name, count(*) AS violations,
           coalesce(sum(total_clientes), 0)::BIGINT AS customers_affected, count(*) = 0 AS passed
    FROM by_state WHERE {predicate}
    """
    for field, rule, predicate in [
        ("customer_state", "required", "customer_state IS NULL"),
        ("total_clientes", "required", "total_clientes IS NULL"),
        ("data_referencia", "required", "data_referencia IS NULL"),
        (
            "customer_state",
            "pattern",
            "NOT regexp_full_match(customer_state, '[A-Z][A-Z]')",
        ),
        ("total_clientes", "minimum", "total_clientes < 0"),
    ]
)


def find_active_contract_violations(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return row-level contract violations in the active-customer product, one per row and rule."""
    active = ShopViews(spark, data_dir, snapshot_date, window_days).active
    return active_customers_contract(window_days).violations(active, "customer_id")


FIND_ACTIVE_CONTRACT_VIOLATIONS_SQL = WITH_SHOP + " UNION ALL ".join(
    f" SELECT customer_id, '{field}' AS field_name, '{rule}' AS rule_name FROM active WHERE {predicate}"
    for field, rule, predicate in [
        ("customer_unique_id", "required", "customer_unique_id IS NULL"),
        ("customer_state", "required", "customer_state IS NULL"),
        (
            "customer_state",
            "pattern",
            "NOT regexp_full_match(customer_state, '[A-Z][A-Z]')",
        ),
        ("dias_desde_ultima_compra", "minimum", "dias_desde_ultima_compra < 0"),
        ("dias_desde_ultima_compra", "maximum", "dias_desde_ultima_compra > 90"),
    ]
)


def find_inconsistent_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states that appear in the per-state product under more than one spelling."""
    return product_checks.find_duplicate_states(ShopViews(spark, data_dir).by_state)


FIND_INCONSISTENT_STATE_CODES_SQL = f"""{WITH_SHOP}
SELECT upper(trim(customer_state, ' ')) AS state_code, count(DISTINCT customer_state) AS n_rows,
       count(*) AS total_clientes, count(*) FILTER (customer_state <> upper(trim(customer_state, ' '))) AS n_misfiled
FROM customers GROUP BY 1 HAVING n_rows > 1
"""


def reconcile_state_counts(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Reconcile the morning run's per-state product with the customer table after the day's deliveries."""
    shop = ShopViews(spark, data_dir, snapshot_date)
    return product_checks.state_count_reconciliation(
        shop.that_morning().by_state, shop.customers
    )


RECONCILE_STATE_COUNTS_SQL = f"""{WITH_SHOP_AND_MORNING}
SELECT coalesce(p.customer_state, s.customer_state) AS customer_state, coalesce(p.total_clientes, 0) AS n_published,
       coalesce(s.total_clientes, 0) AS n_source, n_published = n_source AS passed
FROM morning_by_state p FULL JOIN by_state s ON p.customer_state IS NOT DISTINCT FROM s.customer_state
"""


def _get_morning_product_and_last_orders(
    shop: ShopViews,
) -> tuple[DataFrame, DataFrame]:
    """Return active customers as of the morning run and each customer's current last order, in a single pass."""
    latest = materialize(
        last_purchases_as_of_and_current(
            shop.deliveries(ORDERS), landed_before_run(shop.snapshot_date)
        )
    )
    published = active_customers(
        shop.that_morning().customers, latest.where("NOT is_now"), shop.snapshot_date
    )
    return published, latest.where("is_now")


def last_purchase_mismatches(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find customers whose last purchase in the morning run's product does not match the current orders."""
    shop = ShopViews(spark, data_dir, snapshot_date)
    return product_checks.find_last_purchase_mismatches(
        *_get_morning_product_and_last_orders(shop)
    )


FIND_LAST_PURCHASE_MISMATCHES_SQL = f"""{WITH_SHOP_AND_MORNING}
SELECT customer_id, p.ultima_compra AS published_ultima_compra, b.ultima_compra AS current_ultima_compra
FROM morning_active p LEFT JOIN buyers b USING (customer_id) WHERE p.ultima_compra IS DISTINCT FROM b.ultima_compra
"""


def reconcile_active_population(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Reconcile the morning run's active customers with those recomputed from current data, by state."""
    shop = ShopViews(spark, data_dir, snapshot_date)
    published, orders = _get_morning_product_and_last_orders(shop)
    return product_checks.reconcile_active_customers(
        published, active_customers(shop.customers, orders, snapshot_date)
    )


RECONCILE_ACTIVE_POPULATION_SQL = f"""{WITH_SHOP_AND_MORNING}
SELECT coalesce(p.customer_state, e.customer_state) AS customer_state,
       count(p.ativo) AS n_published, count(e.ativo) AS n_expected,
       count(*) FILTER (p.ativo IS NULL) AS n_missing, count(*) FILTER (e.ativo IS NULL) AS n_extra
FROM morning_active p FULL JOIN active e
     ON p.customer_id = e.customer_id AND p.customer_state IS NOT DISTINCT FROM e.customer_state
GROUP BY 1
"""
