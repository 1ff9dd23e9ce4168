"""Common queries on the two data products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.defaults import SNAPSHOT_DATE
from vitrine.definitions import ACTIVE_CUSTOMERS
from vitrine.operators import reads
from vitrine.operators.curation import sample_latest_records
from vitrine.operators.products import last_purchases
from vitrine.plans.shop import WITH_SHOP, ShopViews
from vitrine.sources.feeds import CUSTOMERS
from vitrine.sources.warehouse import Warehouse, resolve_warehouse


def rank_sql(order_by: str) -> str:
    return f"(row_number() OVER (ORDER BY {order_by}))::INT AS rank_no"


RANK_BY_SIZE = rank_sql("total_clientes DESC, customer_state NULLS LAST")


def get_last_purchase_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest purchase across the full order history, including unregistered customers."""
    return last_purchases(ShopViews(spark, data_dir).orders)


GET_LAST_PURCHASE_PER_CUSTOMER_SQL = (
    f"{WITH_SHOP} SELECT customer_id, ultima_compra FROM buyers"
)


def sample_customers(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return a few arbitrary customers with their current state, as a smoke test of the table."""
    deliveries = ShopViews(spark, data_dir).deliveries(CUSTOMERS)
    return sample_latest_records(CUSTOMERS, deliveries, limit).select(
        "customer_id", "customer_state"
    )


def rank_states(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the full per-state product, ranked by descending customer count."""
    return reads.rank_states(ShopViews(spark, data_dir, snapshot_date).by_state)


RANK_STATES_SQL = f"{WITH_SHOP} SELECT {RANK_BY_SIZE}, * FROM by_state"


def top_states(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the states with the most registered customers."""
    return reads.rank_states(
        ShopViews(spark, data_dir).by_state.drop("data_referencia"), limit=limit
    )


GET_TOP_STATES_SQL = f"{WITH_SHOP} SELECT {RANK_BY_SIZE}, customer_state, total_clientes FROM by_state QUALIFY rank_no <= 5"


def count_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered customers across all states."""
    return reads.national_total(ShopViews(spark, data_dir).by_state)


COUNT_CUSTOMERS_SQL = (
    "SELECT count(DISTINCT nullif(customer_id, '')) AS total_geral FROM raw_customers"
)


def preview_states(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    order_by: str = "customer_state",
) -> DataFrame:
    """Run the saved preview query on the per-state product."""
    return reads.preview(ShopViews(spark, data_dir, snapshot_date).by_state, order_by)


PREVIEW_STATES_SQL = f"""{WITH_SHOP}
SELECT {rank_sql("customer_state DESC NULLS LAST")}, * FROM by_state QUALIFY rank_no <= 100
"""


def preview_active(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    order_by: str = "customer_state",
) -> DataFrame:
    """Run the saved preview query on the active-customer product."""
    return reads.preview(ShopViews(spark, data_dir, snapshot_date).active, order_by)


PREVIEW_ACTIVE_SQL = f"""{WITH_SHOP}
SELECT {rank_sql("customer_state DESC NULLS LAST, customer_id")}, * FROM active QUALIFY rank_no <= 100
"""


def get_active_overview(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the 100 active customers with the fewest days since their last purchase."""
    return reads.most_recently_active(ShopViews(spark, data_dir, snapshot_date).active)


GET_ACTIVE_OVERVIEW_SQL = f"""{WITH_SHOP}
SELECT {rank_sql("dias_desde_ultima_compra, customer_id")}, * FROM active QUALIFY rank_no <= 100
"""


def count_active(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count active customers."""
    return reads.active_total(ShopViews(spark, data_dir, snapshot_date).active)


COUNT_ACTIVE_SQL = f"{WITH_SHOP} SELECT count(*) AS total_clientes_ativos FROM active"


def count_active_by_snapshot_date(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count rows per snapshot date in the stored active-customer product, publishing it first if it is missing."""
    product = resolve_warehouse(spark, warehouse).table(ACTIVE_CUSTOMERS.name)
    if not product.current():
        df = ShopViews(spark, data_dir, snapshot_date).active
        properties = {"data_referencia": str(snapshot_date)}
        product.publish(df, ACTIVE_CUSTOMERS.partition_by, properties=properties)
    return reads.count_active_per_snapshot(product.read())


COUNT_ACTIVE_BY_SNAPSHOT_DATE_SQL = f"{WITH_SHOP} SELECT data_referencia, count(*) AS total_ativos FROM active GROUP BY 1"


def count_active_by_state(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count active customers per state and rank the states by that count."""
    return reads.count_active_per_state(
        ShopViews(spark, data_dir, snapshot_date).active
    )


COUNT_ACTIVE_BY_STATE_SQL = f"""{WITH_SHOP}
SELECT {rank_sql("count(*) DESC, customer_state NULLS LAST")}, customer_state, count(*) AS total_ativos
FROM active GROUP BY customer_state
"""


def get_active_in_state(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    state: str = "SP",
) -> DataFrame:
    """Return active customers in ``state`` for a regional campaign, most recent purchase first."""
    return reads.select_audience(
        ShopViews(spark, data_dir, snapshot_date).active, state=state
    )


GET_ACTIVE_IN_STATE_SQL = f"{WITH_SHOP} SELECT * EXCLUDE (ativo, data_referencia) FROM active WHERE customer_state = 'SP'"


def get_recent_customers(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    days: int = 30,
) -> DataFrame:
    """Return customers who ordered in the last ``days`` days for retention campaigns, most recent purchase first."""
    return reads.select_audience(
        ShopViews(spark, data_dir, snapshot_date, window_days=days).active
    )


GET_RECENT_CUSTOMERS_SQL = f"""{WITH_SHOP}
SELECT * EXCLUDE (ativo, data_referencia) FROM active WHERE dias_desde_ultima_compra <= 30
"""


def state_vs_active(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compare registered and active customer counts per state, using both products."""
    shop = ShopViews(spark, data_dir, snapshot_date)
    return reads.compare_registered_and_active(shop.by_state, shop.active)


COMPARE_REGISTERED_AND_ACTIVE_SQL = f"""{WITH_SHOP}
SELECT {RANK_BY_SIZE}, customer_state, total_clientes,
       (SELECT count(*) FROM active WHERE active.customer_state = by_state.customer_state) AS clientes_ativos
FROM by_state
"""
