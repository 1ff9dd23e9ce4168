"""Base views shared by most plans: the curated tables and the two data products, derived from raw deliveries."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vitrine.defaults import PUBLISH_TIME, SNAPSHOT_DATE, WINDOW_DAYS
from vitrine.operators.curation import get_latest_records, landed_before_run
from vitrine.operators.products import (
    active_customers,
    customers_by_state,
    last_orders_by_status,
    recent_orders,
)
from vitrine.sources.feeds import CUSTOMERS, ORDERS, Feed
from vitrine.sources.inputs import read_input
from vitrine.sources.scratch import materialize

WEEK_BEFORE = SNAPSHOT_DATE - timedelta(weeks=1)


@dataclass(frozen=True)
class ShopViews:
    """Lazy views over the deliveries in ``data_dir``, optionally limited to those that landed before the daily run."""

    spark: SparkSession
    data_dir: str
    snapshot_date: date = SNAPSHOT_DATE
    window_days: int = WINDOW_DAYS
    morning_only: bool = False

    def that_morning(self) -> ShopViews:
        """Return point-in-time views as of the morning run on the snapshot date."""
        return replace(self, morning_only=True)

    def deliveries(self, feed: Feed) -> DataFrame:
        df = read_input(self.spark, self.data_dir, f"raw_{feed.name}")
        return (
            df.where(landed_before_run(self.snapshot_date)) if self.morning_only else df
        )

    @property
    def customers(self) -> DataFrame:
        return get_latest_records(CUSTOMERS, self.deliveries(CUSTOMERS))

    @property
    def orders(self) -> DataFrame:
        return get_latest_records(ORDERS, self.deliveries(ORDERS))

    def store_last_orders(self) -> DataFrame:
        """Materialize ``last_orders_by_status`` so that a check does not deduplicate the orders twice."""
        return materialize(last_orders_by_status(self.orders))

    @property
    def recent_orders(self) -> DataFrame:
        return recent_orders(
            self.deliveries(ORDERS), self.snapshot_date, self.window_days
        )

    @property
    def by_state(self) -> DataFrame:
        return customers_by_state(self.customers, self.snapshot_date)

    @property
    def active(self) -> DataFrame:
        return active_customers(
            self.customers, self.recent_orders, self.snapshot_date, self.window_days
        )


def build_shop_ctes(
    prefix: str = "", snapshot_date: date = SNAPSHOT_DATE, morning_only: bool = False
) -> str:
    """Build DuckDB CTEs equivalent to ``ShopViews``. Timestamps are converted to timezone-naive UTC."""
    cutoff_filter = (
        f"landed_at < TIMESTAMPTZ '{snapshot_date} {PUBLISH_TIME}+00'"
        if morning_only
        else "true"
    )

    def build_feed_ctes(feed: Feed) -> str:
        columns = [f"nullif({name}, '') AS {name}" for name in feed.text_columns]
        columns += [
            f"{name} AT TIME ZONE 'UTC' AS {name}"
            for name in (*feed.time_columns, "landed_at")
        ]
        return f"""
{prefix}delivered_{feed.name} AS (SELECT {", ".join(columns)}, landing_seq FROM raw_{feed.name} WHERE {cutoff_filter}),
{prefix}{feed.name} AS (
    SELECT {", ".join(feed.columns)} FROM {prefix}delivered_{feed.name} WHERE {feed.key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {feed.key} ORDER BY landing_seq DESC) = 1
)"""

    return f"""{build_feed_ctes(CUSTOMERS)}, {build_feed_ctes(ORDERS)},
{prefix}by_state AS (
    SELECT customer_state, count(*) AS total_clientes, DATE '{snapshot_date}' AS data_referencia
    FROM {prefix}customers GROUP BY 1
),
{prefix}buyers AS (
    SELECT customer_id, max(order_purchase_timestamp) AS ultima_compra, count(*) AS n_orders,
           (DATE '{snapshot_date}' - ultima_compra::DATE)::INT AS days
    FROM {prefix}orders WHERE customer_id IS NOT NULL GROUP BY 1
),
{prefix}active AS (
    SELECT customer_id, customer_unique_id, customer_state, ultima_compra, days AS dias_desde_ultima_compra,
           true AS ativo, DATE '{snapshot_date}' AS data_referencia
    FROM {prefix}customers JOIN {prefix}buyers USING (customer_id) WHERE days <= {WINDOW_DAYS}
)"""


TODAY = f"DATE '{SNAPSHOT_DATE}'"
WITH_SHOP = f"WITH RECURSIVE {build_shop_ctes()}"
WITH_SHOP_AND_MORNING = (
    f"{WITH_SHOP}, {build_shop_ctes('morning_', SNAPSHOT_DATE, morning_only=True)}"
)
WITH_SHOP_AND_WEEK_BEFORE = (
    f"{WITH_SHOP}, {build_shop_ctes('old_', WEEK_BEFORE, morning_only=True)}"
)
