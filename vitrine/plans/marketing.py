"""Plans for customer and order analytics used by marketing, CRM and data science."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vitrine.defaults import SNAPSHOT_DATE, WINDOW_DAYS
from vitrine.models import repurchase, segments
from vitrine.operators import estimates, history, people, regions
from vitrine.plans.shop import TODAY, WITH_SHOP, ShopViews
from vitrine.sources.feeds import CUSTOMERS
from vitrine.sources.warehouse import Warehouse, resolve_warehouse

_WITH_PURCHASES = f"""{WITH_SHOP},
purchases AS (
    SELECT customer_id, order_purchase_timestamp::DATE AS bought FROM orders SEMI JOIN customers USING (customer_id)
    WHERE bought <= {TODAY}
),
active_days AS (SELECT DISTINCT customer_id, bought + unnest(range(91))::INT AS day FROM purchases)"""


def count_daily_active(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    days: int = 365,
) -> DataFrame:
    """Count active customers for each of the last ``days`` days."""
    shop = ShopViews(spark, data_dir)
    start_date = snapshot_date - timedelta(days - 1)
    return history.active_totals_history(
        shop.customers, shop.orders, start_date, snapshot_date
    )


COUNT_DAILY_ACTIVE_SQL = f"""{_WITH_PURCHASES}
SELECT day AS data_referencia, count(customer_id) AS total_ativos
FROM (SELECT {TODAY} - i::INT AS day FROM range(365) t(i)) LEFT JOIN active_days USING (day) GROUP BY 1
"""


def compute_activity_periods(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute each customer's activity intervals for point-in-time queries of the active-customer product."""
    shop = ShopViews(spark, data_dir)
    return history.build_activity_intervals(shop.customers, shop.orders, snapshot_date)


COMPUTE_ACTIVITY_PERIODS_SQL = f"""{_WITH_PURCHASES},
runs AS (
    SELECT customer_id, min(day) AS active_from, max(day) AS active_until
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INT AS run FROM active_days)
    GROUP BY customer_id, run
)
SELECT runs.*, count(*) AS n_orders FROM runs JOIN purchases USING (customer_id)
WHERE bought BETWEEN active_from AND active_until GROUP BY ALL
"""


def compute_monthly_activity_flows(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    months: int = 23,
) -> DataFrame:
    """Count new, retained, returned and lapsed customers in each of the ``months`` months before the snapshot month."""
    shop = ShopViews(spark, data_dir)
    return history.monthly_flows(
        shop.customers,
        shop.orders,
        snapshot_date - timedelta(snapshot_date.day),
        months,
    )


COMPUTE_MONTHLY_ACTIVITY_FLOWS_SQL = f"""{_WITH_PURCHASES},
months AS (SELECT last_day({TODAY} - to_months(i::INT)) AS month_end FROM range(1, 24) t(i)),
now AS (SELECT customer_id, day AS month_end, true AS is_active FROM active_days WHERE day = last_day(day)),
before AS (SELECT customer_id, last_day(month_end + 1) AS month_end, true AS was_active FROM now),
debuts AS (SELECT customer_id, last_day(min(bought)) AS debut FROM purchases GROUP BY 1)
SELECT month_end, count(is_active) AS n_active, count(is_active) FILTER (debut = month_end) AS n_new,
       count(*) FILTER (is_active AND was_active) AS n_retained, n_active - n_new - n_retained AS n_returned,
       count(was_active) - n_retained AS n_lapsed
FROM months LEFT JOIN (FROM now FULL JOIN before USING (customer_id, month_end) JOIN debuts USING (customer_id))
     USING (month_end)
GROUP BY 1
"""


def compare_activity_windows(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compare each state's active customer count across activity window lengths."""
    shop = ShopViews(spark, data_dir)
    return regions.active_customers_by_window(
        shop.customers, shop.orders, snapshot_date
    )


COMPARE_ACTIVITY_WINDOWS_SQL = f"""{WITH_SHOP}
SELECT customer_state, dias_atividade, count(*) FILTER (days <= dias_atividade) AS total_ativos,
       total_ativos / count(*) AS active_share
FROM (SELECT *, unnest([30, 60, 90, 180, 365]) AS dias_atividade FROM customers LEFT JOIN buyers USING (customer_id))
GROUP BY 1, 2
"""


def build_state_features(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build per-state customer and order features for data science."""
    shop = ShopViews(spark, data_dir)
    return regions.state_features(shop.customers, shop.orders, snapshot_date)


BUILD_STATE_FEATURES_SQL = f"""{WITH_SHOP}
SELECT customer_state, count(*) AS total_clientes, count(DISTINCT customer_unique_id) AS n_people,
       count(days) AS n_buyers, count(*) FILTER (days <= 90) AS total_ativos,
       coalesce(sum(n_orders), 0)::BIGINT AS n_orders, avg(days) AS mean_days
FROM customers LEFT JOIN buyers USING (customer_id) GROUP BY 1
"""


def list_active_people(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build a campaign list of active customers, deduplicated to one row per person."""
    shop = ShopViews(spark, data_dir, snapshot_date)
    return people.active_people(shop.customers, shop.recent_orders, snapshot_date)


LIST_ACTIVE_PEOPLE_SQL = f"""{WITH_SHOP}
SELECT customer_unique_id, customer_id, customer_state, ultima_compra,
       (SELECT count(*) FROM customers c WHERE c.customer_unique_id = active.customer_unique_id) AS n_accounts,
       count(*) OVER (PARTITION BY customer_unique_id) AS n_active_accounts
FROM active WHERE customer_unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY ultima_compra DESC, customer_id) = 1
"""


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs by person, following shared person IDs transitively across account merges."""
    return people.resolve_identities(ShopViews(spark, data_dir).deliveries(CUSTOMERS))


RESOLVE_IDENTITIES_SQL = f"""{WITH_SHOP},
accounts AS (SELECT DISTINCT customer_id, customer_unique_id FROM delivered_customers WHERE customer_id IS NOT NULL),
labels(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION ALL
    SELECT a.customer_id, min(p.group_id)
    FROM (SELECT customer_unique_id, min(group_id) AS group_id
          FROM labels JOIN accounts USING (customer_id) GROUP BY 1) p
    JOIN accounts a USING (customer_unique_id) JOIN recurring.labels known ON known.customer_id = a.customer_id
    WHERE p.group_id < known.group_id GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""


def people_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people among customers, per state and nationally."""
    return estimates.estimate_people_by_state(ShopViews(spark, data_dir).customers)


def rolling_buyers(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    days: int = 365,
) -> DataFrame:
    """Estimate distinct buyers over rolling 30- and 90-day windows for each of the last ``days`` days."""
    return estimates.estimate_rolling_buyers(
        ShopViews(spark, data_dir).orders,
        snapshot_date - timedelta(days - 1),
        snapshot_date,
    )


def recency_quantiles(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate per-state quantiles of days since the last purchase, to help choose the activity window."""
    shop = ShopViews(spark, data_dir)
    return estimates.estimate_recency_quantiles(
        shop.customers, shop.orders, snapshot_date
    )


def repurchase_scores(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train a repurchase model and score buyers as of one activity window ago, so the scores can be backtested."""
    scores_table = resolve_warehouse(spark, warehouse).table("repurchase_scores")
    cutoff_date = snapshot_date - timedelta(WINDOW_DAYS)
    return scores_table.read(
        repurchase.train_and_score(
            ShopViews(spark, data_dir).orders, scores_table, cutoff_date
        )
    )


def segment_active_customers(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Cluster active customers into four segments and write their sizes and centroids to ``segment_profiles``."""
    shop = ShopViews(spark, data_dir)
    warehouse = resolve_warehouse(spark, warehouse)
    members_table = warehouse.table("segment_members")
    profiles_table = warehouse.table("segment_profiles")
    return members_table.read(
        segments.train_and_publish_segments(
            shop.customers, shop.orders, members_table, profiles_table, snapshot_date
        )
    )
