"""Tests for the data product jobs, using tables small enough to verify by hand."""

from datetime import timedelta

import pytest

from tests.building import (
    TODAY,
    customer,
    make_customers_df,
    days_ago,
    order,
    make_orders_df,
)
from tests.comparing import assert_rows, collect_rows
from vitrine.operators import products
from vitrine.operators.curation import get_latest_records
from vitrine.plans.reading import count_active_by_snapshot_date
from vitrine.plans.shop import ShopViews
from vitrine.sources.feeds import CUSTOMERS, ORDERS

CUSTOMER_ROWS = [
    customer("ana", "SP"),
    customer("bia", "SP"),
    customer("caio", "RJ"),
    customer("idle", None),
]
ORDER_ROWS = [
    order("1", "ana", days_ago(200)),
    order("2", "ana", days_ago(3), status="canceled"),
    order("3", "bia", days_ago(91, 23)),
    order("4", "caio", days_ago(90, 0)),
    order("5", "stranger", days_ago(1)),
]
ANA = ("ana", "p", "SP", days_ago(3), 3, True, TODAY)
CAIO = ("caio", "p", "RJ", days_ago(90, 0), 90, True, TODAY)


@pytest.fixture
def customers(spark):
    return get_latest_records(CUSTOMERS, make_customers_df(spark, *CUSTOMER_ROWS))


@pytest.fixture
def orders(spark):
    return get_latest_records(ORDERS, make_orders_df(spark, *ORDER_ROWS))


def get_table_properties(table):
    return dict(table.spark.sql(f"SHOW TBLPROPERTIES {table.catalog_name}").collect())


def test_published_table_with_two_snapshot_dates_reports_both(
    spark, warehouse, customers, orders, scrambled_dir
):
    today_df, yesterday_df = (
        products.active_customers(customers, orders, TODAY - timedelta(days))
        for days in (0, 1)
    )
    warehouse.table("active_customers").publish(
        today_df.union(yesterday_df), "customer_state"
    )
    counts_df = count_active_by_snapshot_date(spark, scrambled_dir, warehouse=warehouse)
    assert_rows(counts_df, [(TODAY, 2), (TODAY - timedelta(1), 3)])


def test_wider_activity_window_only_adds_rows(spark, scrambled_dir):
    narrow, default, wide = (
        set(collect_rows(ShopViews(spark, scrambled_dir, window_days=days).active))
        for days in (0, 90, 400)
    )
    assert narrow < default < wide
