"""Tests comparing sketch-based estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from tests.building import TODAY, make_customers_df, make_orders_df
from tests.comparing import assert_rows, collect_rows, run_sql
from vitrine.operators import estimates
from vitrine.plans import api, marketing
from vitrine.plans.shop import WITH_SHOP


@pytest.fixture(params=["awkward", "large"])
def folder(request, data_dir, test_data):
    """Return a dataset directory. The "large" dataset is big enough that the sketches are no longer exact."""
    return data_dir if request.param == "awkward" else str(test_data / "sf0.1")


def pair_with_exact_rows(result_df, input_dir, sql, key_size):
    """Pair each row's non-key values with those of the exact SQL result row that has the same key."""
    exact_by_key = {
        row[:key_size]: row[key_size:] for row in run_sql(input_dir, sql)[1]
    }
    rows = collect_rows(result_df)
    assert (
        len(rows) == len(exact_by_key)
        and {row[:key_size] for row in rows} == exact_by_key.keys()
    )
    return [(row[key_size:], exact_by_key[row[:key_size]]) for row in rows]


def assert_quantiles(pairs, quantiles):
    for (count, *estimated), (values,) in pairs:
        assert count == len(values) and estimated == sorted(estimated)
        for estimate, quantile in zip(estimated, quantiles, strict=True):
            below = bisect_left(values, estimate)
            at_or_below = bisect_right(values, estimate)
            assert below < at_or_below
            assert (
                below / count <= quantile + 0.01
                and at_or_below / count >= quantile - 0.01
            )


def test_people_by_state(spark, folder):
    sql = f"""{WITH_SHOP}
    SELECT if(grouping(customer_state), 'national', 'state'), customer_state,
           count(*), count(DISTINCT customer_unique_id)
    FROM customers GROUP BY ROLLUP (customer_state)
    """
    for estimated, exact in pair_with_exact_rows(
        marketing.people_by_state(spark, folder), folder, sql, 2
    ):
        assert estimated == (exact[0], pytest.approx(exact[1], rel=0.05, abs=2))


def test_rolling_buyers(spark, folder):
    sql = f"""{WITH_SHOP}
    SELECT day, count(DISTINCT customer_id) FILTER (bought >= day - 30), count(DISTINCT customer_id)
    FROM (SELECT DATE '{TODAY}' - i::INT AS day FROM range(365) t(i))
    LEFT JOIN (SELECT customer_id, order_purchase_timestamp::DATE AS bought FROM orders)
         ON bought BETWEEN day - 90 AND day
    GROUP BY 1
    """
    for estimated, exact in pair_with_exact_rows(
        marketing.rolling_buyers(spark, folder), folder, sql, 1
    ):
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_recency_quantiles(spark, folder):
    sql = f"""{WITH_SHOP}
    SELECT customer_state, list(days ORDER BY days) FROM customers JOIN buyers USING (customer_id)
    WHERE days IS NOT NULL GROUP BY 1
    """
    assert_quantiles(
        pair_with_exact_rows(
            marketing.recency_quantiles(spark, folder), folder, sql, 1
        ),
        [0.25, 0.5, 0.9],
    )


def test_latency_quantiles(spark, folder):
    sql = """
    SELECT caller, request_path, list(latency_ms ORDER BY latency_ms) FROM (SELECT DISTINCT * FROM api_requests)
    WHERE latency_ms IS NOT NULL AND request_path IN ('/clientes/ativos', '/clientes/por-estado') GROUP BY 1, 2
    """
    assert_quantiles(
        pair_with_exact_rows(api.latency_quantiles(spark, folder), folder, sql, 2),
        [0.5, 0.9, 0.95],
    )


def test_empty_tables_return_zero_counts(spark):
    assert_rows(
        estimates.estimate_people_by_state(make_customers_df(spark)),
        [("national", None, 0, 0)],
    )
    assert_rows(
        estimates.estimate_rolling_buyers(make_orders_df(spark), TODAY, TODAY),
        [(TODAY, 0, 0)],
    )
