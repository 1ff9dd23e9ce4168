"""Tests for API responses as a client would read them from the exported files."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc

from tests.building import (
    TODAY,
    customer,
    make_customers_df,
    days_ago,
    make_df,
    order,
    make_orders_df,
)
from tests.comparing import assert_rows, physical_plan, collect_rows, run_sql
from vitrine.errors import InvalidStateError
from vitrine.jobs import export
from vitrine.operators import reads, serving
from vitrine.operators.frames import rank_within_groups
from vitrine.operators.products import active_customers
from vitrine.plans.reading import sample_customers
from vitrine.plans.shop import WITH_SHOP


@pytest.fixture
def active(spark):
    customers_df = make_customers_df(
        spark,
        customer("b"),
        customer("a", person=None),
        customer("c", "RJ"),
        customer("d", "sp"),
    )
    orders_df = make_orders_df(
        spark,
        *(
            order(buyer, buyer, days_ago(age))
            for buyer, age in zip("abcd", (5, 5, 1, 2))
        ),
    )
    return active_customers(customers_df, orders_df, TODAY)


def read_output_lines(warehouse):
    paths = Path(warehouse.folder).rglob("part-*.txt")
    return [line for path in paths for line in path.read_text("utf-8").splitlines()]


def test_state_totals_are_sorted_numerically_not_lexicographically(spark, warehouse):
    rows = [("AC", 9, TODAY), (None, 10, TODAY), ("BA", 10, TODAY), ("CE", 100, TODAY)]
    state_totals_df = make_df(
        spark,
        rows,
        "customer_state string, total_clientes bigint, data_referencia date",
    )
    export.write_states_response(state_totals_df, warehouse.table("answer"))
    (body,) = read_output_lines(warehouse)
    assert json.loads(body) == [
        {
            "customer_state": state,
            "total_clientes": total,
            "data_referencia": "2026-06-15",
        }
        for state, total in [("CE", 100), ("BA", 10), (None, 10), ("AC", 9)]
    ]


@pytest.mark.parametrize(
    ("estado", "expected"), [(None, "cdab"), ("\tsp ", "ab"), ("AC", "")]
)
def test_active_response_is_single_array_in_rank_order(
    warehouse, active, estado, expected
):
    response_df = export.write_active_response(
        active, warehouse.table("answer"), estado
    )
    (body,) = read_output_lines(warehouse)
    assert [record["customer_id"] for record in json.loads(body)] == list(expected)
    assert_rows(response_df.select("rank_no", "customer_id"), enumerate(expected, 1))


def test_invalid_state_raises_error_with_raw_value(warehouse, active):
    with pytest.raises(InvalidStateError, match="' zz'"):
        export.write_active_response(active, warehouse.table("answer"), " zz")
    assert not read_output_lines(warehouse)


def test_limit_breaks_ties_by_key_without_full_sort(active):
    response_df = serving.build_active_response(active, limit=3)
    assert "TakeOrderedAndProject" in physical_plan(response_df)
    assert collect_rows(response_df.select("customer_id")) == [("c",), ("d",), ("a",)]


def test_campaign_audience_is_sorted_by_most_recent_purchase(active):
    assert [row[0] for row in collect_rows(reads.select_audience(active))] == list(
        "cdab"
    )
    assert [
        row[0] for row in collect_rows(reads.select_audience(active, max_days=2))
    ] == list("cd")


def test_two_stage_ranking_matches_full_sort_per_group(spark):
    df = (
        spark.range(600, numPartitions=7)
        .select(col("id") % 3, col("id") * 37 % 601)
        .toDF("group", "n")
    )
    ranked_df = rank_within_groups(df, "group", [desc("n")], limit=5)
    values = {
        group: sorted((n * 37 % 601 for n in range(group, 600, 3)), reverse=True)
        for group in range(3)
    }
    assert_rows(
        ranked_df,
        [
            (rank, group, n)
            for group in values
            for rank, n in enumerate(values[group][:5], 1)
        ],
    )


def test_sample_contains_five_current_customers(spark, data_dir):
    _, customers = run_sql(
        data_dir, f"{WITH_SHOP} SELECT customer_id, customer_state FROM customers"
    )
    sample = set(collect_rows(sample_customers(spark, data_dir)))
    assert len(sample) == 5 and sample <= set(customers)
