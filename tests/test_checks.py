"""Tests for data contracts and data quality suites, using products with synthetic defects."""

import json

import pytest
from pyspark.sql.functions import col

from tests.building import (
    LONG_AGO,
    TODAY,
    catalog_entry,
    customer,
    make_customers_df,
    days_ago,
    make_df,
    order,
    make_orders_df,
)
from tests.comparing import assert_rows, collect_rows
from vitrine.contracts.records import (
    field_completeness,
    record_violations,
    schema_drift,
)
from vitrine.contracts.rules import contract_problems
from vitrine.operators import product_checks
from vitrine.operators.products import active_customers, customers_by_state
from vitrine.operators.sla import check_snapshot_volumes
from vitrine.sources.inputs import SCHEMAS

SUM_MATCHES_CHECK = "sum_total_clientes_matches_source"
BY_STATE_SCHEMA = "customer_state string, total_clientes bigint, data_referencia date"
ACTIVE_SCHEMA = (
    "customer_id string, customer_unique_id string, customer_state string, ultima_compra timestamp,"
    " dias_desde_ultima_compra int, ativo boolean, data_referencia date"
)


def active_row(customer_id, age_days, is_active=True):
    return (customer_id, "p", "SP", days_ago(age_days), age_days, is_active, TODAY)


def test_handles_custom_and_malformed_contracts_without_failing(spark):
    properties = {
        "price": {"type": "number", "minimum": 0.5},
        "big": {"type": "integer", "maximum": 2**53},
        "tag": {"const": "1"},
        "code": {"type": "string", "pattern": "("},
        "anything": True,
    }
    contracts = {
        "odd": json.dumps({"properties": properties}),
        "cut": "{",
        "none": None,
        "bare": "{}",
    }
    entries = [catalog_entry(name, contract=text) for name, text in contracts.items()]
    catalog = make_df(spark, entries, SCHEMAS["data_products"])
    payloads = [
        {"price": 1, "big": 2**53, "tag": "1", "code": "x", "anything": []},
        {"price": 0.25, "big": 2**53 + 1, "tag": 1},
    ]
    rows = [
        (record_id, "odd", TODAY, LONG_AGO, json.dumps(payload))
        for record_id, payload in enumerate(payloads)
    ]
    records = make_df(
        spark, [*rows, (9, "cut", TODAY, LONG_AGO, None)], SCHEMAS["product_records"]
    )
    assert_rows(
        record_violations(records, catalog),
        [
            (1, "odd", "price", "minimum"),
            (1, "odd", "big", "maximum"),
            (1, "odd", "tag", "const"),
        ],
    )
    assert_rows(
        contract_problems(catalog),
        [
            ("odd", "invalid pattern for code"),
            ("cut", "not a JSON object"),
            ("none", "no contract"),
            ("bare", "no properties"),
        ],
    )


def test_trailing_comma_is_invalid_json_and_large_integer_passes_type_check(spark):
    contract = json.dumps({"properties": {"n": {"type": "integer", "maximum": 9}}})
    catalog = make_df(
        spark, [catalog_entry("p", contract=contract)], SCHEMAS["data_products"]
    )
    rows = [
        (1, "p", TODAY, LONG_AGO, '{"n": 1,}'),
        (2, "p", TODAY, LONG_AGO, json.dumps({"n": 10**30})),
    ]
    violations = record_violations(
        make_df(spark, rows, SCHEMAS["product_records"]), catalog
    )
    assert_rows(violations, [(1, "p", "", "json"), (2, "p", "n", "maximum")])


def make_records_and_catalog(spark, contract, *payloads):
    rows = [
        (record_id, "p", TODAY, LONG_AGO, payload)
        for record_id, payload in enumerate(payloads)
    ]
    entries = [catalog_entry("p", contract=contract)]
    return make_df(spark, rows, SCHEMAS["product_records"]), make_df(
        spark, entries, SCHEMAS["data_products"]
    )


def test_validates_oversized_payload(spark):
    contract = json.dumps(
        {
            "properties": {
                "n": {"type": "integer", "maximum": 9},
                "note": {"type": "integer"},
            }
        }
    )
    inputs = make_records_and_catalog(
        spark, contract, f'{{"n": {"1" * 1001}, "note": "{"x" * 20_000_001}"}}'
    )
    assert_rows(
        record_violations(*inputs), [(0, "p", "n", "maximum"), (0, "p", "note", "type")]
    )
    assert_rows(
        schema_drift(*inputs).select("field_name", "found_type"), [("note", "string")]
    )
    assert_rows(
        field_completeness(*inputs).select("field_name", "n_filled"),
        [("n", 1), ("note", 1)],
    )


def test_validates_long_field_names_and_deeply_nested_values(spark):
    name = "x" * 50_001
    nested = '[{"a":' * 20_000 + "1" + "}]" * 20_000
    malformed = nested.replace("1", "1,")
    payloads = [
        f'{{"{name}": 1, "n": 10}}',
        f'{{"n": {nested}}}',
        f'{{"n": {{"{name}": 1}}}}',
        f'{{"n": {malformed}}}',
    ]
    inputs = make_records_and_catalog(
        spark,
        json.dumps({"properties": {"n": {"type": "integer", "maximum": 9}}}),
        *payloads,
    )
    expected = [
        (0, "p", "n", "maximum"),
        (1, "p", "n", "type"),
        (2, "p", "n", "type"),
        (3, "p", "", "json"),
    ]
    assert_rows(record_violations(*inputs), expected)
    drift = [(name, "integer"), ("n", "array"), ("n", "object")]
    assert_rows(schema_drift(*inputs).select("field_name", "found_type"), drift)
    assert_rows(
        field_completeness(*inputs).select("field_name", "n_records", "n_filled"),
        [("n", 3, 3)],
    )


def test_handles_leap_seconds_duplicate_keys_and_union_types(spark):
    contract = """{"required": ["gone"], "required": ["at"], "properties": {
        "at": {"type": "integer"},
        "at": {"type": "boolean", "type": ["string", "null"], "format": "date-time"}}}"""
    times = [
        "2016-12-31T23:59:60Z",
        "2016-12-31t20:59:60.5-03:00",
        "2016-12-30T23:59:60Z",
        "2016-12-31T12:00:60Z",
        5,
    ]
    inputs = make_records_and_catalog(
        spark, contract, *(json.dumps({"at": time}) for time in times), "{}"
    )
    violations = [(2, "format"), (3, "format"), (4, "type"), (5, "required")]
    assert_rows(
        record_violations(*inputs),
        [(record_id, "p", "at", rule) for record_id, rule in violations],
    )
    assert_rows(
        schema_drift(*inputs).select("found_type", "n_records"), [("integer", 1)]
    )


def test_states_report_flags_failed_checks(spark):
    customers = make_customers_df(
        spark, customer("a"), customer("b"), customer("c", None)
    )
    assert_rows(
        product_checks.states_report(customers_by_state(customers, TODAY), customers),
        [
            ("has_states", 1, 1, True),
            ("no_duplicate_states", 0, 0, True),
            (SUM_MATCHES_CHECK, 3, 3, True),
        ],
    )
    assert_rows(
        product_checks.states_report(
            make_df(spark, [(None, 2, TODAY)] * 2, BY_STATE_SCHEMA), customers
        ),
        [
            ("has_states", 0, 1, False),
            ("no_duplicate_states", 1, 0, False),
            (SUM_MATCHES_CHECK, 4, 3, False),
        ],
    )


def test_active_customers_report_counts_violations(spark):
    customers = make_customers_df(spark, customer("a"), customer("b"), customer("old"))
    ages = {"a": 1, "b": 2, "old": 91, "x": 3}
    orders = make_orders_df(
        spark, *(order(key, key, days_ago(age)) for key, age in ages.items())
    )

    def assert_violations(product, counts):
        checks = ["window", "flag", "orphan", "last_purchase", "population"]
        report = product_checks.active_customers_report(
            product, customers, orders, TODAY
        )
        assert_rows(
            report,
            [
                (check, count, count == 0)
                for check, count in zip(checks, counts, strict=True)
            ],
        )

    assert_violations(active_customers(customers, orders, TODAY), [0, 0, 0, 0, 0])
    assert_violations(make_df(spark, [], ACTIVE_SCHEMA), [0, 0, 0, 0, 2])
    bad_rows = [
        *[active_row("a", 7)] * 3,
        active_row("old", 91, False),
        active_row("x", 3, None),
        active_row(None, 3),
    ]
    assert_violations(make_df(spark, bad_rows, ACTIVE_SCHEMA), [1, 2, 2, 4, 4])


def test_finds_rule_violations_and_unregistered_customers(spark):
    rows = [
        active_row("a", 90),
        active_row("old", 91, False),
        *[active_row("x", 3, None)] * 2,
        active_row(None, 3),
    ]
    product = make_df(spark, rows, ACTIVE_SCHEMA)
    assert_rows(
        product_checks.find_rule_violations(product),
        [
            ("old", "window", 91, False),
            ("old", "flag", 91, False),
            *[("x", "flag", 3, None)] * 2,
        ],
    )
    assert_rows(
        product_checks.find_unregistered_customers(
            product, make_customers_df(spark, customer("a"), customer("old"))
        ),
        [("x", 2, days_ago(3)), (None, 1, days_ago(3))],
    )


def test_halved_or_doubled_snapshot_fails_volume_check_without_skewing_baseline(spark):
    sizes = {"big": [400, 420, 380, 200, 410, 800, 390], "tiny": [2, 5, 1]}
    record_ages = [
        (name, age)
        for name, daily_sizes in sizes.items()
        for age, size in enumerate(daily_sizes[::-1])
        for _ in range(size)
    ]
    rows = [
        (n, name, days_ago(age).date(), LONG_AGO, None)
        for n, (name, age) in enumerate(record_ages)
    ]
    volumes = check_snapshot_volumes(
        make_df(spark, rows + rows[:400], SCHEMAS["product_records"]),
        days_ago(9).date(),
        TODAY,
    )
    assert volumes.count() == 10 and volumes.where("usual_records IS NULL").count() == 2
    for first_date in TODAY, days_ago(3).date():
        recent_volumes = check_snapshot_volumes(
            make_df(spark, rows, SCHEMAS["product_records"]), first_date, TODAY
        )
        assert_rows(
            recent_volumes,
            collect_rows(volumes.where(col("data_referencia") >= first_date)),
        )
    failed = volumes.where(~col("passed")).select(
        "product", "n_records", "usual_records"
    )
    assert_rows(failed, [("big", 200, 400.0), ("big", 800, 400.0)])
