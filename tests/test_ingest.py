"""Tests for ingesting CSV deliveries. The malformed files are synthetic."""

import pytest

from tests.building import customer, make_customers_df, order, write_text
from tests.comparing import assert_rows, session_settings
from vitrine.operators.curation import deduplicate_by_key
from vitrine.sources.deliveries import read_landing_lines
from vitrine.sources.feeds import CUSTOMERS, ORDERS

CUSTOMER_HEADER = ",".join(CUSTOMERS.columns)
STAMPED_ORDER_HEADER = ",".join(ORDERS.stamped_schema.names)


def read_loaded_table(warehouse):
    return warehouse.spark.table(f"{warehouse.database}.t")


def test_deduplicate_by_key_is_independent_of_input_order(spark):
    rows = [
        customer("a", "SP"),
        customer("a", None),
        customer("a", "RJ"),
        customer("b", person=None),
        customer(""),
    ]
    for input_rows in rows, rows[::-1]:
        assert_rows(
            deduplicate_by_key(CUSTOMERS, make_customers_df(spark, *input_rows)),
            [rows[0][:5], rows[3][:5]],
        )


def test_landing_lines_are_numbered_across_file_splits(spark, tmp_path):
    large_file_lines = [f"line {i}" if i % 7 else "" for i in range(900)]
    files = {"orders/a b+c%20é.csv": large_file_lines, "note.txt": ["x"]}
    for path, lines in files.items():
        write_text(tmp_path / "landing zone" / path, *lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_rows(
            read_landing_lines(spark, f"{tmp_path}/landing zone/"),
            [
                (path, line_no, text)
                for path, lines in files.items()
                for line_no, text in enumerate(lines, 1)
            ],
        )
