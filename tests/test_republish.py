"""Tests for replacing a table and purging its old versions."""

from pathlib import Path

import pytest

from tests.building import make_df
from tests.comparing import assert_rows
from vitrine.errors import PublicationRejectedError
from vitrine.jobs.republish import replace_and_purge
from vitrine.sources.tables import require_non_empty


def make_people_df(spark, *states):
    return make_df(spark, enumerate(states), "id bigint, state string")


def list_data_files(warehouse):
    return set(Path(warehouse.folder).rglob("*.parquet"))


def test_table_files_and_partitions_reflect_only_latest_version(spark, warehouse):
    table = warehouse.table("people")
    replace_and_purge(table, make_people_df(spark, "SP", "SP", "07", None), "state")
    table.stage(make_people_df(spark, "never committed"), "state")
    files_before = list_data_files(warehouse)
    assert_rows(
        replace_and_purge(table, make_people_df(spark, "SP", "a/b= %"), "state").drop(
            "table_name"
        ),
        [
            ("SP", 2, 1, 1, True),
            ("a/b= %", 0, 1, 1, True),
            ("07", 1, 0, 0, False),
            (None, 1, 0, 0, False),
        ],
    )
    assert len(files_before) == 4 and not files_before & list_data_files(warehouse)


def test_failed_replacement_purges_nothing(spark, warehouse):
    table = warehouse.table("people")
    assert_rows(
        replace_and_purge(table, make_people_df(spark, None), "state"),
        [("people", None, 0, 1, 1, True)],
    )
    files_before = list_data_files(warehouse)
    with pytest.raises(PublicationRejectedError):
        replace_and_purge(
            table, make_people_df(spark), "state", check=require_non_empty("nobody")
        )
    assert list_data_files(warehouse) == files_before
    assert_rows(spark.table(table.catalog_name), [(0, None)])


def test_files_from_another_writer_are_retained_and_reported(spark, warehouse, caplog):
    warehouse.table("people").publish(make_people_df(spark, "SP", "RJ"), "state")
    files_before = list_data_files(warehouse)
    report_df = replace_and_purge(
        warehouse.table("people"), make_people_df(spark, "SP"), "state"
    )
    assert_rows(
        report_df.drop("table_name"), [("SP", 1, 1, 2, True), ("RJ", 1, 0, 1, False)]
    )
    assert files_before < list_data_files(warehouse) and "state=RJ" in caplog.text
