"""Tests for crawling partitions written without updating the catalog. The corrupt file is synthetic."""

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.building import make_arrow_table, write_text
from tests.comparing import assert_rows
from vitrine.jobs.crawl import Finding, crawl, crawl_log, crawled_partitions
from vitrine.sources.catalog import add_partitions, list_partitions
from vitrine.sources.folder_tables import FolderTable


def make_folder_table(folder, warehouse):
    schema = StructType.fromDDL("id string, city string, state string")
    return FolderTable(
        warehouse.spark, str(folder), warehouse.database, "t", schema, "state"
    )


def write_single_row_file(path, row, schema="id string, city string"):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table([row], schema), path)


def test_crawl_registers_each_new_partition_once(warehouse, tmp_path):
    table = make_folder_table(tmp_path / "t", warehouse)
    write_single_row_file(tmp_path / "t/state=07/a.parquet", ("a", "x"))
    assert crawl(table) == [Finding("added", "07")]
    assert_rows(table.read(), [("a", "x", "07")])
    write_single_row_file(tmp_path / "t/state=07/b.parquet", ("b", "x"))
    write_single_row_file(
        tmp_path / "t/state=__HIVE_DEFAULT_PARTITION__/c.parquet", ("c", "x")
    )
    assert crawl(table) == [Finding("added", None)]
    assert crawl(table) == []
    assert_rows(crawled_partitions(table), [("07", 1, 2), (None, 2, 1)])


def test_crawl_logs_discrepancies_without_altering_schema_or_dropping_partitions(
    spark, warehouse, tmp_path
):
    table = make_folder_table(tmp_path / "t", warehouse)
    table.create()
    add_partitions(
        spark, table.catalog_name, [f"{tmp_path}/elsewhere/state=AC"], {"state": ["AC"]}
    )
    write_single_row_file(
        tmp_path / "t/state=BA/a.parquet", (1, "web"), "id bigint, channel string"
    )
    write_text(tmp_path / "t/state=CE/a.parquet", "not Parquet at all")
    findings = crawl(table)
    assert [
        finding.detail for finding in findings if finding.kind == "schema_differs"
    ] == [
        "id: string declared, bigint found",
        "city: string declared, nothing found",
        "channel: nothing declared, string found",
    ]
    assert {("vanished", "AC"), ("unreadable", "CE")} <= {
        finding[:2] for finding in findings
    }
    assert_rows(crawl_log(table).read().select(*Finding._fields), findings)
    assert list_partitions(spark, table.catalog_name) == {
        "state=AC",
        "state=BA",
        "state=CE",
    }
    assert table.read().schema == table.schema
