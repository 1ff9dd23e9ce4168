"""Tests for publishing, updating and appending to tables, including failures at each step."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, raise_error

from tests.building import make_df
from tests.comparing import assert_rows, physical_plan
from vitrine.errors import PublicationRejectedError
from vitrine.sources import catalog
from vitrine.sources.scratch import materialize_and_count, get_scratch_root
from vitrine.sources.tables import require_non_empty
from vitrine.sources.warehouse import Warehouse

SCHEMA = "id string, state string"


def assert_table(table, expected):
    """Assert that reading the table by path and by catalog name both return the expected rows."""
    assert_rows(table.read(), expected)
    assert_rows(table.spark.table(table.catalog_name), expected)


def test_string_partition_values_round_trip(spark, warehouse):
    states = ["07", "7", " SP", "sp", None, "null"]
    states += ["a/b", "a:b", "%20", "o'k", "${x}", "a\\b", "{a,b}", "*", "SÃ", "\t"]
    rows = [(str(i), state) for i, state in enumerate(states)]
    table = warehouse.table("t")
    version = table.publish(make_df(spark, rows, SCHEMA), "state")
    assert_table(table, rows)
    assert set(
        map(
            catalog.parse_partition_value,
            catalog.list_partitions(spark, table.catalog_name),
        )
    ) == set(states)
    assert version.metrics == {"rows": len(rows)}
    assert all(name.endswith(".snappy.parquet") for name in table.read().inputFiles())


def test_publish_replaces_version_with_snapshot_isolation(spark, warehouse):
    table = warehouse.table("t")
    table.publish(make_df(spark, [("a", "01"), ("b", "02")], SCHEMA), "state")
    catalog_df = spark.table(table.catalog_name)
    snapshot_df = table.read()
    # A catalog query is pinned to a version once execution starts and its files are listed.
    catalog_df._jdf.queryExecution().toRdd().getNumPartitions()
    table.publish(
        make_df(spark, [("a", "01")], SCHEMA),
        "state",
        properties={"note": "it's ${new}"},
    )
    assert_table(table, [("a", "01")])
    for df in catalog_df, snapshot_df:
        assert_rows(df, [("a", "01"), ("b", "02")])
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table.catalog_name}").collect())
    assert (
        properties.items() >= {"note": "it's ${new}", "compression": "snappy"}.items()
    )
    assert [
        Path(folder).name for folder in table.superseded_folders(keep_versions=1)
    ] == ["state=01", "state=02"]
    table.publish(make_df(spark, [], SCHEMA), "state")
    assert_table(table, [])


def test_failed_or_rejected_write_is_rolled_back(spark, warehouse):
    table = warehouse.table("t")
    df = make_df(spark, [("a", "SP")], SCHEMA)
    table.publish(df)
    with pytest.raises(PublicationRejectedError):
        table.publish(df.limit(0), check=require_non_empty("empty"))
    with pytest.raises(Exception, match="task lost"):
        table.publish(
            df.repartition(2).withColumn("id", raise_error("task lost").cast("string"))
        )
    assert_table(table, [("a", "SP")])
    assert len(list(Path(warehouse.path("t/_data")).iterdir())) == 1


def test_concurrent_write_conflict_rejects_second_commit(spark, warehouse):
    table = warehouse.table("t")
    staged_version = table.stage(make_df(spark, [("slow", "SP")], SCHEMA))
    assert table.current() is None
    warehouse.table("t").publish(make_df(spark, [("quick", "SP")], SCHEMA))
    with pytest.raises(FileExistsError):
        table.commit(staged_version)
    assert_table(table, [("quick", "SP")])
    assert table.abandoned_folders() == [
        f"{table.folder}/{Path(staged_version.folders[0]).parent}"
    ]


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("t")
    first_version = table.publish(
        make_df(spark, [("a", "AC"), ("b", "BA"), ("c", "CE")], SCHEMA), "state"
    )
    second_version = table.replace_partitions(
        make_df(spark, [("new", "BA")], SCHEMA), "state", ["BA", "CE"]
    )
    assert_table(table, [("a", "AC"), ("new", "BA")])
    assert first_version.folders[0] in second_version.folders


def test_attach_registers_tables_in_another_database(spark, warehouse):
    warehouse.table("t").publish(make_df(spark, [("a", "SP")], SCHEMA), "state")
    other_warehouse = Warehouse(spark, warehouse.folder, f"{warehouse.database}_other")
    other_warehouse.attach()
    assert_rows(spark.table(f"{other_warehouse.database}.t"), [("a", "SP")])


def merge(table, rows, removed=()):
    """Delete the ids in ``removed`` and upsert ``rows`` by id."""
    previous_version = table.published()
    matched_df = table.locate(previous_version, "id").where(
        col("id").isin(*dict(rows), *removed)
    )
    return table.merge(
        previous_version, "id", matched_df, make_df(table.spark, rows, SCHEMA)
    )


def test_keyed_table_applies_random_merges_and_reads_without_joins(spark, warehouse):
    rng = random.Random(1)
    expected = {str(key): "SP" for key in range(60)}
    table = warehouse.table("t")
    table.publish(make_df(spark, expected.items(), SCHEMA), "state")
    for _ in range(4):
        changes = {
            str(key): rng.choice(["RJ", "a/%20+", None, "removed"])
            for key in rng.sample(range(56, 64), 6)
        }
        expected = {
            key: state
            for key, state in (expected | changes).items()
            if state != "removed"
        }
        version = merge(table, changes.items() & expected.items(), removed=changes)
        assert_table(table, expected.items())
        assert version.metrics == {"rows": len(expected)}
    assert "Join" not in physical_plan(table.read()) + physical_plan(
        spark.table(table.catalog_name)
    )
    assert len(table.compact().folders) == len(set(expected.values()))
    assert_table(table, expected.items())
    partitions = catalog.list_partitions(spark, f"{warehouse.database}.t_chunks")
    assert {
        catalog.parse_partition_value(name.partition("/")[0]) for name in partitions
    } == set(expected.values())


def test_merge_writes_empty_string_to_null_partition(spark, warehouse):
    table = warehouse.table("t")
    table.publish(make_df(spark, [("a", None)], SCHEMA), "state")
    merge(table, [("b", "")])
    assert_table(table, [("a", None), ("b", None)])


def test_writer_expires_only_its_own_old_versions(spark, warehouse):
    other_writer_version = warehouse.table("t").publish(
        make_df(spark, [("a", "SP")], SCHEMA), "state"
    )
    table = warehouse.table("t")
    _, previous_version, _ = (
        table.publish(make_df(spark, [(key, "SP")], SCHEMA), "state") for key in "bcd"
    )
    table.expire_own_writes(keep_versions=2)
    assert table.superseded_folders() == [
        f"{table.folder}/{other_writer_version.folders[0]}"
    ]
    assert_rows(table.read(previous_version), [("c", "SP")])
    assert_table(table, [("d", "SP")])
    assert spark.read.schema(SCHEMA).parquet(table.folder).isEmpty()


def test_publish_does_not_overwrite_managed_table(spark, warehouse):
    df = make_df(spark, [("a", "SP")], SCHEMA)
    table = warehouse.table("t")
    spark.sql(f"CREATE DATABASE {warehouse.database}")
    df.write.saveAsTable(table.catalog_name)
    with pytest.raises(PublicationRejectedError, match="managed"):
        table.publish(df.limit(0))
    assert_rows(spark.table(table.catalog_name), [("a", "SP")])


@pytest.mark.parametrize(
    "state", ["x" * 250, "/" * 84, "a\0"], ids=["long", "escaped", "nul"]
)
def test_invalid_partition_value_error_includes_row_key(spark, warehouse, state):
    with pytest.raises(Exception, match="the state of id b cannot be a folder name"):
        warehouse.table("t").publish(
            make_df(spark, [("a", "x" * 249), ("b", state)], SCHEMA), "state"
        )


def test_retried_tasks_count_and_write_rows_exactly_once(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    table = warehouse.table("t")
    df = spark.range(100, numPartitions=4).mapInArrow(fail_first_attempt, "id long")
    assert table.publish(df).metrics == {"rows": 100}
    materialized_df, n_even = materialize_and_count(df, col("id") % 2 == 0)
    assert n_even == 50
    for written_df in (table.read(), materialized_df):
        assert_rows(written_df, [(i,) for i in range(100)])


def test_scratch_root_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert get_scratch_root(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
