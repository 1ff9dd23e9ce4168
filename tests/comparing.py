"""Helpers for inspecting query plans and comparing results against expected rows or DuckDB queries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.inputs import SCHEMAS

# Disable partition coalescing and auto-broadcast so that even small inputs are shuffled across many tasks.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, preserving order. Timestamps become naive UTC and lists become tuples."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [_normalize_value(row) for row in zip(*columns)]


def assert_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = Counter(collect_rows(df))
    expected = Counter(map(_normalize_value, expected_rows))
    missing = list((expected - actual).elements())
    extra = list((actual - expected).elements())
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:5]}; {len(extra)} extra: {extra[:5]}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, rows)


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _executed_plan_leaves(df: DataFrame) -> Iterator:
    """Execute the query and return its scan and query stage nodes, including those nested in other stages."""

    def iter_leaves(plan) -> Iterator:
        leaves = plan.collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            yield leaf
            if leaf.nodeName().endswith("QueryStage"):
                yield from iter_leaves(leaf.plan())
            elif leaf.nodeName() == "AdaptiveSparkPlan":
                yield from iter_leaves(leaf.executedPlan())

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return iter_leaves(execution.executedPlan())


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows its Parquet scans read after data skipping."""
    scans = [
        leaf
        for leaf in _executed_plan_leaves(df)
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert scans
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Execute the query and return the partition sizes, in bytes, of each shuffle."""
    map_stats = (
        leaf.mapStats()
        for leaf in _executed_plan_leaves(df)
        if leaf.nodeName() == "ShuffleQueryStage"
    )
    return [
        list(stats.get().bytesByPartitionId())
        for stats in map_stats
        if stats.isDefined()
    ]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
