"""Discover partition folders added to a table by external writers."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vitrine.jobs.threads import run_concurrently
from vitrine.operators.frames import union_by_name, sum_or_zero
from vitrine.sources import files
from vitrine.sources.catalog import parse_partition_value
from vitrine.sources.folder_tables import FolderTable
from vitrine.sources.journal import AuditLog

log = logging.getLogger(__name__)


class Finding(NamedTuple):
    """A crawl result for a partition. ``kind`` is added, vanished, schema_differs or unreadable."""

    kind: str
    partition_value: str | None
    detail: str | None = None


def crawl_log(table: FolderTable) -> AuditLog:
    """Return the audit log of crawl findings, stored next to the table's folder. Crawls are numbered from 1."""
    schema = "crawl int, kind string, partition_value string, detail string"
    return AuditLog(table.spark, f"{table.folder.rstrip('/')}_crawl_log", schema)


def _column_differences(
    expected: dict[str, str], actual: dict[str, str]
) -> Iterator[str]:
    for name in expected | actual:
        if expected.get(name) != actual.get(name):
            yield f"{name}: {expected.get(name, 'nothing')} declared, {actual.get(name, 'nothing')} found"


def _check_folder_schema(table: FolderTable, folder: str) -> list[Finding]:
    """Compare a partition folder's schema with the table schema. Parquet footers are read on the executors."""
    partition_value = parse_partition_value(folder)
    expected = {column.name: column.dataType.simpleString() for column in table.schema}
    del expected[table.partition_by]
    try:
        actual = table.spark.read.parquet(
            files.escape_glob(f"{table.folder}/{folder}"), mergeSchema=True
        ).dtypes
    except (PySparkException, Py4JJavaError) as error:
        return [
            Finding(
                "unreadable", partition_value, " ".join(str(error).splitlines()[:2])
            )
        ]
    return [
        Finding("schema_differs", partition_value, detail)
        for detail in _column_differences(expected, dict(actual))
    ]


def crawl(table: FolderTable) -> list[Finding]:
    """Register new partition folders in the catalog using the table schema, and log the findings.

    Only new folders are read. Schema mismatches and missing folders are logged without further action.
    """
    table.create()
    new_folders, missing_folders = table.compare_folders()
    check_results = run_concurrently(
        table.spark,
        (partial(_check_folder_schema, table, folder) for folder in new_folders),
    )
    issues = [finding for findings in check_results for finding in findings]
    issues += [
        Finding("vanished", parse_partition_value(folder)) for folder in missing_folders
    ]
    for issue in issues:
        log.warning("crawl of %s: %s", table.catalog_name, issue)
    findings = [
        Finding("added", parse_partition_value(folder)) for folder in new_folders
    ] + issues
    # Log before registering: if the crawl fails in between, a retry finds the same folders and no findings are lost.
    audit_log = crawl_log(table)
    crawl_number = audit_log.count_batches() + 1
    audit_log.record(
        {"crawl": crawl_number, **finding._asdict()} for finding in findings
    )
    table.add_folders(new_folders)
    return findings


def crawled_partitions(table: FolderTable) -> DataFrame:
    """Return each partition with the crawl that discovered it and its row count as read through the catalog."""
    partition_column = table.partition_by
    added_partitions = (
        crawl_log(table)
        .read()
        .where(col("kind") == "added")
        .withColumnRenamed("partition_value", partition_column)
    )
    row_counts = (
        table.read()
        .groupBy(col(partition_column).cast("string").alias(partition_column))
        .count()
    )
    return (
        union_by_name(added_partitions, row_counts)
        .groupBy(partition_column)
        .agg(
            F.min("crawl").alias("found_in_crawl"), sum_or_zero("count").alias("n_rows")
        )
    )
