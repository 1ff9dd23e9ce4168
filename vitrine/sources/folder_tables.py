"""Append-only Parquet tables with Hive-style ``column=value`` partitions that any writer can append to."""

from __future__ import annotations

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.sources import catalog, files
from vitrine.sources.writer import write_rows


@dataclass(frozen=True)
class FolderTable:
    """A partitioned external table stored under ``folder`` and registered in the catalog as ``database.name``."""

    spark: SparkSession
    folder: str
    database: str
    name: str
    schema: StructType
    partition_by: str
    cluster_by: str | None = None

    @property
    def catalog_name(self) -> str:
        return catalog.quote_identifier(self.database, self.name)

    def create(self) -> None:
        """Register the table in the catalog if it does not exist."""
        folder = files.qualify_path(self.spark, self.folder)
        catalog.create_database(self.spark, self.database, files.parent(folder))
        schema_ddl = self.schema.toNullable().toDDL()
        catalog.create_table(
            self.spark, self.catalog_name, schema_ddl, folder, [self.partition_by]
        )

    def folder_names(self) -> set[str]:
        return set(files.list_names(self.spark, self.folder, f"{self.partition_by}="))

    def compare_folders(self) -> tuple[list[str], list[str]]:
        """Return the names of unregistered partition folders and of registered partitions whose folder is missing."""
        discovered = self.folder_names()
        registered = catalog.list_partitions(self.spark, self.catalog_name)
        return sorted(discovered - registered), sorted(registered - discovered)

    def add_folders(self, names: list[str]) -> None:
        """Register partition folders and refresh the table so that readers see new files in any partition."""
        folder = files.qualify_path(self.spark, self.folder)
        values = {self.partition_by: list(map(catalog.parse_partition_value, names))}
        catalog.add_partitions(
            self.spark,
            self.catalog_name,
            [f"{folder}/{name}" for name in names],
            values,
        )
        self.spark.catalog.refreshTable(self.catalog_name)

    def sync(self) -> None:
        """Register the table and any new partitions so that all stored data is queryable through the catalog."""
        self.create()
        unregistered, _ = self.compare_folders()
        self.add_folders(unregistered)

    def read(self) -> DataFrame:
        return self.spark.table(self.catalog_name).select(*self.schema.names)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        # Use a unique attempt ID so that this write does not also commit files left behind by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        projected = df.select(*self.schema.names)
        write_metrics = write_rows(
            projected,
            self.folder,
            self.partition_by,
            self.cluster_by,
            mode="append",
            options=attempt_options,
        )
        self.sync()
        return write_metrics["rows"]
