"""The storage folder and catalog database that hold a domain's tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.sources import files
from vitrine.sources.folder_tables import FolderTable
from vitrine.sources.keyed_tables import KeyedTable
from vitrine.sources.scratch import get_scratch_root


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    folder: str
    database: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), self.database, name)

    def folder_table(
        self, name: str, schema: StructType, partition_by: str
    ) -> FolderTable:
        return FolderTable(
            self.spark, self.path(name), self.database, name, schema, partition_by
        )

    def store(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite a table with ``report_df`` and return the published rows.

        The data is rebalanced first, because a small result from a large scan would produce one tiny file per task.
        """
        table = self.table(name)
        return table.read(table.publish(report_df.hint("rebalance")))

    def attach(self) -> None:
        """Register published tables missing from the catalog. Without a metastore, every new session needs this."""
        for table in map(self.table, files.list_names(self.spark, self.folder)):
            if table.current() and not table.is_registered():
                table.register()


def resolve_warehouse(
    spark: SparkSession, warehouse: Warehouse | None = None
) -> Warehouse:
    """Return ``warehouse`` if given, otherwise a new empty warehouse under the scratch root."""
    if warehouse is not None:
        return warehouse
    database = files.unique_name("vitrine")
    return Warehouse(spark, f"{get_scratch_root(spark)}/{database}", database)
