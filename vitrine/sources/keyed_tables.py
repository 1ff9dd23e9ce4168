"""Copy-on-write tables with one row per key.

A merged table is written in chunks, each a folder holding one task's output. A merge rewrites the chunks that contain
a replaced key and reuses the others without reading them, so reading any version is a plain scan of its folders.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from vitrine.sources import files
from vitrine.sources.tables import VersionedTable, TableVersion


class KeyedTable(VersionedTable):
    """A versioned table that supports merging by key after its first ``publish``."""

    def locate(self, version: TableVersion, *columns: str) -> DataFrame:
        """Return the given columns of a version, plus the ``folder`` that contains each row."""
        folder = regexp_replace(
            files.to_relative_path(self.spark, self.folder), "/[^/]*$", ""
        )
        return self.read(version).select(*columns, folder.alias("folder"))

    def merge(
        self,
        base_version: TableVersion,
        key: str,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        properties: Mapping[str, str] | None = None,
        n_incoming: int | None = None,
    ) -> TableVersion:
        """Commit a new version that removes ``deletes_df`` from ``base_version`` and adds ``inserts_df``.

        ``deletes_df`` must be a materialized subset of the output of ``locate``. If ``inserts_df`` was counted while
        being materialized, pass the count as ``n_incoming`` to avoid an extra scan.
        """
        if self.published().number != base_version.number:
            raise FileExistsError(f"{self.folder} was changed by another run")
        if n_incoming is None:
            n_incoming = inserts_df.count()
        delete_counts = dict(deletes_df.groupBy("folder").count().collect())
        retained_df = self.read(
            replace(base_version, folders=sorted(delete_counts))
        ).join(deletes_df.select(key), key, "anti")
        merged_df = retained_df.unionByName(inserts_df).select(*base_version.columns)
        staged = self.stage(
            merged_df,
            base_version.partition_by,
            cluster_by=base_version.cluster_by,
            chunked=True,
        )
        merged_version = replace(
            base_version,
            number=base_version.number + 1,
            folders=[
                folder for folder in base_version.folders if folder not in delete_counts
            ]
            + staged.folders,
            metrics={
                "rows": base_version.metrics["rows"]
                - sum(delete_counts.values())
                + n_incoming
            },
            properties={**base_version.properties, **(properties or {})},
            chunked=True,
        )
        return self.commit(merged_version)

    def compact(self) -> TableVersion:
        """Rewrite the table to consolidate the small chunks left by repeated merges."""
        current = self.published()
        layout = {
            "cluster_by": current.cluster_by,
            "chunked": current.chunked,
            "file_format": current.file_format,
        }
        staged = self.stage(self.read(current), current.partition_by, **layout)
        return self.commit(
            replace(current, number=current.number + 1, folders=staged.folders)
        )
