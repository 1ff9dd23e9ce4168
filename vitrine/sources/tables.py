"""Versioned tables with atomic commits.

Overwriting a folder in place destroys the old data before the new data is validated. Jobs therefore follow the
write-audit-publish pattern: write plain Parquet to a new folder, validate it, and only then commit it::

    <folder>/_data/write=<id>/chunk=<n>/<column>=<value>/   immutable data files
    <folder>/_versions/v<number>.json                       manifest with a version's folders and metrics

Read a table by its catalog name or with ``VersionedTable.read``. Spark ignores names that start with an underscore, so
reading the table folder directly finds nothing rather than a mix of versions. A process deletes only its own writes;
``superseded_folders`` and ``abandoned_folders`` list other candidates for cleanup.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from vitrine.errors import PublicationRejectedError
from vitrine.sources import catalog, files
from vitrine.sources.writer import CHUNK_COLUMN, COMPRESSION, Metrics, write_rows

log = logging.getLogger(__name__)

# Number of versions a stream retains so that in-flight queries can finish reading them.
MAX_RETAINED_VERSIONS = 12

Check = Callable[[Metrics], None]


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one snapshot of a table. Folder paths are relative to the table folder."""

    number: int
    schema: str
    columns: list[str]
    file_format: str
    partition_by: str | None
    cluster_by: str | None
    folders: list[str]
    metrics: Metrics
    properties: dict[str, str]
    # Whether a partition may span multiple folders.
    chunked: bool = False

    def has_properties(self, expected: Mapping[str, str]) -> bool:
        return expected.items() <= self.properties.items()


def require_non_empty(reason: str) -> Check:
    """Return a check that rejects an empty write, leaving the previous version in place."""

    def check(metrics: Metrics) -> None:
        if not metrics["rows"]:
            raise PublicationRejectedError(reason)

    return check


class VersionedTable:
    """A versioned table stored in ``folder`` and registered in the catalog as ``database.name``."""

    def __init__(
        self, spark: SparkSession, folder: str, database: str, name: str
    ) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.database = database
        self.name = name
        self._newest_seen = 0
        self._registered = 0
        self._own_folders: set[str] = set()

    @property
    def catalog_name(self) -> str:
        return catalog.quote_identifier(self.database, self.name)

    @property
    def _chunks_name(self) -> str:
        return catalog.quote_identifier(self.database, f"{self.name}_chunks")

    @property
    def _versions(self) -> str:
        return f"{self.folder}/_versions"

    @property
    def location(self) -> str:
        """The root folder for the data files of all versions."""
        return f"{self.folder}/_data"

    def version(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(
                files.read_text(self.spark, f"{self._versions}/v{number}.json")
            )
        )

    def current(self) -> TableVersion | None:
        """Return the latest version, or ``None`` if nothing has been published."""
        if not self._newest_seen:
            manifest_names = files.list_names(self.spark, self._versions, "v")
            self._newest_seen = max(
                (int(name[1:].removesuffix(".json")) for name in manifest_names),
                default=0,
            )
        while files.exists(
            self.spark, f"{self._versions}/v{self._newest_seen + 1}.json"
        ):
            self._newest_seen += 1
        return self.version(self._newest_seen) if self._newest_seen else None

    def published(self) -> TableVersion:
        """Return the latest version, or raise ``FileNotFoundError`` if nothing has been published."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return version

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version, defaulting to the current one. Later commits do not affect the result."""
        version = version or self.published()
        reader = self.spark.read.schema(version.schema).format(version.file_format)
        paths = [files.escape_glob(path) for path in self._absolute(version.folders)]
        return (
            reader.option("basePath", self.location)
            .load(paths)
            .select(*version.columns)
        )

    def stage(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        *,
        cluster_by: str | None = None,
        chunked: bool = False,
        file_format: str = "parquet",
        properties: Mapping[str, str] | None = None,
        metrics: Mapping[str, Column] | None = None,
        check: Check | None = None,
    ) -> TableVersion:
        """Write the next version's data files, which stay invisible to readers until ``commit``.

        ``check`` receives the write metrics and raises to reject the write. See ``write_rows`` for the file layout.
        """
        previous = self.current()
        with files.new_folder(self.spark, self.location, "write=w") as folder:
            output_path = folder if chunked else f"{folder}/{CHUNK_COLUMN}=0"
            write_metrics = write_rows(
                rows,
                output_path,
                partition_by,
                cluster_by,
                file_format,
                metrics,
                chunked=chunked,
            )
            if check:
                check(write_metrics)
        folders = [folder]
        for column in filter(None, (CHUNK_COLUMN, partition_by)):
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in files.list_names(self.spark, parent, f"{column}=")
            ]
        self._own_folders.update(folders)
        return TableVersion(
            number=previous.number + 1 if previous else 1,
            schema=rows.schema.toNullable().toDDL(),
            columns=rows.columns,
            file_format=file_format,
            partition_by=partition_by,
            cluster_by=cluster_by,
            folders=[self._relative(folder) for folder in folders],
            metrics=write_metrics,
            properties={
                "file_format": file_format,
                "compression": COMPRESSION[file_format],
                **(properties or {}),
            },
            chunked=chunked,
        )

    def commit(self, version: TableVersion) -> TableVersion:
        """Make a staged version current. Raises ``FileExistsError`` if a concurrent writer committed first."""
        files.create_text_file_atomic(
            self.spark,
            self._versions,
            f"v{version.number}.json",
            json.dumps(asdict(version)),
        )
        self.register(version)
        log.info(
            "published %s.%s version %d: %s",
            self.database,
            self.name,
            version.number,
            version.metrics,
        )
        return version

    def publish(
        self, rows: DataFrame, partition_by: str | None = None, **stage_kwargs: Any
    ) -> TableVersion:
        """Overwrite the whole table by calling ``stage`` with these arguments and committing the result."""
        return self.commit(self.stage(rows, partition_by, **stage_kwargs))

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str,
        partition_values: Collection[object],
        cluster_by: str | None = None,
        check: Check | None = None,
    ) -> TableVersion:
        """Overwrite the partitions listed in ``partition_values`` and any others present in ``rows``.

        Listed partitions with no new rows are dropped. The remaining partitions are reused without being read or
        copied. See ``stage`` for ``check``.
        """
        staged = self.stage(rows, partition_by, cluster_by=cluster_by, check=check)
        replaced_values = {str(value) for value in partition_values} | set(
            map(catalog.parse_partition_value, staged.folders)
        )
        previous_folders = (
            self.version(staged.number - 1).folders if staged.number > 1 else []
        )
        retained_folders = [
            folder
            for folder in previous_folders
            if catalog.parse_partition_value(folder) not in replaced_values
        ]
        return self.commit(replace(staged, folders=retained_folders + staged.folders))

    def register(self, version: TableVersion | None = None) -> None:
        """Register the current version in the catalog. This is idempotent and completes an interrupted commit.

        The version is registered under a staging name and then renamed, so queries never see a partial table. A catalog
        partition maps to a single folder, so a chunked table is registered as ``<name>_chunks`` behind a view.
        """
        version = version or self.published()
        if version.number == self._registered:
            return
        catalog.create_database(self.spark, self.database, files.parent(self.folder))
        staging_table = catalog.quote_identifier(self.database, f"{self.name}__draft")
        chunks_table = self._chunks_name
        self._register_files(version, staging_table)
        if version.chunked:
            catalog.replace_table_by_rename(self.spark, staging_table, chunks_table)
            catalog.create_or_alter_view(
                self.spark,
                self.catalog_name,
                chunks_table,
                version.columns,
                version.properties,
            )
        else:
            catalog.replace_table_by_rename(
                self.spark, staging_table, self.catalog_name
            )
            if version.number > 1 and self.version(version.number - 1).chunked:
                catalog.drop(self.spark, chunks_table)
        self._registered = version.number

    def is_registered(self) -> bool:
        names = (
            [self._chunks_name, self.catalog_name]
            if self.published().chunked
            else [self.catalog_name]
        )
        return all(map(self.spark.catalog.tableExists, names))

    def expire_own_writes(self, keep_versions: int = MAX_RETAINED_VERSIONS) -> None:
        """Delete folders written by this instance that the latest ``keep_versions`` versions do not reference."""
        latest_number = self.published().number
        retained_versions = map(
            self.version,
            range(latest_number, max(0, latest_number - max(1, keep_versions)), -1),
        )
        referenced_folders = {
            folder
            for version in retained_versions
            for folder in self._absolute(version.folders)
        }
        for folder in self._own_folders - referenced_folders:
            files.delete_owned_folder(self.spark, folder)
        self._own_folders &= referenced_folders

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders referenced only by versions older than the latest ``keep_versions``."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        version_folders = self._folders_by_version()
        superseded = self._absolute(
            sorted(
                set().union(*version_folders)
                - set().union(*version_folders[-keep_versions:])
            )
        )
        return [folder for folder in superseded if files.exists(self.spark, folder)]

    def abandoned_folders(self) -> list[str]:
        """List write folders that no version references, such as those of killed or still-running jobs."""
        committed = {
            name
            for folders in self._folders_by_version()
            for folder in folders
            for name in folder.split("/")
        }
        write_names = files.list_names(self.spark, self.location, "write=")
        return [
            f"{self.location}/{name}" for name in write_names if name not in committed
        ]

    def _folders_by_version(self) -> list[set[str]]:
        return [
            set(self.version(number).folders)
            for number in range(1, self.published().number + 1)
        ]

    def _register_files(self, version: TableVersion, name: str) -> None:
        folders = self._absolute(version.folders)
        schema = version.schema
        partition_values = {}
        if version.partition_by:
            partition_values[version.partition_by] = list(
                map(catalog.parse_partition_value, folders)
            )
        if version.chunked:
            schema, partition_values[CHUNK_COLUMN] = f"{schema}, {CHUNK_COLUMN} int", [
                str(i) for i in range(len(folders))
            ]
        location = self.location if partition_values else folders[0]
        catalog.drop(self.spark, name)
        catalog.create_table(
            self.spark,
            name,
            schema,
            location,
            list(partition_values),
            version.file_format,
            version.properties,
        )
        if partition_values:
            catalog.add_partitions(self.spark, name, folders, partition_values)

    def _absolute(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.folder}/{folder}" for folder in folders]

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.folder}/")
