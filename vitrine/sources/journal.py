"""Audit log of job activity, stored as JSON Lines files that Spark can query."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources import files


@dataclass(frozen=True)
class AuditLog:
    """An append-only log whose entries have the columns in ``schema`` plus a ``recorded_at`` timestamp."""

    spark: SparkSession
    folder: str
    schema: str

    def record(self, entries: Iterable[Mapping[str, object]]) -> None:
        now = datetime.now(UTC).isoformat()
        lines = "".join(
            json.dumps({**entry, "recorded_at": now}, default=str) + "\n"
            for entry in entries
        )
        files.create_text_file_atomic(
            self.spark, self.folder, f"{files.unique_name('entries')}.json", lines
        )

    def count_batches(self) -> int:
        """Return the number of batches written, one per call to ``record``."""
        return len(files.list_names(self.spark, self.folder, "entries"))

    def read(self) -> DataFrame:
        return self.spark.read.json(
            self.folder, f"{self.schema}, recorded_at timestamp"
        )
