"""Internal state of a streaming product: an append-only Parquet changelog of inserts and retractions."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vitrine.operators.changes import (
    compute_net_changes,
    compute_upsert_changes,
    to_signed_rows,
)
from vitrine.operators.curation import get_latest_records
from vitrine.operators.key_filter import build_bloom_filter
from vitrine.sources.feeds import Feed
from vitrine.sources.scratch import materialize_and_count, temp_scratch_folder
from vitrine.sources.tables import Check, VersionedTable
from vitrine.sources.writer import Metrics

# After this many batches, compaction drops the entries that cancel out and rewrites the rest as one batch.
BATCHES_BEFORE_COMPACTION = 200


class _EmptyBatchError(Exception):
    """Raised to discard the write of an empty batch, leaving the changelog version unchanged."""


def _require_entries(metrics: Metrics) -> None:
    if not metrics["rows"]:
        raise _EmptyBatchError


@dataclass(frozen=True)
class Changelog:
    """A log of changes to the latest record for each key of a feed, partitioned by ``batch``.

    A record is inserted with ``sign`` 1 and retracted with -1 when a later one supersedes it. Both entries have the
    same values, so filtering on those values enables file skipping and still nets out to exactly the current rows.
    """

    table: VersionedTable
    feed: Feed

    def last_batch(self) -> int:
        version = self.table.current()
        return version.number if version else 0

    def enter(self, incoming_df: DataFrame) -> None:
        """Append the changes caused by ``incoming_df``, ignoring replayed and stale records."""
        key = self.feed.key
        latest_df = get_latest_records(self.feed, incoming_df)
        if not self.last_batch():
            self._append(latest_df.withColumn("sign", lit(1)))
            return
        with temp_scratch_folder(self.table.spark) as folder:
            # Both the Bloom filter and the join read these records, so materialize them to parse the input only once.
            latest_df, n_keys = materialize_and_count(latest_df, lit(True), folder)
            if not n_keys:
                return
            existing_df = get_latest_records(
                self.feed,
                self.table.read().transform(build_bloom_filter(latest_df, key)),
            )
            entries = to_signed_rows(
                compute_upsert_changes(existing_df, latest_df, key), key
            )
            with suppress(_EmptyBatchError):
                self._append(entries, _require_entries)

    def _append(self, entries: DataFrame, check: Check | None = None) -> None:
        batch_df = entries.withColumn("batch", lit(self.last_batch() + 1))
        self.table.replace_partitions(
            batch_df, "batch", [], self.feed.cluster_by, check
        )

    def entries_after(self, batch: int) -> DataFrame:
        return self.table.read().where(col("batch") > batch)

    def current(
        self, *columns: str, pick: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the distinct values of ``columns`` across the latest record for each key.

        ``pick`` filters the entries before the shuffle and must reference only these columns.
        """
        return compute_net_changes(pick(self.table.read()), *columns)

    def compact_if_due(self) -> None:
        """Compact the changelog once it exceeds ``BATCHES_BEFORE_COMPACTION`` batches.

        Call this only after all batches have been applied: they are rewritten as batch 0, which products never reapply.
        """
        if len(self.table.published().folders) > BATCHES_BEFORE_COMPACTION:
            compacted_df = self.current(*self.feed.columns, "landing_seq").withColumns(
                {"sign": lit(1), "batch": lit(0)}
            )
            self.table.publish(compacted_df, "batch", cluster_by=self.feed.cluster_by)
