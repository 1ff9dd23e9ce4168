"""Streaming jobs that incrementally load deliveries into the curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitrine.jobs.ingest import append_unseen, upsert
from vitrine.operators.curation import deduplicate_by_key
from vitrine.sources.deliveries import validate_batch_quotes
from vitrine.sources.feeds import Feed
from vitrine.sources.folder_tables import FolderTable
from vitrine.sources.keyed_tables import KeyedTable
from vitrine.sources.scratch import materialize, temp_scratch_folder
from vitrine.streaming.runner import StreamRun


def append_new_keys(
    feed: Feed, stream_df: DataFrame, table: FolderTable, run: StreamRun
) -> StreamingQuery:
    """Start an insert-only stream that appends records with new keys and skips keys already in the table."""

    def process_batch(batch_df: DataFrame) -> None:
        with temp_scratch_folder(table.spark) as folder:
            append_unseen(
                materialize(
                    deduplicate_by_key(feed, validate_batch_quotes(batch_df)), folder
                ),
                feed.key,
                table,
            )

    return run.start(stream_df, process_batch)


def upsert_deliveries(
    feed: Feed, stream_df: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest record for each key. After every batch, the table's partitions match a full reload."""

    def process_batch(batch_df: DataFrame) -> None:
        upsert(feed, validate_batch_quotes(batch_df), table)
        table.expire_own_writes()

    return run.start(stream_df, process_batch)
