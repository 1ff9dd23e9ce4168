"""Hourly counts over the access log and the request log.

Events are deduplicated by ID into an event table, partitioned by day and sorted by hour. Duplicates of an event share
the same hour, so each batch reads and recomputes only the hours it affects; file and page statistics let it skip the
rest. Events are counted by event time, no matter how late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    floor,
    isnull,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.utc import SECONDS_PER_HOUR, utc_date, utc_floor
from vitrine.jobs.ingest import append_unseen
from vitrine.operators.access import authorize_attempts
from vitrine.operators.requests import with_validation
from vitrine.operators.skew import broadcast_if_small
from vitrine.sources.folder_tables import FolderTable
from vitrine.sources.scratch import materialize, temp_scratch_folder
from vitrine.sources.tables import VersionedTable
from vitrine.streaming.runner import StreamRun


def _add_day_and_hour(df: DataFrame) -> DataFrame:
    """Derive ``day`` (UTC date) and ``hour`` (hours since the Unix epoch) from ``hour_start``."""
    return df.withColumns(
        {
            "hour": floor(unix_seconds("hour_start") / SECONDS_PER_HOUR),
            "day": utc_date("hour_start"),
        }
    )


def get_affected_hours(events_df: DataFrame) -> tuple[list[str], Column]:
    """Return the days in a batch of events and a predicate on its hours that can be pushed down to the scan."""
    # Collect strings and integers, because timestamps from a faulty clock do not round-trip through Python.
    days, hours = events_df.agg(
        collect_set(col("day").cast("string")), collect_set("hour")
    ).first()
    return days, col("day").isin(days) & col("hour").isin(hours)


def _maintain_hourly_counts(
    events_df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    target: VersionedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Incrementally maintain ``target`` as the result of ``aggregate`` over the deduplicated events.

    Both the events and the aggregated rows must have an ``hour_start`` column.
    """
    spark = target.spark
    stream_df = _add_day_and_hour(events_df)
    event_table = FolderTable(
        spark,
        f"{target.folder}_ledger",
        target.database,
        f"{target.name}_ledger",
        stream_df.schema,
        "day",
        "hour_start",
    )

    def process_batch(batch_df: DataFrame) -> None:
        with temp_scratch_folder(spark) as folder:
            incoming_df = materialize(batch_df.distinct(), folder)
            days, is_affected = get_affected_hours(incoming_df)
            append_unseen(incoming_df, key, event_table, among=is_affected)
        counts_df = _add_day_and_hour(aggregate(event_table.read().where(is_affected)))
        if target.current():
            counts_df = counts_df.unionByName(
                _add_day_and_hour(target.read().where(col("day").isin(days))).where(
                    ~is_affected
                )
            )
        target.replace_partitions(counts_df.drop("hour"), "day", days)
        target.expire_own_writes()

    return run.start(stream_df, process_batch)


def monitor_denied_access(
    access_log_df: DataFrame,
    grants_df: DataFrame,
    target: VersionedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain counts for each hour and principal with a denied attempt. Authorization is decided on first arrival."""
    events_df = authorize_attempts(access_log_df, broadcast_if_small(grants_df)).select(
        "event_id",
        utc_floor("event_time", SECONDS_PER_HOUR).alias("hour_start"),
        "principal",
        "allowed",
    )

    def count_denied_attempts(df: DataFrame) -> DataFrame:
        hourly_df = df.groupBy("hour_start", "principal").agg(
            count("*").alias("n_events"), count_if(~col("allowed")).alias("n_denied")
        )
        return hourly_df.where(col("n_denied") > 0)

    return _maintain_hourly_counts(
        events_df, "event_id", count_denied_attempts, target, run
    )


def monitor_state_parameters(
    requests_df: DataFrame, target: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain hourly counts of active-customer requests whose state parameter is absent, valid or rejected."""
    events_df = with_validation(requests_df).select(
        "request_id",
        utc_floor("requested_at", SECONDS_PER_HOUR).alias("hour_start"),
        "status",
        "state_filter",
    )

    def count_requests(df: DataFrame) -> DataFrame:
        is_accepted = col("status") == 200
        return df.groupBy("hour_start").agg(
            count_if(is_accepted & isnull("state_filter")).alias("n_unfiltered"),
            count("state_filter").alias("n_filtered"),
            count_if(~is_accepted).alias("n_rejected"),
        )

    return _maintain_hourly_counts(events_df, "request_id", count_requests, target, run)
