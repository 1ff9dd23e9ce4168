"""Deduplicate deliveries to one row per key.

Strings are kept exactly as delivered, except that empty strings become null. The latest delivery is kept as a whole
row; columns are not merged across deliveries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, isnotnull, lit, nullif, row_number

from vitrine.defaults import PUBLISH_TIME
from vitrine.functions.utc import utc_instant
from vitrine.sources.feeds import Feed

_ROWS_PER_SAMPLED_KEY = 100


def clean_deliveries(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Replace empty strings with null in the feed's text columns."""
    return deliveries.withColumns(
        {name: nullif(name, lit("")) for name in feed.text_columns}
    )


def filter_keyed_deliveries(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Clean the deliveries and drop those with a null key."""
    # A filter on the raw column would be pushed down to the CSV parser, which then skips keyless records unvalidated.
    return clean_deliveries(feed, deliveries).where(isnotnull(feed.key))


def landed_before_run(run_date: date) -> Column:
    """Return whether a delivery landed before the daily run on ``run_date`` started."""
    return col("landed_at") < utc_instant(run_date, PUBLISH_TIME)


def _get_top_record_per_key(
    feed: Feed, deliveries: DataFrame, order_cols: list[str]
) -> DataFrame:
    """Return the first delivery per key, ordered by ``order_cols`` descending.

    Spark applies the limit of one row per key both before and after the shuffle (``WindowGroupLimit``), so each task
    emits a single row even for a hot key with a third of all deliveries. Unused columns are pruned, so they are
    neither read nor shuffled.
    """
    key_window = Window.partitionBy(feed.key).orderBy(*map(desc, order_cols))
    return (
        filter_keyed_deliveries(feed, deliveries)
        .withColumn("place", row_number().over(key_window))
        .where(col("place") == 1)
    )


def get_latest_records(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per key, with the feed's columns plus ``landing_seq`` for later merges."""
    return _get_top_record_per_key(feed, deliveries, ["landing_seq"]).select(
        *feed.columns, "landing_seq"
    )


def deduplicate_by_key(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Keep one delivery per key, chosen deterministically by its values, for input that may lack arrival metadata.

    With ``dropDuplicates``, a retried task could pick a row from a different partition than its first attempt did,
    and a partitioned write would then lose or duplicate the key.
    """
    return _get_top_record_per_key(feed, deliveries, feed.value_columns).select(
        *feed.columns
    )


def sample_latest_records(feed: Feed, deliveries: DataFrame, limit: int) -> DataFrame:
    """Run ``get_latest_records`` for up to ``limit`` arbitrary keys.

    The first rows usually contain enough distinct keys, and only the sampled keys' deliveries are ranked.
    """
    keys = filter_keyed_deliveries(feed, deliveries).select(feed.key)
    sampled_keys = keys.limit(limit * _ROWS_PER_SAMPLED_KEY).distinct().take(limit)
    if len(sampled_keys) < limit:
        sampled_keys = keys.distinct().take(limit)
    return get_latest_records(
        feed, deliveries.where(col(feed.key).isin([key for (key,) in sampled_keys]))
    )
