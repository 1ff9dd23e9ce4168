"""Incrementally maintain the two data products as records arrive and the date advances.

Each batch is first appended to a changelog holding only the required columns. The product then applies the new entries
and records the last applied batch. The next run recovers from a failure between the two steps, and a replayed batch
appends nothing.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, isnull
from pyspark.sql.streaming import StreamingQuery

from vitrine.defaults import WINDOW_DAYS
from vitrine.functions.utc import utc_date, utc_today
from vitrine.operators.changes import apply_state_count_deltas
from vitrine.operators.frames import union_by_name
from vitrine.operators.key_filter import build_bloom_filter
from vitrine.operators.products import (
    active_customers,
    in_window,
    recent_buyers,
    roll_forward_active_customers,
)
from vitrine.sources.deliveries import validate_batch_quotes
from vitrine.sources.feeds import CUSTOMERS, ORDERS, Feed
from vitrine.sources.keyed_tables import KeyedTable
from vitrine.sources.scratch import materialize_and_count, temp_scratch_folder
from vitrine.sources.tables import VersionedTable, TableVersion
from vitrine.streaming.ledger import Changelog
from vitrine.streaming.runner import StreamRun

Properties = Mapping[str, str]


class StreamingProduct(ABC):
    """A data product maintained from the changelog of a ``feed``. It is rebuilt whenever its ``settings`` change."""

    feed: Feed

    def __init__(
        self,
        state: VersionedTable,
        product: KeyedTable,
        settings: Properties | None = None,
    ) -> None:
        self.ledger = Changelog(state, self.feed)
        self.product = product
        self.settings = settings or {}
        self._writing = RLock()

    @abstractmethod
    def rebuild(self, properties: Properties) -> None:
        """Recompute and publish the product from the full changelog."""

    @abstractmethod
    def apply(
        self, version: TableVersion, entries_df: DataFrame, properties: Properties
    ) -> None:
        """Apply new changelog entries to the product's current ``version``."""

    def follow(self, stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Bring the product up to date, even if there is no new input, then start the stream."""
        self.catch_up()
        return run.start(stream_df, self._take_batch)

    def keep_up(self, query: StreamingQuery, interval_seconds: float = 60) -> None:
        """Block until the query terminates, refreshing the product periodically even when no data arrives."""
        while not query.awaitTermination(interval_seconds):
            self.catch_up()

    def catch_up(self) -> None:
        with self._writing:
            if self.ledger.last_batch():
                self._update()
                self.ledger.compact_if_due()
                self.ledger.table.expire_own_writes()
                self.product.expire_own_writes()

    def _take_batch(self, batch_df: DataFrame) -> None:
        # Spark's default INT96 timestamps have no statistics, which would prevent changelog reads from skipping old data.
        # Each batch uses the stream's cloned session, so the caller's configuration is unaffected.
        batch_df.sparkSession.conf.set(
            "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        with self._writing:
            self.ledger.enter(validate_batch_quotes(batch_df))
            self.catch_up()

    def _update(self) -> None:
        properties = {**self.settings, "ledger_batch": str(self.ledger.last_batch())}
        version = self.product.current()
        if not (
            version
            and version.has_properties(self.settings)
            and "ledger_batch" in version.properties
        ):
            self.rebuild(properties)
        elif version.has_properties(properties):
            self.product.register(version)
        else:
            self.apply(
                version,
                self.ledger.entries_after(int(version.properties["ledger_batch"])),
                properties,
            )


class StreamingCustomersByState(StreamingProduct):
    """Customer counts by state. A new customer increments a count; a change of state also decrements the old one."""

    feed = CUSTOMERS.narrowed("customer_state")

    def rebuild(self, properties: Properties) -> None:
        self.product.publish(
            apply_state_count_deltas(self.ledger.table.read()), properties=properties
        )

    def apply(
        self, version: TableVersion, entries_df: DataFrame, properties: Properties
    ) -> None:
        self.product.publish(
            apply_state_count_deltas(entries_df, self.product.read(version)),
            properties=properties,
        )


def _get_snapshot_date(version: TableVersion) -> date:
    return date.fromisoformat(version.properties["data_referencia"])


class StreamingActiveCustomers(StreamingProduct):
    """Active customers as of the ``clock`` date, built from streamed orders and a customer snapshot taken at startup.

    Only customers with a purchase inserted or retracted in the window are recomputed, using all their purchases in that
    window, so a corrected order can move a last purchase earlier or remove a customer. When the date advances, customers
    who age out are recorded in ``lapses`` under their lapse date, and the remaining rows roll forward to the new date.
    """

    feed = ORDERS.narrowed("customer_id", "order_purchase_timestamp")

    def __init__(
        self,
        state: VersionedTable,
        product: KeyedTable,
        customers: VersionedTable,
        lapses: VersionedTable,
        clock: Callable[[], date] = utc_today,
        window_days: int = WINDOW_DAYS,
    ) -> None:
        version = customers.published()
        super().__init__(
            state,
            product,
            {
                "dias_atividade": str(window_days),
                "customers_version": str(version.number),
            },
        )
        self.customers = customers.read(version)
        self.lapses = lapses
        self.clock = clock
        self.window_days = window_days

    def active_on(
        self,
        snapshot_date: date,
        customer_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Compute the active customers that pass ``customer_filter``. Purchases before the window are not read."""
        purchases_df = self.ledger.current(
            "customer_id", "order_purchase_timestamp", pick=customer_filter
        )
        return active_customers(
            customer_filter(self.customers),
            purchases_df,
            snapshot_date,
            self.window_days,
        )

    def rebuild(self, properties: Properties) -> None:
        version = self.product.current()
        snapshot_date = _get_snapshot_date(version) if version else self.clock()
        self._publish(self.active_on(snapshot_date), snapshot_date, properties)

    def apply(
        self, version: TableVersion, entries_df: DataFrame, properties: Properties
    ) -> None:
        key_filter = build_bloom_filter(
            recent_buyers(entries_df, _get_snapshot_date(version), self.window_days),
            "customer_id",
        )
        old_df = key_filter(self.product.locate(version, "customer_id"))
        new_df = self.active_on(_get_snapshot_date(version), key_filter)
        is_insert = isnull("folder")
        with temp_scratch_folder(self.product.spark) as folder:
            # Materialize in one query so the Bloom filter is built once for the product, changelog and customer scans.
            changes_df, n_inserts = materialize_and_count(
                union_by_name(old_df, new_df), is_insert, folder
            )
            deletes_df = changes_df.where(~is_insert)
            inserts_df = changes_df.where(is_insert).drop("folder")
            self.product.merge(
                version,
                "customer_id",
                deletes_df,
                inserts_df,
                properties,
                n_incoming=n_inserts,
            )

    def _publish(
        self, active_df: DataFrame, snapshot_date: date, properties: Properties
    ) -> None:
        snapshot_properties = {
            **properties,
            "data_referencia": snapshot_date.isoformat(),
        }
        self.product.publish(
            active_df, "customer_state", chunked=True, properties=snapshot_properties
        )

    def _update(self) -> None:
        super()._update()
        version = self.product.published()
        today = self.clock()
        if today > _get_snapshot_date(version):
            active_df = self.product.read(version)
            self._record_lapses(active_df, _get_snapshot_date(version), today)
            self._publish(
                roll_forward_active_customers(active_df, today, self.window_days),
                today,
                version.properties,
            )
        elif today < _get_snapshot_date(version):
            # An earlier date can reactivate customers who are now only in the changelog, so recompute from it.
            self._publish(self.active_on(today), today, version.properties)

    def _record_lapses(
        self, active_df: DataFrame, snapshot_date: date, today: date
    ) -> None:
        """Overwrite the lapse partitions after ``snapshot_date`` through ``today``, so that reruns are idempotent."""
        lapsed_df = active_df.where(
            ~in_window(col("ultima_compra"), today, self.window_days)
        )
        lapsed_on = date_add(utc_date("ultima_compra"), self.window_days + 1).alias(
            "lapsed_on"
        )
        output_df = lapsed_df.select(
            "customer_id",
            "customer_unique_id",
            "customer_state",
            "ultima_compra",
            lapsed_on,
        )
        partition_dates = [
            today - timedelta(days) for days in range((today - snapshot_date).days)
        ]
        self.lapses.replace_partitions(output_df, "lapsed_on", partition_dates)
