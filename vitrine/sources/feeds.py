"""Schemas and curation settings for the shop's two source feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Feed:
    """A source feed definition. ``name`` identifies both its landing zone folder and its curated table.

    ``cluster_by`` is the timestamp column that queries on the curated table filter by.
    """

    name: str
    key: str
    partition_by: str | None
    not_null: tuple[str, ...]
    text_columns: tuple[str, ...]
    time_columns: tuple[str, ...] = ()
    cluster_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [*self.text_columns, *self.time_columns]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name != self.key]

    @property
    def schema(self) -> StructType:
        """The schema of the declared columns."""
        return StructType(
            [StructField(name, StringType()) for name in self.text_columns]
            + [StructField(name, TimestampType()) for name in self.time_columns]
        )

    @property
    def stamped_schema(self) -> StructType:
        """The declared schema plus arrival metadata. For a given key, a higher ``landing_seq`` is more recent."""
        return self.schema.add("landed_at", TimestampType()).add(
            "landing_seq", LongType()
        )

    def narrowed(self, *columns: str) -> Feed:
        """Return an unpartitioned copy of the feed, projected to its key and ``columns``."""

        def prune_columns(names: tuple[str, ...]) -> tuple[str, ...]:
            return tuple(name for name in names if name in (self.key, *columns))

        column_groups = map(
            prune_columns, (self.not_null, self.text_columns, self.time_columns)
        )
        return Feed(
            self.name,
            self.key,
            None,
            *column_groups,
            self.cluster_by if self.cluster_by in columns else None,
        )


CUSTOMERS = Feed(
    name="customers",
    key="customer_id",
    partition_by="customer_state",
    not_null=("customer_id", "customer_unique_id", "customer_state"),
    text_columns=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
)

ORDERS = Feed(
    name="orders",
    key="order_id",
    partition_by="order_status",
    not_null=("order_id", "customer_id"),
    text_columns=("order_id", "customer_id", "order_status"),
    time_columns=(
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    cluster_by="order_purchase_timestamp",
)

FEEDS = (CUSTOMERS, ORDERS)
