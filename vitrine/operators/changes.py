"""What differs between two states of a keyed table, as rows of (key, ``before``, ``after``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, stack, struct, when

from vitrine.operators.frames import stacked


def _packed(rows: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    return rows.select(
        key, struct(*(column for column in columns if column != key)).alias(name)
    )


def newer_deliveries(stored: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """The changes that merge curated deliveries into stored rows; an older or repeated delivery makes none."""
    before = _packed(stored, key, stored.columns, "before")
    after = _packed(latest, key, stored.columns, "after")
    is_newer = isnull("before.landing_seq") | (
        col("after.landing_seq") > col("before.landing_seq")
    )
    return (
        after.join(before, key, "left").where(is_newer).select(key, "before", "after")
    )


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The changes that turn ``old`` into ``new``, comparing the columns of ``old``."""
    paired = _packed(old, key, old.columns, "before").join(
        _packed(new, key, old.columns, "after"), key, "full"
    )
    return paired.where(~col("before").eqNullSafe(col("after")))


def _merge_kind() -> Column:
    same_values = col("before").dropFields("landing_seq") == col("after").dropFields(
        "landing_seq"
    )
    return (
        when(isnull("before"), "inserted")
        .when(same_values, "unchanged")
        .otherwise("updated")
    )


def marked_rows(merged: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """A merged table with each row's ``change_kind``: inserted, updated or unchanged."""
    kinds = changes.select(key, _merge_kind().alias("change_kind"))
    return (
        merged.drop("landing_seq")
        .join(kinds, key, "left")
        .fillna({"change_kind": "unchanged"})
    )


def partition_moves(
    merged: DataFrame, changes: DataFrame, partition_by: str
) -> DataFrame:
    """The rows of a merged table counted by ``change_kind``, ``old_partition`` and ``new_partition``.

    No join is needed: every row first counts as unchanged, and each change moves one count to where it belongs.
    """

    def tally(
        rows: DataFrame, kind: Column, old: str, new: str, weight: int
    ) -> DataFrame:
        return rows.select(kind, old, new, lit(weight)).toDF(
            "change_kind", "old_partition", "new_partition", "n"
        )

    unchanged = lit("unchanged")
    old = f"before.{partition_by}"
    new = f"after.{partition_by}"
    return (
        stacked(
            tally(merged, unchanged, partition_by, partition_by, 1),
            tally(changes, unchanged, new, new, -1),
            tally(changes, _merge_kind(), old, new, 1),
        )
        .groupBy("change_kind", "old_partition", "new_partition")
        .agg(F.sum("n").alias("n_rows"))
        .where(col("n_rows") > 0)
    )


def audience_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Who entered or left the active-customer product, or has another state or last purchase in it."""
    changes = differences(
        old.select("customer_id", "customer_state", "ultima_compra"), new, "customer_id"
    )
    kind = (
        when(isnull("before"), "entered")
        .when(isnull("after"), "left")
        .otherwise("changed")
    )
    return changes.select(
        "customer_id",
        kind.alias("change_kind"),
        col("before.customer_state").alias("old_state"),
        col("after.customer_state").alias("new_state"),
        col("before.ultima_compra").alias("old_ultima_compra"),
        col("after.ultima_compra").alias("new_ultima_compra"),
    )


def signed_rows(changes: DataFrame, key: str) -> DataFrame:
    """Each change as its old row with the ``sign`` -1, if it had one, and its new row with 1."""
    sides = stack(lit(2), "before", lit(-1), "after", lit(1)).alias("side", "sign")
    return (
        changes.select(key, sides)
        .where(isnotnull("side"))
        .select(key, "side.*", "sign")
    )


def net_rows(signed: DataFrame, *columns: str) -> DataFrame:
    """The distinct values of these columns whose signs do not cancel out."""
    return (
        signed.groupBy(*columns)
        .agg(F.sum("sign").alias("net"))
        .where("net > 0")
        .drop("net")
    )


def moved_state_counts(signed: DataFrame, *earlier_counts: DataFrame) -> DataFrame:
    """Customers per state after some customers arrived or moved, without counting the others again."""
    return (
        stacked(
            signed.select("customer_state", col("sign").alias("total_clientes")),
            *earlier_counts,
        )
        .groupBy("customer_state")
        .agg(F.sum("total_clientes").alias("total_clientes"))
        .where(col("total_clientes") > 0)
    )
