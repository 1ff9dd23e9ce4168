"""Common consumer queries on the two products. Every sort breaks ties, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc, desc_nulls_last

from vitrine.operators.frames import rank_rows, sum_or_zero
from vitrine.operators.products import count_by_state

AUDIENCE_COLUMNS = [
    "customer_id",
    "customer_unique_id",
    "customer_state",
    "ultima_compra",
    "dias_desde_ultima_compra",
]


def newest_first() -> list[Column]:
    return [desc("ultima_compra"), asc("customer_id")]


def rank_states(
    per_state: DataFrame, by: str = "total_clientes", limit: int | None = None
) -> DataFrame:
    """Rank a table with one row per state in descending order of the ``by`` column."""
    return rank_rows(per_state, [desc(by), asc_nulls_last("customer_state")], limit)


def national_total(by_state: DataFrame) -> DataFrame:
    return by_state.agg(sum_or_zero("total_clientes").alias("total_geral"))


def active_total(active: DataFrame) -> DataFrame:
    return active.agg(count("*").alias("total_clientes_ativos"))


def count_active_per_snapshot(active: DataFrame) -> DataFrame:
    """Count rows per snapshot date. More than one date means that product versions were mixed."""
    return active.groupBy("data_referencia").agg(count("*").alias("total_ativos"))


def count_active_per_state(active: DataFrame) -> DataFrame:
    return rank_states(count_by_state(active, "total_ativos"), "total_ativos")


def most_recently_active(active: DataFrame, limit: int = 100) -> DataFrame:
    return rank_rows(
        active, [asc("dias_desde_ultima_compra"), asc("customer_id")], limit
    )


def select_audience(
    active: DataFrame, state: str | None = None, max_days: int | None = None
) -> DataFrame:
    """Select active customers for a campaign, optionally filtered by state and recency, latest purchase first."""
    if state is not None:
        active = active.where(col("customer_state") == state)
    if max_days is not None:
        active = active.where(col("dias_desde_ultima_compra") <= max_days)
    return active.select(*AUDIENCE_COLUMNS).orderBy(*newest_first())


def compare_registered_and_active(by_state: DataFrame, active: DataFrame) -> DataFrame:
    """Compare registered and active customer counts, aggregating to one row per state before the join."""
    joined = by_state.select("customer_state", "total_clientes").join(
        count_by_state(active, "clientes_ativos"), "customer_state", "left"
    )
    return rank_states(joined.fillna({"clientes_ativos": 0}))


def preview(
    product: DataFrame, order_by: str = "customer_state", limit: int = 100
) -> DataFrame:
    """Return the top rows of any product by ``order_by`` descending, using the remaining columns as tiebreakers."""
    tiebreakers = [asc_nulls_last(name) for name in product.columns if name != order_by]
    return rank_rows(product, [desc_nulls_last(order_by), *tiebreakers], limit)
