"""Build the read API's responses from the data products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from vitrine.functions.states import STATE_CODES, require_state_code
from vitrine.functions.utc import format_utc_timestamp
from vitrine.operators.frames import rank_rows, rank_within_groups
from vitrine.operators.reads import AUDIENCE_COLUMNS, newest_first, rank_states

# Maximum number of active customers in an API response.
RESPONSE_LIMIT = 1000

_KEEP_NULLS = {"ignoreNullFields": "false"}


def build_states_response(by_state: DataFrame) -> DataFrame:
    """Return customer counts per state, largest first. Totals stay numeric to avoid lexicographic sorting."""
    return rank_states(by_state).withColumn(
        "data_referencia", col("data_referencia").cast("string")
    )


def format_active_records(active: DataFrame) -> DataFrame:
    """Format active customers for the API: drop the snapshot date and convert the purchase timestamp to a string."""
    return active.drop("data_referencia").withColumn(
        "ultima_compra", format_utc_timestamp("ultima_compra")
    )


def build_active_response(
    active: DataFrame, state: str | None = None, limit: int = RESPONSE_LIMIT
) -> DataFrame:
    """Return the most recent buyers, optionally for one ``state``. Raises ``InvalidStateError`` if it is invalid."""
    if state is not None:
        active = active.where(col("customer_state") == require_state_code(state))
    return format_active_records(rank_rows(active, newest_first(), limit))


def build_active_responses_by_state(
    active: DataFrame, limit: int = RESPONSE_LIMIT
) -> DataFrame:
    """Return the most recent buyers for each valid state code."""
    valid_state_customers = active.where(
        col("customer_state").isin(*STATE_CODES)
    ).select(*AUDIENCE_COLUMNS)
    ranked = rank_within_groups(
        valid_state_customers, "customer_state", newest_first(), limit
    )
    return ranked.select("customer_state", *ranked.drop("customer_state").columns)


def to_json_lines(records: DataFrame) -> DataFrame:
    """Serialize each row to a single-line JSON object in ``body``, preserving null fields."""
    return records.select(to_json(struct(*records.columns), _KEEP_NULLS).alias("body"))


def to_json_array(response: DataFrame) -> DataFrame:
    """Serialize a ranked response to a single JSON array in ``body``.

    Responses are small enough to collect: one row per state, or at most ``RESPONSE_LIMIT`` rows.
    """
    record = struct(*response.drop("rank_no").columns).alias("record")
    sorted_records = sort_array(collect_list(struct("rank_no", record)))
    return response.agg(to_json(sorted_records["record"], _KEEP_NULLS).alias("body"))


def from_json_array(bodies: DataFrame, schema: StructType) -> DataFrame:
    """Parse response bodies into ranked rows with ``schema``, as a client would. The inverse of ``to_json_array``."""
    record_schema = StructType([field for field in schema if field.name != "rank_no"])
    elements = bodies.select(posexplode(from_json("body", ArrayType(record_schema))))
    return elements.select((col("pos") + 1).alias("rank_no"), "col.*")
