"""Export read API responses as static files that a web tier can serve unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.operators import serving
from vitrine.sources.tables import VersionedTable, TableVersion


def _export_json_array(response: DataFrame, target: VersionedTable) -> DataFrame:
    version = target.publish(serving.to_json_array(response), file_format="text")
    return serving.from_json_array(target.read(version), response.schema)


def write_states_response(
    customers_by_state: DataFrame, target: VersionedTable
) -> DataFrame:
    """Write customer counts per state as one JSON array in descending order, and return its elements as rows."""
    return _export_json_array(serving.build_states_response(customers_by_state), target)


def write_active_response(
    active_customers: DataFrame, target: VersionedTable, estado: str | None = None
) -> DataFrame:
    """Write the most recent buyers as one JSON array, and return its elements as rows.

    An invalid ``estado`` raises ``InvalidStateError`` before any data is read.
    """
    return _export_json_array(
        serving.build_active_response(active_customers, estado), target
    )


def write_responses_by_state(
    active_customers: DataFrame, target: VersionedTable
) -> TableVersion:
    """Write each state's filtered response to its own partition so it can be fetched independently."""
    return target.publish(
        serving.build_active_responses_by_state(active_customers), "customer_state"
    )


def export_active_records(
    active_customers: DataFrame, target: VersionedTable
) -> TableVersion:
    """Export all active customers as JSON Lines using the API response schema."""
    return target.publish(
        serving.to_json_lines(serving.format_active_records(active_customers)),
        file_format="text",
    )
