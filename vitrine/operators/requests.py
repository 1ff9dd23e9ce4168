"""Analyze the read API's request log: responses, latency and rate limit breaches.

The log may contain duplicate requests. Rows are projected and filtered before deduplication, and the
shuffle key includes the request ID, so a high-volume caller or path causes no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from vitrine.functions.states import STATE_CODES, state_code
from vitrine.functions.utc import utc_date, utc_floor
from vitrine.operators.frames import union_by_name
from vitrine.operators.serving import RESPONSE_LIMIT

# API endpoints, latency SLO, query timeout and usage plan rate limits.
ACTIVE_PATH = "/clientes/ativos"
STATES_PATH = "/clientes/por-estado"
LATENCY_SLO_MS = 5_000
QUERY_LIMIT_MS = 28_000
RATE_PER_SECOND = 50
BURST_PER_SECOND = 100


def is_endpoint() -> Column:
    return col("request_path").isin(ACTIVE_PATH, STATES_PATH)


def with_validation(requests: DataFrame) -> DataFrame:
    """Filter a batch or stream to active-customer requests and add validation results for ``estado``."""
    is_rejected = isnotnull("estado") & isnull("state_filter")
    return (
        requests.where(col("request_path") == ACTIVE_PATH)
        .withColumn("state_filter", state_code("estado"))
        .withColumn("status", when(is_rejected, 400).otherwise(200))
        .withColumn("rejected_value", when(is_rejected, col("estado")))
    )


def validated_requests(requests: DataFrame) -> DataFrame:
    return (
        with_validation(requests)
        .select("request_id", "status", "state_filter", "rejected_value")
        .distinct()
    )


def _response_row_counts(by_state: DataFrame, active: DataFrame) -> DataFrame:
    """Count the rows in each possible response, keyed by endpoint or state code (at most 29 keys)."""
    state = col("customer_state")
    query_keys = when(
        state.isin(*STATE_CODES), array(lit(ACTIVE_PATH), state)
    ).otherwise(lit([ACTIVE_PATH]))
    return union_by_name(
        by_state.agg(lit(STATES_PATH).alias("question"), count("*").alias("n_rows")),
        active.select(explode(query_keys).alias("question"))
        .groupBy("question")
        .agg(least(count("*"), lit(RESPONSE_LIMIT)).alias("n_rows")),
    )


def resolve_requests(
    requests: DataFrame, by_state: DataFrame, active: DataFrame
) -> DataFrame:
    """Compute each request's HTTP status and response row count from the given products."""
    path = col("request_path")
    query_key = when((path == STATES_PATH) | isnull("estado"), path).otherwise(
        state_code("estado")
    )
    status = (
        when(~is_endpoint(), 404)
        .when(isnull("caller"), 403)
        .when(isnull("question"), 400)
        .otherwise(200)
    )
    keyed_requests = requests.withColumn("question", query_key).select(
        "request_id", "question", status.alias("status")
    )
    return (
        keyed_requests.distinct()
        .join(broadcast(_response_row_counts(by_state, active)), "question", "left")
        .select(
            "request_id",
            "status",
            when(col("status") == 200, zeroifnull("n_rows")).alias("n_rows"),
        )
    )


def count_latency_breaches(requests: DataFrame) -> DataFrame:
    """Count requests that breached the latency SLO or hit the query timeout, per day and endpoint."""
    latency = col("latency_ms")
    return (
        requests.where(is_endpoint())
        .select(
            "request_id",
            utc_date("requested_at").alias("request_date"),
            "request_path",
            latency,
        )
        .distinct()
        .groupBy("request_date", "request_path")
        .agg(
            count("*").alias("n_requests"),
            count(latency).alias("n_timed"),
            count_if(latency >= LATENCY_SLO_MS).alias("n_slow"),
            count_if(latency >= QUERY_LIMIT_MS).alias("n_timed_out"),
        )
        .withColumn("goal_share", try_divide(col("n_timed") - col("n_slow"), "n_timed"))
    )


def find_rate_limit_breaches(
    requests: DataFrame,
    rate_limit: int = RATE_PER_SECOND,
    burst_limit: int = BURST_PER_SECOND,
) -> DataFrame:
    """Find the one-second tumbling windows in which a caller sent more than ``rate_limit`` requests."""
    return (
        requests.where(isnotnull("caller"))
        .groupBy("caller", utc_floor("requested_at", 1).alias("second_start"))
        .agg(count_distinct("request_id").alias("n_requests"))
        .where(col("n_requests") > rate_limit)
        .withColumn("over_burst", col("n_requests") > burst_limit)
    )
