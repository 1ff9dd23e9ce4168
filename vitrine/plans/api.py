"""Plans for read API responses and request log reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from vitrine.defaults import SNAPSHOT_DATE
from vitrine.functions.states import STATE_CODES
from vitrine.jobs import export
from vitrine.operators import estimates, requests
from vitrine.plans.reading import RANK_BY_SIZE, rank_sql
from vitrine.plans.shop import WITH_SHOP, ShopViews
from vitrine.sources.inputs import read_input
from vitrine.sources.warehouse import Warehouse, resolve_warehouse

REQUESTS_CTE = rf"""
requests AS (
    SELECT DISTINCT * REPLACE (requested_at AT TIME ZONE 'UTC' AS requested_at),
           upper(regexp_replace(estado, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS cleaned,
           CASE WHEN cleaned IN {STATE_CODES} THEN cleaned END AS state_filter
    FROM api_requests
)"""

_WITH_RECORDS = f"""{WITH_SHOP},
records AS (
    SELECT * EXCLUDE (data_referencia) REPLACE (strftime(ultima_compra, '%Y-%m-%d %H:%M:%S') AS ultima_compra)
    FROM active
)"""


def serve_states(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the customers-by-state response as a JSON array and return its elements."""
    target = resolve_warehouse(spark, warehouse).table("states_answer")
    return export.write_states_response(
        ShopViews(spark, data_dir, snapshot_date).by_state, target
    )


SERVE_STATES_SQL = f"""{WITH_SHOP}
SELECT {RANK_BY_SIZE}, * REPLACE (data_referencia::VARCHAR AS data_referencia) FROM by_state
"""


def serve_active(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    estado: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the active-customer response, optionally filtered by state, as a JSON array and return its elements."""
    target = resolve_warehouse(spark, warehouse).table("active_answer")
    return export.write_active_response(
        ShopViews(spark, data_dir, snapshot_date).active, target, estado
    )


SERVE_ACTIVE_SQL = f"""{_WITH_RECORDS}
SELECT {rank_sql("active.ultima_compra DESC, customer_id")}, records.*
FROM records JOIN active USING (customer_id) QUALIFY rank_no <= 1000
"""


def serve_active_by_state(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the active-customer response for each of the 27 states, partitioned by state."""
    target = resolve_warehouse(spark, warehouse).table("active_answers_by_state")
    return target.read(
        export.write_responses_by_state(
            ShopViews(spark, data_dir, snapshot_date).active, target
        )
    )


SERVE_ACTIVE_BY_STATE_SQL = f"""{WITH_SHOP}
SELECT customer_state,
       (row_number() OVER (PARTITION BY customer_state ORDER BY ultima_compra DESC, customer_id))::INT AS rank_no,
       customer_id, customer_unique_id, ultima_compra, dias_desde_ultima_compra
FROM active WHERE customer_state IN {STATE_CODES} QUALIFY rank_no <= 1000
"""


def export_active_json(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Export the full active-customer product as JSON Lines and return each customer's JSON record."""
    target = resolve_warehouse(spark, warehouse).table("active_records")
    json_lines = target.read(
        export.export_active_records(
            ShopViews(spark, data_dir, snapshot_date).active, target
        )
    )
    return json_lines.select(
        get_json_object("body", "$.customer_id").alias("customer_id"), "body"
    )


EXPORT_ACTIVE_JSON_SQL = f"{_WITH_RECORDS} SELECT customer_id, to_json(records)::VARCHAR AS body FROM records"


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the state parameter of each logged request to the active-customer endpoint."""
    return requests.validated_requests(read_input(spark, data_dir, "api_requests"))


VALIDATE_REQUESTS_SQL = f"""WITH {REQUESTS_CTE}
SELECT request_id, CASE WHEN estado IS NULL OR state_filter IS NOT NULL THEN 200 ELSE 400 END AS status, state_filter,
       CASE WHEN status = 400 THEN estado END AS rejected_value
FROM requests WHERE request_path = '/clientes/ativos'
"""


def simulate_responses(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Simulate the response status and row count of each logged request against the day's product snapshots."""
    shop = ShopViews(spark, data_dir, snapshot_date)
    return requests.resolve_requests(
        read_input(spark, data_dir, "api_requests"), shop.by_state, shop.active
    )


SIMULATE_RESPONSES_SQL = f"""{WITH_SHOP}, {REQUESTS_CTE}
SELECT request_id,
       CASE WHEN request_path NOT IN ('/clientes/por-estado', '/clientes/ativos') THEN 404
            WHEN caller IS NULL THEN 403
            WHEN request_path = '/clientes/por-estado' OR estado IS NULL OR state_filter IS NOT NULL THEN 200
            ELSE 400 END AS status,
       CASE WHEN status <> 200 THEN NULL
            WHEN request_path = '/clientes/por-estado' THEN (SELECT count(*) FROM by_state)
            WHEN estado IS NULL THEN least((SELECT count(*) FROM active), 1000)
            ELSE least((SELECT count(*) FROM active WHERE customer_state = state_filter), 1000) END AS n_rows
FROM requests
"""


def check_latency_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count latency SLO breaches and query timeouts per endpoint and day."""
    return requests.count_latency_breaches(read_input(spark, data_dir, "api_requests"))


CHECK_LATENCY_SLO_SQL = f"""WITH {REQUESTS_CTE}
SELECT requested_at::DATE AS request_date, request_path, count(*) AS n_requests, count(latency_ms) AS n_timed,
       count(*) FILTER (latency_ms >= 5000) AS n_slow, count(*) FILTER (latency_ms >= 28000) AS n_timed_out,
       avg((latency_ms < 5000)::INT) AS goal_share
FROM requests WHERE request_path IN ('/clientes/por-estado', '/clientes/ativos') GROUP BY 1, 2
"""


def rate_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the one-second windows in which a caller exceeded the usage plan's rate limit."""
    return requests.find_rate_limit_breaches(
        read_input(spark, data_dir, "api_requests")
    )


FIND_RATE_LIMIT_BREACHES_SQL = f"""WITH {REQUESTS_CTE}
SELECT caller, date_trunc('second', requested_at) AS second_start, count(*) AS n_requests, count(*) > 100 AS over_burst
FROM requests WHERE caller IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 50
"""


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per caller and endpoint."""
    return estimates.estimate_latency_quantiles(
        read_input(spark, data_dir, "api_requests")
    )
