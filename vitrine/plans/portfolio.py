"""Plans for monitoring the contracts, SLAs and lineage of catalog products across all domains."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitrine.contracts import records, rules
from vitrine.defaults import SNAPSHOT_DATE
from vitrine.operators import lineage, scorecard, sla
from vitrine.plans.governance import WITH_EVENTS
from vitrine.plans.shop import TODAY
from vitrine.sources.inputs import read_input, read_inputs
from vitrine.sources.warehouse import Warehouse, resolve_warehouse

log = logging.getLogger(__name__)

_WITH_CONTRACTS = """
WITH contracts AS (
    SELECT product, try_cast(contract_json AS JSON) AS doc,
           coalesce(try_cast(doc -> 'required' AS VARCHAR[]), []) AS required,
           (doc -> 'additionalProperties')::VARCHAR IS DISTINCT FROM 'false' AS allows_extra
    FROM data_products WHERE json_type(try_cast(contract_json AS JSON)) = 'OBJECT'
),
rules AS (
    SELECT product, f.key AS field_name, f.value ->> 'type' AS field_type, f.value ->> 'pattern' AS pattern,
           f.value ->> 'format' AS format, try_cast(f.value ->> 'minimum' AS BIGINT) AS minimum,
           try_cast(f.value ->> 'maximum' AS BIGINT) AS maximum, f.value ->> 'const' AS const_value,
           list_contains(required, f.key) AS is_required, allows_extra
    FROM contracts, json_each(doc -> 'properties') f WHERE json_type(doc -> 'properties') = 'OBJECT'
),
records AS (SELECT DISTINCT *, try_cast(payload AS JSON) AS doc FROM product_records),
fields AS (
    SELECT record_id, product, published_at AT TIME ZONE 'UTC' AS published_at, f.key AS field_name,
           f.value ->> '$' AS text,
           CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                       WHEN 'DOUBLE' THEN 'number' ELSE lower(f.type) END AS found_type
    FROM records, json_each(doc) f WHERE json_type(doc) = 'OBJECT' AND f.type <> 'NULL'
)"""

_WITH_UPSTREAM = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT product, string_split(source, '.')[-1] AS upstream_table
    FROM (SELECT product, unnest(source_tables) AS source FROM data_products) WHERE source IS NOT NULL
),
walks AS (
    SELECT *, 1 AS depth FROM edges
    UNION
    SELECT w.product, e.upstream_table, depth + 1 FROM walks w JOIN edges e ON e.product = w.upstream_table
    WHERE depth < (SELECT count(*) FROM data_products)
),
upstream AS (SELECT product, upstream_table, min(depth) AS depth FROM walks GROUP BY 1, 2)"""


def parse_contract_rules(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse each product's contract into field rules and record invalid contracts in ``contract_problems``."""
    catalog = read_input(spark, data_dir, "data_products")
    problems_table = resolve_warehouse(spark, warehouse).table("contract_problems")
    if n_problems := problems_table.publish(rules.contract_problems(catalog)).metrics[
        "rows"
    ]:
        log.warning(
            "%d contracts cannot be used, see %s",
            n_problems,
            problems_table.catalog_name,
        )
    return rules.field_rules(catalog)


PARSE_CONTRACT_RULES_SQL = f"{_WITH_CONTRACTS} SELECT * FROM rules"


def validate_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the published rows of all products against their contracts, and store the violations."""
    violations = records.record_violations(
        *read_inputs(spark, data_dir, "product_records", "data_products")
    )
    return resolve_warehouse(spark, warehouse).store("record_violations", violations)


VALIDATE_RECORDS_SQL = rf"""{_WITH_CONTRACTS},
typed AS (SELECT * FROM fields JOIN rules USING (product, field_name) WHERE coalesce(found_type = field_type, true))
SELECT record_id, product, '' AS field_name, 'json' AS rule_name
FROM records SEMI JOIN contracts USING (product) WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
UNION SELECT record_id, product, field_name, 'required'
FROM (SELECT record_id, product, unnest(required) AS field_name
      FROM records JOIN contracts USING (product) WHERE json_type(records.doc) = 'OBJECT')
ANTI JOIN fields USING (record_id, field_name)
UNION SELECT record_id, product, field_name, 'additionalProperties'
FROM fields JOIN contracts USING (product) ANTI JOIN rules USING (product, field_name) WHERE NOT allows_extra
UNION SELECT record_id, product, field_name, 'type'
FROM fields JOIN rules USING (product, field_name) WHERE found_type <> field_type
UNION SELECT record_id, product, field_name, 'pattern' FROM typed WHERE NOT regexp_matches(text, pattern)
UNION SELECT record_id, product, field_name, 'minimum' FROM typed WHERE try_cast(text AS HUGEINT) < minimum
UNION SELECT record_id, product, field_name, 'maximum' FROM typed WHERE try_cast(text AS HUGEINT) > maximum
UNION SELECT record_id, product, field_name, 'const' FROM typed WHERE text <> const_value
UNION SELECT record_id, product, field_name, 'format' FROM typed
WHERE format IN ('date', 'date-time') AND NOT (
    regexp_full_match(text[:10], '\d{{4}}-\d\d-\d\d')
    AND try_cast(text[:10] AS DATE)::VARCHAR IS NOT DISTINCT FROM text[:10]
    AND regexp_full_match(text[11:], if(format = 'date', '',
        '(?i)T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')))
"""


def detect_schema_drift(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect and store schema drift between published records and their contracts, without updating the contracts."""
    drift = records.schema_drift(
        *read_inputs(spark, data_dir, "product_records", "data_products")
    )
    return resolve_warehouse(spark, warehouse).store("schema_drift", drift)


DETECT_SCHEMA_DRIFT_SQL = f"""{_WITH_CONTRACTS}
SELECT product, field_name, found_type, field_type AS declared_type, count(DISTINCT record_id) AS n_records,
       min(published_at) AS first_seen, max(published_at) AS last_seen
FROM fields LEFT JOIN rules USING (product, field_name) WHERE found_type IS DISTINCT FROM field_type GROUP BY 1, 2, 3, 4
"""


def compute_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate of each declared field per product."""
    return records.field_completeness(
        *read_inputs(spark, data_dir, "product_records", "data_products")
    )


COMPUTE_FIELD_COMPLETENESS_SQL = f"""{_WITH_CONTRACTS}
SELECT *, n_filled / nullif(n_records, 0) AS filled_share FROM (
    SELECT product, field_name, is_required,
           (SELECT count(*) FROM records WHERE product = r.product AND json_type(doc) = 'OBJECT') AS n_records,
           (SELECT count(DISTINCT record_id) FROM fields WHERE product = r.product AND field_name = r.field_name
           ) AS n_filled
    FROM rules r
)
"""


def freshness(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the age in days of each product's latest snapshot."""
    return sla.compute_freshness(
        *read_inputs(spark, data_dir, "data_products", "product_records"), snapshot_date
    )


COMPUTE_FRESHNESS_SQL = f"""
WITH newest AS (
    SELECT product, data_referencia AS latest_date, count(DISTINCT record_id) AS n
    FROM product_records WHERE data_referencia <= {TODAY} GROUP BY 1, 2
    QUALIFY latest_date = max(latest_date) OVER (PARTITION BY product)
)
SELECT product, latest_date, ({TODAY} - latest_date)::INT AS lag_days, coalesce(n, 0) AS n_latest,
       coalesce(lag_days = 0, false) AS in_sla
FROM data_products LEFT JOIN newest USING (product)
"""


def daily_compliance(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    days: int = 30,
) -> DataFrame:
    """Check whether each product's snapshot met its SLA deadline on each of the last ``days`` days."""
    catalog, product_records = read_inputs(
        spark, data_dir, "data_products", "product_records"
    )
    return sla.compute_daily_compliance(
        catalog, product_records, snapshot_date - timedelta(days - 1), snapshot_date
    )


COMPUTE_DAILY_COMPLIANCE_SQL = rf"""
WITH due AS (
    SELECT product, {TODAY} - unnest(range(30))::INT AS data_referencia,
           if(regexp_full_match(sla.deadline_utc, '([01]\d|2[0-3]):[0-5]\d'), sla.deadline_utc, '06:00') AS deadline
    FROM data_products
)
SELECT product, data_referencia, count(DISTINCT record_id) AS n_records,
       max(published_at) AT TIME ZONE 'UTC' AS completed_at,
       CASE WHEN n_records = 0 THEN 'missing' WHEN completed_at <= data_referencia + deadline::TIME THEN 'met'
            ELSE 'late' END AS sla_status
FROM due LEFT JOIN product_records USING (product, data_referencia) GROUP BY product, data_referencia, deadline
"""


def snapshot_volumes(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    days: int = 30,
) -> DataFrame:
    """Check the record count of each snapshot in the last ``days`` days against the median of preceding snapshots."""
    product_records = read_input(spark, data_dir, "product_records")
    return sla.check_snapshot_volumes(
        product_records, snapshot_date - timedelta(days - 1), snapshot_date
    )


_SNAPSHOTS_CTE = f"""
snapshots AS (
    SELECT product, data_referencia, count(DISTINCT record_id) AS n_records,
           max(published_at) AT TIME ZONE 'UTC' AS completed_at
    FROM product_records WHERE data_referencia BETWEEN {TODAY} - 29 AND {TODAY} GROUP BY 1, 2
)"""

CHECK_SNAPSHOT_VOLUMES_SQL = f"""
SELECT product, data_referencia, count(DISTINCT record_id) AS n_records,
       median(n_records) OVER earlier AS usual_records,
       coalesce(abs(n_records - usual_records) <= greatest(0.3 * usual_records, 4 * sqrt(usual_records)),
                true) AS passed
FROM product_records WHERE data_referencia <= {TODAY} GROUP BY 1, 2
WINDOW earlier AS (PARTITION BY product ORDER BY data_referencia ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY data_referencia > {TODAY} - 30
"""


def upstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's direct and transitive upstream tables."""
    return lineage.find_upstream_tables(read_input(spark, data_dir, "data_products"))


FIND_UPSTREAM_TABLES_SQL = f"""{_WITH_UPSTREAM}
SELECT *, upstream_table IN (SELECT product FROM data_products) AS is_product FROM upstream
"""


def stale_impact(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count the downstream products and readers affected by each product with no snapshot for ``snapshot_date``."""
    inputs = read_inputs(
        spark, data_dir, "data_products", "product_records", "access_log"
    )
    return lineage.compute_staleness_impact(*inputs, snapshot_date)


COMPUTE_STALENESS_IMPACT_SQL = f"""{_WITH_UPSTREAM},
stale AS (
    SELECT product FROM data_products EXCEPT SELECT product FROM product_records WHERE data_referencia = {TODAY}
),
affected AS (
    SELECT product, product AS table_name FROM stale
    UNION SELECT stale.product, upstream.product FROM stale JOIN upstream ON upstream_table = stale.product
)
SELECT product, count(DISTINCT table_name) FILTER (table_name <> product) AS n_downstream,
       count(DISTINCT event_id) AS n_reads, count(DISTINCT principal) AS n_readers
FROM affected LEFT JOIN (SELECT * FROM access_log WHERE permission = 'SELECT') USING (table_name) GROUP BY 1
"""


def premature_snapshots(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    days: int = 30,
) -> DataFrame:
    """Find snapshots in the last ``days`` days that completed before an upstream product's snapshot was ready."""
    catalog, product_records = read_inputs(
        spark, data_dir, "data_products", "product_records"
    )
    return lineage.find_premature_snapshots(
        catalog, product_records, snapshot_date - timedelta(days - 1), snapshot_date
    )


FIND_PREMATURE_SNAPSHOTS_SQL = f"""{_WITH_UPSTREAM}, {_SNAPSHOTS_CTE}
SELECT s.product, s.data_referencia, upstream_table, s.completed_at, u.completed_at AS upstream_completed_at
FROM snapshots s JOIN edges USING (product)
LEFT JOIN snapshots u ON u.product = upstream_table AND u.data_referencia = s.data_referencia
WHERE upstream_table IN (SELECT product FROM data_products) AND coalesce(u.completed_at > s.completed_at, true)
"""


def build_product_scorecard(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = SNAPSHOT_DATE,
    days: int = 30,
) -> DataFrame:
    """Summarize SLA compliance, contract violations and usage over the last ``days`` days, one row per product."""
    table_names = ("data_products", "product_records", "access_log", "access_grants")
    catalog, product_records, access_log, grants = read_inputs(
        spark, data_dir, *table_names
    )
    date_range = (snapshot_date - timedelta(days - 1), snapshot_date)
    compliance = sla.compute_daily_compliance(catalog, product_records, *date_range)
    violations = records.record_violations(
        product_records.where(col("data_referencia").between(*date_range)), catalog
    )
    return scorecard.product_scorecard(
        catalog, compliance, violations, access_log, grants, *date_range
    )


BUILD_PRODUCT_SCORECARD_SQL = f"""{WITH_EVENTS},
invalid AS (
    FROM ({VALIDATE_RECORDS_SQL})
    WHERE record_id IN (SELECT record_id FROM product_records WHERE data_referencia BETWEEN {TODAY} - 29 AND {TODAY})
),
reads AS (
    SELECT table_name AS product, database_name AS owner_domain, count(DISTINCT principal) FILTER (allowed) AS readers,
           count(*) FILTER (allowed) AS granted, count(*) FILTER (NOT allowed) AS denied
    FROM events WHERE permission = 'SELECT' AND event_time::DATE BETWEEN {TODAY} - 29 AND {TODAY} GROUP BY 1, 2
)
SELECT product, owner_domain, count(*) FILTER (sla_status = 'met') AS days_met,
       count(*) FILTER (sla_status = 'late') AS days_late, count(*) FILTER (sla_status = 'missing') AS days_missing,
       sum(n_records)::BIGINT AS n_records,
       (SELECT count(DISTINCT record_id) FROM invalid WHERE invalid.product = data_products.product) AS n_invalid,
       coalesce(max(readers), 0) AS n_readers, coalesce(max(granted), 0) AS n_reads,
       coalesce(max(denied), 0) AS n_denied_reads
FROM data_products JOIN ({COMPUTE_DAILY_COMPLIANCE_SQL}) USING (product) LEFT JOIN reads USING (product, owner_domain)
GROUP BY 1, 2
"""
