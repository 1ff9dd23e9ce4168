"""Plans for auditing access policies, grants and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.models import access_anomalies
from vitrine.operators import access, policy
from vitrine.sources.inputs import read_inputs
from vitrine.sources.warehouse import Warehouse, resolve_warehouse

WITH_EVENTS = """
WITH events AS (
    SELECT * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time), EXISTS (
        SELECT 1 FROM access_grants g
        WHERE g.principal = e.principal AND g.database_name = e.database_name
          AND (g.table_name IS NOT DISTINCT FROM e.table_name AND list_has_any(g.permissions, [e.permission, 'ALL'])
               OR g.table_name IS NULL AND list_contains(g.permissions, 'ALL'))
    ) AS allowed, EXISTS (
        SELECT 1 FROM access_grants g
        WHERE g.principal = e.principal AND g.database_name = e.database_name
          AND g.table_name IS NOT DISTINCT FROM e.table_name
    ) AS has_grant
    FROM (SELECT DISTINCT * FROM access_log) e
),
held AS (
    SELECT DISTINCT * FROM (SELECT * EXCLUDE (permissions), unnest(permissions) AS permission FROM access_grants)
    WHERE permission IS NOT NULL
),
readers AS (
    SELECT DISTINCT consumer, consumer || '-consumer' AS principal, owner_domain AS database_name, product AS table_name
    FROM (SELECT *, unnest(consumers) AS consumer FROM product_policy) WHERE consumer IS NOT NULL
)"""


def list_effective_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all grants required by the policy."""
    return policy.effective_grants(
        *read_inputs(spark, data_dir, "product_policy", "data_products")
    )


LIST_EFFECTIVE_GRANTS_SQL = rf"""{WITH_EVENTS},
all_readers AS (
    SELECT principal, database_name, table_name FROM readers
    UNION SELECT owner_domain || '-api', owner_domain, product FROM product_policy
),
sources AS (
    SELECT p.owner_domain, unnest(source_tables) AS source FROM product_policy p JOIN data_products USING (product)
)
SELECT *, unnest(['SELECT', 'DESCRIBE']) AS permission FROM all_readers
UNION SELECT principal, database_name, NULL, 'DESCRIBE' FROM all_readers
UNION SELECT owner_domain || unnest(['-admin', '-etl']), owner_domain, product, 'ALL' FROM product_policy
UNION SELECT owner_domain || '-admin', owner_domain, NULL, 'ALL' FROM product_policy
UNION SELECT owner_domain || '-etl', if(contains(source, '.'), regexp_extract(source, '(?s)(.*)\.', 1), owner_domain),
             string_split(source, '.')[-1], unnest(['SELECT', 'DESCRIBE'])
      FROM sources WHERE source IS NOT NULL
"""


def list_consumer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products each consumer domain may read and which of them it has never read."""
    return policy.consumer_tables(
        *read_inputs(spark, data_dir, "product_policy", "access_log")
    )


LIST_CONSUMER_TABLES_SQL = f"""{WITH_EVENTS}
SELECT consumer, list_sort(list(DISTINCT table_name)) AS allowed_tables,
       coalesce(list_sort(list(table_name) FILTER (event_id IS NULL)), []) AS unused_tables, count(event_id) AS n_reads
FROM readers LEFT JOIN (SELECT * FROM events WHERE permission = 'SELECT') USING (principal, database_name, table_name)
GROUP BY 1
"""


def grant_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grants and revocations needed to align consumer roles with the policy."""
    return policy.detect_grant_drift(
        *read_inputs(spark, data_dir, "product_policy", "access_grants", "access_log")
    )


DETECT_GRANT_DRIFT_SQL = f"""{WITH_EVENTS},
wanted AS (SELECT * EXCLUDE (consumer), unnest(['SELECT', 'DESCRIBE']) AS permission FROM readers),
given AS (SELECT * FROM held WHERE table_name IS NOT NULL AND ends_with(principal, '-consumer')),
drift AS (
    SELECT *, 'grant' AS fix FROM (FROM wanted EXCEPT FROM given)
    UNION ALL SELECT *, 'revoke' FROM (FROM given EXCEPT FROM wanted)
)
SELECT *, (SELECT count(*) FROM events e
           WHERE e.principal = d.principal AND e.database_name = d.database_name AND e.table_name = d.table_name
             AND d.permission IN (e.permission, 'ALL')) AS n_events
FROM drift d
"""


def metadata_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer mismatches between each product's metadata and its policy, with access event counts."""
    return policy.detect_metadata_drift(
        *read_inputs(spark, data_dir, "data_products", "product_policy", "access_log")
    )


DETECT_METADATA_DRIFT_SQL = f"""{WITH_EVENTS},
advertised AS (SELECT product, unnest(consumers) AS consumer FROM data_products),
permitted AS (SELECT table_name AS product, consumer FROM readers),
drift AS (
    SELECT *, 'metadata' AS found_in FROM (FROM advertised EXCEPT FROM permitted) WHERE consumer IS NOT NULL
    UNION ALL SELECT *, 'policy' FROM (FROM permitted EXCEPT FROM advertised)
)
SELECT *, (SELECT count(*) FROM events WHERE principal = consumer || '-consumer' AND table_name = product) AS n_events
FROM drift
"""


def permission_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged principal-resource pair for any grant, read access, ALL and the absence of write access."""
    return access.check_permissions(
        *read_inputs(spark, data_dir, "access_log", "access_grants")
    )


CHECK_PERMISSIONS_SQL = f"""{WITH_EVENTS}
SELECT e.*, count(*) FILTER (permission IN ('SELECT', 'DESCRIBE')) = 2 AS has_read,
       count(*) FILTER (permission = 'ALL') = 1 AS has_all,
       count(*) FILTER (permission IN ('ALL', 'ALTER', 'DROP', 'INSERT', 'DELETE')) = 0 AS lacks_write
FROM (SELECT DISTINCT principal, database_name, table_name, has_grant FROM events WHERE principal IS NOT NULL) e
LEFT JOIN held g ON g.principal = e.principal AND g.database_name = e.database_name
                AND g.table_name IS NOT DISTINCT FROM e.table_name
GROUP BY ALL
"""


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize allowed and denied access attempts per principal."""
    return access.audit_access(
        *read_inputs(spark, data_dir, "access_log", "access_grants")
    )


AUDIT_ACCESS_SQL = f"""{WITH_EVENTS}
SELECT principal, if(allowed, 'allowed', 'denied') AS decision, count(*) AS n_events, min(event_time) AS first_event,
       max(event_time) AS last_event
FROM events GROUP BY 1, 2
"""


def find_denied_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged access attempts that no grant allows, with the denial reason."""
    return access.find_denied_events(
        *read_inputs(spark, data_dir, "access_log", "access_grants")
    )


FIND_DENIED_ACCESS_SQL = f"""{WITH_EVENTS}
SELECT event_id, event_time, principal, database_name, table_name, permission,
       CASE WHEN principal IS NULL THEN 'no_principal' WHEN has_grant THEN 'missing_permission'
            ELSE 'no_grant' END AS reason
FROM events WHERE NOT allowed
"""


def find_unauthorized_and_unused_access(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find unauthorized access attempts and unused grants."""
    return access.reconcile_usage_with_grants(
        *read_inputs(spark, data_dir, "access_log", "access_grants")
    )


FIND_UNAUTHORIZED_AND_UNUSED_ACCESS_SQL = f"""{WITH_EVENTS}
SELECT 'undue' AS finding, principal, database_name, table_name, permission, count(*) AS n_events
FROM events WHERE NOT allowed GROUP BY ALL
UNION ALL
SELECT 'unused', *, 0 FROM held g WHERE NOT EXISTS (
    SELECT 1 FROM access_log e
    WHERE g.principal = e.principal AND g.database_name = e.database_name
      AND (g.table_name IS NOT DISTINCT FROM e.table_name AND g.permission IN (e.permission, 'ALL')
           OR g.table_name IS NULL AND g.permission = 'ALL')
)
"""


def audit_internal_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumers' total and allowed access attempts on each domain's internal tables."""
    return access.find_internal_table_access(
        *read_inputs(spark, data_dir, "access_log", "product_policy", "access_grants")
    )


AUDIT_INTERNAL_TABLE_ACCESS_SQL = f"""{WITH_EVENTS}
SELECT principal, database_name, table_name, count(*) AS n_events, count(*) FILTER (allowed) AS n_allowed,
       max(event_time) AS last_event
FROM events ANTI JOIN product_policy ON product = table_name AND owner_domain = database_name
WHERE ends_with(principal, '-consumer') AND table_name IS NOT NULL GROUP BY 1, 2, 3
"""


def audit_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that only the owner can write to each product and that read access matches the policy."""
    table_names = ("product_policy", "data_products", "access_grants", "access_log")
    return policy.ownership_report(*read_inputs(spark, data_dir, *table_names))


AUDIT_OWNERSHIP_SQL = f"""{WITH_EVENTS},
rights AS (
    SELECT product, principal, permission, principal IN (owner_domain || '-admin', owner_domain || '-etl') AS is_owner
    FROM product_policy JOIN held
         ON database_name = owner_domain AND (table_name = product OR table_name IS NULL AND permission = 'ALL')
),
counts AS (
    SELECT product,
           (SELECT (count(*) = 0)::BIGINT FROM rights r WHERE r.product = p.product
                   AND principal = owner_domain || '-admin' AND permission = 'ALL') AS owner_has_all,
           (SELECT count(*) FROM readers WHERE table_name = p.product AND principal NOT IN (
                   SELECT principal FROM rights r WHERE r.product = p.product AND permission IN ('SELECT', 'ALL')
           )) AS consumers_can_read,
           (SELECT count(DISTINCT principal) FROM rights r WHERE r.product = p.product
                   AND (principal LIKE '%-consumer' OR permission IN ('SELECT', 'ALL'))
                   AND principal NOT IN (SELECT principal FROM ({LIST_EFFECTIVE_GRANTS_SQL})
                                         WHERE database_name = p.owner_domain AND table_name = p.product)
           ) AS only_listed_consumers,
           (SELECT count(DISTINCT principal) FROM rights r WHERE r.product = p.product
                   AND NOT is_owner AND permission IN {access.WRITE_PERMISSIONS}) AS only_owner_may_write,
           (SELECT count(*) FROM events WHERE database_name = owner_domain AND table_name = p.product AND allowed
                   AND principal NOT IN (owner_domain || '-admin', owner_domain || '-etl')
                   AND permission IN {access.WRITE_PERMISSIONS}) AS only_owner_wrote
    FROM product_policy p
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (product)) INTO NAME check_name VALUE violations)
"""


def detect_access_anomalies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and store a usage baseline for each principal, and return the hours with anomalous access."""
    warehouse = resolve_warehouse(spark, warehouse)
    access_log, grants = read_inputs(spark, data_dir, "access_log", "access_grants")
    hourly_usage = warehouse.store(
        "hourly_access", access_anomalies.aggregate_hourly_usage(access_log, grants)
    )
    return access_anomalies.AccessBaseline.learn(hourly_usage, warehouse).unusual_hours(
        hourly_usage
    )
