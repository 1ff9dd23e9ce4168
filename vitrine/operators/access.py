"""Authorize the attempts in the access log against the current grants.

A grant allows its principal's attempt on the granted table (or database, if no table is specified) if it lists the
requested permission or ALL. ALL on a database also covers every table in it. Everything else is denied.

Grants are aggregated to one row per principal and resource, so joining them never duplicates an event. The log is
skewed toward a few principals, so reports pre-aggregate it to one row per principal, resource and permission before
the join. Where individual events are needed, the grants are broadcast if small enough. The log may contain duplicate
events, hence the distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from vitrine.operators.frames import explode_distinct, union_by_name, sum_or_zero
from vitrine.operators.skew import broadcast_if_small

READ_PERMISSIONS = ["SELECT", "DESCRIBE"]
WRITE_PERMISSIONS = ["ALL", "ALTER", "DROP", "INSERT", "DELETE"]
CONSUMER_SUFFIX = "-consumer"

GRANT_KEY = ["principal", "database_name", "table_name"]
ATTEMPT_KEY = [*GRANT_KEY, "permission"]


def is_consumer_table_access() -> Column:
    return col("principal").endswith(CONSUMER_SUFFIX) & isnotnull("table_name")


def explode_grants(grants: DataFrame) -> DataFrame:
    """Explode grants to one row per principal, resource and permission."""
    return grants.select(
        *GRANT_KEY, explode_distinct("permissions").alias("permission")
    ).distinct()


def _with_granted_permissions(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``held``: the principal's permissions on this exact resource, or null if no grant matches."""
    aggregated_grants = (
        grants.select(*GRANT_KEY, explode_outer("permissions").alias("permission"))
        .groupBy(*(col(name).alias(f"grant_{name}") for name in GRANT_KEY))
        .agg(collect_set("permission").alias("held"))
    )
    join_condition = [col(name).eqNullSafe(col(f"grant_{name}")) for name in GRANT_KEY]
    return df.join(aggregated_grants, join_condition, "left").select(
        *df.columns, "held"
    )


def authorize_attempts(attempts: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``allowed`` and, for denied attempts, a ``reason``. Supports batch and streaming DataFrames."""
    database_owners = (
        grants.where(isnull("table_name") & array_contains("permissions", "ALL"))
        .select("principal", "database_name", lit(True).alias("owns_database"))
        .distinct()
    )
    has_permission = arrays_overlap("held", array("permission", lit("ALL")))
    allowed = coalesce("owns_database", has_permission, lit(False))
    reason = when(isnull("principal"), "no_principal").when(isnull("held"), "no_grant")
    return (
        _with_granted_permissions(attempts, grants)
        .join(database_owners, ["principal", "database_name"], "left")
        .select(
            *attempts.columns,
            allowed.alias("allowed"),
            when(~allowed, reason.otherwise("missing_permission")).alias("reason"),
        )
    )


def aggregate_usage(access_log: DataFrame) -> DataFrame:
    """Aggregate the log to one row per principal, resource and permission."""
    return access_log.groupBy(*ATTEMPT_KEY).agg(
        count_distinct("event_id").alias("n_events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def audit_access(access_log: DataFrame, grants: DataFrame) -> DataFrame:
    """Count allowed and denied attempts per principal, with their first and last event times."""
    return (
        authorize_attempts(aggregate_usage(access_log), grants)
        .groupBy(
            "principal",
            when(col("allowed"), "allowed").otherwise("denied").alias("decision"),
        )
        .agg(
            F.sum("n_events").alias("n_events"),
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
    )


def find_denied_events(access_log: DataFrame, grants: DataFrame) -> DataFrame:
    """Return every denied event with its reason. Only denied events are shuffled for deduplication."""
    denied = authorize_attempts(access_log, broadcast_if_small(grants)).where(
        ~col("allowed")
    )
    return denied.select("event_id", "event_time", *ATTEMPT_KEY, "reason").distinct()


def reconcile_usage_with_grants(access_log: DataFrame, grants: DataFrame) -> DataFrame:
    """Reconcile usage with grants to find unauthorized attempts and unused grants."""
    usage = aggregate_usage(access_log).select(*ATTEMPT_KEY, "n_events")
    unauthorized = authorize_attempts(usage, grants).where(~col("allowed"))

    def build_grant(table_name: Column, permission: Column) -> Column:
        return struct(table_name.alias("table_name"), permission.alias("permission"))

    table = col("table_name")
    all_permission = lit("ALL")
    covering_grants = array(
        build_grant(table, col("permission")),
        build_grant(table, all_permission),
        build_grant(lit(None), all_permission),
    )
    unused_grants = (
        union_by_name(
            explode_grants(grants),
            usage.select(
                "principal", "database_name", inline(covering_grants), "n_events"
            ),
        )
        .groupBy(*ATTEMPT_KEY)
        .agg(sum_or_zero("n_events").alias("n_events"))
        .where(col("n_events") == 0)
    )
    return union_by_name(
        unauthorized.select(lit("undue").alias("finding"), *usage.columns),
        unused_grants.select(lit("unused").alias("finding"), *usage.columns),
    )


def check_permissions(access_log: DataFrame, grants: DataFrame) -> DataFrame:
    """Check the explicitly granted permissions for each principal and resource in the log, without expanding ALL."""
    accessed_resources = (
        access_log.where(isnotnull("principal")).select(*GRANT_KEY).distinct()
    )
    granted_permissions = coalesce("held", array())
    return _with_granted_permissions(accessed_resources, grants).select(
        *GRANT_KEY,
        isnotnull("held").alias("has_grant"),
        (size(array_except(lit(READ_PERMISSIONS), granted_permissions)) == 0).alias(
            "has_read"
        ),
        array_contains(granted_permissions, "ALL").alias("has_all"),
        (~arrays_overlap(granted_permissions, lit(WRITE_PERMISSIONS))).alias(
            "lacks_write"
        ),
    )


def find_internal_table_access(
    access_log: DataFrame, policy: DataFrame, grants: DataFrame
) -> DataFrame:
    """Find consumer attempts on tables that are not published products. An allowed attempt means data was exposed."""
    published = policy.select(
        col("owner_domain").alias("database_name"), col("product").alias("table_name")
    )
    internal_usage = aggregate_usage(access_log.where(is_consumer_table_access())).join(
        published, published.columns, "anti"
    )
    return (
        authorize_attempts(internal_usage, grants)
        .groupBy(*GRANT_KEY)
        .agg(
            F.sum("n_events").alias("n_events"),
            sum_or_zero(when(col("allowed"), col("n_events"))).alias("n_allowed"),
            F.max("last_event").alias("last_event"),
        )
    )
