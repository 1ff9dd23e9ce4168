"""Audit the federated access policy against grants, catalog metadata and the access log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    sort_array,
    substring_index,
    when,
)

from vitrine.operators.access import (
    ATTEMPT_KEY,
    CONSUMER_SUFFIX,
    GRANT_KEY,
    READ_PERMISSIONS,
    WRITE_PERMISSIONS,
    authorize_attempts,
    is_consumer_table_access,
    explode_grants,
    aggregate_usage,
)
from vitrine.operators.frames import (
    build_check_report,
    explode_distinct,
    union_by_name,
    sum_or_zero,
)


def _role_name(domain_col: str, suffix: str) -> Column:
    return concat(domain_col, lit(suffix))


def _consumer_pairs(products: DataFrame) -> DataFrame:
    return products.select(
        "product", "owner_domain", explode_distinct("consumers").alias("consumer")
    )


def _build_grants(
    df: DataFrame,
    principal: Column,
    permissions: list[str],
    table: Column,
    database: Column | str = "owner_domain",
) -> DataFrame:
    return df.select(principal, database, table, explode(lit(permissions))).toDF(
        *ATTEMPT_KEY
    )


def _symmetric_difference(
    dfs_by_name: dict[str, DataFrame], label_col: str
) -> DataFrame:
    """Return the distinct rows found in exactly one input, with that input's name in ``label_col``."""
    combined = union_by_name(
        *(df.withColumn(label_col, lit(name)) for name, df in dfs_by_name.items())
    )
    return (
        combined.groupBy(*combined.drop(label_col).columns)
        .agg(
            when(F.min(label_col) == F.max(label_col), F.min(label_col)).alias(
                label_col
            )
        )
        .where(isnotnull(label_col))
    )


def _with_event_counts(
    df: DataFrame, events: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add ``n_events``, the number of distinct events that match each row.

    When ``df`` can be broadcast, Spark pushes the semi join below the aggregation, so unmatched events
    are dropped during the scan.
    """
    counts = events.groupBy(*join_keys).agg(
        count_distinct("event_id").alias("n_events")
    )
    return df.join(
        counts.join(df.select(*join_keys), join_keys, "semi"), join_keys, "left"
    ).fillna({"n_events": 0})


def effective_grants(policy: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every grant required by the policy.

    Consumers and the owner's API role get read access to a product and DESCRIBE on its database. The owner's admin
    and ETL roles get ALL on the product. The admin also gets ALL on the database, and the ETL role gets read access
    to the product's source tables.
    """
    product = col("product")
    null_table = lit(None).cast("string")
    admin = _role_name("owner_domain", "-admin")
    etl = _role_name("owner_domain", "-etl")
    readers = union_by_name(
        _consumer_pairs(policy).withColumn(
            "reader", _role_name("consumer", CONSUMER_SUFFIX)
        ),
        policy.withColumn("reader", _role_name("owner_domain", "-api")),
    )
    sources = policy.join(
        catalog.select("product", explode_distinct("source_tables").alias("source")),
        "product",
    )
    source_table = substring_index("source", ".", -1)
    database_prefix = left("source", length("source") - length(source_table) - 1)
    source_database = when(col("source").contains("."), database_prefix).otherwise(
        col("owner_domain")
    )
    return union_by_name(
        _build_grants(readers, col("reader"), READ_PERMISSIONS, product),
        _build_grants(readers, col("reader"), ["DESCRIBE"], null_table),
        _build_grants(policy, admin, ["ALL"], product),
        _build_grants(policy, admin, ["ALL"], null_table),
        _build_grants(policy, etl, ["ALL"], product),
        _build_grants(sources, etl, READ_PERMISSIONS, source_table, source_database),
    ).distinct()


def consumer_tables(policy: DataFrame, access_log: DataFrame) -> DataFrame:
    """List the products each consumer domain may read, and which of them it has never read.

    The collected arrays are bounded by the number of products in the policy.
    """
    allowed = _consumer_pairs(policy).select(
        "consumer", _role_name("consumer", CONSUMER_SUFFIX), "owner_domain", "product"
    )
    reads = access_log.where(col("permission") == "SELECT")
    unused_table = when(col("n_events") == 0, col("table_name"))
    return (
        _with_event_counts(allowed.toDF("consumer", *GRANT_KEY), reads, GRANT_KEY)
        .groupBy("consumer")
        .agg(
            sort_array(collect_set("table_name")).alias("allowed_tables"),
            sort_array(collect_set(unused_table)).alias("unused_tables"),
            F.sum("n_events").alias("n_reads"),
        )
    )


def detect_grant_drift(
    policy: DataFrame, grants: DataFrame, access_log: DataFrame
) -> DataFrame:
    """Return the grants and revocations that align consumer roles with the policy, with affected event counts."""
    expected = _build_grants(
        _consumer_pairs(policy),
        _role_name("consumer", CONSUMER_SUFFIX),
        READ_PERMISSIONS,
        col("product"),
    )
    actual = explode_grants(grants.where(is_consumer_table_access()))
    matching_permission = explode_distinct(array("permission", lit("ALL")))
    events = access_log.where(is_consumer_table_access()).withColumn(
        "permission", matching_permission
    )
    return _with_event_counts(
        _symmetric_difference({"grant": expected, "revoke": actual}, "fix"),
        events,
        ATTEMPT_KEY,
    )


def detect_metadata_drift(
    catalog: DataFrame, policy: DataFrame, access_log: DataFrame
) -> DataFrame:
    """Find consumers listed only in a product's metadata or only in its policy, and count their access attempts."""
    sources = {"metadata": catalog, "policy": policy}
    drift = _symmetric_difference(
        {
            name: _consumer_pairs(df).drop("owner_domain")
            for name, df in sources.items()
        },
        "found_in",
    )
    events = access_log.withColumnRenamed("table_name", "product")
    return _with_event_counts(
        drift.withColumn("principal", _role_name("consumer", CONSUMER_SUFFIX)),
        events,
        ["product", "principal"],
    ).drop("principal")


def ownership_report(
    policy: DataFrame, catalog: DataFrame, grants: DataFrame, access_log: DataFrame
) -> DataFrame:
    """Count the ``violations`` of five governance checks for each product in the policy.

    - owner_has_all: 1 if the owner's admin role lacks ALL on the product.
    - consumers_can_read: listed consumers without SELECT.
    - only_listed_consumers: roles with read access, and consumer roles with any permission, that have no grant on
      the product in ``effective_grants``.
    - only_owner_may_write: roles with write access, other than the owner's admin and ETL roles.
    - only_owner_wrote: logged writes by those other roles that the grants allowed.
    """
    resource_cols = ["database_name", "table_name"]
    products = policy.select("owner_domain", "product").toDF(*resource_cols)
    consumer_grants = _build_grants(
        _consumer_pairs(policy),
        _role_name("consumer", CONSUMER_SUFFIX),
        ["SELECT"],
        col("product"),
    )
    admin_grants = _build_grants(
        policy, _role_name("owner_domain", "-admin"), ["ALL"], col("product")
    )
    direct_grants = explode_grants(grants)
    database_grants = direct_grants.where(
        isnull("table_name") & (col("permission") == "ALL")
    ).drop("table_name")
    all_grants = union_by_name(
        direct_grants, database_grants.join(products, "database_name")
    )
    is_owner = col("principal").isin(
        _role_name("database_name", "-admin"), _role_name("database_name", "-etl")
    )
    is_non_owner_write = col("permission").isin(WRITE_PERMISSIONS) & ~is_owner
    has_access = is_consumer_table_access() | col("permission").isin("SELECT", "ALL")
    violations_by_check = {
        "owner_has_all": authorize_attempts(admin_grants, grants).where(
            ~col("allowed")
        ),
        "consumers_can_read": authorize_attempts(consumer_grants, grants).where(
            ~col("allowed")
        ),
        "only_listed_consumers": all_grants.where(has_access).join(
            effective_grants(policy, catalog), GRANT_KEY, "anti"
        ),
        "only_owner_may_write": all_grants.where(is_non_owner_write),
    }
    violation_dfs = [
        df.select(*resource_cols, col("principal").alias(name))
        for name, df in violations_by_check.items()
    ]
    writes = (
        authorize_attempts(
            aggregate_usage(access_log.where(is_non_owner_write)), grants
        )
        .where("allowed")
        .select(*resource_cols, "n_events")
    )
    counts = (
        union_by_name(products, *violation_dfs, writes)
        .groupBy(*resource_cols)
        .agg(
            *(count_distinct(name).alias(name) for name in violations_by_check),
            sum_or_zero("n_events").alias("only_owner_wrote"),
        )
        .join(products, resource_cols, "semi")
    )
    return build_check_report(
        counts.drop("database_name").withColumnRenamed("table_name", "product"),
        "product",
    )
