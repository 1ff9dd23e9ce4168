"""Publish the product metadata and policies declared by each domain, and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull

from vitrine.contracts.rules import contract_problems, field_rules
from vitrine.errors import PublicationRejectedError
from vitrine.operators.policy import effective_grants
from vitrine.sources.tables import TableVersion
from vitrine.sources.warehouse import Warehouse

_MAX_REPORTED_ERRORS = 10


def _require_one_owner_per_product(products: DataFrame, source_name: str) -> None:
    owner_counts = products.groupBy("product").agg(
        count("*").alias("entries"), count("owner_domain").alias("owners")
    )
    invalid_products = owner_counts.where(
        isnull("product") | (col("entries") > 1) | (col("owners") == 0)
    )
    if names := [
        row.product
        for row in invalid_products.orderBy("product").take(_MAX_REPORTED_ERRORS)
    ]:
        raise PublicationRejectedError(
            f"the {source_name} must name each product once and with its domain, unlike {names}"
        )


def publish_federation(
    catalog: DataFrame, policy: DataFrame, warehouse: Warehouse
) -> dict[str, TableVersion]:
    """Publish the catalog and policy, along with contract rules, contract problems and effective grants.

    All tables are staged before any is committed, so an invalid document leaves them all unchanged.
    """
    _require_one_owner_per_product(catalog, "metadata")
    _require_one_owner_per_product(policy, "policy")
    outputs = {
        "data_products": catalog,
        "product_policy": policy,
        "contract_rules": field_rules(catalog),
        "contract_problems": contract_problems(catalog),
        "effective_grants": effective_grants(policy, catalog),
    }
    staged_versions = {
        name: warehouse.table(name).stage(df) for name, df in outputs.items()
    }
    return {
        name: warehouse.table(name).commit(version)
        for name, version in staged_versions.items()
    }
