"""Read the domains' JSON data product documents into the product catalog and policy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, substring_index

from vitrine.sources import files

# Schemas for the product metadata document and the federated policy document.
_METADATA_SCHEMA = (
    "name string, domain string, owner string, version string, classification string, source_tables array<string>,"
    " sla struct<frequency: string, deadline_utc: string>, consumers array<string>"
)
_POLICY_SCHEMA = (
    "owner_domain string, products map<string, struct<consumers: array<string>>>"
)

_JSON_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "recursiveFileLookup": True,
}


def read_product_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``data_products`` table from a folder with one subfolder per product.

    Each subfolder contains a ``metadata.json`` and a ``schema.json`` data contract, at any depth. Malformed
    metadata fails the job. The contract is kept as raw text so that a missing or invalid one can be reported.
    """
    subfolder = substring_index(files.to_relative_path(spark, folder), "/", 1).alias(
        "subfolder"
    )
    metadata = spark.read.options(**_JSON_READ_OPTIONS).json(
        folder, _METADATA_SCHEMA, pathGlobFilter="metadata.json"
    )
    contracts = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="schema.json"
    )
    renames = {
        "name": "product",
        "domain": "owner_domain",
        "owner": "owner_team",
        "version": "product_version",
    }
    return (
        metadata.select("*", subfolder)
        .join(
            contracts.select(subfolder, col("value").alias("contract_json")),
            "subfolder",
            "left",
        )
        .drop("subfolder")
        .withColumnsRenamed(renames)
    )


def read_policy_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``product_policy`` table from one domain's policy document or a folder of policy documents."""
    documents = spark.read.options(**_JSON_READ_OPTIONS).json(path, _POLICY_SCHEMA)
    products = documents.select(
        "owner_domain", explode("products").alias("product", "terms")
    )
    return products.select("product", "owner_domain", "terms.consumers")
