"""Parse rules from the contracts in the product catalog, so new or updated contracts need no code changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_values,
    reverse,
    try_element_at,
    when,
)

from vitrine.functions.formats import try_to_java_pattern
from vitrine.functions.json_objects import (
    json_type,
    object_fields,
    parse_tagged,
    add_tag,
)
from vitrine.operators.frames import evaluate_once, union_by_name


def get_keyword(
    declaration: Column | str, name: str, spark_type: str = "string"
) -> Column:
    """Extract a keyword's value from a JSON object, or null if it is missing or does not match ``spark_type``.

    For duplicate keys, the last value is used. Non-string values read as strings are returned as JSON text.
    """
    return from_json(declaration, f"`{name}` {spark_type}")[name]


def is_string_keyword(declaration: str, name: str) -> Column:
    fields = object_fields(parse_tagged(col(declaration)))
    values = map_values(map_filter(fields, lambda key, _: key == add_tag(lit(name))))
    return json_type(try_element_at(values, lit(-1))) == "string"


def allowed_types(declared_type: str) -> Column:
    """Normalize a ``type`` keyword (one name or a list) to an array of type names, or null if it is missing."""
    single_type = when(isnotnull(declared_type), array(declared_type))
    return coalesce(
        array_compact(from_json(declared_type, "array<string>")), single_type
    )


def _deduplicate_members(members: Column) -> Column:
    reversed_entries = reverse(map_entries(members))
    deduplicated = F.filter(
        reversed_entries,
        lambda entry, i: array_position(reversed_entries["key"], entry["key"]) == i + 1,
    )
    return map_from_entries(reverse(deduplicated))


def parsed_contracts(catalog: DataFrame) -> DataFrame:
    """Return ``properties``, ``required`` and ``allows_extra`` for each product whose contract is a JSON object.

    ``properties`` maps each field name to its declaration as JSON text. For duplicate keys, the last value is used.
    """
    contract_json = col("contract_json")
    properties = from_json(
        get_keyword(contract_json, "properties"), "map<string,string>"
    )
    required = array_compact(
        from_json(get_keyword(contract_json, "required"), "array<string>")
    )
    parsed = catalog.where(
        object_fields(parse_tagged(contract_json)).isNotNull()
    ).select(
        "product",
        evaluate_once(properties).alias("properties"),
        coalesce(required, array()).alias("required"),
        (
            ~get_keyword(contract_json, "additionalProperties", "boolean").eqNullSafe(
                False
            )
        ).alias("allows_extra"),
    )
    return parsed.withColumn("properties", _deduplicate_members(col("properties")))


def field_rules(catalog: DataFrame) -> DataFrame:
    """Return one row per product and declared field, with the field's rules as columns."""
    fields = parsed_contracts(catalog).select(
        "*", explode("properties").alias("field_name", "declaration")
    )
    return fields.select(
        "product",
        "field_name",
        get_keyword("declaration", "type").alias("field_type"),
        get_keyword("declaration", "pattern").alias("pattern"),
        get_keyword("declaration", "format").alias("format"),
        get_keyword("declaration", "minimum")
        .try_cast("decimal(38,9)")
        .try_cast("bigint")
        .alias("minimum"),
        get_keyword("declaration", "maximum")
        .try_cast("decimal(38,9)")
        .try_cast("bigint")
        .alias("maximum"),
        get_keyword("declaration", "const").alias("const_value"),
        array_contains("required", col("field_name")).alias("is_required"),
        "allows_extra",
    )


def contract_problems(catalog: DataFrame) -> DataFrame:
    """Return products with a missing, invalid or partially invalid contract, with the reason in ``problem``."""
    problem = (
        when(isnull("contract_json"), "no contract")
        .when(isnull("required"), "not a JSON object")
        .when(isnull("properties"), "no properties")
    )
    document_problems = catalog.join(
        parsed_contracts(catalog), "product", "left"
    ).select("product", problem.alias("problem"))
    field_problems = (
        field_rules(catalog)
        .where(isnotnull("pattern") & try_to_java_pattern(col("pattern")).isNull())
        .select(
            "product",
            concat(lit("invalid pattern for "), "field_name").alias("problem"),
        )
    )
    return union_by_name(document_problems.dropna(), field_problems)
