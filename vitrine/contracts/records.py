"""Validate published JSON records against their product's contract.

Rules are broadcast when the catalog's measured size is small, so payloads are parsed where they are read, without
a shuffle. For larger catalogs, adaptive query execution splits the skewed partitions of the products that hold
most of the records.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_entries,
    regexp_like,
    sort_array,
    transform,
    try_divide,
    when,
)

from vitrine.contracts.rules import (
    allowed_types,
    field_rules,
    is_string_keyword,
    get_keyword,
    parsed_contracts,
)
from vitrine.functions.formats import violates_format, try_to_java_pattern
from vitrine.functions.json_objects import (
    json_text,
    json_type,
    object_fields,
    parse_tagged,
    add_tag,
    object_fields_without_limits,
    strip_tag,
)
from vitrine.operators.frames import evaluate_once, union_by_name, sum_or_zero
from vitrine.operators.skew import broadcast_if_small


def _select_contracts(catalog: DataFrame) -> DataFrame:
    return broadcast_if_small(catalog.select("product", "contract_json"))


def _parse_payload(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``fields``, an array of tagged entries (null if the payload is not a JSON object)."""
    parsed = records.withColumn("parsed", evaluate_once(parse_tagged(col("payload"))))
    fields = coalesce(
        map_entries(object_fields(col("parsed"))),
        object_fields_without_limits(col("payload")),
    )
    return parsed.withColumn("fields", fields).drop("payload", "parsed")


def _with_field_name_and_type(fields: DataFrame) -> DataFrame:
    """Add ``field_name`` and ``found_type`` to rows that hold one tagged entry (key, value)."""
    return fields.withColumns(
        {"field_name": strip_tag(col("key")), "found_type": json_type(col("value"))}
    )


def _fields_to_validate(records: DataFrame, contracts: DataFrame) -> DataFrame:
    """Explode records into one row per present or required field, or one row with a null name if there are none."""
    constraints = contracts.select(
        "product", "allows_extra", transform("required", add_tag).alias("required")
    )
    present_keys = col("fields.key")
    all_keys = concat(present_keys, array_except("required", present_keys))
    # arrays_zip pads the shorter array, so missing fields get a null value.
    entries = arrays_zip(all_keys.alias("key"), col("fields.value").alias("value"))
    fields = _parse_payload(records.join(constraints, "product")).select(
        "record_id",
        *constraints.columns,
        isnotnull("fields").alias("is_object"),
        inline_outer(entries),
    )
    return _with_field_name_and_type(fields)


def _value_rules(contracts: DataFrame) -> DataFrame:
    declared_fields = contracts.select(
        "product", explode("properties").alias("field_name", "declaration")
    )
    return declared_fields.select(
        "product",
        "field_name",
        lit(True).alias("is_declared"),
        try_to_java_pattern(get_keyword("declaration", "pattern")).alias("pattern"),
        *(
            get_keyword("declaration", name).alias(name)
            for name in ("type", "format", "minimum", "maximum", "const")
        ),
        is_string_keyword("declaration", "const").alias("const_is_text"),
    ).withColumn("type", allowed_types("type"))


def _is_less_than(left: Column, right: Column) -> Column:
    """Compare two numeric strings using the cheapest and most precise type that fits both."""
    return coalesce(
        *(
            left.try_cast(dtype) < right.try_cast(dtype)
            for dtype in ("long", "decimal(38,9)", "double")
        )
    )


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. Value constraints apply only if the type check passes."""
    actual_type = col("found_type")
    expected_types = col("type")
    text = json_text(col("value"))
    counts_as_number = (actual_type == "integer") & array_contains(
        expected_types, "number"
    )
    has_valid_type = (
        expected_types.isNull()
        | array_contains(expected_types, actual_type)
        | counts_as_number
    )
    is_string = actual_type == "string"
    is_number = actual_type.isin("integer", "number")
    keyword_violations = {
        "pattern": is_string & ~regexp_like(text, "pattern"),
        "format": is_string & violates_format(text, col("format")),
        "minimum": is_number & _is_less_than(text, col("minimum")),
        "maximum": is_number & _is_less_than(col("maximum"), text),
        "const": (text != col("const")) | (is_string != col("const_is_text")),
    }
    return {
        "json": ~col("is_object"),
        "required": isnull("value") & array_contains("required", col("key")),
        "additionalProperties": isnotnull("value")
        & isnull("is_declared")
        & ~col("allows_extra"),
        "type": ~has_valid_type,
        **{
            name: isnotnull(name) & has_valid_type & is_violated
            for name, is_violated in keyword_violations.items()
        },
    }


def record_violations(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per record, top-level field and violated rule, skipping records without a parseable contract.

    A JSON null is treated as a missing field. A payload that is not a complete JSON object violates only the ``json``
    rule and is reported with an empty field name.
    """
    contracts = parsed_contracts(_select_contracts(catalog))
    conditions = _violation_conditions()
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in conditions.items())
    )
    return (
        _fields_to_validate(records, contracts)
        .join(_value_rules(contracts), ["product", "field_name"], "left")
        .where(reduce(or_, conditions.values()))
        .select(
            "record_id",
            "product",
            "field_name",
            explode(violated_rules).alias("rule_name"),
        )
        .where(isnotnull("rule_name"))
        .fillna({"field_name": ""})
        .distinct()
    )


def schema_drift(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report undeclared fields and type mismatches per product, with record counts and first and last seen times."""
    observed_fields = _with_field_name_and_type(
        _parse_payload(records).select(
            "record_id", "product", "published_at", inline("fields")
        )
    )
    rules = field_rules(_select_contracts(catalog))
    declared_fields = rules.select(
        "product", "field_name", col("field_type").alias("declared_type")
    )
    declared_fields = declared_fields.withColumn(
        "allowed_types", allowed_types("declared_type")
    )
    return (
        observed_fields.where(isnotnull("value"))
        .join(declared_fields, ["product", "field_name"], "left")
        .where(~array_contains("allowed_types", col("found_type")).eqNullSafe(True))
        .groupBy("product", "field_name", "found_type", "declared_type")
        .agg(
            count_distinct("record_id").alias("n_records"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )


def field_completeness(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the non-null rate of each declared field, required or not, over its product's parseable records.

    Records are grouped by their non-null keys, so each record is shuffled once rather than once per field.
    """
    non_null_keys = F.filter("fields", lambda entry: entry["value"].isNotNull())["key"]
    counts_by_key_set = (
        _parse_payload(records)
        .where(isnotnull("fields"))
        .groupBy("product", sort_array(non_null_keys).alias("filled"))
        .agg(count_distinct("record_id").alias("n_records"))
    )
    rules = field_rules(_select_contracts(catalog)).select(
        "product", "field_name", "is_required"
    )
    n_filled = when(
        array_contains("filled", add_tag(col("field_name"))), col("n_records")
    )
    return (
        union_by_name(
            counts_by_key_set.join(rules, "product"),
            field_rules(catalog).select(*rules.columns),
        )
        .groupBy(*rules.columns)
        .agg(
            sum_or_zero("n_records").alias("n_records"),
            sum_or_zero(n_filled).alias("n_filled"),
        )
        .withColumn("filled_share", try_divide("n_filled", "n_records"))
    )
