"""Extract top-level fields from JSON objects with an unknown schema.

Spark's JSON functions are too permissive for validation: they ignore content after the first value, ``from_json``
does not distinguish ``"7"`` from ``7``, and a variant does not distinguish ``7.0`` from ``7``. To work around this,
every string, including keys, is prefixed with a one-letter tag before parsing, and the object must be followed by an
untagged sentinel that no input can forge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    get,
    left,
    lit,
    map_contains_key,
    map_values,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

# By default, the parser treats input with a very long string or number as malformed.
_NO_LIMIT_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_NO_LIMIT_OPTIONS,
}
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_TAG = "s"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NEXT_NAME = rf'(?s)\G((?:[^"]++|{_STRING}(?!\s*+:))*+)({_STRING})'
_BRACKET_SEGMENT = rf'(?s)[\[\]{{}}](?:{_STRING}|[^"\[\]{{}}]++)*+'


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_LITERAL, f'"{_TAG}$1')


def _parse_with_sentinel(text: Column, element_type: str) -> Column:
    return from_json(
        concat(lit("["), text, lit(',{"end":0}]')),
        f"array<{element_type}>",
        _STRICT_JSON_OPTIONS,
    )


def parse_tagged(text: Column) -> Column:
    """Tag strings and parse the JSON. This is the expensive step, and ``object_fields`` reads its result twice."""
    return _parse_with_sentinel(_tag_strings(text), "map<string,string>")


def object_fields(parsed: Column) -> Column:
    """Return the top-level fields as a map, or null unless the input was exactly one complete JSON object.

    Decode the entries with ``strip_tag``, ``json_type`` and ``json_text``. Duplicate keys produce multiple entries.
    Use ``object_fields_without_limits`` for objects with a 50,000-character key or over 1,000 nesting levels.
    """
    return when(map_contains_key(get(parsed, 1), "end"), get(parsed, 0))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def _empty_nested_values(pieces: Column) -> Column:
    """Rebuild a JSON object's text with its nested arrays and objects emptied.

    ``pieces`` holds indexed segments that each start with a bracket. A bracket's nesting depth is derived from its
    index among all brackets and its rank among the opening or closing brackets.
    """
    opening = F.filter(pieces, lambda piece: piece["text"].rlike(r"\A[\[{]"))
    closing = F.filter(pieces, lambda piece: piece["text"].rlike(r"\A[\]}]"))
    value_starts = F.filter(
        opening, lambda piece, rank: piece["number"] == 2 * rank - 1
    )
    value_ends = F.filter(closing, lambda piece, rank: piece["number"] <= 2 * rank + 2)
    opening_brackets = transform(
        value_starts, lambda piece: piece.withField("text", left(piece["text"], lit(1)))
    )
    return array_join(
        sort_array(concat(F.slice(pieces, 1, 1), opening_brackets, value_ends))["text"],
        "",
    )


def _to_key_value_entries(values: Column) -> Column:
    keys = F.filter(values, lambda _, i: i % 2 == 0)
    return transform(
        keys, lambda key, i: struct(key.alias("key"), values[2 * i + 1].alias("value"))
    )


def object_fields_without_limits(text: Column) -> Column:
    """Return field entries without key length or nesting limits. This is slower, so try ``object_fields`` first.

    The parser limits key length but not string length, so each key is rewritten as a value. Its nesting limit applies
    to copied values but not skipped ones, so the JSON is validated by skipping its values, then parsed with nested
    arrays and objects emptied.
    """

    def parse_entries(rewritten_json: Column) -> Column:
        parsed = _parse_with_sentinel(rewritten_json, "struct<end:int>")
        is_object = (
            rewritten_json.rlike(r"\A\s*+\{") & get(parsed, 1)["end"].isNotNull()
        )
        pieces = regexp_extract_all(rewritten_json, lit(_BRACKET_SEGMENT), 0)
        indexed_pieces = transform(
            pieces, lambda piece, i: struct(i.alias("number"), piece.alias("text"))
        )
        values = map_values(
            from_json(
                _evaluate_once(indexed_pieces, _empty_nested_values),
                "map<string,string>",
                _STRICT_JSON_OPTIONS,
            )
        )
        return when(is_object, _evaluate_once(values, _to_key_value_entries))

    return _evaluate_once(
        regexp_replace(_tag_strings(text), _UP_TO_NEXT_NAME, '$1"":$2,""'),
        parse_entries,
    )


def add_tag(name: Column) -> Column:
    return concat(lit(_TAG), name)


def strip_tag(text: Column) -> Column:
    return substr(text, lit(len(_TAG) + 1))


def json_type(value: Column) -> Column:
    """Return a value's JSON Schema type, or null for a JSON null. Integers have no fraction or exponent."""
    return (
        when(value.startswith(_TAG), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.rlike(r"\A-?\d++\z"), "integer")
        .when(value.isNotNull(), "number")
    )


def json_text(value: Column) -> Column:
    """Return a string, number or boolean as untagged text."""
    return when(value.startswith(_TAG), strip_tag(value)).otherwise(value)
