"""Validate CSV files in the landing zone, given as lines (file_path, line_no, line_text).

Files are matched to feeds by folder; other files are ignored. Line 1 is the header and the other non-empty lines
are records. Each line is validated independently and the results are aggregated per file, so the lines of a large
file stay distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    struct,
    when,
)

from vitrine.functions.csv_lines import parse_csv_line
from vitrine.functions.formats import parse_strict_timestamp
from vitrine.operators.curation import get_latest_records
from vitrine.operators.frames import evaluate_once, union_by_name
from vitrine.operators.skew import join_with_lookup
from vitrine.sources.feeds import FEEDS, Feed


def _is_header() -> Column:
    return col("line_no") == 1


def _is_record() -> Column:
    return ~_is_header() & (col("line_text") != "")


def _belongs_to_feed(feed: Feed) -> Column:
    return col("file_path").startswith(f"{feed.name}/")


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", evaluate_once(parse_csv_line(col("line_text"))))


def _get_field(feed: Feed, name: str) -> Column:
    return get("fields", feed.columns.index(name))


def _rejection_reason(feed: Feed) -> Column:
    """Return the first reason a record would fail strict parsing, or null if it is valid."""
    reason = when(isnull("fields"), "quotes").when(
        size("fields") != len(feed.columns), "field_count"
    )
    for name in feed.time_columns:
        raw_value = _get_field(feed, name)
        reason = reason.when(
            (raw_value != "") & parse_strict_timestamp(raw_value).isNull(), "timestamp"
        )
    return reason


def detect_header_drift(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return each column position where a file's header differs from the declared schema.

    The comparison is case-insensitive and does not trim whitespace. A missing, empty or unparseable header is
    treated as having no fields.
    """
    expected_cols = coalesce(
        *(when(_belongs_to_feed(feed), lit(feed.columns)) for feed in feeds)
    )
    header = when(_is_header() & (col("line_text") != ""), col("line_text"))
    name_pairs = arrays_zip(
        expected_cols.alias("expected"),
        coalesce(parse_csv_line(col("header")), array()).alias("found"),
    )
    return (
        lines.where(reduce(or_, map(_belongs_to_feed, feeds)))
        .select("file_path", header.alias("header"))
        # Deduplicate to at most two rows per file first; max() on a string column would otherwise sort all lines.
        .distinct()
        .groupBy("file_path")
        .agg(F.max("header").alias("header"))
        .select("file_path", posexplode(name_pairs).alias("index", "name"))
        .where(~col("name.expected").eqNullSafe(lower("name.found")))
        .select("file_path", col("index") + 1, "name.expected", "name.found")
        .toDF("file_path", "column_no", "expected_name", "found_name")
    )


def find_malformed_lines(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the malformed records unchanged, with a ``reason``: quotes, field_count or timestamp."""

    def validate_lines(feed: Feed) -> DataFrame:
        return _with_fields(
            lines.where(_belongs_to_feed(feed) & _is_record())
        ).withColumn("reason", _rejection_reason(feed))

    return (
        union_by_name(*map(validate_lines, feeds))
        .where(isnotnull("reason"))
        .drop("fields")
    )


def validate_files(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return each file's record counts and ``verdict``: bad_header, no_records, malformed or ok."""

    def validate_lines(feed: Feed) -> DataFrame:
        # Fields cannot contain a quote, so it is a safe delimiter for comparing the concatenated names.
        matches_schema = lower(array_join("fields", '"')) == '"'.join(feed.columns)
        return _with_fields(lines.where(_belongs_to_feed(feed))).select(
            "file_path",
            (_is_header() & matches_schema).alias("is_right_header"),
            _is_record().alias("is_record"),
            (_is_record() & _rejection_reason(feed).isNotNull()).alias("is_malformed"),
        )

    n_records = count_if("is_record")
    n_malformed = count_if("is_malformed")
    verdict = (
        when(count_if("is_right_header") == 0, "bad_header")
        .when(n_records == 0, "no_records")
        .when(n_malformed > 0, "malformed")
        .otherwise("ok")
    )
    per_file = union_by_name(*map(validate_lines, feeds)).groupBy("file_path")
    return per_file.agg(
        n_records.alias("n_records"),
        n_malformed.alias("n_malformed"),
        verdict.alias("verdict"),
    )


def parse_accepted_rows(
    feed: Feed, lines: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Parse the files that passed validation into typed rows, keeping the last per key by file path and line number."""
    accepted_files = validation_results.where(col("verdict") == "ok").select(
        "file_path"
    )
    accepted_lines = join_with_lookup(
        lines.where(_belongs_to_feed(feed)),
        accepted_files,
        "file_path",
        "semi",
        spread_by="line_no",
    )
    records = _with_fields(accepted_lines.where(_is_record())).select(
        *(_get_field(feed, name).alias(name) for name in feed.text_columns),
        *(
            parse_strict_timestamp(_get_field(feed, name)).alias(name)
            for name in feed.time_columns
        ),
        struct("file_path", "line_no").alias("landing_seq"),
    )
    return get_latest_records(feed, records).drop("landing_seq")
