"""Generate fuzzed input tables. The corrupted text and extreme timestamps are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Constraints that fuzzing preserves per table: key columns (shared only by exact duplicates) and non-null columns.
TABLE_CONSTRAINTS = {
    "raw_customers": (["landing_seq"], ["landed_at"]),
    "raw_orders": (["landing_seq"], ["landed_at"]),
    "landing_lines": (["file_path", "line_no"], ["line_text"]),
    "product_records": (["record_id"], ["product", "published_at"]),
    "access_log": (
        ["event_id"],
        ["event_time", "database_name", "permission", "logged_at"],
    ),
    "api_requests": (["request_id"], ["requested_at", "request_path", "logged_at"]),
    "data_products": (["product"], ["owner_domain"]),
    "product_policy": (["product"], ["owner_domain"]),
    "access_grants": ([], ["principal", "database_name", "permissions"]),
}
TABLES_WITHOUT_DUPLICATES = ("landing_lines", "data_products", "product_policy")
DOCUMENT_COLUMNS = ("line_text", "payload", "contract_json")

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "\t",
        "sp ",
        "a\rb",
        "a\r\nb",
        "a\n",
        "﻿x",
        " ",
        "é",
        "é",
        "\U0001f600",
        "￮",
    ),
    *(
        '"',
        '""',
        'a"b',
        "'",
        "`",
        "a,b",
        "\\",
        "a\\",
        "\\N",
        "#x",
        "null",
        "NaN",
        "07",
        "7",
        "1e3",
        "2026-01-01",
    ),
    *(".", "..", "_x", "a=b", "%", "+", "a.b", "-consumer", "ALL"),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1, 1, 2),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(9999, 1, 30),
]


def _inject_typo(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text) + 1)
    return text[:pos] + rng.choice(
        ["", text[pos + 1 :], *(char + text[pos:] for char in '", \t0-.e\\{}[]:é')]
    )


def _random_edge_case_value(
    rng: random.Random, column: pa.Field, value: object
) -> object:
    if column.name in DOCUMENT_COLUMNS:
        return value and _inject_typo(rng, value)
    if pa.types.is_string(column.type):
        return rng.choice(EDGE_CASE_STRINGS)
    if pa.types.is_temporal(column.type):
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    if pa.types.is_list(column.type):
        return rng.choice(
            [None, [], [None], [*(value or []), *rng.sample(EDGE_CASE_STRINGS, 3)]]
        )
    return (
        rng.choice([None, -(2**31), 2**31 - 1])
        if pa.types.is_integer(column.type)
        else None
    )


def write_fuzzed_tables(source: Path, target: Path, seed: int = 0) -> None:
    """Copy the input tables, injecting about 10% edge-case values, 10% values from other rows, and duplicate rows."""
    rng = random.Random(seed)
    for name, (key_columns, non_null_columns) in TABLE_CONSTRAINTS.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if key_columns:
            rows = list(
                {tuple(map(row.get, key_columns)): row for row in rows}.values()
            )
        for column in (
            column for column in table.schema if column.name not in key_columns
        ):
            for row in rng.sample(rows, len(rows) // 5):
                value = rng.choice(
                    [
                        _random_edge_case_value(rng, column, row[column.name]),
                        rng.choice(rows)[column.name],
                    ]
                )
                # Skip most lines, because one malformed line causes the whole file to be rejected.
                should_skip = column.name == "line_text" and rng.random() < 0.9
                if not should_skip and (
                    value is not None or column.name not in non_null_columns
                ):
                    row[column.name] = value
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
