"""Edge-case rows for the input tables. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import (
    TODAY,
    make_arrow_table,
    catalog_entry,
    customer,
    days_ago,
    order,
)
from vitrine.sources.feeds import CUSTOMERS, ORDERS
from vitrine.sources.inputs import SCHEMAS

TICK = timedelta(microseconds=1)
MORNING = days_ago(0, 6)
WEEK_BEFORE = days_ago(7, 6)
WINDOW_OPENS = days_ago(90, 0)
YESTERDAY_NOON = days_ago(1)

RAW_CUSTOMERS = [
    customer("edge-in", seq=1, person="twins"),
    customer("edge-in", seq=1, person="twins"),
    customer("edge-twin", "RJ", seq=2, person="twins"),
    customer("edge-out", "07", seq=3, person=None),
    customer("mover", "AC", seq=4, person="chain-a", landed=WEEK_BEFORE - TICK),
    customer("mover", "AP", seq=5, person="chain-b", landed=WEEK_BEFORE),
    customer("mover", None, seq=6, person="chain-c", landed=MORNING, city=None),
    customer("stale-last", "RR", seq=9, person="chain-c", landed=days_ago(20)),
    customer("stale-last", "TO", seq=8, person="chain-d", landed=days_ago(3)),
    customer("chain-a", 'S"P', seq=10, person="chain-d"),
    customer('odd "text"\\\t\x01é\U0001f600', "SP\n", seq=11, person=""),
    customer(" ", " ", seq=12, person=" "),
    customer("", "MG", seq=13, person="twins"),
    customer(None, "a/b:{c}%20", seq=14, person="chain-a"),
    customer("spells", "a/b:{c}%20", seq=15, person="solo"),
]

RAW_ORDERS = [
    order("o-in", "edge-in", WINDOW_OPENS, 1),
    order("o-twin", "edge-twin", WINDOW_OPENS, 2),
    order("o-out", "edge-out", WINDOW_OPENS - TICK, 3),
    order("o-moved", "mover", days_ago(2), 4),
    order("o-moved", "stale-last", days_ago(30, 0), 5, None, MORNING),
    order("o-undated", "stale-last", days_ago(1), 6),
    order("o-undated", "stale-last", None, 7, "", MORNING - TICK),
    order("o-ahead", 'odd "text"\\\t\x01é\U0001f600', days_ago(-400) + TICK, 8),
    order("o-before-1970", " ", datetime(1969, 12, 31, 23, 59, 59, 500000), 9),
    order("o-just-due", "chain-a", days_ago(1), 10, landed=MORNING),
    order("o-just-in-time", "EDGE-IN", days_ago(1), 11, landed=MORNING - TICK),
    order("o-nobody", "", days_ago(1), 12),
    order("", "edge-out", days_ago(1), 13),
    *(
        order(f"o-spell-{age}", "spells", days_ago(age), 1000 + age)
        for age in (700, 609, 517, 400, 305, 0, -1)
    ),
]

CUSTOMER_HEADER = ",".join(CUSTOMERS.columns)
ORDER_HEADER = ",".join(ORDERS.columns)
LANDING_FILES = {
    "customers/z/good.csv": [
        CUSTOMER_HEADER.title(),
        'k,"",007,"a,b", sp',
        "",
        "k,last,,,",
        ",x,x,x,x",
    ],
    "customers/z/padded.csv": [f" {CUSTOMER_HEADER}", "k,lost,,,"],
    "customers/z/blank-header.csv": ["", "k,lost,,,"],
    "customers/z/unreadable-header.csv": [
        'customer_id,"',
        'a"b,,,,',
        '"a""b",,,,',
        " ",
        "a,,,,,",
    ],
    "customers/z/header-only.csv": [CUSTOMER_HEADER, ""],
    "orders/z/good.csv": [
        ORDER_HEADER,
        'k,c,,"2024-02-29 23:59:59","",,,1900-01-01 00:00:00',
    ],
    "orders/z/times.csv": [
        ORDER_HEADER,
        *(
            f"k,c,s,,,,,{text}"
            for text in (
                "2025-02-29 00:00:00",
                "2026-1-01 00:00:00",
                "2026-01-01 24:00:00",
                " ",
            )
        ),
    ],
    "Customers/z/stray.csv": ["x"],
}
LANDING_LINES = [
    *(
        (path, line_no, text)
        for path, lines in LANDING_FILES.items()
        for line_no, text in enumerate(lines, 1)
    ),
    ("orders/z/no-first-line.csv", 2, ORDER_HEADER),
]

CONTRACT = json.dumps(
    {
        "properties": {
            "code": {"type": "string", "pattern": "^[A-Z]{2}$"},
            "n": {"type": "integer", "minimum": 0, "maximum": 9},
            "at": {"type": "string", "format": "date-time"},
            "with.dot": {"type": "boolean", "const": False},
        },
        "required": ["code", "undeclared"],
        "additionalProperties": False,
    }
)
DATA_PRODUCTS = [
    catalog_entry(
        "odd_strict",
        ["a.b.odd_loop", None, "odd_loop", ".bare"],
        CONTRACT,
        "24:00",
        ["x", None, "x"],
    ),
    catalog_entry("odd_loop", ["odd_loop"], "[]", "6:00", []),
    catalog_entry("odd_open", [], "{}", "23:59"),
    catalog_entry("odd_trailing", ["odd_strict"], CONTRACT + "}", None),
]
PAYLOADS = [
    '{"code": "SP\\n", "n": 10, "at": "2026-02-30T00:00:00Z", "with.dot": true, "undeclared": 1}',
    '{"code": "SP", "n": 9, "at": "2026-01-01t00:00:00.5-03:00", "extra": null}',
    '{"code": null, "n": 7.0, "at": 5, "Code": "SP"}',
    '{"code": "SP"} {"code": "RJ"}',
    '[{"code": "SP"}]',
    "null",
    "{}",
]
PRODUCT_RECORDS = [
    *((i, "odd_strict", TODAY, MORNING, payload) for i, payload in enumerate(PAYLOADS)),
    (20, "odd_loop", date(2026, 6, 14), days_ago(1, 6) + TICK, '{"n": 1e3}'),
    (20, "odd_loop", date(2026, 6, 14), days_ago(1, 6) + TICK, '{"n": 1e3}'),
    (21, "odd_loop", date(2026, 6, 16), YESTERDAY_NOON, None),
    (22, "odd_open", None, YESTERDAY_NOON, '{"cut": '),
]
PRODUCT_POLICY = [
    ("odd_strict", "odd", ["x", None, "x", "y"]),
    ("odd_unlisted", "odd", None),
]
ACCESS_GRANTS = [
    ("x-consumer", "odd", "odd_strict", ["SELECT", None]),
    ("x-consumer", "odd", "odd_strict", ["DESCRIBE", "SELECT"]),
    ("x-consumer", "odd", "secret", ["ALL"]),
    ("y-consumer", "odd", "odd_strict", []),
    ("y-consumer", "odd", None, ["SELECT"]),
    ("odd-admin", "odd", None, ["ALL"]),
    ("odd-admin", "odd", "", [None]),
]
ACCESS_LOG = [
    (i, YESTERDAY_NOON - i * TICK, principal, "odd", table, permission, MORNING)
    for i, (principal, table, permission) in enumerate(
        (principal, table, permission)
        for principal in ("x-consumer", "y-consumer", "odd-admin", "X-CONSUMER", None)
        for table in ("odd_strict", "secret", "", None)
        for permission in ("SELECT", "DROP", "ALL")
    )
]
ESTADOS = [None, "", "\u3000sp\u2028", "\u200bSP", "S P", "Rj\x85"]
API_REQUESTS = [
    *(
        (i, YESTERDAY_NOON, "odd", "/clientes/ativos", estado, 5000, YESTERDAY_NOON)
        for i, estado in enumerate(ESTADOS)
    ),
    (10, days_ago(100), None, "/clientes/por-estado", "??", None, MORNING),
    (11, YESTERDAY_NOON, None, "/clientes/ativos/", None, 28000, YESTERDAY_NOON),
    *(
        (
            size * 1000 + i,
            YESTERDAY_NOON + timedelta(seconds=1) - TICK,
            f"burst-{size}",
            "/",
            None,
            1,
            YESTERDAY_NOON,
        )
        for size in (50, 51, 100, 101)
        for i in (0, *range(size))
    ),
]

EDGE_CASE_ROWS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "landing_lines": LANDING_LINES,
    "product_records": PRODUCT_RECORDS,
    "access_log": ACCESS_LOG * 2,
    "api_requests": API_REQUESTS,
    "data_products": DATA_PRODUCTS,
    "product_policy": PRODUCT_POLICY,
    "access_grants": ACCESS_GRANTS,
}


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables to ``target_dir`` with the edge-case rows appended."""
    for name, rows in EDGE_CASE_ROWS.items():
        edge_cases = make_arrow_table(rows, SCHEMAS[name])
        source_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), target_dir / f"{name}.parquet"
        )
