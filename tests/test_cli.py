"""End-to-end CLI tests on the sample shop in FIXTURES.md, with synthetic ids and cities."""

import json
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.building import (
    TODAY,
    customer,
    days_ago,
    order,
    write_delivery,
    write_parquet,
    write_text,
)
from vitrine import definitions
from vitrine.cli import main
from vitrine.cli.saved_reads import SAVED_QUERIES
from vitrine.sources.feeds import CUSTOMERS, ORDERS
from vitrine.sources.files import unique_name

STATES = ["SP", "RJ", "MG", "BA", "PR", "RS", "CE", "PE", "DF", "SP"]

# Age in days of each customer's only order. The tenth customer has no orders.
AGES = [36, 56, 87, 14, 21, 125, 161, 379, 530]

DATE_ARGS = ("--date", TODAY)


class CliRunner:
    """Run CLI commands against one warehouse and return parsed JSON from stdout, or stderr if stdout is empty."""

    def __init__(self, folder, capsys):
        self.where = (
            "--warehouse",
            folder / "warehouse",
            "--database",
            unique_name("shop"),
        )
        self.capsys = capsys

    def __call__(self, *args, status=0):
        assert main([str(arg) for arg in (*args, *self.where)]) == status
        captured = self.capsys.readouterr()
        return json.loads(captured.out) if captured.out else captured.err

    def rows(self, *args):
        return [tuple(row.values()) for row in self(*args)["rows"]]


@pytest.fixture
def shell(spark, tmp_path, capsys):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    yield CliRunner(tmp_path, capsys)
    spark.conf.set("spark.sql.session.timeZone", original_timezone)
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory of plain CSV files without ingestion metadata."""
    customers = [
        f"c{number},p{number},01310,vila nova,{state}"
        for number, state in enumerate(STATES, 1)
    ]
    orders = [
        f"o{number},c{number},delivered,{days_ago(age)},,,,"
        for number, age in enumerate(AGES, 1)
    ]
    write_text(
        tmp_path / "landing/customers/all.csv", ",".join(CUSTOMERS.columns), *customers
    )
    write_text(tmp_path / "landing/orders/all.csv", ",".join(ORDERS.columns), *orders)
    return tmp_path / "landing"


def read_exported_response(summary):
    (uri,) = summary["files"]
    return json.loads(Path(unquote(urlparse(uri).path)).read_text("utf-8"))


def test_daily_pipeline_end_to_end(shell, landing):
    assert shell("daily", "--source", landing, "--plain", *DATE_ARGS) == {
        "data_referencia": "2026-06-15",
        "customer_rows": 10,
        "order_rows": 9,
        "aggregated_states": 9,
        "total_clientes": 10,
        "active_customers": 5,
        "dias_atividade": 90,
    }
    assert shell("check", *DATE_ARGS)["passed"]
    assert not shell("check", *DATE_ARGS, "--window-days", 30, status=1)["passed"]

    results = {name: shell.rows("read", name) for name in SAVED_QUERIES}
    assert results["total"] == [(10,)] and results["active-by-snapshot"] == [
        ("2026-06-15", 5)
    ]
    assert results["registered-and-active"][:3] == [
        (1, "SP", 2, 1),
        (2, "BA", 1, 1),
        (3, "CE", 1, 0),
    ]
    assert [row[0] for row in results["last-30-days"]] == ["c4", "c5"]
    recency_query = (
        "SELECT dias_desde_ultima_compra AS days FROM active_customers ORDER BY days"
    )
    assert shell("sql", recency_query, "--show", 2) == {
        "rows": [{"days": 14}, {"days": 21}],
        "has_more": True,
    }
    assert shell("sql", recency_query, "--save-as", "ages") == {"version": 1, "rows": 5}

    assert read_exported_response(shell("answer-states"))[0]["total_clientes"] == 2
    assert [
        record["customer_id"]
        for record in read_exported_response(shell("answer-active", "--estado", " rj"))
    ] == ["c2"]
    assert "'XXX'" in shell("answer-active", "--estado", "XXX", status=1)
    assert shell("answer-all-states")["rows"] == shell("export-active")["rows"] == 5

    database = shell.where[-1]
    definition = Path(definitions.__file__).with_name("customers_by_state.json")
    shell(
        "sql",
        "SELECT * FROM orders WHERE customer_id <> 'c1'",
        "--save-as",
        "other_orders",
    )
    assert not shell(
        "check", *DATE_ARGS, "--orders", f"{database}.other_orders", status=1
    )["passed"]
    shell(
        "sql",
        "SELECT customer_state, total_clientes FROM customers_by_state",
        "--save-as",
        "customers_by_state",
    )
    assert "data_referencia is missing" in shell("check", *DATE_ARGS, status=1)
    assert shell(
        "publish", definition, "--customers", f"{database}.customers", *DATE_ARGS
    )["passed"]


def test_individual_job_commands(shell, landing, tmp_path):
    assert "nothing has been published" in shell("read", "total", status=1)
    write_text(landing / "orders/ragged.csv", ",".join(ORDERS.columns), "o1,c1")
    assert "ragged.csv cannot be read" in shell(
        "ingest", "orders", "--source", landing / "orders", "--plain", status=1
    )
    assert shell(
        "ingest", "customers", "--source", landing / "customers", "--plain"
    ) == {"version": 1, "rows": 10}
    assert shell("ingest-sound-files", "orders", "--source", landing) == {
        "version": 1,
        "rows": 9,
        "rejected_files": 1,
    }
    write_delivery(
        tmp_path / "week/a.csv", CUSTOMERS, customer("c4", "bahia", landed=days_ago(1))
    )
    assert shell("upsert", "customers", "--source", tmp_path / "week") == {
        "version": 2,
        "rows": 10,
    }

    published = shell("publish-states", *DATE_ARGS, "--property", "owner_team", "crm")
    assert published == {"version": 1, "rows": 9, "total_clientes": 10}
    assert shell.rows("read", "total") == [(10,)]
    assert ("owner_team", "crm") in shell.rows(
        "sql", "SHOW TBLPROPERTIES customers_by_state"
    )
    assert ("data_referencia", "date", "Date of the snapshot.") in shell.rows(
        "sql", "DESCRIBE customers_by_state"
    )
    assert "no active customer" in shell(
        "publish-active", "--date", "2026-08-31", status=1
    )
    assert (
        shell("publish-active", *DATE_ARGS, "--gated").items()
        >= {"rows": 4, "quarantined": 1}.items()
    )
    shell("refresh-active", "--date", "2026-06-22")
    changes_query = (
        "SELECT customer_id, change_kind FROM active_customers_changes ORDER BY 1"
    )
    assert shell.rows("sql", changes_query) == [("c3", "left"), ("c4", "entered")]
    assert (
        shell(
            "backfill-states",
            "--source",
            tmp_path / "week",
            "--since",
            "2026-06-01",
            *DATE_ARGS,
        )["rows"]
        == 1
    )
    superseded = shell("tidy", "customers", "--keep-versions", 1)["superseded_folders"]
    assert [Path(folder).name for folder in superseded] == ["customer_state=BA"]

    write_delivery(tmp_path / "hour/a.csv", CUSTOMERS, customer("c11"))
    assert shell("upsert", "customers", "--source", tmp_path / "hour") == {
        "version": 3,
        "rows": 11,
    }
    assert (
        shell("tidy", "customers", "--compact").items()
        >= {"version": 4, "rows": 11}.items()
    )


def test_delivery_streaming_commands(shell, tmp_path):
    write_delivery(
        tmp_path / "customers/1/a.csv", CUSTOMERS, customer("a"), customer("b", "RJ", 2)
    )
    write_delivery(tmp_path / "orders/1/a.csv", ORDERS, order("1", "a", days_ago(3)))
    shell("stream-append", "customers", "--source", tmp_path / "customers")
    assert shell("crawl", "customers") == {"findings": []}
    shell("stream-upsert", "customers", "--source", tmp_path / "customers")
    shell("stream-states", "--source", tmp_path / "customers")
    shell("stream-active", "--source", tmp_path / "orders", *DATE_ARGS)
    assert shell.rows("sql", "SELECT count(*) FROM customers_appended") == [(2,)]
    assert shell.rows("sql", "SELECT * FROM live_customers_by_state ORDER BY 1") == [
        ("RJ", 1),
        ("SP", 1),
    ]
    assert shell.rows(
        "sql", "SELECT customer_id, dias_desde_ultima_compra FROM live_active_customers"
    ) == [("a", 3)]


def test_log_streaming_commands(shell, tmp_path):
    ts = days_ago(1)
    write_parquet(
        tmp_path / "log/a.parquet",
        "access_log",
        [(1, ts, "crm", "shop", "t", "DROP", ts)],
    )
    write_parquet(
        tmp_path / "grants.parquet", "access_grants", [("crm", "shop", "t", ["SELECT"])]
    )
    write_parquet(
        tmp_path / "requests/a.parquet",
        "api_requests",
        [(1, ts, "app", "/clientes/ativos", "XX", 9, ts)],
    )
    shell(
        "stream-denials",
        "--source",
        tmp_path / "log",
        "--grants",
        tmp_path / "grants.parquet",
    )
    shell("stream-requests", "--source", tmp_path / "requests")
    assert shell.rows("sql", "SELECT principal, n_denied FROM denied_access") == [
        ("crm", 1)
    ]
    assert shell.rows("sql", "SELECT n_filtered, n_rejected FROM state_parameters") == [
        (0, 1)
    ]


def test_plan_command_publishes_result(shell, test_data):
    plan_args = ("plan", "top_states", "--source", test_data / "sf0.001")
    assert shell(*plan_args) == {"version": 1, "rows": 5}
    assert shell(*plan_args, "--set", "limit", 2) == {"version": 2, "rows": 2}
    assert "['limit']" in shell(*plan_args, "--set", "limits", 2, status=1)


def test_federate_derives_rules_and_grants_from_product_documents(shell, tmp_path):
    def write_json(path, document):
        write_text(tmp_path / path, json.dumps(document, indent=2))

    metadata = {
        "name": "sales_v1",
        "domain": "shop",
        "source_tables": ["till.receipts"],
        "format": "parquet",
    }
    write_json(
        "my products/sales/about/metadata.json",
        {**metadata, "sla": {"deadline_utc": "07:30"}},
    )
    write_json(
        "my products/sales/terms/schema.json",
        {"properties": {"n": {"type": "integer", "minimum": 0}}},
    )
    write_json("my products/bare/metadata.json", {"name": "bare_v1", "domain": "shop"})
    write_json(
        "policy.json",
        {"owner_domain": "shop", "products": {"sales_v1": {"consumers": ["crm"]}}},
    )
    federate_args = (
        "federate",
        "--source",
        tmp_path / "my products",
        "--policy",
        tmp_path / "policy.json",
    )
    shell(*federate_args)
    write_json("my products/copy/metadata.json", metadata)
    assert "sales_v1" in shell(*federate_args, status=1)

    deadlines_query = "SELECT product, sla.deadline_utc FROM data_products ORDER BY 1"
    assert shell.rows("sql", deadlines_query) == [
        ("bare_v1", None),
        ("sales_v1", "07:30"),
    ]
    assert shell.rows(
        "sql", "SELECT product, field_name, minimum FROM contract_rules"
    ) == [("sales_v1", "n", 0)]
    assert shell.rows("sql", "SELECT * FROM contract_problems") == [
        ("bare_v1", "no contract")
    ]
    grants_query = "SELECT principal, database_name, table_name FROM effective_grants WHERE permission = 'SELECT' ORDER BY 1"
    assert shell.rows("sql", grants_query) == [
        ("crm-consumer", "shop", "sales_v1"),
        ("shop-api", "shop", "sales_v1"),
        ("shop-etl", "till", "receipts"),
    ]
