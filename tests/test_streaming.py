"""Streaming tests covering late and duplicate rows, mid-batch failures and checkpoint loss."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from time import sleep
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    TODAY,
    customer,
    make_customers_df,
    days_ago,
    make_df,
    order,
    make_orders_df,
    write_delivery,
    write_parquet,
    write_text,
)
from tests.comparing import (
    assert_rows,
    physical_plan,
    collect_rows,
    count_scanned_rows,
    session_settings,
    shuffle_sizes,
)
from vitrine.operators.key_filter import build_bloom_filter
from vitrine.sources import scratch
from vitrine.sources.catalog import parse_partition_value
from vitrine.sources.deliveries import stream_deliveries
from vitrine.sources.feeds import CUSTOMERS, ORDERS
from vitrine.sources.files import list_names, unique_name
from vitrine.sources.inputs import SCHEMAS, stream_input
from vitrine.streaming import curated, ledger, monitoring, products
from vitrine.streaming.runner import StreamRun


class FileStreamHarness:
    """Writes input table files to a folder and runs a streaming query over them."""

    def __init__(self, spark, folder, table, start):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.start = start
        self.lose_progress()

    def lose_progress(self):
        self.progress = StreamRun(str(self.folder / unique_name("progress")))

    def run(self, *rows, files_per_batch=None):
        if rows:
            write_parquet(
                self.folder / "in" / unique_name("day") / "rows.parquet",
                self.table,
                rows,
            )
        stream_df = stream_input(
            self.spark, str(self.folder / "in"), self.table, files_per_batch
        )
        self.start(stream_df, self.progress).awaitTermination()

    def run_until_commit_of(self, table, *rows):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ZeroDivisionError"
        ):
            patch.setattr(table, "commit", lambda version: 1 / 0)
            self.run(*rows)


def make_live_active_customers(warehouse, product, dates):
    state, customers, lapses = map(warehouse.table, ("state", "customers", "lapses"))
    return products.StreamingActiveCustomers(
        state, product, customers, lapses, clock=lambda: dates[-1]
    )


def test_append_new_keys_deduplicates_customers(spark, warehouse, tmp_path):
    table = warehouse.folder_table("t", CUSTOMERS.schema, "customer_state")

    def run_stream(checkpoint):
        stream_df = stream_deliveries(spark, CUSTOMERS, str(tmp_path / "in"))
        query = curated.append_new_keys(
            CUSTOMERS, stream_df, table, StreamRun(str(tmp_path / checkpoint))
        )
        query.awaitTermination()
        return sum(batch.numInputRows for batch in query.recentProgress)

    write_delivery(
        tmp_path / "in/1/a.csv",
        CUSTOMERS,
        customer("a", "07"),
        customer("a", "07"),
        customer(None),
    )
    assert run_stream("progress")
    write_delivery(
        tmp_path / "in/2/a.csv", CUSTOMERS, customer("a", "RJ", 2), customer("b", "")
    )
    assert run_stream("progress")
    assert not run_stream("progress")
    assert run_stream("fresh progress")
    write_text(
        tmp_path / "in/3/a.csv", "a,b,c,d,e,f,g", "c,p,1,x,SP,2026-06-01 00:00:00,3"
    )
    with pytest.raises(StreamingQueryException, match="header"):
        run_stream("progress")
    assert_rows(
        table.read().select("customer_id", "customer_state"), [("a", "07"), ("b", None)]
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_stream_rejects_unclosed_quote(spark, warehouse, tmp_path, multiline):
    table = warehouse.folder_table("t", CUSTOMERS.schema, "customer_state")
    # Synthetic file that is deliberately malformed.
    write_text(
        tmp_path / "in/a b+[c].csv",
        ",".join(CUSTOMERS.columns),
        'a,p,1,x,"SP',
        "b,p,1,x,RJ",
    )
    stream_df = stream_deliveries(
        spark, CUSTOMERS, str(tmp_path / "in"), stamped=False, multiline=multiline
    )
    with pytest.raises(StreamingQueryException, match="unclosed quote"):
        curated.append_new_keys(
            CUSTOMERS, stream_df, table, StreamRun(str(tmp_path / "progress"))
        ).awaitTermination()
    assert not table.folder_names()


def test_streaming_upsert_updates_partitions_and_preserves_unaffected_files(
    spark, warehouse, tmp_path
):
    table = warehouse.table("t")

    def start_query(stream_df, run):
        return curated.upsert_deliveries(ORDERS, stream_df, table, run)

    harness = FileStreamHarness(spark, tmp_path, "raw_orders", start_query)
    history = [order(f"old{i}", "c", None, 100 + i) for i in range(20)]
    harness.run(*history, order("a", "c", days_ago(1), 5, "shipped"))
    initial_files = set(table.read().inputFiles())
    harness.run(order("b", "c", days_ago(1), 1), order("c", "c", None, 2))
    harness.run(
        order("a", "c", days_ago(1), 4, "approved"), order("b", None, None, 6, "")
    )
    version = table.current()
    assert initial_files < set(table.read().inputFiles())
    assert sorted(map(parse_partition_value, version.folders), key=str) == [
        None,
        "delivered",
        "delivered",
        "shipped",
    ]
    harness.lose_progress()
    harness.run(files_per_batch=1)
    assert table.current() == version
    latest = [
        order("a", "c", days_ago(1), 5, "shipped"),
        order("b", None, None, 6, None),
        order("c", "c", None),
    ]
    assert_rows(
        spark.table(table.catalog_name).drop("landing_seq"),
        [row[:8] for row in history + latest],
    )


def test_state_counts_track_updates_and_recover_from_failure_between_commits(
    spark, warehouse, tmp_path
):
    state = warehouse.table("state")
    counts = warehouse.table("counts")
    harness = FileStreamHarness(
        spark,
        tmp_path,
        "raw_customers",
        products.StreamingCustomersByState(state, counts).follow,
    )
    harness.run(customer("a", "AC", 1), customer("b", "BA", 5))
    harness.run_until_commit_of(
        counts, customer("a", None, 2), customer("b", "AC", 4), customer("c", "BA", 3)
    )
    assert_rows(counts.read(), [("AC", 1), ("BA", 1)])
    for _ in range(2):
        harness.run()
        assert_rows(counts.read(), [(None, 1), ("BA", 2)])
        harness.lose_progress()


def test_ledger_compaction_preserves_counts(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "BATCHES_BEFORE_COMPACTION", 1)
    state = warehouse.table("state")
    counts = warehouse.table("counts")
    harness = FileStreamHarness(
        spark,
        tmp_path,
        "raw_customers",
        products.StreamingCustomersByState(state, counts).follow,
    )
    for seq, state_code in enumerate(["AC", "BA", "CE"]):
        harness.run(
            customer("mover", state_code, seq), customer("settled", state_code, -seq)
        )
    assert_rows(counts.read(), [("AC", 1), ("CE", 1)])
    assert state.read().count() == 2


def test_active_customers_expire_while_stream_is_running_or_stopped(
    spark, warehouse, tmp_path, monkeypatch
):
    order_ages = {"a": 90, "b": 89, "c": 88, "d": 1}
    warehouse.table("customers").publish(
        make_customers_df(spark, *map(customer, order_ages))
    )
    write_parquet(
        tmp_path / "in/a.parquet",
        "raw_orders",
        [order(key, key, days_ago(order_ages[key])) for key in order_ages],
    )
    product = warehouse.table("product")
    dates = [TODAY]
    job = make_live_active_customers(warehouse, product, dates)
    run = StreamRun(str(tmp_path / "progress"), "1 second")
    query = job.follow(stream_input(spark, str(tmp_path / "in"), "raw_orders"), run)
    query.processAllAvailable()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.keep_up, query, 0.1)
        dates.append(TODAY + timedelta(1))
        while not future.done() and warehouse.table("product").published().number == 1:
            sleep(0.1)
        query.stop()
    future.result()
    assert_rows(product.read().select("customer_id"), [("b",), ("c",), ("d",)])

    dates.append(TODAY + timedelta(5))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(product, "commit", lambda version: 1 / 0)
        make_live_active_customers(warehouse, product, dates).catch_up()
    make_live_active_customers(warehouse, product, dates).catch_up()
    assert_rows(
        product.read().select("customer_id", "dias_desde_ultima_compra"), [("d", 6)]
    )
    lapses_df = warehouse.table("lapses").read().select("customer_id", "lapsed_on")
    assert_rows(
        lapses_df, [(key, TODAY + timedelta(91 - order_ages[key])) for key in "abc"]
    )


def test_date_rollover_does_not_scan_ledger_or_customers(spark, warehouse, monkeypatch):
    warehouse.table("customers").publish(make_customers_df(spark, *map(customer, "ab")))
    product = warehouse.table("product")
    dates = [TODAY]
    job = make_live_active_customers(warehouse, product, dates)
    job.ledger.enter(
        make_orders_df(
            spark, order("1", "a", days_ago(90)), order("2", "b", days_ago(3))
        )
    )
    job.catch_up()
    product_files = set(product.read().inputFiles())
    monkeypatch.setattr(product, "stage", Mock(wraps=product.stage))
    dates.append(TODAY + timedelta(1))
    job.catch_up()
    assert [set(call.args[0].inputFiles()) for call in product.stage.mock_calls] == [
        product_files
    ]
    assert_rows(
        product.read().select("customer_id", "dias_desde_ultima_compra"), [("b", 4)]
    )


def test_incremental_product_matches_full_rebuild_after_clock_changes(spark, warehouse):
    edge_case_customers = [
        customer("a", None, person=None),
        customer("b", "07"),
        customer("b", "07"),
        customer("c", "a/%20"),
    ]
    warehouse.table("customers").publish(
        make_customers_df(spark, *edge_case_customers, customer("d"), customer(None))
    )
    product = warehouse.table("product")
    dates = [TODAY]
    job = make_live_active_customers(warehouse, product, dates)
    boundary_orders = [
        order("1", "a", days_ago(90, 23)),
        order("2", "b", days_ago(89, 0)),
        order("3", "c", days_ago(-2)),
    ]
    incomplete_orders = [
        order("4", "d", None),
        order("5", None, days_ago(1)),
        order(None, "d", days_ago(1)),
    ]
    job.ledger.enter(
        make_orders_df(
            spark,
            *boundary_orders,
            *boundary_orders,
            *incomplete_orders,
            order("6", "d", days_ago(91)),
        )
    )
    for days, n_active in (0, 4), (1, 3), (2, 1), (-1, 5), (200, 0), (201, 0):
        dates.append(TODAY + timedelta(days))
        job.catch_up()
        assert_rows(product.read(), collect_rows(job.active_on(dates[-1])))
        assert product.published().metrics == {"rows": n_active}
    lapses_df = warehouse.table("lapses").read().select("customer_id", "lapsed_on")
    assert_rows(
        lapses_df,
        [
            (key, TODAY + timedelta(days))
            for key, days in zip("dabbc", (0, 1, 2, 2, 93))
        ],
    )


def test_streaming_product_skips_orders_older_than_window(spark, warehouse):
    warehouse.table("customers").publish(make_customers_df(spark, customer("a")))
    job = make_live_active_customers(warehouse, warehouse.table("product"), [TODAY])
    job.ledger.enter(
        make_orders_df(
            spark, *(order(str(i), "a", days_ago(i % 900)) for i in range(120_000))
        )
    )
    assert count_scanned_rows(job.active_on(TODAY)) < 120_000 / 3


def test_stream_skips_old_orders_when_session_uses_int96_timestamps(
    spark, warehouse, tmp_path
):
    warehouse.table("customers").publish(make_customers_df(spark, customer("a")))
    job = make_live_active_customers(warehouse, warehouse.table("product"), [TODAY])
    harness = FileStreamHarness(spark, tmp_path, "raw_orders", job.follow)
    conf_key = "spark.sql.parquet.outputTimestampType"
    with session_settings(spark, {conf_key: "INT96"}):
        harness.run(*(order(str(i), "a", days_ago(i % 900)) for i in range(120_000)))
        assert spark.conf.get(conf_key) == "INT96"
    assert count_scanned_rows(job.active_on(TODAY)) < 120_000 / 3


def test_bloom_filter_limits_shuffle_to_affected_customers(spark, warehouse):
    customer_ids = [str(i) for i in range(5_000)]
    warehouse.table("customers").publish(
        make_customers_df(spark, *map(customer, customer_ids))
    )
    job = make_live_active_customers(warehouse, warehouse.table("product"), [TODAY])
    job.ledger.enter(
        make_orders_df(spark, *(order(key, key, days_ago(1)) for key in customer_ids))
    )
    customer_filter = build_bloom_filter(
        make_customers_df(spark, customer("7")), "customer_id"
    )
    assert sum(map(sum, shuffle_sizes(job.active_on(TODAY, customer_filter)))) < len(
        customer_ids
    )


def test_batch_materializes_only_reused_dataframes(spark, warehouse, monkeypatch):
    warehouse.table("customers").publish(make_customers_df(spark, customer("a")))
    job = make_live_active_customers(warehouse, warehouse.table("product"), [TODAY])
    materialize_spy = Mock(wraps=scratch.materialize)
    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    for seq, expected_calls in (1, 0), (2, 2):
        job.ledger.enter(make_orders_df(spark, order("1", "a", days_ago(seq), seq)))
        job.catch_up()
        assert materialize_spy.call_count == expected_calls
    changes_df = materialize_spy.call_args.args[0]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert physical_plan(changes_df.select("*")).count("ReusedExchange") == 2


def test_streaming_product_handles_empty_duplicate_and_incomplete_batches(
    spark, warehouse, tmp_path
):
    warehouse.table("customers").publish(
        make_customers_df(spark, customer("a", None), customer("b"), customer(None))
    )
    job = make_live_active_customers(warehouse, warehouse.table("product"), [TODAY])
    harness = FileStreamHarness(spark, tmp_path, "raw_orders", job.follow)
    missing_key_orders = [order(None, "a", days_ago(1)), order("", "b", days_ago(1))]
    valid_orders = [
        order("1", "a", days_ago(5), 2),
        order("2", "b", days_ago(6), 3),
        order("3", "b", datetime(1, 1, 1), 4),
    ]
    for rows, expected_batches, expected_recency in [
        (missing_key_orders, 1, {}),
        (valid_orders * 2, 2, {"a": 5, "b": 6}),
        (missing_key_orders, 2, {"a": 5, "b": 6}),
        ([*valid_orders, order("1", "b", days_ago(1), 1)], 2, {"a": 5, "b": 6}),
        ([order("1", "", days_ago(5), 5), order("2", "b", None, 6)], 3, {}),
        ([order("4", None, days_ago(1), 7)], 4, {}),
    ]:
        harness.run(*rows)
        assert_rows(
            job.product.read().select("customer_id", "dias_desde_ultima_compra"),
            expected_recency.items(),
        )
        assert (job.ledger.last_batch(), job.product.published().metrics) == (
            expected_batches,
            {"rows": len(expected_recency)},
        )
        assert (
            len(list_names(spark, job.ledger.table.location, "write="))
            == expected_batches
        )


def test_access_denials_are_counted_once_by_event_hour(spark, warehouse, tmp_path):
    grants_df = make_df(
        spark, [("crm", "shop", "t", ["SELECT"])] * 2, SCHEMAS["access_grants"]
    )
    counts = warehouse.table("counts")

    def start_query(stream_df, run):
        return monitoring.monitor_denied_access(stream_df, grants_df, counts, run)

    def make_event(event_id, age_days, permission, principal="crm"):
        return (
            event_id,
            days_ago(age_days) + timedelta(minutes=event_id),
            principal,
            "shop",
            "t",
            permission,
            days_ago(0),
        )

    harness = FileStreamHarness(spark, tmp_path, "access_log", start_query)
    harness.run(
        make_event(1, 400, "SELECT"),
        make_event(2, 1, "DROP", None),
        make_event(3, 2, "SELECT"),
    )
    harness.run_until_commit_of(
        counts,
        make_event(4, 400, "DROP"),
        make_event(4, 400, "DROP"),
        make_event(1, 400, "SELECT"),
    )
    for _ in range(2):
        harness.run()
        assert_rows(
            counts.read().drop("day"),
            [(days_ago(400), "crm", 2, 1), (days_ago(1), None, 1, 1)],
        )
        harness.lose_progress()


def test_state_parameters_are_counted_by_outcome(spark, warehouse, tmp_path):
    counts = warehouse.table("counts")

    def start_query(stream_df, run):
        return monitoring.monitor_state_parameters(stream_df, counts, run)

    def make_request(request_id, estado, path="/clientes/ativos"):
        return (request_id, days_ago(3), None, path, estado, None, days_ago(0))

    harness = FileStreamHarness(spark, tmp_path, "api_requests", start_query)
    harness.run(make_request(0, "SP", "/clientes/por-estado"))
    assert_rows(counts.read(), [])
    harness.run(make_request(1, None), make_request(2, " sp"), make_request(3, ""))
    harness.run(make_request(3, ""), make_request(4, "XX"))
    assert_rows(counts.read().drop("day"), [(days_ago(3), 1, 1, 2)])


def test_batch_scans_and_recomputes_only_affected_hours(spark, warehouse, tmp_path):
    counts = warehouse.table("counts")

    def start_query(stream_df, run):
        return monitoring.monitor_state_parameters(stream_df, counts, run)

    harness = FileStreamHarness(spark, tmp_path, "api_requests", start_query)
    for hour, ids in (3, range(50)), (4, range(50, 60)), (4, range(55, 65)):
        harness.run(
            *(
                (
                    key,
                    days_ago(1, hour),
                    None,
                    "/clientes/ativos",
                    None,
                    None,
                    days_ago(0),
                )
                for key in ids
            )
        )
    assert_rows(
        counts.read().drop("day"),
        [(days_ago(1, 3), 50, 0, 0), (days_ago(1, 4), 15, 0, 0)],
    )
    ledger_df = spark.table(f"{warehouse.database}.counts_ledger")
    _, in_affected_hours = monitoring.get_affected_hours(
        ledger_df.where("request_id >= 55")
    )
    assert count_scanned_rows(ledger_df.where(in_affected_hours)) == 15


def test_extreme_event_timestamps_are_counted(spark, warehouse, tmp_path):
    counts = warehouse.table("counts")
    # The minimum timestamp (an unset clock), a date in the Julian-Gregorian cutover gap, and the maximum hour.
    hours = [datetime(1, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31, 23)]
    requests = [
        (key, hour, None, "/clientes/ativos", None, None, days_ago(0))
        for key, hour in enumerate(hours * 2)
    ]

    def start_query(stream_df, run):
        return monitoring.monitor_state_parameters(stream_df, counts, run)

    harness = FileStreamHarness(spark, tmp_path, "api_requests", start_query)
    harness.run(*requests[:3])
    harness.run(*requests)
    assert_rows(
        spark.table(counts.catalog_name).drop("day"),
        [(hour, 2, 0, 0) for hour in hours],
    )
