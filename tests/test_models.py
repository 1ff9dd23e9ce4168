"""Tests for the trained models on holdout data and degenerate input."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.building import (
    TODAY,
    customer,
    make_customers_df,
    days_ago,
    make_df,
    order,
    make_orders_df,
)
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from vitrine.models import repurchase, segments
from vitrine.models.access_anomalies import AccessBaseline, aggregate_hourly_usage
from vitrine.operators.products import in_window
from vitrine.plans import governance, marketing
from vitrine.plans.shop import WITH_SHOP, ShopViews
from vitrine.sources.inputs import SCHEMAS

CUTOFF = TODAY - timedelta(90)


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_repurchase_scores_predict_holdout_window_without_leakage(
    spark, data_dir, warehouse
):
    result_df = marketing.repurchase_scores(spark, data_dir, warehouse=warehouse)
    expected_sql = f"""{WITH_SHOP}
    SELECT customer_id, count(*) FILTER (age >= 0) AS n_orders, min(age) FILTER (age >= 0) AS recency_days,
           bool_or(age BETWEEN -90 AND -1) AS bought_again
    FROM (SELECT customer_id, DATE '{CUTOFF}' - order_purchase_timestamp::DATE AS age FROM orders)
    WHERE customer_id IS NOT NULL GROUP BY 1 HAVING n_orders > 0
    """
    assert_matches_sql(result_df.drop("score"), data_dir, expected_sql)
    scores = result_df.toPandas()
    table = warehouse.table("repurchase_scores")
    auc = area_under_roc(scores.score, scores.bought_again)
    assert auc > area_under_roc(-scores.recency_days, scores.bought_again)
    assert table.published().metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert scores.score.between(0, 1).all()
    assert scores.score.mean() == pytest.approx(scores.bought_again.mean(), abs=0.1)

    history_df = ShopViews(spark, data_dir).orders.where(
        ~in_window(col("order_purchase_timestamp"), TODAY, 89)
    )
    no_holdout_table = warehouse.table("blind")
    repurchase.train_and_score(history_df, no_holdout_table, CUTOFF)
    expected = pytest.approx(dict(zip(scores.customer_id, scores.score)), abs=1e-9)
    assert (
        dict(collect_rows(no_holdout_table.read().select("customer_id", "score")))
        == expected
    )
    rescored_df = repurchase.RepurchaseModel.load(table).score_buyers(
        history_df, CUTOFF
    )
    assert dict(collect_rows(rescored_df.select("customer_id", "score"))) == expected


@pytest.mark.parametrize("ages", [[], [100], [300]])
def test_repurchase_scores_with_minimal_history(spark, warehouse, ages):
    table = warehouse.table("scores")
    repurchase.train_and_score(
        make_orders_df(spark, *(order("o", "a", days_ago(age)) for age in ages)),
        table,
        CUTOFF,
    )
    assert [
        0 < score < 1 for (score,) in collect_rows(table.read().select("score"))
    ] == [True] * len(ages)


def test_segments_form_compact_clusters(spark, data_dir, warehouse):
    result_df = marketing.segment_active_customers(spark, data_dir, warehouse=warehouse)
    expected_sql = f"""{WITH_SHOP}
    SELECT customer_id, dias_desde_ultima_compra, n_orders FROM active JOIN buyers USING (customer_id)
    """
    assert_matches_sql(result_df.drop("segment"), data_dir, expected_sql)
    members = result_df.toPandas()
    features = np.column_stack(
        [members.dias_desde_ultima_compra.clip(lower=0), np.log(members.n_orders)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(members.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[members.segment == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == members.segment).mean() >= 0.98
    assert ((features - centroids[members.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()
    sizes_df = (
        warehouse.table("segment_profiles").read().select("segment", "n_customers")
    )
    assert_rows(sizes_df, members.segment.value_counts().items())


@pytest.mark.parametrize("ages", [[], [0, -3, 0]])
def test_customers_with_equal_features_share_a_segment(spark, warehouse, ages):
    customers_df = make_customers_df(
        spark, *(customer(str(i)) for i in range(len(ages)))
    )
    orders_df = make_orders_df(
        spark, *(order(str(i), str(i), days_ago(age)) for i, age in enumerate(ages))
    )
    members_table = warehouse.table("members")
    segments.train_and_publish_segments(
        customers_df, orders_df, members_table, warehouse.table("profiles"), TODAY
    )
    assert_rows(members_table.read().select("segment"), [(0,)] * len(ages))


def test_detects_injected_access_anomalies_in_holdout_week(spark, warehouse):
    # Synthetic access log: a high-volume role that uses 30 tables every hour, and a low-volume role that uses 3.
    rng, events = random.Random(5), []

    def add_events(principal, hour, tables):
        for table in tables:
            events.append(
                (len(events), hour, principal, "shop", f"t{table}", "SELECT", hour)
            )

    for hour in (
        days_ago(age, hour_of_day) for age in range(21) for hour_of_day in range(8, 20)
    ):
        add_events("busy", hour, rng.choices(range(30), k=rng.randint(40, 80)))
        add_events("quiet", hour, rng.choices(range(3), k=rng.randint(0, 4)))
    add_events("quiet", days_ago(15, 3), range(30))
    injected_anomalies = {
        ("quiet", days_ago(2, 3)): range(30),
        ("busy", days_ago(3, 3)): range(50, 75),
        (None, days_ago(4, 3)): range(20),
    }
    for (principal, hour), tables in injected_anomalies.items():
        add_events(principal, hour, tables)

    grants_df = make_df(
        spark,
        [(role, "shop", None, ["ALL"]) for role in ("busy", "quiet")],
        SCHEMAS["access_grants"],
    )
    usage_df = aggregate_hourly_usage(
        make_df(spark, events * 2, SCHEMAS["access_log"]), grants_df
    )
    is_last_week = in_window(col("hour_start"), TODAY, 6)
    AccessBaseline.learn(usage_df.where(~is_last_week), warehouse)
    anomalies_df = AccessBaseline.load(warehouse).unusual_hours(
        usage_df.where(is_last_week)
    )
    expected = [(*key, len(tables)) for key, tables in injected_anomalies.items()]
    assert_rows(anomalies_df.select("principal", "hour_start", "n_events"), expected)


def test_sample_log_anomalies_are_rare_and_include_hour_with_most_tables(
    spark, data_dir, warehouse
):
    anomalies = collect_rows(
        governance.detect_access_anomalies(spark, data_dir, warehouse).select(
            "principal", "hour_start"
        )
    )
    hourly_counts_df = (
        warehouse.table("hourly_access")
        .read()
        .groupBy("actor.principal", "hour_start")
        .count()
    )
    peak_hour, *other_hours = collect_rows(
        hourly_counts_df.orderBy(desc("count")).drop("count")
    )
    assert peak_hour in anomalies and len(anomalies) < 0.01 * len(other_hours)


@pytest.mark.parametrize("quiet_hours", [0, 6])
def test_access_burst_by_infrequent_principal_does_not_become_its_baseline(
    spark, warehouse, quiet_hours
):
    normal_accesses = [(days_ago(age), "orders") for age in range(2, 2 + quiet_hours)]
    burst_accesses = [
        (days_ago(1) + timedelta(seconds=i), f"table{i}") for i in range(-50, 40)
    ]
    events = [
        (event_id, ts, "analyst", "shop", table, "SELECT", ts)
        for event_id, (ts, table) in enumerate(normal_accesses + burst_accesses)
    ]
    usage_df = aggregate_hourly_usage(
        make_df(spark, events, SCHEMAS["access_log"]),
        make_df(spark, [], SCHEMAS["access_grants"]),
    )
    anomalies_df = AccessBaseline.learn(usage_df, warehouse).unusual_hours(usage_df)
    assert sorted(collect_rows(anomalies_df.select("hour_start", "n_tables"))) == [
        (days_ago(1, 11), 50),
        (days_ago(1), 40),
    ]
