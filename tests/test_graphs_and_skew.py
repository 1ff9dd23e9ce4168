"""Tests for iterative operators and salted joins, run across many tasks and compared with brute-force results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from tests.building import catalog_entry, make_df
from tests.comparing import (
    CLUSTER_LIKE_CONF,
    assert_rows,
    physical_plan,
    collect_rows,
    session_settings,
)
from vitrine.contracts.records import record_violations, schema_drift
from vitrine.operators.components import connected_components
from vitrine.operators.key_filter import MAX_WORDS, build_bloom_filter
from vitrine.operators.lineage import find_upstream_tables
from vitrine.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    join_with_lookup,
    salted_join,
)
from vitrine.plans import governance, reading
from vitrine.sources.inputs import SCHEMAS, read_inputs


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in components.items()]


@pytest.mark.parametrize("last_pass_edges", [0, 40])
def test_connected_components_on_chain_star_and_random_graphs(spark, last_pass_edges):
    rng = random.Random(3)
    chain = [f"c{i}" for i in rng.sample(range(300), 300)]
    edges = [*zip(chain, chain[1:]), *(("hub", f"a{i}") for i in range(500))]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(150)]
    edges += [("loop", "loop"), ("\U0001f600", "\uffee"), ("\uffee", "\U0001f600")]
    with session_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": "3"}
    ):
        components_df = connected_components(
            make_df(spark, edges, "a string, b string"), last_pass_edges
        )
    assert_rows(components_df, reference_connected_components(edges))
    assert_rows(connected_components(make_df(spark, [], "a string, b string")), [])


def test_lineage_depths_on_long_cycle(spark):
    size = 21
    entries = [catalog_entry(str(i), [f"db.{(i + 1) % size}"]) for i in range(size)]
    depths = range(1, size + 1)
    assert_rows(
        find_upstream_tables(make_df(spark, entries, SCHEMAS["data_products"])),
        [
            (str(start), str((start + depth) % size), depth, True)
            for start in range(size)
            for depth in depths
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(spark, how):
    row_id = col("id")
    join_key = (
        when(row_id < 3000, "known")
        .when(row_id < 6000, "unknown")
        .when(row_id < 7000, row_id.cast("string"))
    )
    skewed_df = spark.range(9000).select(join_key.alias("key"), "id")
    lookup_df = make_df(
        spark,
        [("known", 1), ("6001", 2), (None, 3), ("unused", 4)],
        "key string, value int",
    )
    hot_keys = find_hot_keys(skewed_df, "key", rows_per_slice=50)
    assert sorted(hot_keys.keys) == ["known", "unknown"]
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_rows = collect_rows(
            salted_join(skewed_df, lookup_df, "key", how, "id", hot_keys).withColumn(
                "task", spark_partition_id()
            )
        )
    assert_rows(
        skewed_df.join(lookup_df, "key", how), [row[:-1] for row in joined_rows]
    )
    assert max(Counter((row[0], row[-1]) for row in joined_rows).values()) < 1000


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_is_broadcast_only_below_size_threshold(spark, width, is_broadcast):
    df = spark.range(100)
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), width))
    with session_settings(spark, CLUSTER_LIKE_CONF):
        salted_fallback_df = join_with_lookup(
            df, lookup_df, "id", "inner", spread_by="id", max_bytes=5000
        )
        shuffle_fallback_df = df.join(
            broadcast_if_small(lookup_df, max_bytes=5000), "id"
        )
        for joined_df in salted_fallback_df, shuffle_fallback_df:
            assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
            assert_rows(joined_df, [(i, "x" * width) for i in range(10)])


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(MAX_WORDS, 0), (1024, 1500), (1, 95_000)]
)
def test_bloom_filter_has_no_false_negatives_and_does_not_shuffle(
    spark, max_words, most_others
):
    df = spark.range(100_000, numPartitions=4).select(
        "id", col("id").cast("string").alias("key")
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        apply_filter = build_bloom_filter(
            df.where(col("id") % 20 == 0), "key", max_words
        )
        partition_by_id = dict(
            collect_rows(apply_filter(df).select("id", spark_partition_id()))
        )
    assert partition_by_id.keys() >= set(range(0, 100_000, 20))
    assert len(partition_by_id) - 5000 <= most_others
    assert all(
        partition == row_id // 25_000 for row_id, partition in partition_by_id.items()
    )


def test_deliveries_are_column_pruned_and_partially_deduplicated_before_shuffle(
    spark, data_dir
):
    plan = physical_plan(
        reading.get_last_purchase_per_customer(spark, data_dir), "formatted"
    )
    assert "row_number(), 1, Partial" in plan and "order_status" not in plan


def test_access_and_record_checks_avoid_sort_merge_joins(spark, data_dir):
    input_dfs = read_inputs(spark, data_dir, "product_records", "data_products")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        for result_df in (
            governance.find_denied_access(spark, data_dir),
            record_violations(*input_dfs),
            schema_drift(*input_dfs),
        ):
            assert "SortMergeJoin" not in physical_plan(result_df)
