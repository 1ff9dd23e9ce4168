import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from tests.building import make_df
from tests.comparing import (
    CLUSTER_LIKE_CONF,
    assert_rows,
    physical_plan,
    collect_rows,
    session_settings,
)
from tests.llm.corpora import make_edge_case_documents, split_words
from vitrine.llm import mixing, plans

DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def capped_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (sizes.total() - sum(capped.values())) * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_mix_meets_capped_targets_on_edge_case_documents(spark, odd_dir):
    docs = make_edge_case_documents()
    sizes = Counter()
    for _, text, _, source, _ in docs:
        sizes[source] += len(split_words(text))
    targets = capped_targets(sizes)
    mix_df = plans.source_mix(spark, odd_dir)
    expected = [
        (doc[0], len(split_words(doc[1])), sizes[doc[3]], float(targets[doc[3]]))
        for doc in docs
    ]
    assert_rows(mix_df.select("doc_id", "size", "source_size", "target"), expected)
    assert mix_df.where(
        "taken <> copies * size OR copies NOT BETWEEN 0 AND 3"
    ).isEmpty()
    for source, sampled_size, max_doc_size in collect_rows(
        mix_df.groupBy("source").agg(F.sum("taken"), F.max("size"))
    ):
        assert abs(sampled_size - targets[source]) <= max_doc_size / 2


def test_deep_sampling_tree_meets_targets_without_size_bias(spark):
    docs = make_df(
        spark,
        [
            (n, "w " * (1, 10, 40)[n % 3], "hot" if n % 4 else "small")
            for n in range(12_000)
        ],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    weights = mixing.fixed_weights({"hot": 1, "small": 2})
    plan = mixing.plan_mix(docs, weights, scale=0.9, heat_size=8)
    for source, sampled_size, target in collect_rows(
        plan.groupBy("source").agg(F.sum("taken"), F.max("target"))
    ):
        assert (
            target == pytest.approx(61_200 if source == "hot" else 122_400)
            and abs(sampled_size - target) <= 20
        )
    copy_stats_df = plan.groupBy("source", "size").agg(
        avg("copies"), F.min("copies"), F.max("copies")
    )
    for source, _, *copy_stats in collect_rows(copy_stats_df):
        assert copy_stats == pytest.approx(
            [0.4, 0, 1] if source == "hot" else [2.4, 2, 3], abs=0.05
        )
    assert_rows(
        mixing.plan_mix(docs.repartition(5), weights, scale=0.9, heat_size=8),
        collect_rows(plan),
    )


def test_mix_replicates_rows_as_planned_without_python_udfs(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, "e " * 12, None),
        (3, None, "empty"),
    ]
    docs = make_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    mixed_df = mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.fixed_weights({"x": 1, "empty": 5}))
    )
    assert_rows(mixed_df, [(*row, copy_no) for row in rows[:3] for copy_no in range(3)])
    assert not re.search("Python|Arrow|Pandas", physical_plan(mixed_df))


def test_many_sources_are_ranked_across_partitions(spark):
    names = [*sorted(f"{letter}{n}" for letter in "aZé語" for n in range(100)), None]
    sources_df = make_df(spark, [(name,) for name in reversed(names)], "source string")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert_rows(
            mixing.cycling_weights([1, 2, 3])(sources_df),
            zip(names, cycle([1.0, 2.0, 3.0])),
        )


def test_mix_meets_targets_with_heavily_duplicated_row(spark):
    rows = [(None, "same two", "hot")] * 10_000 + [
        (n, "other words", ("hot", "cold")[n > 9]) for n in range(10_000)
    ]
    docs = make_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA).withColumns(
        {"copy_no": lit("clash"), "n_extra": lit("clash")}
    )
    plan = mixing.plan_mix(docs, mixing.fixed_weights({"hot": 3, "cold": 1}))
    source_stats_df = (
        mixing.expand_plan_to_rows(plan)
        .groupBy("source")
        .agg(count("*"), F.sum("taken"), F.max("copies"))
    )
    assert_rows(
        source_stats_df, [("hot", 10_010, 30_000, 2), ("cold", 9_990, 10_000, 1)]
    )
    mixed_df = mixing.apply_mix(docs, plan)
    counts_df = mixed_df.groupBy("source", "n_extra").agg(count("*"), F.max("copy_no"))
    assert_rows(counts_df, [("hot", "clash", 15_000, 1), ("cold", "clash", 5_000, 0)])
    assert not re.search("Python|Arrow|Pandas", physical_plan(mixed_df))
