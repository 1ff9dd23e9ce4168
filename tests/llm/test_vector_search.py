import math
import random
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa

from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import write_table
from vitrine.llm import plans, vector_search

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(vectors, queries, k):
    for query_id, query in queries:
        dot_products = [
            (sum(map(int.__mul__, query, vector)), n)
            for n, vector in vectors
            if n != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), n) for score, n in dot_products
        )
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        )


def test_sample_embeddings_match_reference_sql(spark, test_data):
    folder = test_data / "sf0.01"
    expected = duckdb.read_parquet(f"{folder}/embeddings.parquet").query(
        "embeddings", plans.NEAREST_VECTORS_SQL
    )
    assert_rows(plans.nearest_vectors(spark, str(folder)), expected.fetchall())


def test_multiple_blocks_with_ties_mixed_dimensions_and_large_values_match_brute_force(
    spark,
):
    rng = random.Random(0)

    def make_vectors(n, max_abs, dim=6):
        return [[rng.randint(-max_abs, max_abs) for _ in range(dim)] for _ in range(n)]

    for values in make_vectors(600, 1) + make_vectors(600, 50) + make_vectors(
        1, 99
    ) * 500, make_vectors(50, 2**30) + make_vectors(20, 2**62) + make_vectors(
        20, 9, 2
    ):
        vectors = list(
            zip(rng.sample(range(-2000, 2000), len(values) + 2), [*values, [], [0] * 9])
        )
        index = vector_search.build_index(
            make_df(spark, vectors, VECTORS_SCHEMA), block_components=1500
        )
        result = vector_search.top_k(
            index,
            make_df(spark, vectors[::-7], VECTORS_SCHEMA),
            k=4,
            block_components=1500,
        )
        assert_rows(result, reference_top_k(vectors, vectors[::-7], 4))


def test_ignores_invalid_embeddings(spark, tmp_path):
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        *[(0, [1.0, -0.001])] * 2,
        *[(1, [0.5, 0.999])] * 2,
        (-50, [0.0, 0.0]),
        *invalid_rows,
    ]
    write_table(tmp_path, "embeddings", rows, "vec_id bigint, embedding array<float>")
    expected = [
        (0, 1, 1, 256 * 128 - 255),
        (0, 2, -50, 0),
        (-50, 1, 0, 0),
        (-50, 2, 1, 0),
    ]
    assert_rows(plans.nearest_vectors(spark, str(tmp_path)), expected)


def test_queries_with_same_id_share_ranking_across_blocks(spark):
    index = vector_search.build_index(
        make_df(spark, [(1, [1, 0]), (2, [0, 1])], VECTORS_SCHEMA)
    )
    queries = make_df(spark, [(7, [n, -n]) for n in range(12)], VECTORS_SCHEMA)
    assert_rows(
        vector_search.top_k(index, queries, k=2, block_components=12),
        [(7, 1, 1, 11), (7, 2, 1, 10)],
    )


def test_running_top_k_prunes_most_exact_reads_in_later_files(monkeypatch):
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-200, 200, (8000, 8)).tolist())
    )
    rows = pa.Table.from_pylist(
        [{"vec_id": n, "vector": vector, "block": 0} for n, vector in vectors]
    )
    files = pa.concat_tables(
        vector_search._build_approximation_files(rows[start : start + 200])
        for start in range(0, 8000, 200)
    )
    reads = []
    exact_scores = vector_search._ApproximationFile._exact_scores

    def spy_exact_scores(file, query, candidates):
        reads.extend(candidates)
        return exact_scores(file, query, candidates)

    monkeypatch.setattr(
        vector_search._ApproximationFile, "_exact_scores", spy_exact_scores
    )
    [hits] = vector_search._scan_files(
        SimpleNamespace(value=rows[:10].drop("block")), 5, files.to_batches()
    )
    assert hits["vec_id"].to_pylist() == [
        vec_id for _, _, vec_id, _ in reference_top_k(vectors, vectors[:10], 5)
    ]
    assert len(reads) < 10 * 5 * len(files) / 3
