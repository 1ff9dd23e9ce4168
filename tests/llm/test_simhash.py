import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    distinct_docs_sorted_by_id,
    generate_text,
    read_rows,
    replace_random_words,
    split_words,
)
from tests.llm.graphs import reference_connected_components
from vitrine.llm import plans, simhash
from vitrine.llm.vantage_trees import find_near_duplicate_edges
from vitrine.sources.scratch import temp_scratch_folder


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_edge_case_and_sample_documents_match_brute_force(spark, odd_dir, sample_dir):
    for folder in odd_dir, sample_dir:
        rows = read_rows(folder, "documents", "doc_id", "text")
        docs = distinct_docs_sorted_by_id(rows)
        hashes = [fingerprint(text) for _, text in docs]
        edges = [
            (a, b)
            for a, b in combinations(range(len(docs)), 2)
            if (hashes[a] ^ hashes[b]).bit_count() <= 4
        ]
        components = reference_connected_components(range(len(docs)), edges)
        expected = [
            (docs[n][0], f"{hashes[n]:016x}", docs[components[n]][0])
            for n in map(docs.index, rows)
        ]
        assert_rows(plans.near_duplicate_groups(spark, folder), expected)


def make_pair_and_cluster_fingerprints(radius):
    rng = random.Random(radius)

    def flip_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    random_points = [rng.getrandbits(64) for _ in range(700)]
    neighbors = [
        flip_bits(value, radius + n % 2) for n, value in enumerate(random_points)
    ]
    cluster = [flip_bits(0, 6, bit_width=40) for _ in range(1500)]
    return np.unique(np.array(random_points + neighbors + cluster, np.uint64))


@pytest.mark.parametrize(("radius", "shard_size"), [(4, 1000), (1, 5000), (7, 5000)])
def test_vp_trees_connect_all_boundary_and_clustered_pairs(spark, radius, shard_size):
    points = make_pair_and_cluster_fingerprints(radius)
    values = points.view(np.int64).tolist()
    near_pairs = np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    )
    with temp_scratch_folder(spark) as folder:
        fingerprints = make_df(
            spark, [(value,) for value in values], "fingerprint long"
        )
        edges = collect_rows(
            find_near_duplicate_edges(fingerprints, radius, shard_size, folder)
        )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, ((values[a], values[b]) for a, b in near_pairs)
    )
    assert len(edges) < 5 * len(values)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 2000)
    other = generate_text(1, 100)
    rows = [
        *[(5, text, "b")] * 2,
        (7, replace_random_words(text, 0), "c"),
        (None, other, "d"),
        (9, None, "e"),
        (8, "", "f"),
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string, n_rows string")
    assert_rows(
        simhash.deduplicate_by_group(docs, simhash.group_near_duplicates(docs)),
        [rows[0], rows[3], rows[5]],
    )
