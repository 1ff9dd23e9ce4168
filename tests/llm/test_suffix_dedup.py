import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from tests.comparing import assert_rows, collect_rows, session_settings
from tests.llm.corpora import (
    distinct_docs_sorted_by_id,
    make_edge_case_documents,
    generate_text,
    read_rows,
    make_texts_df,
)
from vitrine.llm import plans
from vitrine.llm.batches import RaggedArray
from vitrine.llm.hashing import sliding_uint64
from vitrine.llm.suffix_dedup import remove_repeated_passages
from vitrine.llm.suffix_sort import multikey_quicksort


def reference_suffix_dedup(docs, window):
    """Map each (doc_id, text) pair to its number of removed spans and its remaining bytes."""
    seen, results = set(), {}
    for doc in distinct_docs_sorted_by_id(docs):
        data = (doc[1] or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        results[doc] = sum(flag for flag, _ in groupby(removed)), bytes(
            b for b, flag in zip(data, removed) if not flag
        )
    return results


def expected_digest_rows(docs):
    results = reference_suffix_dedup(docs, 100)
    for doc in docs:
        (n_spans, kept_bytes), size = results[doc[:2]], len((doc[1] or "").encode())
        yield doc[0], size, size - len(kept_bytes), n_spans, sha256(
            kept_bytes
        ).hexdigest()


@pytest.mark.parametrize("seed", range(5))
def test_multikey_quicksort_matches_builtin_sort(seed):
    rng = random.Random(seed)
    suffixes = [bytes(rng.choices(b"\0a\xff", k=rng.randrange(4))) for _ in range(500)]
    strings = [b"a" * rng.randrange(20) + suffix for suffix in suffixes]
    groups = [rng.randrange(3) for _ in strings]
    flat = RaggedArray.of_lengths(
        np.frombuffer(b"".join(strings), np.uint8), list(map(len, strings))
    )
    ranks = multikey_quicksort(
        sliding_uint64(flat.values), flat.offsets[:-1], flat.lengths(), np.array(groups)
    )
    sorted_pairs = sorted(zip(groups, strings))
    assert ranks.tolist() == [sorted_pairs.index(pair) for pair in zip(groups, strings)]


def test_edge_case_and_sample_documents_match_brute_force(spark, odd_dir, sample_dir):
    assert_rows(
        plans.repeated_passages(spark, odd_dir),
        expected_digest_rows(make_edge_case_documents()),
    )
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(plans.repeated_passages(spark, sample_dir), expected_digest_rows(docs))


@pytest.mark.parametrize("max_splitters", [1000, 10])
def test_skewed_prefixes_are_compared_across_bucket_boundaries(spark, max_splitters):
    rng = random.Random(0)
    docs = [(n, "".join(rng.choices("ab", k=1000))) for n in range(600)]
    expected = reference_suffix_dedup(docs, 24)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        result = remove_repeated_passages(make_texts_df(spark, docs), 24, max_splitters)
    assert_rows(
        result.selectExpr("doc_id", "size(removed)", "kept"),
        [(doc[0], *expected[doc]) for doc in docs],
    )


def test_duplicate_requires_full_window_within_one_document(spark):
    text = "".join(map(chr, range(20, 127)))
    docs = [(1, text), (2, f"ü{text[:99]}"), (3, text[99:]), (4, f"é{text[:100]}é")]
    result = remove_repeated_passages(make_texts_df(spark, docs))
    assert_rows(
        result.where("size(removed) > 0").drop("text"), [(4, [(2, 102)], "éé".encode())]
    )


def test_deduplicates_passage_across_texts_with_same_id(spark):
    passage = generate_text(0, 40)
    result = remove_repeated_passages(
        make_texts_df(spark, [(None, f"<{passage}>"), (None, f"[{passage}]")])
    )
    assert sorted(len(kept) for (kept,) in collect_rows(result.select("kept"))) == [
        2,
        len(passage.encode()) + 2,
    ]
