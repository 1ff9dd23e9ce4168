from itertools import combinations

import numpy as np

from tests.comparing import assert_rows, session_settings
from tests.llm.corpora import (
    distinct_docs_sorted_by_id,
    generate_text,
    read_rows,
    replace_random_words,
    make_texts_df,
    split_words,
)
from tests.llm.graphs import reference_connected_components
from vitrine.llm import plans
from vitrine.llm.line_dedup import remove_repeated_lines
from vitrine.llm.minhash import MinHashSimilarity


def shingles(line):
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def jaccard(a, b):
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)


def reference_line_dedup(rows):
    """Return (id, non-blank line count, removed line count, deduplicated text) for each row."""
    docs = distinct_docs_sorted_by_id(rows)
    lines = list(
        dict.fromkeys(
            line
            for _, text in docs
            for line in (text or "").split("\n")
            if split_words(line)
        )
    )
    shingle_sets = sorted(
        enumerate(map(shingles, lines)), key=lambda item: len(item[1])
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if len(x) >= 0.8 * len(y) and jaccard(x, y) >= 0.8
    ]
    unseen = {
        lines[root]
        for root in reference_connected_components(range(len(lines)), edges).values()
    }
    results = {}
    for doc_id, text in docs:
        doc_lines, kept_lines = (text or "").split("\n"), []
        for line in doc_lines:
            if line in unseen or not split_words(line):
                kept_lines.append(line)
                unseen.discard(line)
        n_lines = sum(bool(split_words(line)) for line in doc_lines)
        results[doc_id, text] = (
            doc_id,
            n_lines,
            len(doc_lines) - len(kept_lines),
            text and "\n".join(kept_lines),
        )
    return [results[row] for row in rows]


def test_dedup_matches_brute_force_on_edge_case_and_sample_documents(
    spark, odd_dir, sample_dir
):
    for folder in odd_dir, sample_dir:
        assert_rows(
            plans.distinct_lines(spark, folder),
            reference_line_dedup(read_rows(folder, "documents", "doc_id", "text")),
        )


def test_slicing_large_near_duplicate_group_preserves_connectivity(spark):
    chain = [generate_text(0, 60)]
    for n in range(30):
        chain.append(replace_random_words(chain[-1], n, 2))
    variants = [
        replace_random_words(generate_text(1, 60), n, 1 + n % 4) for n in range(150)
    ]
    docs = list(enumerate([*chain[::2], *chain[1::2], *variants]))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        deduped_df = remove_repeated_lines(make_texts_df(spark, docs), slice_lines=8)
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(doc_id, text) for doc_id, *_, text in reference_line_dedup(docs)],
    )


def test_lsh_bands_have_high_recall_at_threshold():
    pairs = [
        (generate_text(n, 35), replace_random_words(generate_text(n, 35), n, 2))
        for n in range(4000)
    ]
    borderline_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.83
    ]
    left, right = (MinHashSimilarity().bands(lines) for lines in zip(*borderline_pairs))
    assert len(borderline_pairs) > 500 and np.mean((left == right).any(axis=1)) > 0.99


def test_similarity_uses_character_shingles_and_inclusive_threshold():
    similarity = MinHashSimilarity(shingle_chars=2)
    pairs = similarity.similar_pairs(
        similarity.shingles(["語éabcd", "語éabc", "語éab", "x"])
    )
    assert [(a, b) for a, b in pairs if a < b] == [(0, 1)]
