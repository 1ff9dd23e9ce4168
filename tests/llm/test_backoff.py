import math
import random
from collections import Counter

import duckdb
import pytest

from tests.comparing import assert_rows, physical_plan, collect_rows
from tests.llm.corpora import read_rows, make_texts_df, split_words
from vitrine.llm import backoff, plans


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(split_words, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def stupid_backoff(ngram, counts):
    if len(ngram) == 1:
        return (counts[ngram] + 1) / (counts[()] + 1)
    return (
        counts[ngram] / counts[ngram[:-1]]
        if counts[ngram]
        else 0.4 * stupid_backoff(ngram[1:], counts)
    )


def log_score(text, counts, order):
    words = tuple(split_words(text))
    return sum(
        math.log10(stupid_backoff(words[max(0, end - order) : end], counts))
        for end in range(1, len(words) + 1)
    )


def test_score_matches_hand_computed_value(spark):
    model = backoff.train(make_texts_df(spark, [(1, "a b c"), (2, "a b d b")]))
    ((*_, log10_score, perplexity),) = backoff.score(
        make_texts_df(spark, [(1, "a b c x d b")]), model
    ).collect()
    scores = [3 / 8, 2 / 2, 1 / 2, 0.16 * 1 / 8, 0.16 * 2 / 8, 0.4 * 1 / 1]
    assert (log10_score, perplexity) == pytest.approx(
        (math.log10(math.prod(scores)), math.prod(scores) ** (-1 / 6))
    )


@pytest.mark.parametrize("order", [1, 5])
def test_leave_one_out_with_small_blocks_matches_recursive_reference(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices("aaaabbcde", k=rng.randrange(40))) for _ in range(60)]
    counts = count_ngrams(texts, order)
    expected = {
        n: log_score(text, counts - count_ngrams([text], order), order)
        for n, text in enumerate(texts)
    }
    scores_df = backoff.score_leave_one_out(
        make_texts_df(spark, enumerate(texts)), order, block_bytes=200
    )
    assert dict(
        collect_rows(scores_df.select("doc_id", "log10_score"))
    ) == pytest.approx(expected)


def test_scores_match_sql_on_edge_case_and_sample_documents(spark, odd_dir, sample_dir):
    for folder in odd_dir, sample_dir:
        docs = duckdb.read_parquet(f"{folder}/documents.parquet").select(
            "doc_id", "text"
        )
        expected = docs.query("documents", plans.LANGUAGE_MODEL_SCORES_SQL).fetchall()
        assert_rows(plans.language_model_scores(spark, folder), expected)


def test_held_out_perplexity_is_higher_for_low_quality_text(spark, test_data):
    folder = test_data / "sf0.01"
    texts = dict(read_rows(folder, "documents", "doc_id", "text"))
    labels = read_rows(folder, "labels", "doc_id", "quality")
    model = backoff.train(
        make_texts_df(spark, [(n, texts[n]) for n, quality in labels[::2] if quality])
    )
    scores_df = backoff.score(
        make_texts_df(spark, [(quality, texts[n]) for n, quality in labels[1::2]]),
        model,
    )
    perplexity_by_quality = dict(
        collect_rows(scores_df.groupBy("doc_id").agg({"perplexity": "median"}))
    )
    assert perplexity_by_quality[0] > 5 * perplexity_by_quality[1]


def test_exploded_ngrams_are_shuffled_once(spark, sample_dir):
    plan = physical_plan(plans.language_model_scores(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(n#") == 1 and "Broadcast" not in plan
