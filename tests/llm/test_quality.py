import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.building import make_df
from tests.comparing import (
    CLUSTER_LIKE_CONF,
    assert_rows,
    collect_rows,
    session_settings,
    shuffle_sizes,
)
from tests.llm.corpora import (
    LABELS_SCHEMA,
    generate_text,
    read_rows,
    make_texts_df,
    split_words,
    write_table,
)
from vitrine.llm import plans, quality
from vitrine.llm.tables import read_table
from vitrine.operators import skew


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_base_metrics_match_reference(spark, odd_dir, sample_dir):
    for folder in odd_dir, sample_dir:
        verdicts, docs = plans.quality_verdicts(spark, folder), read_rows(
            folder, "documents", "doc_id", "text"
        )
        assert_rows(
            verdicts.drop("kept", "log_ratio"),
            [(doc_id, *reference_metrics(text)) for doc_id, text in docs],
        )
        assert verdicts.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_log_ratio_matches_smoothed_multinomials(spark):
    texts = ["a b, a b, c", "a b c!! c!!", "d", ""]
    features = [
        [*tokens, *pairwise(tokens)]
        for tokens in (re.findall(r"\w+|[^\w\s]+", text) for text in texts)
    ]
    target = Counter(features[0])
    raw = Counter(sum(features, []))
    log_ratios = {
        f: math.log((target[f] + 1) / (raw[f] * target.total() / raw.total() + 1))
        for f in raw
    }
    docs = make_texts_df(spark, enumerate(texts))
    scored = quality.score_quality(
        docs, quality.fit_log_ratios(docs, docs.where("doc_id = 0"))
    )
    expected = {
        n: sum(map(log_ratios.get, ngrams)) / max(len(ngrams), 1)
        for n, ngrams in enumerate(features)
    }
    assert dict(collect_rows(scored.select("doc_id", "log_ratio"))) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_predicts_held_out_labels(spark, test_data, size):
    docs, labels = (
        read_table(spark, str(test_data / size), table)
        for table in ("documents", "labels")
    )
    scored = quality.score_quality(
        docs,
        quality.fit_log_ratios(docs, labels.where("quality = 1 AND doc_id % 2 = 0")),
    )
    held_out = scored.where("NOT base_failed").join(
        labels.where("doc_id % 2 = 1 OR quality = 0"), "doc_id"
    )
    keep_rates = dict(
        collect_rows(
            held_out.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_toxic_documents_are_excluded_from_trusted_set(spark, tmp_path):
    # Upper-case syllables simulate a toxic vocabulary.
    docs = make_texts_df(
        spark,
        [
            (n, generate_text(n, 200).upper() if n >= 30 else generate_text(n, 200))
            for n in range(60)
        ],
    )
    labels = [(n, 1, (0, None)[n % 2]) for n in range(25)] + [
        (n, 1, 1) for n in range(30, 55)
    ]
    write_table(tmp_path, "labels", labels, LABELS_SCHEMA)
    assert_rows(
        plans.score_quality_from_labels(docs, str(tmp_path)).select("doc_id", "kept"),
        [(n, n < 30) for n in range(60)],
    )


def test_falls_back_to_base_rules_without_trusted_documents(spark):
    half_repeated = (
        f"{generate_text(1, 25)} x {generate_text(1, 25)} {generate_text(2, 49)}"
    )
    docs = make_texts_df(
        spark,
        enumerate(
            [
                generate_text(0, 49),
                generate_text(0, 50),
                half_repeated,
                half_repeated.rpartition(" ")[0],
            ]
        ),
    )
    scored = quality.score_quality(
        docs, quality.fit_log_ratios(docs, make_df(spark, [], "doc_id bigint"))
    )
    assert_rows(
        scored.select("doc_id", "log_ratio", "kept"),
        [(n, 0, n in (1, 2)) for n in range(4)],
    )


def test_shuffles_only_trusted_texts_when_ids_are_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    texts = [generate_text(n, 200) for n in range(1000)]
    docs = make_texts_df(spark, enumerate(texts))
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: False)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        trusted = quality._filter_trusted_documents(
            docs,
            make_df(spark, [(3,), (3,), (7,), (None,)], "doc_id int"),
            str(tmp_path),
        )
        assert 0 < sum(map(sum, shuffle_sizes(trusted))) < sum(map(len, texts)) / 100
        assert_rows(trusted, [(3, texts[3]), (7, texts[7])])
