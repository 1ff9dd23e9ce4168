import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import (
    CLUSTER_LIKE_CONF,
    assert_rows,
    collect_rows,
    session_settings,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    generate_text,
    write_table,
)
from vitrine.llm import plans
from vitrine.llm.tables import read_table
from vitrine.operators import skew
from vitrine.sources.scratch import materialize


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    write_table(folder, "documents", [], DOCUMENTS_SCHEMA)
    write_table(folder, "labels", [], LABELS_SCHEMA)
    write_table(folder, "pages", [], "page_id bigint, url string, html string")
    write_table(folder, "embeddings", [], "vec_id bigint, embedding array<float>")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 120) for n in range(30)}
    dirty_texts = {
        30: "too short",
        # Deliberately corrupted text.
        31: generate_text(31, 400).replace(" ", "$$$ "),
        32: clean_texts[0],
        33: f"{clean_texts[1]} x\n{generate_text(33, 120)}",
        34: clean_texts[2].replace("k", "K").replace("l", "L"),
    }
    rows = [
        (n, text, "en", "big" if n < 25 else "small", len(text))
        for n, text in (clean_texts | dirty_texts).items()
    ]
    write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    write_table(tmp_path, "labels", [(n, 1, 0) for n in range(20)], LABELS_SCHEMA)

    docs = read_table(spark, str(tmp_path), "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert (
            docs.schema.simpleString()
            == f"struct<{DOCUMENTS_SCHEMA.replace(', ', ',').replace(' ', ':')}>"
        )
        stage_outputs.append(
            Counter(
                collect_rows(
                    docs.where("n_chars = length(text)").select("doc_id", "text")
                )
            )
        )
    after_quality, after_line_dedup, after_near_dedup, after_mixing = stage_outputs
    expected_texts = clean_texts | {33: generate_text(33, 120)}
    assert {n for n, _ in after_quality} == {*clean_texts, 32, 33, 34}
    assert after_line_dedup == Counter((expected_texts | {34: dirty_texts[34]}).items())
    assert after_near_dedup == Counter(expected_texts.items())
    assert Counter(n >= 25 for n, _ in after_mixing.elements()) == {True: 18, False: 13}

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)
    )
    tokens = [
        (n, tokenizer.encode(text, add_special_tokens=False).ids)
        for n, text in after_mixing.elements()
    ]
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids"), tokens
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_documents(spark, odd_dir, name, stage):
    result = stage(spark, read_table(spark, odd_dir, "documents"), odd_dir)
    blank_doc_ids = {doc_id for doc_id, *_ in collect_rows(result)} & {-3, -2, -1}
    assert blank_doc_ids == {"quality_rules": set(), "simhash_near_dedup": {-3}}.get(
        name, {-3, -2, -1}
    )


@pytest.mark.parametrize(
    "plan", [corpus_pipeline.run, plans.repeated_passages, plans.main_texts]
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, sample_dir, monkeypatch, plan
):
    baseline = collect_rows(plan(spark, sample_dir))
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: False)
    with session_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert_rows(plan(spark, sample_dir), baseline)


@pytest.mark.parametrize(
    "plan",
    [
        corpus_pipeline.run,
        plans.repeated_passages,
        plans.main_texts,
        plans.language_model_scores,
        plans.license_findings,
        plans.nearest_vectors,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert_rows(plan(spark, empty_dir), [])
