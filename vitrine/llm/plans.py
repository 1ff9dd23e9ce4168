"""Query plans that run each operator on its full input table in a corpus directory, using production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    flatten,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from vitrine.llm import backoff, bpe, licenses, mixing, quality, simhash, vector_search
from vitrine.llm.bpe_vocabulary import Vocabulary
from vitrine.llm.line_dedup import remove_repeated_lines
from vitrine.llm.style_tree import extract_main_text
from vitrine.llm.suffix_dedup import remove_repeated_passages
from vitrine.llm.tables import null_to_empty, read_table, ensure_parallelism

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _as_long(**columns: Column) -> list[Column]:
    return [column.cast("long").alias(name) for name, column in columns.items()]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 100+ bytes and return per-document removal counts and a digest of the rest."""
    n_bytes = octet_length(null_to_empty("text"))
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        *_as_long(
            n_bytes=n_bytes,
            n_removed=n_bytes - octet_length("kept"),
            n_spans=size("removed"),
        ),
        sha2("kept", 256).alias("kept_sha256"),
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    return Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), load_default_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        *_as_long(n_tokens=size("ids")),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted = extract_main_text(
        ensure_parallelism(read_table(spark, data_dir, "pages"))
    )
    return extracted.select("page_id", "url", "text", *_as_long(n_chars=length("text")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    scores = backoff.score_leave_one_out(_read_documents(spark, data_dir))
    return scores.withColumns(
        {name: F.round(name, 3) for name in ("log10_score", "perplexity")}
    )


LANGUAGE_MODEL_SCORES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), grams AS (
    SELECT doc, at_word, word, lag(word) OVER in_doc AS previous, lag(word, 2) OVER in_doc AS earlier
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS at_word FROM docs)
    WINDOW in_doc AS (PARTITION BY doc ORDER BY at_word)
), elsewhere AS (
    SELECT doc, at_word,
        count(*) OVER () - count(*) OVER (PARTITION BY doc) AS n0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY doc, word) AS n1,
        count(previous) OVER (PARTITION BY previous, word)
            - count(previous) OVER (PARTITION BY doc, previous, word) AS n2,
        count(earlier) OVER (PARTITION BY earlier, previous, word)
            - count(earlier) OVER (PARTITION BY doc, earlier, previous, word) AS n3
    FROM grams
), scores AS (
    SELECT doc, CASE
        WHEN n3 > 0 THEN n3 / lag(n2) OVER in_doc
        WHEN n2 > 0 THEN pow(0.4, least(at_word, 3) - 2) * n2 / lag(n1) OVER in_doc
        ELSE pow(0.4, least(at_word, 3) - 1) * (n1 + 1) / (n0 + 1) END AS score
    FROM elsewhere
    WINDOW in_doc AS (PARTITION BY doc ORDER BY at_word)
)
SELECT doc_id, count(score) AS n_words, round(coalesce(sum(log10(score)), 0), 3) AS log10_score,
    round(pow(10, -avg(log10(score))), 3) AS perplexity
FROM docs LEFT JOIN scores USING (doc)
GROUP BY doc, doc_id
"""


def score_quality_from_labels(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score document quality, using documents labeled as high quality and not flagged as toxic as the reference set."""
    reference_labels = read_table(docs.sparkSession, data_dir, "labels").where(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return quality.score_quality(docs, quality.fit_log_ratios(docs, reference_labels))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the training data filter."""
    scored_docs = score_quality_from_labels(_read_documents(spark, data_dir), data_dir)
    return scored_docs.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2 and 3."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), mixing.cycling_weights(SOURCE_WEIGHTS)
    )
    return mixing.expand_plan_to_rows(plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate cluster."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return simhash.group_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    counts = _as_long(
        n_lines=col("n_lines"), n_removed=col("n_lines") - size("kept_lines")
    )
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", *counts, "text"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's base license phrase matches, all detected licenses and restriction score."""
    base_findings = F.filter(
        "findings",
        lambda finding: finding["phrase"].isin(*licenses.BASE_LICENSE_PHRASES),
    )
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        *_as_long(
            n_base=size(base_findings),
            first_word=array_min(base_findings["word"]),
            last_word=array_max(base_findings["word"]),
        ),
        array_join(
            sort_array(array_distinct(flatten(base_findings["labels"]))), ","
        ).alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors = vector_search.quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return vector_search.top_k(
        vector_search.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
