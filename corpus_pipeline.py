"""Build a tokenised training mix from raw documents. Part of ``vitrine.llm``.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. Stage outputs are materialized to shared storage, so losing
an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from vitrine.llm import bpe, mixing, plans, simhash
from vitrine.llm.line_dedup import remove_repeated_lines
from vitrine.llm.tables import read_table, ensure_parallelism
from vitrine.session import build_session
from vitrine.sources.scratch import materialize, temp_scratch_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_for_python_udfs(docs: DataFrame) -> DataFrame:
    """Ensure the documents have enough partitions and cap the Arrow batch size unless it is already configured.

    The stages share executors, which retain the off-heap buffers allocated for the largest batches.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, "2m")
    return ensure_parallelism(docs)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or dissimilar to those labelled as high quality."""
    return (
        plans.score_quality_from_labels(_prepare_for_python_udfs(docs), sf_dir)
        .where("kept")
        .select(*COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop documents left with no lines unless already blank."""
    deduped_df = remove_repeated_lines(_prepare_for_python_udfs(docs)).where(
        "size(kept_lines) > 0 OR n_lines = 0"
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Null and blank texts form a single group."""
    return simhash.deduplicate_by_group(
        docs.select(*COLUMNS),
        simhash.group_near_duplicates(_prepare_for_python_udfs(docs)),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, matches its target weight."""
    plan = mixing.plan_mix(docs, mixing.cycling_weights(plans.SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and the SHA-256 digest of the decoded text."""
    return bpe.round_trip(
        _prepare_for_python_udfs(docs), plans.load_default_vocabulary()
    ).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``. Extra input columns are dropped."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with temp_scratch_folder(spark) as scratch_dir:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.data_dir).write.parquet(arguments.output_dir)
