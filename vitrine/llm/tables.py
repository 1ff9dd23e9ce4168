"""Corpus table schemas and the DataFrame helpers shared by their operators.

documents   doc_id bigint, text string, lang string, source string, n_chars bigint
labels      doc_id bigint, quality int, toxic int
pages       page_id bigint, url string, html string
embeddings  vec_id bigint, embedding array<float>
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from vitrine.operators.skew import broadcast_if_small
from vitrine.sources.scratch import materialize, get_scratch_root

DOCUMENT_KEY = ["doc", "variant"]

_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def explode_range(count: Column) -> Column:
    """Generate one row per integer from 0 to ``count - 1``. ``count`` must be at least 1."""
    return explode(sequence(lit(0), count - 1))


def document_key(*extra_cols: str) -> dict[str, Column]:
    """Return a non-null composite key that identifies and orders documents, even with null or duplicate ids.

    ``doc`` is the id, with nulls sorted last. ``variant`` is a hash of the id, the text and ``extra_cols``. Rows that
    match on all of these are treated as the same document.
    """
    return {
        "doc": coalesce("doc_id", lit(_MAX_ID)),
        "variant": xxhash64("doc_id", null_to_empty("text"), *extra_cols),
    }


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deterministically keep one ``row`` struct for each distinct combination of the other columns.

    Grouping by a struct gives the aggregation its own shuffle, so Spark can split a hot key in the upstream join.
    """
    group_key = struct(*df.drop("row").columns)
    selected_row = min_by("row", xxhash64(to_json("row")))
    return (
        df.groupBy(group_key.alias("rest"))
        .agg(selected_row.alias("row"))
        .select("rest.*", "row")
    )


def attach(
    df: DataFrame, join_key: Mapping[str, Column], results: DataFrame
) -> DataFrame:
    """Left-join ``results`` to ``df`` on ``join_key``. Result columns replace any with the same name.

    ``results`` is materialized first to measure its size. If small, it is broadcast to avoid shuffling the text in ``df``.
    """
    result_cols = results.drop(*join_key).columns
    keyed = df.drop(*result_cols).select(
        struct("*").alias("row"), *alias_columns(**join_key)
    )
    return keyed.join(
        broadcast_if_small(materialize(results)), list(join_key), "left"
    ).select("row.*", *result_cols)


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint the small result of a large shuffle, then delete the shuffle files to free disk for later stages."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    checkpointed = df.checkpoint()
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed
