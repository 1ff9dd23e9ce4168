"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from vitrine.sources import files


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="vitrine-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without it."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(_get_process_temp_dir().name).as_uri()


def temp_scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a new scratch folder that is deleted on exit."""
    return files.new_folder(spark, get_scratch_root(spark), "work", keep=False)


def materialize(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage and giving Spark size statistics.

    ``parent`` is a folder from ``temp_scratch_folder``. Omit it for results returned to a caller, so that their files
    persist under the scratch root.
    """
    spark = rows.sparkSession
    folder = f"{parent or get_scratch_root(spark)}/{files.unique_name('rows')}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(folder))


def materialize_and_count(
    rows: DataFrame, condition: Column, parent: str | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(condition).alias("matches")), parent
    )
    return materialized_df, observation.get["matches"]
