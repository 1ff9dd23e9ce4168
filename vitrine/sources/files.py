"""Folder listing and small text file I/O on any Hadoop-compatible file system available to the session."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, substr, url_decode


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid4().hex[:16]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def parent(path: str) -> str:
    return path.rpartition("/")[0]


def to_relative_path(
    spark: SparkSession, folder: str, uri: Column | str = "_metadata.file_path"
) -> Column:
    """Convert a percent-encoded file URI from a Spark reader to a path relative to ``folder``."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return substr(decoded, lit(len(qualify_path(spark, folder)) + 2))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if the folder is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file_atomic(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
    file_system, target_path = _get_fs_and_path(spark, f"{folder}/{name}")
    _, temp_path = _get_fs_and_path(spark, f"{folder}/{unique_name('.draft')}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(f"{folder}/{name} was written by another run")


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that this process created within a ``new_folder``."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


@contextmanager
def new_folder(
    spark: SparkSession, inside: str, prefix: str, keep: bool = True
) -> Iterator[str]:
    """Yield a unique folder path. Delete the folder on exit if the block raises or ``keep`` is false."""
    folder = f"{inside}/{unique_name(prefix)}"
    succeeded = False
    try:
        yield folder
        succeeded = True
    finally:
        if not (succeeded and keep):
            delete_owned_folder(spark, folder)
