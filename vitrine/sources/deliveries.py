"""Read CSV deliveries as strictly parsed records, or as numbered lines for pre-load validation."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    row_number,
    struct,
    when,
)

from vitrine.errors import PublicationRejectedError
from vitrine.sources import files
from vitrine.sources.feeds import Feed

# Without a ``timestampFormat``, Spark misparses truncated timestamps and assigns today's date to time-only values.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# By default, Spark ignores the header when given a schema and does not detect an incorrect field count.
_STRICT_READ = {
    **CSV_DIALECT,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    "enableDateTimeParsingFallback": False,
    "recursiveFileLookup": True,
}

# Matches an unescaped quote that neither opens nor closes a field.
_STRAY_QUOTE = r'[^,"\uFEFF]"(?:"")*+[^,"]'


def _find_quote_errors(
    spark: SparkSession, paths: str | list[str], multiline: bool
) -> DataFrame:
    """A ``fault`` for each file with a stray or unclosed quote, which Spark's parser would let swallow what follows.

    Quotes must pair up within each line, or with ``multiline`` within the file.
    """
    line = col("value")
    quoted_lines = spark.read.text(paths, recursiveFileLookup=True).where(
        line.contains('"')
    )
    quote_parity = (octet_length(line) - octet_length(replace(line, lit('"')))) % 2
    has_unclosed_quote = (
        F.sum(quote_parity) % 2 if multiline else F.max(quote_parity)
    ) == 1
    return (
        quoted_lines.groupBy("_metadata.file_path")
        .agg(
            (has_unclosed_quote | bool_or(line.rlike(_STRAY_QUOTE))).alias("is_faulty")
        )
        .select(
            when(
                col("is_faulty"), concat("file_path", lit(" has an unclosed quote"))
            ).alias("fault")
        )
        .dropna()
    )


def validate_batch_quotes(batch: DataFrame) -> DataFrame:
    """A stream's batch, refused if it came from ``stream_deliveries`` and one of its files has an unclosed quote."""
    if "csv_file" not in batch.columns:
        return batch
    if sources := batch.select("csv_file.*").distinct().collect():
        paths = [files.escape_glob(unquote(source.uri)) for source in sources]
        if quote_error := _find_quote_errors(
            batch.sparkSession, paths, sources[0].multiline
        ).first():
            raise PublicationRejectedError(quote_error.fault)
    return batch.drop("csv_file")


def _require_arrival_metadata(records: DataFrame) -> DataFrame:
    """Fail on records missing arrival metadata, which is needed to order records with the same key."""
    error = raise_error(
        concat(
            lit("a record lacks landed_at or landing_seq in "), "_metadata.file_path"
        )
    )
    landing_seq = when(isnotnull("landed_at"), col("landing_seq"))
    return records.withColumn("landing_seq", coalesce(landing_seq, error))


def read_deliveries(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    stamped: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read all CSV files under ``folder``. A header mismatch or a malformed record fails the job.

    ``stamped`` files end with the arrival metadata columns ``landed_at`` and ``landing_seq``. Other files contain
    only the declared columns, so ``landing_seq`` is derived from the file path, then the position in the file.
    ``multiline`` allows line breaks in quoted fields, but prevents Spark from splitting large files.
    """
    reader = spark.read.options(**_STRICT_READ, multiLine=multiline)
    if stamped:
        records = _require_arrival_metadata(reader.csv(folder, feed.stamped_schema))
    else:
        position = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        records = reader.csv(folder, feed.schema).withColumn("landing_seq", position)
    # The union adds no rows. It runs the quote check in the same job, raising any error once the key column is read.
    failures = _find_quote_errors(spark, folder, multiline).select(
        raise_error(col("fault")).cast("string")
    )
    return records.unionByName(failures.toDF(feed.key), allowMissingColumns=True)


def stream_deliveries(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    stamped: bool = True,
    multiline: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream CSV files arriving under ``folder``. Apply ``validate_batch_quotes`` to match batch load validation."""
    reader = spark.readStream.options(**_STRICT_READ, multiLine=multiline)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = struct(
        col("_metadata.file_path").alias("uri"), lit(multiline).alias("multiline")
    )
    records = reader.csv(
        folder, feed.stamped_schema if stamped else feed.schema
    ).withColumn("csv_file", source)
    return _require_arrival_metadata(records) if stamped else records


def read_landing_lines(
    spark: SparkSession, folder: str, subfolder: str = ""
) -> DataFrame:
    """Read every line under ``folder``, or one subfolder, as (file_path, line_no, line_text).

    Paths are relative to ``folder``. Lines are numbered within each file split and offset by the line count of the
    preceding splits, so a large file is never processed by a single task.
    """
    lines = spark.read.text(f"{folder}/{subfolder}", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    split_window = Window.partitionBy("uri").orderBy("split")
    offsets = (
        lines.groupBy("uri", "split")
        .count()
        .select(
            "uri",
            "split",
            (F.sum("count").over(split_window) - col("count")).alias("lines_before"),
        )
    )
    numbered = lines.withColumn(
        "in_split",
        row_number().over(Window.partitionBy("uri", "split").orderBy("position")),
    )
    return numbered.join(offsets, ["uri", "split"]).select(
        files.to_relative_path(spark, folder, "uri").alias("file_path"),
        (col("lines_before") + col("in_split")).alias("line_no"),
        "line_text",
    )
