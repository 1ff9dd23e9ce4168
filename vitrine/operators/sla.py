"""SLA checks for the daily snapshots of catalog products: freshness, timeliness and volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    datediff,
    greatest,
    isnull,
    lit,
    percentile,
    sqrt,
    when,
    zeroifnull,
)

from vitrine.defaults import PUBLISH_TIME
from vitrine.functions.formats import parse_time_to_seconds
from vitrine.functions.utc import (
    explode_date_range,
    seconds_since_midnight,
    utc_time_on,
)
from vitrine.operators.skew import fits_broadcast

# Number of preceding snapshots in the baseline, and the allowed relative deviation from their median record count.
BASELINE_SNAPSHOTS = 7
VOLUME_TOLERANCE = 0.3

# Minimum tolerance in Poisson standard deviations, to allow for noise in small snapshots.
_NOISE_STDDEVS = 4


def summarize_snapshots(
    records: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the record count and completion time of each published snapshot dated within the period."""
    return (
        records.where(col("data_referencia").between(str(start_date), str(end_date)))
        .groupBy("product", "data_referencia")
        .agg(
            count_distinct("record_id").alias("n_records"),
            F.max("published_at").alias("completed_at"),
        )
    )


def compute_freshness(
    catalog: DataFrame, records: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return the date, lag and record count of each product's latest snapshot as of ``snapshot_date``.

    The latest dates are computed first, so the count only shuffles the IDs of one snapshot per product.
    """
    products = catalog.select("product")
    latest_dates = (
        records.where(col("data_referencia") <= snapshot_date)
        .groupBy("product")
        .agg(F.max("data_referencia").alias("data_referencia"))
        .join(products, "product", "semi")
    )
    # Spark would estimate the size of ``latest_dates`` from ``records``, but it has at most one row per product.
    if fits_broadcast(products):
        latest_dates = broadcast(latest_dates)
    record_counts = (
        records.join(latest_dates, ["product", "data_referencia"], "semi")
        .groupBy("product", col("data_referencia").alias("latest_date"))
        .agg(count_distinct("record_id").alias("n_latest"))
    )
    lag_days = datediff(lit(snapshot_date), "latest_date")
    return products.join(record_counts, "product", "left").select(
        "product",
        "latest_date",
        lag_days.alias("lag_days"),
        zeroifnull("n_latest").alias("n_latest"),
        lag_days.eqNullSafe(0).alias("in_sla"),
    )


def compute_daily_compliance(
    catalog: DataFrame, records: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Classify each product's daily snapshot against its SLA deadline as met, late or missing.

    A missing or unparseable deadline defaults to ``PUBLISH_TIME``.
    """
    deadline = coalesce(
        parse_time_to_seconds(col("sla.deadline_utc")),
        lit(seconds_since_midnight(PUBLISH_TIME)),
    )
    dates = explode_date_range(start_date, end_date)
    schedule = catalog.select(
        "product", deadline.alias("deadline"), dates.alias("data_referencia")
    )
    status = (
        when(isnull("completed_at"), "missing")
        .when(
            col("completed_at") <= utc_time_on("data_referencia", col("deadline")),
            "met",
        )
        .otherwise("late")
    )
    return schedule.join(
        summarize_snapshots(records, start_date, end_date),
        ["product", "data_referencia"],
        "left",
    ).select(
        "product",
        "data_referencia",
        zeroifnull("n_records").alias("n_records"),
        "completed_at",
        status.alias("sla_status"),
    )


def check_snapshot_volumes(
    records: DataFrame,
    start_date: date,
    end_date: date,
    tolerance: float = VOLUME_TOLERANCE,
) -> DataFrame:
    """Compare each snapshot's record count with its product's rolling median to detect partial or duplicate loads.

    The baseline may include snapshots before the period. A product's first snapshot has null ``usual_records``
    and passes.
    """
    baseline_window = (
        Window.partitionBy("product")
        .orderBy("data_referencia")
        .rowsBetween(-BASELINE_SNAPSHOTS, -1)
    )
    baseline = col("usual_records")
    max_deviation = greatest(baseline * tolerance, sqrt(baseline) * _NOISE_STDDEVS)
    return (
        summarize_snapshots(records, date.min, end_date)
        .drop("completed_at")
        .withColumn("usual_records", percentile("n_records", 0.5).over(baseline_window))
        .where(col("data_referencia") >= start_date)
        .withColumn(
            "passed",
            baseline.isNull() | (F.abs(col("n_records") - baseline) <= max_deviation),
        )
    )


def find_stale_products(
    catalog: DataFrame, records: DataFrame, snapshot_date: date
) -> DataFrame:
    """Find products with no published records for ``snapshot_date``."""
    published = (
        records.where(col("data_referencia") == snapshot_date)
        .select("product")
        .distinct()
    )
    return catalog.select("product").join(published, "product", "anti")
