"""Detect hours in which a principal's table access deviates from its baseline, such as a sweep over many tables.

A baseline is fitted per principal from a period of the access log. It holds the tables the principal uses regularly,
and the typical level and spread of four signals over its active hours. Both use statistics that are robust to a few
outlier hours, so the training log may contain the anomalies being detected. The log is first aggregated to hourly
counts, so later steps see at most one row per principal, table and hour, regardless of event volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from vitrine.functions.utc import SECONDS_PER_HOUR, utc_date, utc_floor
from vitrine.operators.access import ATTEMPT_KEY, authorize_attempts
from vitrine.operators.frames import sum_or_zero
from vitrine.sources.warehouse import Warehouse

# Maps each hourly signal column to the reason reported when its value is anomalously high.
SIGNALS = {
    "n_tables": "table_sweep",
    "n_unfamiliar": "unfamiliar_tables",
    "n_denied": "many_denials",
    "n_events": "burst",
}

# A table is familiar to a principal that has accessed it on at least this many distinct days.
FAMILIAR_DAYS = 3

# An hour is anomalous if any signal's robust z-score, (value - baseline) / spread, reaches this threshold.
THRESHOLD = 6.0

# Shrink each baseline with a prior of this many idle hours, so a new principal's sweep does not become its baseline.
_PRIOR_HOURS = 10

# The 90th percentile of a normal distribution lies this many standard deviations above its median.
_P90_Z_SCORE = 1.2816

# A count that is usually zero may still reach this value in a normal hour.
_SMALL_COUNT = 3

_FAMILIAR_TABLE = "familiar_tables"
_LEVELS_TABLE = "usual_access_levels"


def aggregate_hourly_usage(access_log: DataFrame, grants: DataFrame) -> DataFrame:
    """Count hourly events and denials per ``actor`` and ``resource``. Both keys are structs, so joins are null-safe."""
    attempts = access_log.groupBy(
        *ATTEMPT_KEY, utc_floor("event_time", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(count_distinct("event_id").alias("n_events"))
    actor = struct("principal")
    resource = struct("database_name", "table_name")
    return (
        authorize_attempts(attempts, grants)
        .groupBy(actor.alias("actor"), resource.alias("resource"), "hour_start")
        .agg(
            F.sum("n_events").alias("n_events"),
            sum_or_zero(when(~col("allowed"), col("n_events"))).alias("n_denied"),
        )
    )


def _compute_signals(hourly_usage: DataFrame, familiar_tables: DataFrame) -> DataFrame:
    return (
        hourly_usage.join(familiar_tables, ["actor", "resource"], "left")
        .groupBy("actor", "hour_start")
        .agg(
            count("*").alias("n_tables"),
            count_if(isnull("n_days")).alias("n_unfamiliar"),
            F.sum("n_denied").alias("n_denied"),
            F.sum("n_events").alias("n_events"),
        )
    )


def _baseline_aggregates(signal: str) -> list[Column]:
    """Return aggregate expressions for a signal's baseline level and spread over a principal's active hours.

    The spread is capped at roughly the baseline level. A rarely active principal can spend a tenth of its hours on one
    sweep, which would otherwise inflate the spread enough to mask that sweep.
    """
    quantiles = percentile_approx(signal, [0.5, 0.9])
    median, p90 = quantiles[0], quantiles[1]
    spread = least(p90 - median, median + _SMALL_COUNT) / _P90_Z_SCORE
    shrinkage_factor = count("*") / (count("*") + _PRIOR_HOURS)
    return [
        (shrinkage_factor * median).alias(f"{signal}_usual"),
        (shrinkage_factor * spread).alias(f"{signal}_spread"),
    ]


@dataclass(frozen=True)
class AccessBaseline:
    """Per-principal access baselines, persisted as two tables so they can also be used to score later logs."""

    familiar: DataFrame
    levels: DataFrame

    @classmethod
    def load(cls, warehouse: Warehouse) -> AccessBaseline:
        return cls(
            warehouse.table(_FAMILIAR_TABLE).read(),
            warehouse.table(_LEVELS_TABLE).read(),
        )

    @classmethod
    def learn(cls, hourly_usage: DataFrame, warehouse: Warehouse) -> AccessBaseline:
        """Fit a baseline to the output of ``aggregate_hourly_usage``, replacing the one in the warehouse."""
        familiar_tables = warehouse.table(_FAMILIAR_TABLE)
        familiar_tables.publish(
            hourly_usage.groupBy("actor", "resource")
            .agg(count_distinct(utc_date("hour_start")).alias("n_days"))
            .where(col("n_days") >= FAMILIAR_DAYS)
        )
        aggregates = [
            column for signal in SIGNALS for column in _baseline_aggregates(signal)
        ]
        warehouse.table(_LEVELS_TABLE).publish(
            _compute_signals(hourly_usage, familiar_tables.read())
            .groupBy("actor")
            .agg(*aggregates)
        )
        return cls.load(warehouse)

    def unusual_hours(
        self, hourly_usage: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return anomalous hours in ``aggregate_hourly_usage`` output, with signals, ``score`` and top ``reason``."""

        def score_signal(signal: str) -> Column:
            baseline = zeroifnull(f"{signal}_usual")
            # Floor the spread to allow for Poisson noise, even if the principal's usage never varies.
            spread = greatest(f"{signal}_spread", sqrt(baseline + 1))
            return struct(
                ((col(signal) - baseline) / spread).alias("score"),
                lit(SIGNALS[signal]).alias("reason"),
            )

        return (
            _compute_signals(hourly_usage, self.familiar)
            .join(self.levels, "actor", "left")
            .withColumn("strongest", greatest(*map(score_signal, SIGNALS)))
            .where(col("strongest.score") >= threshold)
            .select(
                "actor.principal",
                "hour_start",
                *SIGNALS,
                zeroifnull("n_tables_usual").alias("usual_tables"),
                "strongest.*",
            )
        )
