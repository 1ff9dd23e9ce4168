"""Segment active customers for marketing, using k-means on purchase recency and frequency.

Both features are derived from integers, so there are few distinct (recency, frequency) pairs at any scale. Clustering
runs on those pairs, weighted by customer count, which has the same optimum as clustering individual customers.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    stddev_pop,
    struct,
)

from vitrine.defaults import WINDOW_DAYS
from vitrine.operators.products import buyer_totals
from vitrine.sources.scratch import (
    materialize,
    materialize_and_count,
    temp_scratch_folder,
)
from vitrine.sources.tables import VersionedTable, TableVersion

N_SEGMENTS = 4

# K-means can converge to a poor local optimum. Restart it while more than this fraction of the variance is unexplained.
_ACCEPTABLE_COST_RATIO = 0.35
_MAX_STARTS = 5

_RECENCY_COLUMN = "dias_desde_ultima_compra"


def _recency() -> Column:
    return greatest(_RECENCY_COLUMN, lit(0))


def _frequency() -> Column:
    return log("n_orders")


def _standardised_features(customer_stats: DataFrame) -> Column:
    """Return the feature vector, scaled to mean 0 and variance 1 over these customers. Constant features become 0."""
    features = [_recency(), _frequency()]
    moments = customer_stats.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]
    return array_to_vector(array(*scaled))


def _fit_best_kmeans(
    weighted_pairs: DataFrame, n_segments: int, total_variance: float
) -> KMeansModel:
    models = []
    # The default solver fails when there are fewer pairs than segments.
    kmeans = KMeans(
        k=n_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=60,
        tol=0.005,
        solver="row",
    )
    for seed in range(_MAX_STARTS):
        models.append(kmeans.setSeed(seed).fit(weighted_pairs))
        if models[-1].summary.trainingCost <= _ACCEPTABLE_COST_RATIO * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def _assign_segments(
    customer_stats: DataFrame, n_customers: int, n_segments: int, scratch_folder: str
) -> DataFrame:
    if not n_customers:
        return customer_stats.withColumn("segment", lit(0))
    features = _standardised_features(customer_stats)
    # Sort so that a given seed picks the same initial centroids in every run.
    pairs = (
        customer_stats.groupBy(_recency().alias(_RECENCY_COLUMN), "n_orders")
        .count()
        .orderBy(_RECENCY_COLUMN, "n_orders")
    )
    weighted_pairs = materialize(pairs, scratch_folder).withColumn("features", features)
    model = _fit_best_kmeans(weighted_pairs, n_segments, total_variance=2 * n_customers)
    return model.transform(customer_stats.withColumn("features", features)).drop(
        "features"
    )


def segment_profiles(members: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, given as mean recency in days and geometric mean order count."""
    return members.groupBy("segment").agg(
        count("*").alias("n_customers"),
        avg(_recency()).alias("centre_days"),
        exp(avg(_frequency())).alias("centre_orders"),
    )


def train_and_publish_segments(
    customers: DataFrame,
    orders: DataFrame,
    members_table: VersionedTable,
    profiles_table: VersionedTable,
    snapshot_date: date,
    window_days: int = WINDOW_DAYS,
    n_segments: int = N_SEGMENTS,
) -> TableVersion:
    """Publish active customers' segments to ``members_table``, and segment sizes and centroids to ``profiles_table``."""
    active_buyers = buyer_totals(orders, snapshot_date).where(
        col(_RECENCY_COLUMN) <= window_days
    )
    with temp_scratch_folder(members_table.spark) as scratch_folder:
        customer_stats, n_customers = materialize_and_count(
            active_buyers.join(customers, "customer_id", "semi"),
            lit(True),
            scratch_folder,
        )
        version = members_table.publish(
            _assign_segments(customer_stats, n_customers, n_segments, scratch_folder)
        )
    profiles_table.publish(segment_profiles(members_table.read(version)))
    return version
