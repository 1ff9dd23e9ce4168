"""Predict the probability that a buyer purchases again within the activity window.

A logistic regression is trained on buyer features as of an earlier cutoff, with labels from the window after it.
The label window ends at the scoring cutoff, so later orders cannot leak into a score.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    inline,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from vitrine.defaults import WINDOW_DAYS
from vitrine.functions.utc import utc_date
from vitrine.operators.frames import union_by_name
from vitrine.sources import files
from vitrine.sources.scratch import materialize, temp_scratch_folder
from vitrine.sources.tables import VersionedTable, TableVersion

# Cap order counts at this value so that outliers, such as a shared guest account, do not distort the fit.
_REGULAR_ORDERS = 100

# L2 regularization keeps the weights small, since the features are highly correlated.
_RIDGE = 0.01


def build_buyer_histories(
    orders: DataFrame, cutoffs: Sequence[date], window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Summarize each existing buyer's orders as of each cutoff, with a ``bought_again`` label for the next window.

    All cutoffs are computed in a single aggregation over the orders.
    """

    def summarize_as_of(cutoff: date) -> Column:
        age_days = datediff(lit(cutoff), "day")
        past_age_days = when(age_days >= 0, age_days)
        return struct(
            lit(cutoff).alias("cutoff"),
            count(past_age_days).alias("n_orders"),
            count_if(past_age_days <= window_days).alias("n_recent"),
            F.min(past_age_days).alias("recency_days"),
            F.max(past_age_days).alias("tenure_days"),
            (count_if(age_days.between(-window_days, -1)) > 0).alias("bought_again"),
        )

    return (
        orders.select("customer_id", utc_date("order_purchase_timestamp").alias("day"))
        .dropna()
        .groupBy("customer_id")
        .agg(array(*map(summarize_as_of, cutoffs)).alias("histories"))
        .select("customer_id", inline("histories"))
        .where(col("n_orders") > 0)
    )


def _feature_columns() -> dict[str, Column]:
    recency = col("recency_days")
    frequency = log(least("n_orders", lit(_REGULAR_ORDERS)))
    inactivity_ratio = (recency + 1) / (col("tenure_days") + 1)
    return {
        "log_recency": log1p(recency),
        "root_recency": sqrt(recency),
        "frequency": frequency,
        "recent_frequency": log1p(least("n_recent", lit(_REGULAR_ORDERS))),
        "silent_share": inactivity_ratio,
        "overdue": frequency * inactivity_ratio,
    }


@dataclass(frozen=True)
class RepurchaseModel:
    """Fitted logistic regression weights. Scoring uses only column expressions."""

    window_days: int
    intercept: float
    weights: dict[str, float]

    @classmethod
    def train(cls, histories: DataFrame, window_days: int) -> RepurchaseModel:
        """Fit the model to ``build_buyer_histories`` output whose label window has fully elapsed."""
        features = _feature_columns()
        examples = histories.select(
            array(*features.values()).alias("values"), "bought_again"
        )
        # Add one all-zero example per class, as in Laplace smoothing, so the fit is defined even with little data.
        pseudo_examples = histories.sparkSession.range(2, numPartitions=1).select(
            lit([0.0] * len(features)).alias("values"),
            (col("id") == 1).alias("bought_again"),
        )
        training_data = union_by_name(examples, pseudo_examples).select(
            array_to_vector("values").alias("features"), _label_column()
        )
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE, tol=1e-3
        ).fit(training_data)
        return cls(
            window_days,
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, scores_table: VersionedTable) -> RepurchaseModel:
        """Load the model that produced the current version of ``scores_table``."""
        return cls(
            **json.loads(
                files.read_text(
                    scores_table.spark, scores_table.published().properties["model"]
                )
            )
        )

    def save(self, scores_table: VersionedTable) -> str:
        folder = f"{scores_table.folder}/models"
        filename = f"{files.unique_name('model')}.json"
        files.create_text_file_atomic(
            scores_table.spark, folder, filename, json.dumps(asdict(self))
        )
        return f"{folder}/{filename}"

    def score(self, histories: DataFrame) -> DataFrame:
        log_odds = sum(
            (self.weights[name] * value for name, value in _feature_columns().items()),
            lit(self.intercept),
        )
        probability = 1 / (1 + exp(-log_odds))
        return histories.select(
            "customer_id",
            "n_orders",
            "recency_days",
            "bought_again",
            probability.alias("score"),
        )

    def score_buyers(self, orders: DataFrame, cutoff: date) -> DataFrame:
        """Score every customer with an order on or before ``cutoff``."""
        return self.score(build_buyer_histories(orders, [cutoff], self.window_days))


def _label_column() -> Column:
    return col("bought_again").cast("double").alias("label")


def area_under_roc(scores: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scores.select("score", _label_column())
    )


def train_and_score(
    orders: DataFrame,
    scores_table: VersionedTable,
    cutoff: date,
    window_days: int = WINDOW_DAYS,
) -> TableVersion:
    """Train on the window before ``cutoff``, save the model, and publish scores for all buyers as of ``cutoff``.

    The version's ``area_under_roc`` metric evaluates the model on the held-out window after the cutoff.
    """
    training_cutoff = cutoff - timedelta(window_days)
    with temp_scratch_folder(scores_table.spark) as scratch_folder:
        histories = materialize(
            build_buyer_histories(orders, [training_cutoff, cutoff], window_days),
            scratch_folder,
        )
        model = RepurchaseModel.train(
            histories.where(col("cutoff") == training_cutoff), window_days
        )
        scores = model.score(histories.where(col("cutoff") == cutoff))
        staged = scores_table.stage(
            scores, properties={"model": model.save(scores_table)}
        )
    metrics = {
        **staged.metrics,
        "area_under_roc": area_under_roc(scores_table.read(staged)),
    }
    return scores_table.commit(replace(staged, metrics=metrics))
