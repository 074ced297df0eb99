"""Predict partition load times from the load log, to set timeouts and choose routes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshore.frames import cached
from longshore.operators.load_log import deduplicate_attempts, has_valid_duration

FEATURE_COLUMNS = ["input_bytes", "route", "target_table", "worker", "started_at"]

# A route's fixed overhead dominates for small partitions and its per-byte cost for large ones. This
# is modeled as piecewise linear on a log-log scale, with knots at these sizes in log2(bytes).
_SIZE_KNOTS = (0, 16, 20, 23, 26)
_CATEGORICAL_COLUMNS = ["_route", "_target_table", "_worker", "_hour"]
_RIDGE_PENALTY = 1e-3
_RANK_ERROR = 1e-3

# Predictions are capped at this multiple of the longest duration seen in training.
_REACH = 100


@dataclass(frozen=True)
class LoadTimeModel:
    """Ridge regression on log seconds: a size spline per route, with multiplicative effects for
    table, worker and hour of day. Predicts one second if there is no training data.
    """

    pipeline: PipelineModel | None
    least_seconds: float = 1.0
    median_seconds: float = 1.0
    most_seconds: float = 1.0

    @classmethod
    def fit(cls, attempts: DataFrame) -> LoadTimeModel:
        """Train on attempts that have ``task_seconds``."""
        with cached(
            _features(attempts).withColumn("_label", F.log("task_seconds"))
        ) as train_df:
            quantiles = train_df.approxQuantile(
                "task_seconds", [0.0, 0.5, 1.0], _RANK_ERROR
            )
            return (
                cls(_build_pipeline().fit(train_df), *quantiles)
                if quantiles
                else cls(None)
            )

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, clamped to bounds derived from the training durations.

        Unseen categories have no effect on the prediction.
        """
        if self.pipeline is None:
            return attempts.withColumn("predicted_seconds", F.lit(self.median_seconds))
        lower_bound = F.lit(self.least_seconds)
        upper_bound = F.lit(self.most_seconds * _REACH)
        seconds = F.least(F.greatest(F.exp("_prediction"), lower_bound), upper_bound)
        scored = self.pipeline.transform(_features(attempts))
        return scored.select(*attempts.columns, seconds.alias("predicted_seconds"))

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Compute the mean of |ln(predicted / actual)| for the model and for a median baseline."""
        log_actual = F.log("task_seconds")
        return predictions.agg(
            F.count("*").alias("attempts"),
            F.avg(F.abs(F.log("predicted_seconds") - log_actual)).alias("model_error"),
            F.avg(F.abs(F.log(F.lit(self.median_seconds)) - log_actual)).alias(
                "median_error"
            ),
        )


def select_training_attempts(log: DataFrame) -> DataFrame:
    """Return deduplicated, finished attempts with a known input size for training."""
    valid_attempts = log.filter(has_valid_duration() & (F.col("input_bytes") > 0))
    return deduplicate_attempts(valid_attempts, *FEATURE_COLUMNS, "task_seconds")


def _features(attempts: DataFrame) -> DataFrame:
    log_size = F.log2("input_bytes")
    spline_cols = {
        f"_size_{knot}": F.greatest(log_size - knot, F.lit(0.0)) for knot in _SIZE_KNOTS
    }
    # Encode as JSON so that nulls and empty strings are treated as ordinary categories.
    categorical_cols = {
        f"_{name}": F.to_json(F.array(name))
        for name in ("route", "target_table", "worker")
    }
    return attempts.withColumns(
        {**spline_cols, **categorical_cols, "_hour": F.hour("started_at")}
    )


def _build_pipeline() -> Pipeline:
    index_cols = [f"_index{name}" for name in _CATEGORICAL_COLUMNS]
    one_hot_cols = [f"_flags{name}" for name in _CATEGORICAL_COLUMNS]
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_COLUMNS, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=[f"_size_{knot}" for knot in _SIZE_KNOTS], outputCol="_size"
        ),
        Interaction(inputCols=["_flags_route", "_size"], outputCol="_size_by_route"),
        VectorAssembler(
            inputCols=[*one_hot_cols, "_size", "_size_by_route"], outputCol="_features"
        ),
        LinearRegression(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_prediction",
            regParam=_RIDGE_PENALTY,
        ),
    ]
    return Pipeline(stages=stages)
