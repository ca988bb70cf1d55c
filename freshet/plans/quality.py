"""Evaluation metrics for external models, computed from logged outputs and ground-truth labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators import metrics
from freshet.operators.model_outputs import (
    BINARY,
    FAILURE_CLASS_NAMES,
    filter_classification_samples,
    filter_regression_samples,
    with_true_class_probability,
    with_predictions,
)
from freshet.sources.data_folder import DataFolder

_VERSION = ("model_name", "model_version")
_CLASSIFIER = (*_VERSION, "task")


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a score and a predicted class from each row of raw model outputs."""
    return with_predictions(_read_samples(spark, data_dir)).select(
        "score_id", "score", "prediction"
    )


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each classifier version."""
    by_version = filter_classification_samples(_read_samples(spark, data_dir)).groupBy(
        *_CLASSIFIER
    )
    return by_version.agg(F.count("*").alias("n"), metrics.accuracy().alias("accuracy"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier version's confusion matrix, both as counts and normalized by predicted class."""
    return metrics.confusion_counts(
        filter_classification_samples(_read_samples(spark, data_dir)), _CLASSIFIER
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, their averages, and accuracy for each classifier version."""
    failure_class_name = F.get(F.lit(list(FAILURE_CLASS_NAMES)), "class_id")
    class_name = F.when(F.col("task") == BINARY, failure_class_name).otherwise(
        F.col("class_id").cast("string")
    )
    return metrics.build_classification_report(
        filter_classification_samples(_read_samples(spark, data_dir)),
        _CLASSIFIER,
        class_name,
    )


def binary_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive-class F1 at the default threshold for each binary classifier version."""
    return metrics.binary_confusion_counts(
        _read_binary_samples(spark, data_dir), _VERSION
    )


def best_f1_threshold(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[float] = metrics.THRESHOLD_CANDIDATES,
) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each binary classifier version."""
    return metrics.find_best_threshold(
        _read_binary_samples(spark, data_dir), _VERSION, candidates
    )


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and R squared for each regressor version."""
    return metrics.regression_metrics(
        filter_regression_samples(_read_samples(spark, data_dir)), _VERSION
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binary or categorical cross-entropy for each classifier version."""
    by_version = with_true_class_probability(_read_samples(spark, data_dir)).groupBy(
        *_CLASSIFIER
    )
    return by_version.agg(
        F.count("*").alias("n"),
        metrics.cross_entropy(F.col("true_probability")).alias("log_loss"),
    )


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("scored_samples")


def _read_binary_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_classification_samples(
        _read_samples(spark, data_dir).filter(F.col("task") == BINARY)
    )
