"""Convert raw model ``outputs`` to scores and predicted classes, based on each row's ``task``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.labels import binarize
from freshet.functions.numbers import all_finite, is_finite
from freshet.functions.tensors import argmax, get_output_at
from freshet.operators.metrics import binary_true_class_probability
from freshet.schemas import IMAGE_CLASSES

BINARY = "binary"
MULTICLASS = "multiclass"
REGRESSION = "regression"

FAILURE_CLASS_NAMES = ("Normal", "Broken")


def with_predictions(
    samples_df: DataFrame, n_classes: int = IMAGE_CLASSES
) -> DataFrame:
    """Add ``score`` and ``prediction``.

    The score is the second output for binary models, the largest for multiclass models and the first for regressors.
    Multiclass outputs must be ``n_classes`` finite values. ``prediction`` is null for regressors.
    """
    task, outputs = F.col("task"), F.col("outputs")
    is_valid_multiclass = (
        (task == MULTICLASS) & (F.size(outputs) == n_classes) & all_finite(outputs)
    )
    score = (
        F.when(task == BINARY, get_output_at(outputs, 1))
        .when(task == REGRESSION, get_output_at(outputs, 0))
        .when(is_valid_multiclass, F.array_max(outputs))
    )
    prediction = F.when(task == BINARY, binarize(F.col("score"))).when(
        is_valid_multiclass, argmax(outputs)
    )
    return samples_df.withColumn("score", score).withColumn("prediction", prediction)


def filter_classification_samples(
    samples_df: DataFrame, n_classes: int = IMAGE_CLASSES
) -> DataFrame:
    """Return the classification rows that have a valid label and a non-null prediction."""
    label = F.col("label")
    is_valid_label = F.when(F.col("task") == BINARY, label.isin(0, 1)).otherwise(
        label.isin(*range(n_classes))
    )
    labelled_df = samples_df.filter(
        F.col("task").isin(BINARY, MULTICLASS) & is_valid_label
    )
    predictions_df = with_predictions(labelled_df, n_classes).filter(
        F.col("prediction").isNotNull()
    )
    return predictions_df.withColumn("label", label.try_cast("int"))


def with_true_class_probability(
    samples_df: DataFrame, n_classes: int = IMAGE_CLASSES
) -> DataFrame:
    """Keep classification rows with a finite score and add ``true_probability``, the probability assigned to the label."""
    probability = F.when(
        F.col("task") == BINARY, binary_true_class_probability()
    ).otherwise(F.get("outputs", "label"))
    scored_df = filter_classification_samples(samples_df, n_classes).filter(
        is_finite(F.col("score"))
    )
    return scored_df.withColumn("true_probability", probability)


def filter_regression_samples(samples_df: DataFrame) -> DataFrame:
    """Return the regression rows whose label and first output are finite, with that output as ``prediction``."""
    predictions_df = samples_df.filter(F.col("task") == REGRESSION).withColumn(
        "prediction", F.get("outputs", 0)
    )
    return predictions_df.filter(
        is_finite(F.col("label")) & is_finite(F.col("prediction"))
    )
