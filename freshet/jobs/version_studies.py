"""Score and compare imported telemetry models, supplied as rows of a model weights table.

The sequence windows are built once and scored by all model versions in a single pass.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.execution import checkpoint
from freshet.functions.labels import binarize
from freshet.models.dense import DenseModel, predict_scores, score_with_versions
from freshet.operators.metrics import (
    accuracy,
    class_metrics,
    confusion_counts,
    mean_absolute_error,
)
from freshet.operators.model_outputs import BINARY, FAILURE_CLASS_NAMES, REGRESSION
from freshet.operators.scaling import RangeScaler
from freshet.operators.sequences import (
    fit_reading_scaler,
    build_last_windows,
    build_sliding_windows,
    get_window_keys,
)
from freshet.operators.units import ROW_KEY
from freshet.sources.locations import StoragePath
from freshet.sources.tables import KeyedTable

VERSION_KEY = ["model_name", "model_version"]
CLASSIFIER_METRICS_SCHEMA = (
    "accuracy double, confusion array<array<bigint>>, report array<struct<class_name: string, support: bigint, "
    "n_predicted: bigint, n_correct: bigint, precision_score: double, recall_score: double, f1_score: double>>"
)


def build_final_test_windows(
    telemetry: DataFrame, ground_truth: DataFrame, scaler: RangeScaler | None = None
) -> DataFrame:
    """Build the evaluation set from the last window of each unit with a known remaining useful life (RUL)."""
    return build_last_windows(telemetry, scaler, ground_truth).filter(
        F.col("rul").isNotNull()
    )


def score_units(
    windows: DataFrame, classifier: DenseModel, regressor: DenseModel
) -> DataFrame:
    """Replace ``seq`` with the failure ``probability``, binary ``prediction``, ``predicted_rul`` and model versions."""
    scored_df = windows.withColumn(
        "scores", predict_scores([classifier, regressor], F.flatten("seq"))
    )
    return scored_df.select(
        *windows.drop("seq").columns,
        F.lit(classifier.version).alias("classifier_version"),
        F.col("scores")[0].alias("probability"),
        binarize(F.col("scores")[0]).alias("prediction"),
        F.lit(regressor.version).alias("regressor_version"),
        F.col("scores")[1].alias("predicted_rul"),
    )


def classifier_metric_aggregates() -> dict[str, Column]:
    """Return metric aggregates over ``label`` and ``prediction`` that cover both classes, even if one has no rows."""
    confusion = [
        [F.expr(f"count_if(label = {i} and prediction = {j})") for j in (0, 1)]
        for i in (0, 1)
    ]

    def build_class_report(class_id: int, class_name: str) -> Column:
        counts = {
            "support": confusion[class_id][0] + confusion[class_id][1],
            "n_predicted": confusion[0][class_id] + confusion[1][class_id],
            "n_correct": confusion[class_id][class_id],
        }
        fields = {"class_name": F.lit(class_name), **counts, **class_metrics(**counts)}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return {
        "accuracy": accuracy(),
        "confusion": F.array(*[F.array(*cells) for cells in confusion]),
        "report": F.array(
            *[
                build_class_report(class_id, name)
                for class_id, name in enumerate(FAILURE_CLASS_NAMES)
            ]
        ),
    }


def evaluate_versions(windows: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Return one row per model version with its ``task``, ``n_samples`` and metrics, even if ``windows`` is empty.

    Regressors get ``mae``. Classifiers get ``accuracy``, a ``confusion`` matrix indexed by true and then predicted
    class, and a ``report`` with per-class counts and scores.
    """
    scored_df = score_with_versions(
        windows, F.flatten("seq"), model_versions, ["rul", "label"]
    )
    is_classifier = F.col("task") == BINARY
    return (
        scored_df.withColumn("prediction", binarize(F.col("score")))
        .unionByName(
            model_versions.select(*VERSION_KEY, "task"), allowMissingColumns=True
        )
        .groupBy(*VERSION_KEY, "task")
        .agg(
            F.count("rul").alias("n_samples"),
            F.when(
                F.col("task") == REGRESSION, mean_absolute_error("score", "rul")
            ).alias("mae"),
            *[
                F.when(is_classifier, value).alias(name)
                for name, value in classifier_metric_aggregates().items()
            ],
        )
    )


def confusion_matrix_by_version(
    windows: DataFrame, classifiers: DataFrame
) -> DataFrame:
    """Compute each failure classifier's confusion matrix, as raw counts and normalized by predicted class."""
    scored_df = score_with_versions(windows, F.flatten("seq"), classifiers, ["label"])
    return confusion_counts(
        scored_df.withColumn("prediction", binarize(F.col("score"))), VERSION_KEY
    )


def evaluate_version_range(
    windows: DataFrame,
    model_versions: DataFrame,
    model_name: str,
    min_version: int,
    max_version: int,
) -> DataFrame:
    """Evaluate an inclusive range of a model's versions, adding their unweighted ``mean_accuracy`` and ``mean_mae``."""
    selected_versions = model_versions.filter(
        (F.col("model_name") == model_name)
        & F.col("model_version").between(min_version, max_version)
    )
    mean_metrics = {
        f"mean_{metric}": F.avg(metric).over(Window.partitionBy("model_name"))
        for metric in ("accuracy", "mae")
    }
    return evaluate_versions(windows, selected_versions).withColumns(mean_metrics)


def compare_models(
    windows: DataFrame, model_versions: DataFrame, min_version: int, max_version: int
) -> DataFrame:
    """Return each telemetry model's mean and best metric value over an inclusive range of versions."""
    selected_versions = model_versions.filter(
        F.col("task").isin(BINARY, REGRESSION)
        & F.col("model_version").between(min_version, max_version)
    )
    metric_value = F.coalesce("accuracy", "mae")
    loss = F.coalesce(-F.col("accuracy"), "mae")
    return (
        evaluate_versions(windows, selected_versions)
        .filter("n_samples > 0")
        .groupBy(
            "model_name",
            F.when(F.col("task") == BINARY, "accuracy")
            .otherwise("mae")
            .alias("metric"),
        )
        .agg(
            F.count("*").cast("int").alias("n_versions"),
            F.avg(metric_value).alias("mean_value"),
            F.min_by(metric_value, loss).alias("best_value"),
            F.min_by("model_version", F.struct(loss, "model_version")).alias(
                "best_version"
            ),
        )
    )


def build_prediction_trace(
    telemetry: DataFrame,
    ground_truth: DataFrame,
    model_versions: DataFrame,
    models_by_column: Mapping[str, tuple[str, int]],
    positions: range,
) -> DataFrame:
    """Return actual and predicted RUL for the windows at ``positions``, numbered in unit and cycle order.

    ``models_by_column`` maps each output column to a model name and version. A missing version yields nulls. The
    scaler is fitted on all rows, but windows are built only for the units in the requested range.
    """
    # There is at most one row per position, which bounds the unpartitioned window and both broadcasts.
    position = (
        F.row_number().over(Window.orderBy(*ROW_KEY)) + positions.start - 1
    ).cast("long")
    window_keys = (
        get_window_keys(telemetry)
        .orderBy(*ROW_KEY)
        .offset(positions.start)
        .limit(len(positions))
    )
    numbered_keys = F.broadcast(
        checkpoint(window_keys.withColumn("position", position))
    )
    selected_telemetry = telemetry.join(numbered_keys, "unit_id", "left_semi")
    windows = build_sliding_windows(
        selected_telemetry, fit_reading_scaler(telemetry), ground_truth
    ).join(numbered_keys, ROW_KEY)

    is_requested = F.lit(False)
    for name, version in models_by_column.values():
        is_requested |= (F.col("model_name") == name) & (
            F.col("model_version") == version
        )
    models = [
        DenseModel.from_row(row)
        for row in model_versions.filter(is_requested).collect()
    ]
    index_by_model = {(model.name, model.version): i for i, model in enumerate(models)}

    def get_prediction(model_key: tuple[str, int]) -> Column:
        return F.get("scores", F.lit(index_by_model.get(model_key)).cast("int"))

    scored_df = windows.withColumn("scores", predict_scores(models, F.flatten("seq")))
    return scored_df.select(
        "position",
        *ROW_KEY,
        "rul",
        *[
            get_prediction(model_key).alias(name)
            for name, model_key in models_by_column.items()
        ],
    )


class RegressorErrorHistory:
    """Stores the latest test error of each regressor version in a table keyed by model name and version."""

    def __init__(self, folder: StoragePath):
        self.table = KeyedTable(
            folder,
            "model_name string, model_version int, scaling string, mae double",
            VERSION_KEY,
        )

    def evaluate(
        self, windows: DataFrame, model_versions: DataFrame, scaling: str, load_id: str
    ) -> None:
        """Evaluate the given versions and upsert the results. ``scaling`` records the source of the scaler ranges."""
        self.table.merge(
            evaluate_versions(windows, model_versions).withColumn(
                "scaling", F.lit(scaling)
            ),
            load_id,
        )
