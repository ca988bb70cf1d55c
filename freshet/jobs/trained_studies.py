"""Evaluate published telemetry models by loading their saved versions, without retraining."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.execution import checkpoint, run_concurrently, union_all
from freshet.functions.numbers import safe_divide
from freshet.jobs.sequence_training import SequenceTrainer
from freshet.jobs.version_studies import (
    CLASSIFIER_METRICS_SCHEMA,
    VERSION_KEY,
    classifier_metric_aggregates,
)
from freshet.models.sequence import RemainingLifeRegressor
from freshet.operators.units import ROW_KEY, deduplicate_telemetry, select_last_rows
from freshet.sources.locations import StoragePath
from freshet.sources.tables import AppendTable

TRACE_SCHEMA = (
    "model_name string, model_version int, unit_id bigint, cycle bigint, rul bigint, predicted_rul double, "
    "n_windows bigint, mae double, mean_mae double"
)
_SCORE_FIELDS = ("precision_score", "recall_score", "f1_score")
_AVERAGE_SCORES_TYPE = (
    f"struct<{', '.join(f'{metric}: double' for metric in _SCORE_FIELDS)}>"
)


class ClassifierEvaluationHistory:
    """Tracks each failure classifier version's metrics on a fixed test fleet in the ``history`` table."""

    def __init__(self, trainer: SequenceTrainer):
        self.trainer = trainer
        self.history = AppendTable(
            trainer.studies,
            f"model_version int, n_windows bigint, {CLASSIFIER_METRICS_SCHEMA}, macro_avg {_AVERAGE_SCORES_TYPE}, weighted_avg {_AVERAGE_SCORES_TYPE}",
        )

    def sweep(
        self,
        test_df: DataFrame,
        ground_truth_df: DataFrame,
        first: int = 1,
        last: int | None = None,
    ) -> DataFrame:
        """Return metrics and ``mean_accuracy`` for versions ``first`` to ``last``, evaluating only unrecorded versions."""
        latest_version = self.trainer.version().number
        requested_versions = range(
            max(first, 1),
            1 + (latest_version if last is None else min(last, latest_version)),
        )
        recorded_loads = set(self.history.loads())
        if new_versions := [
            version
            for version in requested_versions
            if _version_load_name(version) not in recorded_loads
        ]:
            # Each version has its own scaler, so only the work up to selecting each unit's last rows can be shared.
            last_rows_df = checkpoint(select_last_rows(deduplicate_telemetry(test_df)))

            def evaluate(version: int) -> None:
                self.record(
                    version,
                    self.trainer.load(version).predict(last_rows_df, ground_truth_df),
                )

            run_concurrently(
                ground_truth_df.sparkSession,
                [partial(evaluate, version) for version in new_versions],
            )
        history_df = self.history.read(map(_version_load_name, requested_versions))
        return history_df.withColumn(
            "mean_accuracy",
            F.lit(history_df.agg(F.avg("accuracy")).first()[0]).cast("double"),
        )

    def record(self, version: int, predictions_df: DataFrame) -> None:
        """Append a version's accuracy, confusion matrix and classification report, unless already recorded."""
        metrics_df = predictions_df.agg(
            *[
                agg_expr.alias(name)
                for name, agg_expr in classifier_metric_aggregates().items()
            ]
        ).fillna(0)
        negative = F.col("report")[0]
        positive = F.col("report")[1]
        weights = {
            "macro_avg": (F.lit(1), F.lit(1)),
            "weighted_avg": (negative["support"], positive["support"]),
        }
        averages = {
            name: F.struct(
                *[
                    safe_divide(
                        w_neg * negative[key] + w_pos * positive[key], w_neg + w_pos
                    ).alias(key)
                    for key in _SCORE_FIELDS
                ]
            )
            for name, (w_neg, w_pos) in weights.items()
        }
        n_windows = F.lit(self.trainer.training_data(version)["n_samples"]).cast("long")
        entry_df = metrics_df.withColumns(
            {"model_version": F.lit(version), "n_windows": n_windows, **averages}
        )
        self.history.append(entry_df, _version_load_name(version))


def explode_confusion_matrix(history_df: DataFrame) -> DataFrame:
    """Explode a sweep result into one row per version and confusion matrix cell, with the true class's metrics."""
    cells_df = history_df.selectExpr(
        "*", "posexplode(confusion) as (true_class, counts)"
    ).selectExpr("*", "posexplode(counts) as (predicted_class, n)")
    return cells_df.select(
        "model_version",
        "true_class",
        "predicted_class",
        "n",
        safe_divide(F.col("n"), F.expr("report[predicted_class].n_predicted")).alias(
            "share"
        ),
        *[
            F.expr(f"report[true_class].{name} as {name}")
            for name in ("support", *_SCORE_FIELDS)
        ],
        "accuracy",
        "mean_accuracy",
        "n_windows",
    )


def build_regressor_traces(
    output_dir: StoragePath,
    versions_by_model: Mapping[str, Sequence[int | None]],
    test_df: DataFrame,
    ground_truth_df: DataFrame,
) -> DataFrame:
    """Predict RUL for every test window with the given regressor versions. ``None`` selects the production version.

    Each row includes its version's ``mae`` and the ``mean_mae`` across the requested versions of the same model.
    """

    def build_trace(model_name: str, version: int | None) -> DataFrame:
        trainer = SequenceTrainer(RemainingLifeRegressor(), output_dir, model_name)
        version_number = trainer.version(version).number
        predictions_df = trainer.load(version_number).predict_all_windows(
            test_df, ground_truth_df
        )
        model_columns = F.lit(model_name).alias("model_name"), F.lit(
            version_number
        ).alias("model_version")
        n_windows = (
            F.lit(trainer.training_data(version_number)["n_samples"])
            .cast("long")
            .alias("n_windows")
        )
        return checkpoint(
            predictions_df.select(
                *model_columns, *ROW_KEY, "rul", "predicted_rul", n_windows
            )
        )

    actions = [
        partial(build_trace, name, version)
        for name, versions in versions_by_model.items()
        for version in versions
    ]
    if not actions:
        return output_dir.spark.createDataFrame([], TRACE_SCHEMA)
    traces_df = union_all(run_concurrently(output_dir.spark, actions))
    # One row per requested version, so this is small enough to broadcast.
    mae_df = (
        traces_df.groupBy(*VERSION_KEY)
        .agg(RemainingLifeRegressor().metrics()["mae"].alias("mae"))
        .withColumn("mean_mae", F.avg("mae").over(Window.partitionBy("model_name")))
    )
    return traces_df.join(F.broadcast(checkpoint(mae_df)), VERSION_KEY)


def _version_load_name(version: int) -> str:
    return f"version-{version}"
