"""Telemetry scoring with imported models, and model evaluation across versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.execution import run_concurrently
from freshet.jobs.version_studies import (
    RegressorErrorHistory,
    compare_models,
    confusion_matrix_by_version,
    build_final_test_windows,
    build_prediction_trace,
    score_units,
    evaluate_version_range,
)
from freshet.models.dense import DenseModel, load_dense_model
from freshet.operators.model_outputs import BINARY
from freshet.operators.scaling import RangeScaler
from freshet.operators.sequences import (
    fit_reading_scaler,
    build_last_windows,
    build_sliding_windows,
)
from freshet.sources.data_folder import DataFolder
from freshet.sources.locations import StoragePath
from freshet.sources.telemetry import parse_truth
from freshet.streaming.evaluation import ImportedModelEvaluationJob
from freshet.streaming.feed import LiveUnitScoringJob

CLASSIFIER = "classification_test"
REGRESSOR = "regression_loss_0"

# Packet-loss study settings: the 30 versions to average over, and the models and window positions to trace.
FIRST_STUDIED, LAST_STUDIED = 38, 67
TRACED_MODELS = {
    "loss_0": ("regression_loss_0", 16),
    "loss_15": ("regression_loss_15", 57),
    "loss_25": ("regression_loss_25", 47),
    "loss_50": ("regression_loss_50", 45),
}
TRACED_POSITIONS = range(1000, 2000)


def score_test_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test unit's failure probability and remaining useful life (RUL) with the production models."""
    data = DataFolder(spark, data_dir)
    scaler, classifier, regressor = _load_production_models(data)
    return score_units(
        build_last_windows(data.table("telemetry_test"), scaler).drop("cycle"),
        classifier,
        regressor,
    )


def score_live_units_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Score the live telemetry feed and return each unit's latest failure probability and predicted RUL."""
    data = DataFolder(spark, data_dir)
    job = LiveUnitScoringJob(
        StoragePath.for_job(spark, job_folder, "scores"), *_load_production_models(data)
    )
    return job.drain(data.stream("telemetry_feed")).scores.read()


def failure_evaluation_on_publish(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Return the test-set classification report for each published version of the failure classifier."""
    history_df = _run_evaluation_job(
        DataFolder(spark, data_dir), CLASSIFIER, job_folder
    )
    return history_df.select(
        "model_version",
        F.inline("report"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
    )


def rul_evaluation_on_publish(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Return the test-set mean absolute error (MAE) for each published version of the RUL regressor."""
    history_df = _run_evaluation_job(DataFolder(spark, data_dir), REGRESSOR, job_folder)
    return history_df.selectExpr("model_version", "n_samples as n_units", "mae")


def failure_version_sweep(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "classification_loss_45",
    first: int = FIRST_STUDIED,
    last: int = LAST_STUDIED,
) -> DataFrame:
    """Return a failure classifier's test accuracy for each version in the range, and the mean across versions."""
    data = DataFolder(spark, data_dir)
    windows_df = build_final_test_windows(*_read_test_fleet(data))
    metrics_df = evaluate_version_range(
        windows_df, data.table("model_versions"), model_name, first, last
    )
    return metrics_df.selectExpr(
        "model_version", "n_samples as n_units", "accuracy", "mean_accuracy"
    )


def failure_confusion_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a confusion matrix per failure classifier version in the study range, normalized by predicted class."""
    data = DataFolder(spark, data_dir)
    is_in_study = (F.col("task") == BINARY) & F.col("model_version").between(
        FIRST_STUDIED, LAST_STUDIED
    )
    return confusion_matrix_by_version(
        build_final_test_windows(*_read_test_fleet(data)),
        data.table("model_versions").filter(is_in_study),
    )


def rul_version_sweep(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "regression_loss_50",
    first: int = FIRST_STUDIED,
    last: int = LAST_STUDIED,
) -> DataFrame:
    """Return an RUL model's MAE on all labeled test windows per version in the range, and the mean across versions."""
    data = DataFolder(spark, data_dir)
    telemetry_df, truth_df = _read_test_fleet(data)
    windows_df = build_sliding_windows(telemetry_df, truth=truth_df).filter(
        F.col("rul").isNotNull()
    )
    metrics_df = evaluate_version_range(
        windows_df, data.table("model_versions"), model_name, first, last
    )
    return metrics_df.selectExpr(
        "model_version", "n_samples as n_windows", "mae", "mean_mae"
    )


def packet_loss_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each telemetry model's mean and best metric (accuracy or MAE) across the versions in the study range."""
    data = DataFolder(spark, data_dir)
    windows_df = build_final_test_windows(*_read_test_fleet(data))
    return compare_models(
        windows_df, data.table("model_versions"), FIRST_STUDIED, LAST_STUDIED
    )


def rul_prediction_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual RUL alongside predictions from models trained at four packet-loss levels."""
    data = DataFolder(spark, data_dir)
    return build_prediction_trace(
        *_read_test_fleet(data),
        data.table("model_versions"),
        TRACED_MODELS,
        TRACED_POSITIONS
    )


def upsert_evaluation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regressor's error history, then upsert later versions re-evaluated with training-set scaling."""
    data = DataFolder(spark, data_dir)
    versions_df = data.table("model_versions").filter(F.col("model_name") == REGRESSOR)
    version_col = F.col("model_version")
    history = RegressorErrorHistory(StoragePath.fresh(spark, "history"))
    history.evaluate(
        build_final_test_windows(*_read_test_fleet(data)),
        versions_df.filter(version_col <= LAST_STUDIED),
        "test",
        "first",
    )
    rescaled_df = build_final_test_windows(
        *_read_test_fleet(data), fit_reading_scaler(data.table("telemetry"))
    )
    history.evaluate(
        rescaled_df,
        versions_df.filter(version_col >= FIRST_STUDIED),
        "training",
        "second",
    )
    return history.table.read()


def _read_test_fleet(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    return data.table("telemetry_test"), parse_truth(data.table("rul_lines"))


def _load_production_models(
    data: DataFolder,
) -> tuple[RangeScaler, DenseModel, DenseModel]:
    """Return a scaler fitted on the training telemetry, the production classifier and the production regressor."""
    versions_df = data.table("model_versions")
    loaders = (
        lambda: fit_reading_scaler(data.table("telemetry")),
        lambda: load_dense_model(versions_df, CLASSIFIER),
        lambda: load_dense_model(versions_df, REGRESSOR),
    )
    return tuple(run_concurrently(data.spark, loaders))


def _run_evaluation_job(
    data: DataFolder, model_name: str, job_folder: str | None
) -> DataFrame:
    job_path = StoragePath.for_job(data.spark, job_folder, "evaluation")
    job = ImportedModelEvaluationJob(job_path, model_name, *_read_test_fleet(data))
    return job.drain(data.stream("model_versions")).history.read()
