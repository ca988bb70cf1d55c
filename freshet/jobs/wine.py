"""Predict wine quality from lab results with an elastic net."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.execution import run_concurrently
from freshet.models.elastic_net import DEFAULT_ALPHA, DEFAULT_L1_RATIO, fit_elastic_net
from freshet.models.registry import ModelRegistry, Run
from freshet.operators.metrics import regression_metrics
from freshet.operators.splits import is_test_row
from freshet.schemas import WINE_FEATURES, WINE_FIELDS
from freshet.sources.delimited import parse_delimited
from freshet.sources.locations import StoragePath
from freshet.sources.tables import write_table

MODEL_NAME = "wine_quality"
TARGET_COLUMN = "quality"


def import_lab_results(
    lines: DataFrame, folder: StoragePath, separator: str = ";"
) -> DataFrame:
    """Write valid lines to a typed table and malformed lines to a quarantine table, and return the typed table."""
    samples, rejects = parse_delimited(lines, WINE_FIELDS, separator)
    writes = (
        lambda: write_table(samples, folder / "samples"),
        lambda: write_table(rejects, folder / "quarantine"),
    )
    return run_concurrently(folder.spark, writes)[0]


def train_quality_model(
    lines: DataFrame,
    folder: StoragePath,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
    run_id: str | None = None,
) -> DataFrame:
    """Train and evaluate a model on a random 75/25 train/test split, and register it as the next version.

    Returns ``prediction`` and ``is_test`` for every sample, along with the test ``rmse``, ``mae`` and ``r2``. Pass
    the ``run_id`` of a failed run to retry it without publishing twice.
    """
    run_id = run_id or uuid.uuid4().hex
    lab_results = import_lab_results(lines, folder / "imports" / run_id)
    samples = lab_results.withColumn("is_test", is_test_row(F.col("line_id")))
    model = fit_elastic_net(
        samples.filter("not is_test"), WINE_FEATURES, TARGET_COLUMN, alpha, l1_ratio
    )
    predictions = model.transform(samples).select(
        "line_id", TARGET_COLUMN, "is_test", "prediction"
    )

    test_predictions = predictions.filter("is_test").withColumnRenamed(
        TARGET_COLUMN, "label"
    )
    metrics = (
        regression_metrics(test_predictions)
        .select("rmse", "mae", "r2")
        .first()
        .asDict()
    )
    run = Run(run_id, MODEL_NAME, {"alpha": alpha, "l1_ratio": l1_ratio}, metrics)
    ModelRegistry(folder / "registry").publish(
        run, lambda version_dir: model.save((version_dir / "pipeline").path), run_id
    )
    return predictions.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def load_quality_model(
    folder: StoragePath, version: int | None = None
) -> PipelineModel:
    """Load a registered model, defaulting to the production version."""
    model_version = ModelRegistry(folder / "registry").version(MODEL_NAME, version)
    return PipelineModel.load((model_version.location / "pipeline").path)
