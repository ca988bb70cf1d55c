"""Streaming jobs that evaluate each model version on a fixed test set as soon as it is published."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.execution import checkpoint
from freshet.jobs.sequence_training import SequenceTrainer
from freshet.jobs.trained_studies import ClassifierEvaluationHistory
from freshet.jobs.version_studies import (
    CLASSIFIER_METRICS_SCHEMA,
    VERSION_KEY,
    evaluate_versions,
    build_final_test_windows,
)
from freshet.models.sequence import FailureClassifier
from freshet.operators.units import deduplicate_telemetry, select_last_rows
from freshet.sources.locations import StoragePath
from freshet.sources.tables import AppendTable
from freshet.streaming.job import StreamJob


class ImportedModelEvaluationJob(StreamJob):
    """Streams a table of imported weights and appends one row of metrics per ``model_name`` version to ``history``."""

    def __init__(
        self,
        folder: StoragePath,
        model_name: str,
        test_telemetry_df: DataFrame,
        truth: DataFrame,
    ):
        super().__init__(folder)
        self.model_name = model_name
        self.test_telemetry = test_telemetry_df
        self.truth = truth
        schema = f"model_name string, model_version int, n_samples bigint, mae double, {CLASSIFIER_METRICS_SCHEMA}"
        self.history = AppendTable(folder / "history", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("model_name") == self.model_name)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        new_versions_df = batch_df.join(self.history.read(), VERSION_KEY, "left_anti")
        self.history.append(evaluate_versions(self._windows, new_versions_df), load_id)

    @cached_property
    def _windows(self) -> DataFrame:
        return checkpoint(build_final_test_windows(self.test_telemetry, self.truth))


class TrainedModelEvaluationJob(StreamJob):
    """Streams a trainer's published versions and appends one row per version and metric to ``history``.

    For a failure classifier, confusion matrices and classification reports are also recorded in ``study``.
    """

    def __init__(
        self,
        folder: StoragePath,
        trainer: SequenceTrainer,
        test_telemetry_df: DataFrame,
        truth: DataFrame,
    ):
        super().__init__(folder)
        self.trainer = trainer
        self.test_telemetry = test_telemetry_df
        self.truth = truth
        schema = "model_name string, model_version int, metric string, value double"
        self.history = AppendTable(folder / "history", schema)
        self.study = (
            ClassifierEvaluationHistory(trainer)
            if isinstance(trainer.learner, FailureClassifier)
            else None
        )

    def published_versions(self) -> DataFrame:
        """Return the stream of published model versions, which is this job's input."""
        return self.trainer.registry.follow(self.trainer.model_name)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        for model_name, version in sorted(batch_df.select(*VERSION_KEY).collect()):
            predictions_df = checkpoint(
                self.trainer.load(version).predict(self._final_rows, self.truth)
            )
            if self.study:
                self.study.record(version, predictions_df)
            metrics_df = self.trainer.learner.measure(predictions_df)
            unpivoted_df = metrics_df.unpivot([], metrics_df.columns, "metric", "value")
            history_df = unpivoted_df.withColumns(
                {"model_name": F.lit(model_name), "model_version": F.lit(version)}
            )
            self.history.append(history_df, f"version-{version}")

    @cached_property
    def _final_rows(self) -> DataFrame:
        """The last rows of each test unit, cached unscaled because each version has its own scaling ranges."""
        return checkpoint(select_last_rows(deduplicate_telemetry(self.test_telemetry)))
