"""Hyperparameter search with holdout validation, and publishing of the best model."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.execution import (
    checkpoint,
    run_concurrently,
    repartition_for_training,
    union_all,
)
from freshet.models.registry import ModelRegistry, Run
from freshet.models.search_space import Params, SearchSpace
from freshet.operators.splits import SplitResult
from freshet.sources.locations import DirectoryVersion, StoragePath

PARALLEL_TRIALS = 5
_PIPELINE_FOLDER = "pipeline"

# Fits one configuration and returns the model with its training loss per iteration (empty if not reported).
FitFunction = Callable[[Params], tuple[PipelineModel, list[float]]]


class TooFewSamplesError(ValueError):
    """Raised when the training set is empty after the validation split."""


class Learner(ABC):
    """A family of MLlib pipelines over a ``features`` vector, with the metrics used for model selection."""

    default_params: Params
    search_space: SearchSpace
    min_rows_per_task: int

    @abstractmethod
    def pipeline(self, n_features: int, params: Params) -> Pipeline:
        """Build the unfitted pipeline for a configuration. Unknown parameters raise an error."""

    @abstractmethod
    def outputs(self) -> Mapping[str, Column]:
        """Return the prediction columns, derived from the fitted pipeline's output columns."""

    @abstractmethod
    def metrics(self) -> Mapping[str, Column]:
        """Return the aggregate expressions that evaluate the predictions, keyed by metric name."""

    @abstractmethod
    def loss(self, metrics: Mapping[str, float]) -> float:
        """Return the value that the hyperparameter search minimizes."""

    def training_rows(self, df: DataFrame) -> DataFrame:
        """Preprocess the training set. This hook is not applied to the validation set."""
        return df

    @contextmanager
    def fitter(
        self, train_df: DataFrame, n_features: int, configurations: Sequence[Params]
    ) -> Iterator[FitFunction]:
        """Yield a function that fits any of the configurations. Shared resources are held until the context exits."""

        def fit(params: Params) -> tuple[PipelineModel, list[float]]:
            model = self.pipeline(n_features, params).fit(train_df)
            predictor = model.stages[-1]
            if not getattr(predictor, "hasSummary", False):
                return model, []
            summary = (
                predictor.summary()
                if callable(predictor.summary)
                else predictor.summary
            )
            return model, summary.objectiveHistory

        yield fit

    def predict(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Apply the model, replacing ``features`` with the prediction columns."""
        outputs = [value.alias(name) for name, value in self.outputs().items()]
        return model.transform(df).select(*df.drop("features").columns, *outputs)

    def measure(self, predictions: DataFrame) -> DataFrame:
        """Compute all metrics as a single-row DataFrame."""
        return predictions.agg(
            *[value.alias(name) for name, value in self.metrics().items()]
        )


class Trial(NamedTuple):
    """A trained configuration and its validation metrics."""

    number: int
    params: Params
    model: PipelineModel
    metrics: Mapping[str, float]
    losses: Sequence[float] = ()

    def curves(self) -> dict[str, list[float]]:
        """Return the training loss per iteration, if the learner reports it."""
        return {"loss": list(self.losses)} if self.losses else {}


@dataclass(frozen=True)
class HoldoutSearch:
    """The trials of a search, ranked by unrounded validation loss. Ties go to the earliest trial."""

    learner: Learner
    split: SplitResult
    trials: Sequence[Trial]

    @classmethod
    def run(
        cls, learner: Learner, split: SplitResult, configurations: Sequence[Params]
    ) -> HoldoutSearch:
        """Fit each configuration on ``split.head`` and evaluate it on ``split.tail``. Expects checkpointed input."""
        first_row = split.head.select("features").first()
        if first_row is None:
            raise TooFewSamplesError(f"{split.total} samples are too few to train on")
        train_df = learner.training_rows(
            repartition_for_training(split.head, split.total, learner.min_rows_per_task)
        )
        if len(configurations) > 1:
            split = split._replace(tail=checkpoint(split.tail))

        def run_trial(fit: FitFunction, number: int, params: Params) -> Trial:
            model, losses = fit(params)
            metrics = (
                learner.measure(learner.predict(model, split.tail)).first().asDict()
            )
            return Trial(number, params, model, metrics, losses)

        with learner.fitter(train_df, len(first_row.features), configurations) as fit:
            trials = (
                partial(run_trial, fit, number, params)
                for number, params in enumerate(configurations)
            )
            return cls(
                learner,
                split,
                run_concurrently(train_df.sparkSession, trials, PARALLEL_TRIALS),
            )

    @property
    def best(self) -> Trial:
        return min(self.trials, key=lambda trial: self.learner.loss(trial.metrics))

    def held_out_predictions(
        self, describe_params: Callable[[Params], Params] = dict
    ) -> DataFrame:
        """Return the validation predictions of all trials.

        Adds ``trial``, ``is_best`` and one column per parameter returned by ``describe_params``.
        """

        def predict_for_trial(trial: Trial) -> DataFrame:
            metadata = {
                "trial": trial.number,
                "is_best": trial is self.best,
                **describe_params(trial.params),
            }
            predictions = self.learner.predict(trial.model, self.split.tail)
            return predictions.withColumns(
                {name: F.lit(value) for name, value in metadata.items()}
            )

        return union_all(map(predict_for_trial, self.trials))


class HoldoutTrainer:
    """Base class for trainers of a named model, whose runs and versions are stored under ``base_dir``.

    A ``tag`` is an idempotency key for a training job: rerunning with the same tag, for example after a failure, does
    not publish a second version. An untagged job always publishes a new version.
    """

    def __init__(self, learner: Learner, base_dir: StoragePath, model_name: str):
        self.learner = learner
        self.model_name = model_name
        self.registry = ModelRegistry(base_dir / "registry")

    def published(self, tag: str | None) -> DirectoryVersion | None:
        """Return the version published under ``tag``, if any."""
        return self.registry.published(self.model_name, tag) if tag else None

    def version(self, number: int | None = None) -> DirectoryVersion:
        """Return a published version, defaulting to the production version."""
        return self.registry.version(self.model_name, number)

    def training_data(self, version: int | None = None) -> Mapping[str, int]:
        """Return the statistics recorded for a version's training set, such as ``n_samples``."""
        return self.registry.run_of(self.version(version)).data

    def _load_pipeline(self, version: DirectoryVersion) -> PipelineModel:
        return PipelineModel.load((version.location / _PIPELINE_FOLDER).path)

    def _publish_best(
        self,
        search: HoldoutSearch,
        tag: str | None,
        extra_stats: Mapping[str, int] | None = None,
        save_extras: Callable[[StoragePath], None] | None = None,
    ) -> None:
        """Record every trial as a run and publish the best model to production without refitting."""
        tag = tag or uuid.uuid4().hex
        dataset_stats = {"n_samples": search.split.total, **(extra_stats or {})}
        runs = []
        for trial in search.trials:
            run_id = f"{self.model_name}-{tag}-{trial.number}"
            runs.append(
                Run(
                    run_id,
                    self.model_name,
                    trial.params,
                    trial.metrics,
                    trial.curves(),
                    dataset_stats,
                )
            )
            self.registry.record(runs[-1])

        def save(version_dir: StoragePath) -> None:
            search.best.model.save((version_dir / _PIPELINE_FOLDER).path)
            if save_extras:
                save_extras(version_dir)

        self.registry.publish(runs[search.best.number], save, tag)
