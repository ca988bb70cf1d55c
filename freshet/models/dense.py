"""Batch inference for externally trained models imported as a table of weights.

Each model is either linear or has one hidden ReLU layer. The weights are serialized to the executors, where each
Arrow batch of inputs is scored by all the models in a single pass.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from freshet.execution import checkpoint, union_all
from freshet.models.registry import UnknownModelError
from freshet.operators.model_outputs import BINARY

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_WEIGHTS_PER_PASS = 8_000_000
_ROWS_PER_BLOCK = 256


@dataclass(frozen=True, eq=False)
class DenseModel:
    """An imported model version. ``layers`` holds (weights, bias) pairs, with one weight row per output."""

    name: str
    version: int
    task: str
    layers: Sequence[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def from_row(cls, row: Row) -> DenseModel:
        layers = [(row.hidden_weights, row.hidden_bias), (row.weights, row.bias)]
        arrays = [
            (np.array(weights), np.array(bias))
            for weights, bias in layers
            if weights is not None
        ]
        return cls(row.model_name, row.model_version, row.task, arrays)

    @property
    def n_inputs(self) -> int:
        return self.layers[0][0].shape[1]

    @property
    def n_weights(self) -> int:
        return sum(weights.size for weights, _ in self.layers)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        # Unlike BLAS, einsum's summation order is independent of row position, so equal inputs give equal outputs.
        for layer_index, (weights, bias) in enumerate(self.layers):
            inputs = (
                np.einsum(
                    "rk,ok->ro",
                    np.maximum(inputs, 0) if layer_index else inputs,
                    weights,
                )
                + bias
            )
        return inputs

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for a binary model, or the predicted value for a regressor."""
        logit = self.logits(inputs)[:, 0]
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-logit)) if self.task == BINARY else logit


def load_dense_model(
    model_versions: DataFrame, name: str, version: int | None = None
) -> DenseModel:
    """Load a version of the named model, defaulting to the production (highest) version."""
    candidates = model_versions.filter(F.col("model_name") == name)
    if version is not None:
        candidates = candidates.filter(F.col("model_version") == version)
    row = candidates.orderBy(F.desc("model_version")).first()
    if row is None:
        raise UnknownModelError(name, version)
    return DenseModel.from_row(row)


def predict_scores(models: Sequence[DenseModel], inputs: Column) -> Column:
    """Return an array with one score per binary or regression model.

    ``inputs`` is a flat array of floats. Null elements are treated as 0.
    """

    def score_batch(batch: pa.Array) -> pa.Array:
        matrix = _to_matrix(batch, models)
        scores = np.empty((len(matrix), len(models)))
        for start in range(0, len(matrix), _ROWS_PER_BLOCK):
            block = matrix[start : start + _ROWS_PER_BLOCK].astype(np.float64)
            for index, model in enumerate(models):
                scores[start : start + _ROWS_PER_BLOCK, index] = model.score(block)
        return _to_list_array(scores)

    return F.arrow_udf(score_batch, "array<double>")(inputs)


def predict_class(
    models: Sequence[DenseModel], version: Column, inputs: Column
) -> Column:
    """Return a struct of ``prediction`` and ``probabilities`` from each row's version of a multiclass model.

    The result is null if the row's version is not in ``models``.
    """

    def classify_batch(versions: pa.Array, batch: pa.Array) -> pa.Array:
        matrix = _to_matrix(batch, models)
        requested = versions.to_numpy(zero_copy_only=False)
        logits = np.zeros((len(matrix), len(models[0].layers[-1][1])))
        for model in models:
            logits[requested == model.version] = model.logits(
                matrix[requested == model.version].astype(np.float64)
            )
        exps = np.exp(logits - logits.max(axis=1, keepdims=True))
        columns = [
            pa.array(logits.argmax(axis=1), pa.int32()),
            _to_list_array(exps / exps.sum(axis=1, keepdims=True)),
        ]
        is_unknown = pa.array(~np.isin(requested, [model.version for model in models]))
        return pa.StructArray.from_arrays(
            columns, ["prediction", "probabilities"], mask=is_unknown
        )

    result_type = "struct<prediction: int, probabilities: array<double>>"
    return (
        F.arrow_udf(classify_batch, result_type)(version, inputs)
        if models
        else F.lit(None).cast(result_type)
    )


def score_with_versions(
    rows: DataFrame, inputs: Column, model_versions: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score every input row with every model version.

    Returns one row per pair, with ``keep_cols``, ``model_name``, ``model_version``, ``task`` and ``score``.
    """
    results = []
    for models, is_last in _iter_model_groups(model_versions):
        meta_json = json.dumps(
            [
                {"model_name": m.name, "model_version": m.version, "task": m.task}
                for m in models
            ]
        )
        metadata = F.from_json(
            F.lit(meta_json),
            "array<struct<model_name: string, model_version: int, task: string>>",
        )
        scored = (
            rows.select(
                *keep_cols,
                F.posexplode_outer(predict_scores(models, inputs)).alias(
                    "index", "score"
                ),
            )
            .filter(F.col("index").isNotNull())
            .withColumn("model", metadata[F.col("index")])
            .select(*keep_cols, "model.*", "score")
        )
        results.append(scored if is_last else checkpoint(scored))
    return union_all(results)


def classify_with_versions(
    rows: DataFrame, inputs: Column, model_versions: DataFrame
) -> DataFrame:
    """Add a ``prediction`` from each row's ``model_version``, or null if that version is not in ``model_versions``."""
    version = F.col("model_version")
    remaining = rows
    results = []
    for models, is_last in _iter_model_groups(model_versions):
        in_group = (
            F.lit(True)
            if is_last
            else version.isin([model.version for model in models])
        )
        prediction = predict_class(models, version, inputs)["prediction"]
        classified = remaining.filter(in_group).withColumn("prediction", prediction)
        results.append(classified if is_last else checkpoint(classified))
        remaining = remaining.filter(~in_group)
    return union_all(results)


def _iter_model_groups(
    model_versions: DataFrame,
) -> Iterator[tuple[list[DenseModel], bool]]:
    """Yield ``(models, is_last)`` for size-bounded groups of models, holding only one group in memory at a time."""
    group, n_weights = [], 0
    for row in model_versions.toLocalIterator():
        model = DenseModel.from_row(row)
        if group and n_weights + model.n_weights > MAX_WEIGHTS_PER_PASS:
            yield group, False
            group, n_weights = [], 0
        group.append(model)
        n_weights += model.n_weights
    yield group, True


def _to_matrix(batch: pa.Array, models: Sequence[DenseModel]) -> np.ndarray:
    lengths = set(batch.value_lengths().unique().to_pylist())
    for model in models:
        if lengths - {model.n_inputs}:
            raise ValueError(
                f"{model.name} version {model.version} takes {model.n_inputs} inputs, not {lengths}"
            )
    return (
        batch.flatten()
        .fill_null(0)
        .to_numpy()
        .reshape(len(batch), max(lengths, default=0))
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
