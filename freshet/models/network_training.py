"""Distributed training of MLlib networks by aggregating gradients over cached blocks of rows.

MLlib's own fit caches the rows as doubles once per network and spends most of its time on JVM matrix operations.
Here all networks in a search share one float32 copy, and each task processes its blocks with NumPy. Training is
full-batch and uses the same loss and optimizer as MLlib, so the weights match up to rounding error. Blocks are
computed in float32, except for the small output layer, and summed in float64.
"""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.models.descent import minimize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MLlib averages the mean losses of batches of this size. A partition's final partial batch counts as a full one.
_MINI_BATCH_ROWS = 128
_BLOCK_ROWS = 8 * _MINI_BATCH_ROWS
_MAX_GRADIENTS_ON_DRIVER = 256


@contextmanager
def cached_blocks(rows: DataFrame, n_features: int) -> Iterator[RDD]:
    """Yield a cached RDD of serialized float32 matrices and unpersist it on exit.

    Each matrix has up to ``_BLOCK_ROWS`` rows, holding the ``features`` followed by the ``label``.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = np.empty((0, n_features + 1), np.float32)
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, n_features)
            matrix = np.vstack(
                [remainder, np.column_stack([features, batch["label"].to_numpy()])]
            )
            *blocks, remainder = np.split(
                matrix, range(_BLOCK_ROWS, len(matrix) + 1, _BLOCK_ROWS)
            )
            yield _serialize_blocks(blocks)
        yield _serialize_blocks(
            np.split(remainder, [len(remainder) - len(remainder) % _MINI_BATCH_ROWS])
        )

    df = rows.select(
        vector_to_array("features", "float32").alias("features"),
        F.col("label").cast("float"),
    )
    blocks = (
        df.mapInArrow(pack_blocks, "block binary")
        .rdd.map(itemgetter(0))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def fit_network(
    spark: SparkSession,
    network: MultilayerPerceptronClassifier,
    blocks: RDD,
    scaler: StandardScalerModel,
) -> tuple[MultilayerPerceptronClassificationModel, list[float]]:
    """Fit ``network`` on the blocks, standardized with ``scaler``, and return the model and its loss per iteration."""
    layers = network.getLayers()
    mean = scaler.mean.toArray()
    std = scaler.std.toArray()
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    tree_depth = 1 if blocks.getNumPartitions() <= _MAX_GRADIENTS_ON_DRIVER else 2

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_partial_sums(block: bytes) -> np.ndarray:
            rows = np.frombuffer(block, np.float32).reshape(-1, layers[0] + 1)
            inputs = ((rows[:, :-1] - mean) * scale).astype(np.float32)
            labels = rows[:, -1].astype(int)
            return _backpropagate(layers, weights, inputs, labels) / min(
                len(rows), _MINI_BATCH_ROWS
            )

        totals = blocks.map(compute_partial_sums).treeReduce(np.add, tree_depth)
        return totals[1] / totals[0], totals[2:] / totals[0]

    weights, losses = minimize(
        objective,
        network.getInitialWeights().toArray(),
        network.getMaxIter(),
        network.getTol(),
    )
    # Fitting with maxIter=0 is the only way to build a model from given weights through the public API.
    zeros = array_to_vector(F.lit([0.0] * layers[0])).alias(network.getFeaturesCol())
    param_map = {network.initialWeights: DenseVector(weights), network.maxIter: 0}
    return (
        network.fit(
            spark.range(1, numPartitions=1).select(zeros, F.lit(0).alias("label")),
            param_map,
        ),
        losses,
    )


def _serialize_blocks(blocks: Sequence[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array(
                [block.tobytes() for block in blocks if len(block)], pa.binary()
            )
        }
    )


def _backpropagate(
    layers: Sequence[int], weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return a flat array of the row count, the summed cross-entropy and its gradient in MLlib's weight layout."""
    shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(layers)]
    layer_weights = np.split(
        weights, np.cumsum([n_rows * n_columns for n_rows, n_columns in shapes])
    )
    # The last row of each matrix holds the biases.
    matrices = [flat.reshape(shape) for flat, shape in zip(layer_weights, shapes)]
    activations = [inputs]
    matrices[:-1] = [matrix.astype(np.float32) for matrix in matrices[:-1]]
    for matrix in matrices[:-1]:
        activation = activations[-1] @ matrix[:-1]
        with np.errstate(over="ignore"):
            np.exp(np.subtract(-matrix[-1], activation, out=activation), out=activation)
        activation += 1
        activations.append(np.reciprocal(activation, out=activation))

    log_probs = activations[-1] @ matrices[-1][:-1] + matrices[-1][-1]
    log_probs -= np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
    label_indices = np.arange(len(labels)), labels
    deltas, gradients = np.exp(log_probs), []
    deltas[label_indices] -= 1
    for matrix, activation in zip(reversed(matrices), reversed(activations)):
        gradients[:0] = (activation.T @ deltas).ravel(), np.ones(
            len(deltas), deltas.dtype
        ) @ deltas
        if activation is not inputs:
            deltas = np.matmul(deltas, matrix[:-1].T, dtype=np.float32)
            deltas *= activation
            deltas *= np.subtract(1, activation, out=activation)
    return np.concatenate(
        [[len(labels), -log_probs[label_indices].sum()], *gradients], dtype=np.float64
    )
