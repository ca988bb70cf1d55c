"""Feed-forward classifiers, trained by MLlib with every pass distributed across the cluster."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.tensors import argmax
from freshet.models.holdout import Learner
from freshet.models.search_space import Params
from freshet.operators.metrics import accuracy, cross_entropy
from freshet.operators.splits import DEFAULT_SEED
from freshet.schemas import IMAGE_CLASSES

_SIGMOID_GAIN = 4.0


def build_network(
    n_inputs: int, n_classes: int, params: Params, iterations: int
) -> MultilayerPerceptronClassifier:
    """Build a multilayer perceptron with hidden layer sizes ``width1``, ``width2``, ... taken from ``params``.

    ``params`` may also override the number of ``iterations``.
    """
    widths = {name: value for name, value in params.items() if name != "iterations"}
    expected_keys = [f"width{depth}" for depth in range(1, len(widths) + 1)]
    if set(widths) != set(expected_keys):
        raise ValueError(
            f"a network has no use for {sorted(set(widths) - set(expected_keys))}"
        )
    layers = [n_inputs, *(widths[name] for name in expected_keys), n_classes]
    return MultilayerPerceptronClassifier(
        layers=layers,
        maxIter=params.get("iterations", iterations),
        initialWeights=_initialize_weights(layers),
    )


def _initialize_weights(layers: Sequence[int]) -> DenseVector:
    """Initialize weights that preserve activation variance across sigmoid layers, with biases that center the outputs.

    With MLlib's default initialization, a deep network spends its first iterations escaping a loss plateau.
    """
    rng = np.random.default_rng(DEFAULT_SEED)
    parts = []
    for depth, (n_in, n_out) in enumerate(pairwise(layers)):
        is_between_sigmoids = 0 < depth < len(layers) - 2
        weights = rng.normal(
            0,
            (_SIGMOID_GAIN if is_between_sigmoids else 1) / np.sqrt(n_in),
            (n_in, n_out),
        )
        parts += [
            weights.ravel(),
            -0.5 * weights.sum(axis=0) if depth else np.zeros(n_out),
        ]
    return DenseVector(np.concatenate(parts))


class ImageClassifier(Learner):
    """Image classifier that outputs per-class ``probabilities`` and the most likely class as ``prediction``."""

    default_params = {"width1": 32}
    search_space = {"width1": range(8, 33), "width2": range(16, 49)}
    min_rows_per_task = 1000
    iterations = 20

    def pipeline(self, n_features: int, params: Params) -> Pipeline:
        return Pipeline(
            stages=[build_network(n_features, IMAGE_CLASSES, params, self.iterations)]
        )

    def outputs(self) -> Mapping[str, Column]:
        probabilities = vector_to_array("probability")
        return {"probabilities": probabilities, "prediction": argmax(probabilities)}

    def metrics(self) -> Mapping[str, Column]:
        return {
            "accuracy": accuracy(),
            "log_loss": cross_entropy(F.get("probabilities", "label")),
        }

    def loss(self, metrics: Mapping[str, float]) -> float:
        return -metrics["accuracy"]


def with_image_features(images: DataFrame) -> DataFrame:
    """Add a ``features`` vector column built from each image's ``data`` array."""
    return images.withColumn("features", array_to_vector("data"))
