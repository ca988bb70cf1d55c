"""Linear regression with L1 and L2 penalties on unscaled features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ALPHA = 0.5
DEFAULT_L1_RATIO = 0.5


def fit_elastic_net(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
) -> PipelineModel:
    """Fit a model that minimizes ``SSE / 2n + alpha * l1_ratio * sum(|w|) + alpha * (1 - l1_ratio) * sum(w^2) / 2``.

    MLlib standardizes the target, which divides its L2 penalty by the target's standard deviation, so the penalty is
    scaled up to compensate. The normal equations are built in one pass, so iterating to full precision is cheap.
    """
    target_std, *varying_flags = df.agg(
        F.stddev_pop(target), *[F.min(name) < F.max(name) for name in features]
    ).first()
    if target_std is None:
        raise ValueError("there are no rows to fit on")
    l1_penalty = alpha * l1_ratio
    penalty = l1_penalty + alpha * (1 - l1_ratio) * target_std
    regression = LinearRegression(
        labelCol=target,
        regParam=penalty,
        elasticNetParam=l1_penalty / penalty if penalty else 0.0,
        standardization=False,
        solver="normal",
        tol=0.0,
        maxIter=1000,
    )
    stages = [VectorAssembler(inputCols=list(features), outputCol="features")]
    varying_indices = [
        index for index, is_varying in enumerate(varying_flags) if is_varying
    ]
    if not l1_penalty and 0 < len(varying_indices) < len(features):
        # Drop constant features: their weight is 0, and they would make MLlib fall back from its exact solver to one
        # that stalls early.
        stages.append(
            VectorSlicer(
                inputCol="features",
                outputCol="varying_features",
                indices=varying_indices,
            )
        )
        regression.setFeaturesCol("varying_features")
    return Pipeline(stages=[*stages, regression]).fit(df)


def coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the coefficients keyed by feature name, plus the ``intercept``."""
    assembler, *slicers, regression = model.stages
    names = assembler.getInputCols()
    fitted_names = (
        [names[index] for index in slicers[0].getIndices()] if slicers else names
    )
    weights = dict.fromkeys(names, 0.0) | dict(
        zip(fitted_names, regression.coefficients.toArray().tolist())
    )
    return {**weights, "intercept": regression.intercept}
