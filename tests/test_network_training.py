import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from freshet.models.descent import minimize
from freshet.models.network_training import cached_blocks


def make_windows_df(spark, n_rows, n_partitions):
    df = spark.range(n_rows, numPartitions=n_partitions).selectExpr(
        "cast(array(sin(id), 5 + 3 * cos(id * 7), 2, id) as array<float>) as features",
        "int(sin(id) * cos(id * 7) > 0) as label",
    )
    return df.withColumn("features", array_to_vector("features"))


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x**2), 200 * (y - x**2)])
        return (1 - x) ** 2 + 100 * (y - x**2) ** 2, gradient

    solution, losses = minimize(rosenbrock, np.array([-1.2, 1.0]), 100, 1e-6)
    assert solution == pytest.approx([1, 1]) and losses == sorted(losses, reverse=True)


def test_cached_blocks_contain_each_row_once_in_order(spark):
    with cached_blocks(make_windows_df(spark, 21_001, 2), 4) as blocks:
        rows = np.frombuffer(b"".join(blocks.collect()), np.float32).reshape(-1, 5)
    assert rows[:, 3].tolist() == list(range(21_001)) and not blocks.is_cached
