"""Helpers for caching, checkpointing, partitioning and parallelism. They affect performance only, not results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.session import ensure_shared_dir

T = TypeVar("T")

MAX_BROADCAST_ROWS = 500_000
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 * 2**20
_MIN_COMPRESSED_BYTES_PER_TASK = 48 * 2**10
_MIN_SHUFFLE_BYTES_PER_TASK = 2**20


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in a ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_for_decoding(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan to increase parallelism when its rows are expensive to decode.

    Payloads and pixels compress so well that a single file split can hold many seconds of work. Scans that are tiny
    or already use most cores are returned unchanged, so large inputs are never shuffled.
    """
    target_partitions = min(
        _default_parallelism(df),
        _estimate_size_bytes(df) // _MIN_COMPRESSED_BYTES_PER_TASK,
    )
    is_underpartitioned = (
        target_partitions > 1 and df.rdd.getNumPartitions() <= target_partitions / 2
    )
    return df.repartition(target_partitions, unique_key) if is_underpartitioned else df


def repartition_by_max_rows(
    rows: DataFrame, unique_key: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Repartition wide rows if any partition exceeds ``rows_per_task``, so the task count scales with the row count.

    Spark sizes partitions by compressed bytes, a poor estimate for rows that expand 100x when decoded.
    """
    total_rows, max_partition_rows = (
        rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not total_rows or max_partition_rows <= rows_per_task:
        return rows
    n_cores = _default_parallelism(rows)
    return rows.repartition(
        n_cores * math.ceil(total_rows / (n_cores * rows_per_task)), *unique_key
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured.

    By default a batch holds thousands of rows. With wide rows, a Python worker would load most of its partition into
    memory at once.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, _ARROW_BATCH_BYTES)


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Return a partition count for a shuffle AQE cannot coalesce: the configured value, or fewer for small inputs."""
    configured_partitions = int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(
        configured_partitions,
        max(
            _default_parallelism(rows),
            _estimate_size_bytes(rows) // _MIN_SHUFFLE_BYTES_PER_TASK,
        ),
    )


def repartition_for_training(
    checkpointed_df: DataFrame, n_rows: int, min_rows_per_task: int
) -> DataFrame:
    """Repartition checkpointed data for iterative training, using all cores if there are enough rows."""
    n_cores = _default_parallelism(checkpointed_df)
    max_partitions = max(1, n_rows // min_rows_per_task)
    current_partitions = checkpointed_df.rdd.getNumPartitions()
    if current_partitions < min(max_partitions, n_cores):
        return checkpointed_df.repartition(min(max_partitions, n_cores))
    return (
        checkpointed_df.coalesce(max_partitions)
        if max_partitions < current_partitions
        else checkpointed_df
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so downstream filters reuse it instead of recomputing it."""
    return rows.withColumn(name, F.explode(F.array(value)))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows, which are assumed to be narrow.

    Larger inputs fall back to a shuffle join, where AQE handles skewed keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
