"""Deterministic splits, folds and class weights, independent of input order and partitioning."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.execution import cached
from freshet.operators.ordering import add_row_numbers

DEFAULT_SEED = 40
TEST_FRACTION = 0.25

# Adds a ``fold`` column, given a DataFrame, its label column, its key columns, the number of folds and a seed.
FoldAssigner = Callable[[DataFrame, str, Sequence[str], int, int], DataFrame]


class SplitResult(NamedTuple):
    """The rows before and after a split point, and the total row count."""

    head: DataFrame
    tail: DataFrame
    total: int


def training_size(total: int, validation_fraction: float) -> int:
    """Return ``floor(total * (1 - validation_fraction))`` without floating-point rounding error."""
    return math.floor(total * (1 - Fraction(str(validation_fraction))))


def split_at(
    df: DataFrame, order_by: Sequence[str], head_size_fn: Callable[[int], int]
) -> SplitResult:
    """Split the DataFrame after its first ``head_size_fn(total)`` rows in ``order_by`` order.

    Only the keys are sorted. The boundary key is then applied as a filter, so wide rows are not shuffled.
    """
    with cached(df.select(*order_by)) as keys_df:
        numbered_df, total = add_row_numbers(keys_df, order_by, "_position")
    boundary_rows = numbered_df.filter(
        F.col("_position") == head_size_fn(total)
    ).collect()
    if not boundary_rows:
        return SplitResult(df, df.limit(0), total)
    in_head = F.lit(False)
    for name in reversed(order_by):
        in_head = (F.col(name) < boundary_rows[0][name]) | (
            (F.col(name) == boundary_rows[0][name]) & in_head
        )
    return SplitResult(df.filter(in_head), df.filter(~in_head), total)


def split_validation_tail(
    df: DataFrame, order_by: Sequence[str], validation_fraction: float
) -> SplitResult:
    """Hold out the last rows in ``order_by`` order for validation, without randomizing them."""
    return split_at(
        df, order_by, lambda total: training_size(total, validation_fraction)
    )


def with_validation_subset(
    df: DataFrame, order_by: Sequence[str], validation_fraction: float
) -> DataFrame:
    """Add ``position`` and ``subset``, which is 'validation' for the last rows and 'train' for the others."""
    numbered_df, total = add_row_numbers(df, order_by)
    is_training = F.col("position") < training_size(total, validation_fraction)
    return numbered_df.withColumn(
        "subset", F.when(is_training, "train").otherwise("validation")
    )


def is_test_row(
    key: Column, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether a row is in a random test set. Hashing the key keeps this stable on repartitioning and retries."""
    n_buckets = 2**32
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_buckets)) < round(
        test_fraction * n_buckets
    )


def with_stratified_folds(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``fold``, assigned round-robin in key-hash order, so per-class fold sizes differ by at most one row."""
    numbered_df = add_row_numbers(
        df, [label_col, F.xxhash64(F.lit(seed), *key_cols), *key_cols], "fold"
    ).rows
    return numbered_df.withColumn("fold", (F.col("fold") % n_folds).cast("int"))


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``weight``, which gives both classes of a 0/1 label the total weight of the majority class."""
    class_counts = df.agg(
        *[F.count_if(F.col(label_col) == value) for value in (0, 1)]
    ).first()
    weights = [max(class_counts) / max(count, 1) for count in class_counts]
    return df.withColumn("weight", F.get(F.lit(weights), F.col(label_col).cast("int")))
