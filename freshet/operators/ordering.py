"""Order-dependent columns, computed without sorting a whole table or group in a single task.

Rows are range-partitioned on their full sort key into contiguous blocks, so even skewed groups are spread evenly.
Each block is processed independently, and a summary with one row per block propagates results across block boundaries.
The blocks are checkpointed, which keeps their boundaries fixed even if executors are lost.

Sort keys must be unique, or ties are ordered arbitrarily.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.execution import checkpoint, estimate_shuffle_partitions

SortKey = Sequence[str | Column]


class NumberedRows(NamedTuple):
    """A DataFrame of numbered rows and its total row count."""

    rows: DataFrame
    total: int


def add_row_numbers(
    df: DataFrame, order_by: SortKey, output_col: str = "position"
) -> NumberedRows:
    """Add consecutive, zero-based row numbers across the whole DataFrame."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    blocks_df = checkpoint(
        sorted_df.withColumns(
            {
                "_block": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )

    # Ids are consecutive within a block, so one offset per block converts them to global row numbers.
    block_stats = sorted(
        blocks_df.groupBy("_block").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (block_stats[-1][0] + 1 if block_stats else 1)
    total = 0
    for block_id, first_id, row_count in block_stats:
        offsets[block_id] = total - first_id
        total += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_block]")
    return NumberedRows(
        blocks_df.withColumn(output_col, F.col(output_col) + offset).drop("_block"),
        total,
    )


def add_run_numbers(
    df: DataFrame,
    group_col: str,
    order_by: SortKey,
    compare_cols: Sequence[str],
    is_run_start: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    """Sessionize each group by adding the cumulative count of run starts, up to and including the current row.

    ``is_run_start`` receives the previous and the current row as structs of ``compare_cols``. The previous row is
    null at the start of a group.
    """
    block_window = Window.partitionBy("_block", group_col).orderBy(*order_by)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_row = F.lag("_row").over(block_window)
    blocks_df = checkpoint(
        _range_partition(df, [group_col, *order_by])
        .withColumn("_row", F.struct(*compare_cols))
        .withColumns(
            {
                "_starts": _as_indicator(is_run_start(previous_row, F.col("_row"))),
                "_is_first": previous_row.isNull(),
                "_is_last": F.lead("_row").over(block_window).isNull(),
            }
        )
        .withColumn(output_col, F.sum("_starts").over(cumulative_window))
    )

    boundaries_df = (
        blocks_df.filter("_is_first or _is_last")
        .groupBy("_block", group_col)
        .agg(
            F.max_by("_row", "_is_first").alias("first_row"),
            F.max_by("_row", "_is_last").alias("last_row"),
            F.max_by("_starts", "_is_first").alias("assumed_start"),
            F.max(output_col).alias("n_runs"),
        )
    )
    cross_block_window = Window.partitionBy(group_col).orderBy("_block")
    actual_start = _as_indicator(
        is_run_start(F.lag("last_row").over(cross_block_window), F.col("first_row"))
    )
    offsets_df = (
        boundaries_df.withColumn(
            "n_started", F.col("n_runs") - F.col("assumed_start") + actual_start
        )
        .select(
            F.struct("_block", group_col).alias("_cell"),
            (F.sum("n_started").over(cross_block_window) - F.col("n_runs")).alias(
                "_shift"
            ),
        )
        .filter("_shift != 0")
    )
    # Only a block's first group can continue from an earlier block, so at most one offset per block is broadcast.
    return (
        blocks_df.withColumn("_cell", F.struct("_block", group_col))
        .join(F.broadcast(offsets_df), "_cell", "left")
        .select(
            *df.columns,
            (F.col(output_col) + F.coalesce("_shift", F.lit(0))).alias(output_col),
        )
    )


def forward_fill(df: DataFrame, order_by: SortKey, column: str) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value, across the whole DataFrame."""
    cumulative_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    blocks_df = checkpoint(
        _range_partition(df, order_by).withColumn(
            "_filled", F.last(column, ignorenulls=True).over(cumulative_window)
        )
    )
    # One row per block, so both the unpartitioned window and the broadcast are bounded.
    preceding_blocks_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        blocks_df.groupBy("_block")
        .agg(F.max_by("_filled", F.struct(*order_by)).alias("last_value"))
        .select(
            "_block",
            F.last("last_value", ignorenulls=True)
            .over(preceding_blocks_window)
            .alias("_carried"),
        )
    )
    return (
        blocks_df.join(F.broadcast(carryover_df), "_block")
        .withColumn(column, F.coalesce("_filled", "_carried"))
        .select(*df.columns)
    )


def keep_latest(df: DataFrame, key_cols: Sequence[str], order_by: SortKey) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last (nulls first). Uses partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*key_cols, "_winner.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Column, n: int
) -> DataFrame:
    """Keep the first ``n`` rows of each group. Spark applies the limit in every input partition before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def _range_partition(df: DataFrame, order_by: SortKey) -> DataFrame:
    """Add ``_block`` and pin each block to its own partition. A window alone would hash several blocks into one."""
    n_blocks = estimate_shuffle_partitions(df)
    partitioned_df = df.repartitionByRange(n_blocks, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    return partitioned_df.repartitionById(n_blocks, "_block")


def _as_indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
