"""Compute the rolling training set after each burst of a feed, for all bursts in parallel.

Replaying the bursts one by one would be sequential, and joining every burst to every earlier unit would be quadratic.
Instead this is a parallel prefix scan, which works because the top N units by id and their row counts are mergeable:
a unit in the overall top N is also in the top N of every range of steps in which it occurs. Steps are split into
blocks, the block summaries are accumulated recursively, and each block then replays its steps from its initial state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.execution import cached, checkpoint
from freshet.operators.feed import IDLE_GAP, SEND_ORDER, arrivals, assign_burst_numbers
from freshet.operators.ordering import add_row_numbers, top_n_per_group
from freshet.operators.units import ROW_KEY, select_first_units

STEPS_PER_BLOCK = 512


def training_sets_by_burst(
    history_df: DataFrame, feed_df: DataFrame, n_units: int, gap: timedelta = IDLE_GAP
) -> DataFrame:
    """Return one row per burst with data, summarizing the ``n_units`` highest-id units known when it ends.

    The initial set is the ``n_units`` lowest-id units in the history. ``step`` numbers all sources' bursts by end time.
    """
    with cached(arrivals(feed_df)) as datagrams_df:
        burst_rows_df = assign_burst_numbers(datagrams_df, gap).filter(
            ~F.col("is_marker")
        )
    # Include the partition id in the join key, so that a very large burst is not joined in a single task.
    burst_rows_df = burst_rows_df.withColumn("part", F.spark_partition_id())
    bursts_df = (
        burst_rows_df.groupBy("source", "burst_no")
        .agg(
            F.max(F.struct(*SEND_ORDER)).alias("last"),
            F.collect_set(F.when(F.col("unit_id").isNotNull(), F.col("part"))).alias(
                "parts"
            ),
        )
        .filter(F.size("parts") > 0)
        .select("source", "burst_no", "parts", "last.*")
    )
    steps_df = add_row_numbers(bursts_df, SEND_ORDER).rows.withColumn(
        "step", F.col("position") + 1
    )
    step_lookup_df = steps_df.select(
        "source", "burst_no", F.explode("parts").alias("part"), "step"
    )

    initial_keys_df = select_first_units(history_df, n_units).select(
        *ROW_KEY, F.lit(0).cast("long").alias("step")
    )
    readings_df = burst_rows_df.filter(F.col("unit_id").isNotNull())
    feed_keys_df = readings_df.join(
        step_lookup_df, ["source", "burst_no", "part"], "left"
    ).select(*ROW_KEY, "step")
    increments_df = (
        initial_keys_df.unionByName(feed_keys_df)
        .groupBy(*ROW_KEY)
        .agg(F.min("step").alias("step"))
        .groupBy("step", "unit_id")
        .agg(F.count("*").alias("n_rows"))
    )
    # A step that contains only duplicates adds no rows, but it still has a training set.
    all_steps_df = increments_df.unionByName(
        steps_df.select("step"), allowMissingColumns=True
    )
    return steps_df.join(running_top_units(all_steps_df, n_units), "step").select(
        "step",
        "source",
        F.col("sent_at").alias("ended_at"),
        F.size("units").alias("n_units"),
        F.array_min("units.unit_id").alias("lowest_unit"),
        F.array_max("units.unit_id").alias("highest_unit"),
        F.aggregate(
            "units.n_rows", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_rows"),
    )


def running_top_units(
    increments_df: DataFrame, n_units: int, steps_per_block: int = STEPS_PER_BLOCK
) -> DataFrame:
    """For each ``step``, return the ``units`` with the highest ids so far and their cumulative ``n_rows``."""
    blocks_df = increments_df.withColumn(
        "block", F.expr(f"step div {steps_per_block:d}")
    )
    top_units_df = checkpoint(
        top_n_per_group(blocks_df, "step", F.desc("unit_id"), n_units)
    )
    if top_units_df.filter("block > 0").isEmpty():
        return _accumulate_top_units(top_units_df, n_units)

    block_totals_df = top_units_df.groupBy(F.col("block").alias("step"), "unit_id").agg(
        F.sum("n_rows").alias("n_rows")
    )
    initial_states_df = running_top_units(block_totals_df, n_units).select(
        F.lit(-1).cast("long").alias("step"),
        F.inline("units"),
        (F.col("step") + 1).alias("block"),
    )
    return _accumulate_top_units(
        top_units_df.unionByName(initial_states_df), n_units
    ).filter("step >= 0")


def _accumulate_top_units(increments_df: DataFrame, n_units: int) -> DataFrame:
    """Accumulate the top units over each block's steps in order. A block holds at most ``n_units`` rows per step."""
    merged_counts_sql = """
        map_zip_with(
            map_from_entries(coalesce(try_element_at(done, -1).units, array())),
            map_from_entries(next.units),
            (unit, kept, gained) -> coalesce(kept, 0) + coalesce(gained, 0))
    """
    units_type = "array<struct<unit_id: bigint, n_rows: bigint>>"
    top_units_sql = f"cast(slice(sort_array(map_entries({merged_counts_sql}), false), 1, {n_units:d}) as {units_type})"
    states_sql = f"""
        aggregate(
            steps,
            cast(array() as array<struct<step: bigint, units: {units_type}>>),
            (done, next) -> array_append(done, named_struct('step', next.step, 'units', {top_units_sql})))
    """
    return (
        increments_df.groupBy("block", "step")
        .agg(
            F.collect_list(
                F.when(F.col("unit_id").isNotNull(), F.struct("unit_id", "n_rows"))
            ).alias("units")
        )
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("step", "units"))).alias("steps"))
        .select(F.inline(F.expr(states_sql)))
    )
