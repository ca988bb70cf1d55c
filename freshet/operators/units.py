"""Lifetimes, remaining useful life (RUL) labels and unit selection for tables keyed by ``unit_id`` and ``cycle``.

The data can be heavily skewed towards one unit, so nothing here shuffles rows by unit alone. Rows are first
aggregated by unit and chunk, a fixed range of cycles, and only one summary row per chunk is shuffled by unit.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.labels import FAILURE_HORIZON, failure_label
from freshet.operators.ordering import keep_latest, top_n_per_group

ROW_KEY = ["unit_id", "cycle"]
CHUNK_KEY = ["unit_id", "chunk"]
CYCLES_PER_CHUNK = 4096
WINDOW_LENGTH = 25
PACKET_LOSS_LEVELS = (0, 15, 25, 50)


def compute_unit_lifetimes(
    telemetry: DataFrame, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Return each unit's last cycle, row counts, window count and whether it can fill a window of ``length`` rows."""
    cycles_df = telemetry.groupBy(*ROW_KEY).agg(F.count("*").alias("n_copies"))
    units_df = cycles_df.groupBy("unit_id").agg(
        F.max("cycle").alias("last_cycle"),
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_cycles"),
    )
    extra_cycles = F.col("n_cycles") - length
    return units_df.withColumns(
        {
            "has_history": extra_cycles >= 0,
            "n_windows": F.greatest(extra_cycles, F.lit(0)),
        }
    )


def compute_packet_loss_levels(
    telemetry: DataFrame, levels: Sequence[int] = PACKET_LOSS_LEVELS
) -> DataFrame:
    """Return each unit's ``loss_level``: the level nearest to its percentage of missing cycles from 1 to its last.

    Ties go to the lower level. Decimal arithmetic keeps the comparison exact for very large cycle numbers.
    """
    n_expected = F.max("cycle").cast("decimal(20)")
    n_lost = n_expected - F.count_distinct("cycle")
    level = F.lit(min(levels))
    for lower, higher in pairwise(sorted(levels)):
        level = F.when(200 * n_lost > (lower + higher) * n_expected, higher).otherwise(
            level
        )
    return (
        telemetry.filter("cycle >= 1").groupBy("unit_id").agg(level.alias("loss_level"))
    )


def chunk_index(cycles_per_chunk: int) -> Column:
    """Return the index of the ``chunk`` that contains a row's cycle."""
    return F.expr(f"cycle div {cycles_per_chunk:d}").alias("chunk")


def build_unit_chunks(
    telemetry: DataFrame, truth: DataFrame | None, cycles_per_chunk: int
) -> DataFrame:
    """Return one row per unit and chunk, with the unit's ``failure_cycle``.

    Without ``truth``, the failure cycle is the unit's last cycle. With it, the failure cycle is the last cycle plus
    the ``more`` column, or null if the unit is missing from ``truth``.
    """
    chunks_df = (
        telemetry.groupBy("unit_id", chunk_index(cycles_per_chunk))
        .agg(F.max("cycle").alias("cycle"))
        .select(
            *CHUNK_KEY,
            F.max("cycle").over(Window.partitionBy("unit_id")).alias("failure_cycle"),
        )
    )
    if truth is None:
        return chunks_df
    failure_cycle = (F.col("failure_cycle") + F.col("more")).alias("failure_cycle")
    return chunks_df.join(truth, "unit_id", "left").select(*CHUNK_KEY, failure_cycle)


def rul_label_columns(remaining_life: Column, horizon: int) -> list[Column]:
    """Return the target columns: ``rul``, the remaining cycles, and ``label``, whether it is within the horizon."""
    return [
        remaining_life.alias("rul"),
        failure_label(remaining_life, horizon).alias("label"),
    ]


def with_rul_labels(
    telemetry: DataFrame,
    truth: DataFrame | None = None,
    horizon: int = FAILURE_HORIZON,
    cycles_per_chunk: int = CYCLES_PER_CHUNK,
) -> DataFrame:
    """Add ``rul`` and ``label`` to every row. Pass ``truth`` for units whose telemetry ends before failure."""
    return (
        telemetry.select("*", chunk_index(cycles_per_chunk))
        .join(build_unit_chunks(telemetry, truth, cycles_per_chunk), CHUNK_KEY, "left")
        .select(
            *telemetry.columns,
            *rul_label_columns(F.col("failure_cycle") - F.col("cycle"), horizon),
        )
    )


def deduplicate_telemetry(telemetry: DataFrame) -> DataFrame:
    """Keep one row per unit and cycle. On wide rows this is much cheaper than ``dropDuplicates``."""
    return keep_latest(telemetry, ROW_KEY, ["cycle"])


def select_last_rows(telemetry: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Return each unit's last ``length`` rows. The input must already be deduplicated."""
    return top_n_per_group(telemetry, "unit_id", F.desc("cycle"), length)


def select_first_units(telemetry: DataFrame, n_units: int) -> DataFrame:
    """Return all rows for the ``n_units`` smallest unit ids."""
    return _select_top_units(telemetry, F.asc("unit_id"), n_units)


def select_latest_units(telemetry: DataFrame, n_units: int) -> DataFrame:
    """Return all rows for the ``n_units`` largest unit ids."""
    return _select_top_units(telemetry, F.desc("unit_id"), n_units)


def _select_top_units(
    telemetry: DataFrame, order_by: Column, n_units: int
) -> DataFrame:
    """Filter to the top ``n_units`` units. Their ids form a range, so predicate pushdown replaces a semi join."""
    top_units_df = (
        telemetry.select("unit_id").distinct().orderBy(order_by).limit(n_units)
    )
    min_id, max_id = top_units_df.agg(F.min("unit_id"), F.max("unit_id")).first()
    return telemetry.filter(F.col("unit_id").between(min_id, max_id))
