"""Build scaled, labelled windows of consecutive rows as input for sequence models.

Window length is measured in rows, not cycles, so windows span missing cycles. They are never padded and never mix
units. Rows are deduplicated by unit and cycle. ``seq`` holds a window's rows, oldest first, each as an array of 32-bit
features. A model that needs only a summary of each window can pass a custom ``cut`` to avoid materializing the windows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.labels import FAILURE_HORIZON
from freshet.functions.tensors import last_elements
from freshet.operators.ordering import top_n_per_group
from freshet.operators.scaling import RangeScaler
from freshet.operators.units import (
    CHUNK_KEY,
    CYCLES_PER_CHUNK,
    ROW_KEY,
    WINDOW_LENGTH,
    chunk_index,
    rul_label_columns,
    build_unit_chunks,
)
from freshet.schemas import STEP_FEATURES

WindowSlicer = Callable[[Column, int], Column]


def whole_windows(steps: Column, length: int) -> Column:
    """Return all sliding windows of ``length`` elements. The array must have at least ``length`` elements."""
    return F.transform(
        F.sequence(F.lit(1), F.size(steps) - length + 1),
        lambda start: F.slice(steps, start, length),
    )


def fit_reading_scaler(
    telemetry: DataFrame, features: Sequence[str] = STEP_FEATURES
) -> RangeScaler:
    """Fit a scaler on every feature except ``cycle``, which is passed to models unscaled."""
    return RangeScaler.fit(telemetry, [name for name in features if name != "cycle"])


def build_sliding_windows(
    telemetry: DataFrame,
    scaler: RangeScaler | None = None,
    truth: DataFrame | None = None,
    *,
    length: int = WINDOW_LENGTH,
    horizon: int = FAILURE_HORIZON,
    features: Sequence[str] = STEP_FEATURES,
    cut: WindowSlicer = whole_windows,
    cycles_per_chunk: int = CYCLES_PER_CHUNK,
) -> DataFrame:
    """For each row with ``length`` preceding rows, return those rows as ``seq`` with the row's ``rul`` and ``label``.

    Without ``scaler``, the ranges are fitted on ``telemetry``. Without ``truth``, units are assumed to run to failure.

    The readings are shuffled once, into one sorted array per chunk of cycles. Each chunk is prefixed with lookback rows
    from the preceding chunks. Windows are sliced from the arrays in the last step, so they are never shuffled.
    """
    scaler = scaler or fit_reading_scaler(telemetry, features)
    chunks_df = build_unit_chunks(telemetry, truth, cycles_per_chunk)
    packed_df = _pack_chunks(
        telemetry, scaler.vector(features, "float"), cycles_per_chunk
    )
    # The join hints preserve the partitioning of the arrays. Based on size estimates, Spark might broadcast them instead.
    with_lookback_df = (
        packed_df.join(chunks_df.hint("shuffle_hash"), CHUNK_KEY)
        .join(
            _build_chunk_lookbacks(packed_df, chunks_df, length).hint("merge"),
            CHUNK_KEY,
            "left",
        )
        .select(
            "unit_id",
            "failure_cycle",
            F.coalesce(F.concat("lead_in", "steps"), "steps").alias("steps"),
        )
    )

    # Exclude a chunk's last row from the inputs: it is either lookback for the next chunk or the unit's last row.
    n_steps = F.size("steps")
    window_inputs_df = with_lookback_df.filter(n_steps > length).select(
        "unit_id",
        "failure_cycle",
        F.slice("steps.cycle", length + 1, n_steps).alias("cycle"),
        F.slice("steps.x", 1, n_steps - 1).alias("inputs"),
    )
    windows = F.inline(F.arrays_zip("cycle", cut(F.col("inputs"), length))).alias(
        "cycle", "seq"
    )
    return window_inputs_df.select("unit_id", "failure_cycle", windows).select(
        *ROW_KEY,
        "seq",
        *rul_label_columns(F.col("failure_cycle") - F.col("cycle"), horizon),
    )


def get_window_keys(telemetry: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Return the unit and cycle of each sliding window without building it: all keys except each unit's first ``length``."""
    keys_df = telemetry.select(*ROW_KEY).distinct()
    return keys_df.join(
        top_n_per_group(keys_df, "unit_id", F.asc("cycle"), length),
        ROW_KEY,
        "left_anti",
    )


def build_last_windows(
    telemetry: DataFrame,
    scaler: RangeScaler | None = None,
    truth: DataFrame | None = None,
    *,
    length: int = WINDOW_LENGTH,
    horizon: int = FAILURE_HORIZON,
    features: Sequence[str] = STEP_FEATURES,
    cut: WindowSlicer = whole_windows,
    cycles_per_chunk: int = CYCLES_PER_CHUNK,
) -> DataFrame:
    """For each unit with at least ``length`` rows, return its last ``cycle`` and its last ``length`` rows as ``seq``.

    Without ``scaler``, the ranges are fitted on ``telemetry``. With ``truth``, ``rul`` and ``label`` are added.
    """
    scaler = scaler or fit_reading_scaler(telemetry, features)
    tails_df = _pack_chunks(
        telemetry, scaler.vector(features, "float"), cycles_per_chunk
    ).select(*CHUNK_KEY, last_elements(F.col("steps"), length).alias("tail"))
    windows_df = (
        top_n_per_group(tails_df, "unit_id", F.desc("chunk"), length)
        .groupBy("unit_id")
        .agg(_merge_chunk_tails(length).alias("steps"))
        .filter(F.size("steps") == length)
        .select(
            "unit_id",
            F.array_max("steps.cycle").alias("cycle"),
            cut(F.col("steps.x"), length)[0].alias("seq"),
        )
    )
    if truth is None:
        return windows_df
    return windows_df.join(truth, "unit_id", "left").select(
        *windows_df.columns, *rul_label_columns(F.col("more"), horizon)
    )


def _pack_chunks(
    telemetry: DataFrame, features: Column, cycles_per_chunk: int
) -> DataFrame:
    """Collect each chunk into a sorted ``steps`` array, one entry per cycle. Exact duplicates drop before the shuffle."""
    step = F.struct("cycle", features.alias("x")).alias("step")
    return (
        telemetry.select("unit_id", chunk_index(cycles_per_chunk), step)
        .groupBy(*CHUNK_KEY)
        .agg(F.sort_array(F.collect_set("step")).alias("steps"))
        .withColumn(
            "steps",
            F.expr(
                "filter(steps, (step, i) -> i = 0 or step.cycle != steps[i - 1].cycle)"
            ),
        )
    )


def _merge_chunk_tails(length: int) -> Column:
    """Return an aggregate expression for the last ``length`` steps across the ``tail`` arrays of several chunks."""
    return last_elements(F.sort_array(F.flatten(F.collect_list("tail"))), length)


def _build_chunk_lookbacks(
    packed_df: DataFrame, chunks_df: DataFrame, length: int
) -> DataFrame:
    """Return the ``length`` rows before each chunk. No chunk is empty, so the previous ``length`` chunks cover them."""
    following_window = (
        Window.partitionBy("unit_id").orderBy("chunk").rowsBetween(1, length)
    )
    following_chunks_df = chunks_df.select(
        *CHUNK_KEY, F.collect_list("chunk").over(following_window).alias("borrowers")
    )
    return (
        packed_df.join(
            following_chunks_df.filter(F.size("borrowers") > 0).hint("shuffle_hash"),
            CHUNK_KEY,
        )
        .select(
            "unit_id", "borrowers", last_elements(F.col("steps"), length).alias("tail")
        )
        .select("unit_id", F.explode("borrowers").alias("chunk"), "tail")
        .groupBy(*CHUNK_KEY)
        .agg(_merge_chunk_tails(length).alias("lead_in"))
    )
