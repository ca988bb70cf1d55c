"""Batch queries over stored telemetry: lifetimes, labels, scaling, windows and training-set snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.labels import FAILURE_HORIZON
from freshet.jobs.sequence_training import (
    CLASSIFIER_UNITS,
    REGRESSOR_UNITS,
    VALIDATION_FRACTION,
)
from freshet.operators.scaling import RangeScaler
from freshet.operators.sequences import (
    fit_reading_scaler,
    build_last_windows,
    build_sliding_windows,
    get_window_keys,
)
from freshet.operators.splits import with_validation_subset
from freshet.operators.units import (
    ROW_KEY,
    WINDOW_LENGTH,
    deduplicate_telemetry,
    select_first_units,
    select_latest_units,
    compute_unit_lifetimes,
    with_rul_labels,
)
from freshet.schemas import STEP_FEATURES
from freshet.sources.data_folder import DataFolder
from freshet.sources.locations import StoragePath
from freshet.sources.tables import AppendTable, write_table
from freshet.sources.telemetry import (
    parse_data_lines,
    pack_readings,
    parse_truth,
    unpack_readings,
    write_telemetry_snapshot,
)


def unit_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's lifetime and row counts, and whether it has enough history for sequence models."""
    return compute_unit_lifetimes(DataFolder(spark, data_dir).table("telemetry"))


def read_truth_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each test unit's ground-truth remaining useful life (RUL), write it to a table and return it."""
    return write_table(
        parse_truth(DataFolder(spark, data_dir).table("rul_lines")),
        StoragePath.fresh(spark, "truth"),
    )


def label_run_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cycle of the run-to-failure units with its RUL and failure flag."""
    return with_rul_labels(
        DataFolder(spark, data_dir).table("telemetry").select(*ROW_KEY).distinct()
    )


def label_from_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cycle of the test units with its RUL and failure flag, using the ground truth."""
    data = DataFolder(spark, data_dir)
    cycles_df = data.table("telemetry_test").select(*ROW_KEY).distinct()
    return with_rul_labels(cycles_df, parse_truth(data.table("rul_lines")))


def fit_reading_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the whole fleet, and return each reading's range and missing-value count."""
    return RangeScaler.read_table(
        _save_fleet_scaler(spark, data_dir)
    ).withColumnRenamed("column_name", "reading")


def scale_with_training_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row as a feature vector, scaled with the saved ranges of the training fleet."""
    scaler = RangeScaler.load(_save_fleet_scaler(spark, data_dir))
    test_df = DataFolder(spark, data_dir).table("telemetry_test")
    return deduplicate_telemetry(
        test_df.select(*ROW_KEY, scaler.vector(STEP_FEATURES).alias("features"))
    )


def build_training_sequences(
    spark: SparkSession,
    data_dir: str,
    length: int = WINDOW_LENGTH,
    horizon: int = FAILURE_HORIZON,
) -> DataFrame:
    """Build scaled sliding windows from run-to-failure telemetry, each labelled from the row that follows it."""
    return build_sliding_windows(
        DataFolder(spark, data_dir).table("telemetry"), length=length, horizon=horizon
    )


def build_last_test_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the evaluation set: each test unit's final window with its ground-truth RUL."""
    data = DataFolder(spark, data_dir)
    return build_last_windows(
        data.table("telemetry_test"), truth=parse_truth(data.table("rul_lines"))
    )


def build_all_test_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every sliding window of the test fleet with its ground-truth RUL."""
    data = DataFolder(spark, data_dir)
    return build_sliding_windows(
        data.table("telemetry_test"), truth=parse_truth(data.table("rul_lines"))
    )


def sequence_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training window's position and subset, holding out the last windows for validation."""
    return with_validation_subset(
        get_window_keys(DataFolder(spark, data_dir).table("telemetry")),
        ROW_KEY,
        VALIDATION_FRACTION,
    )


def first_units_snapshot(
    spark: SparkSession, data_dir: str, n_units: int = CLASSIFIER_UNITS
) -> DataFrame:
    """The initial training set, as read back from its text snapshot."""
    df = select_first_units(DataFolder(spark, data_dir).table("telemetry"), n_units)
    return write_telemetry_snapshot(df, StoragePath.fresh(spark, "snapshots"))


def latest_units_snapshot(
    spark: SparkSession, data_dir: str, n_units: int = REGRESSOR_UNITS
) -> DataFrame:
    """Write the rolling training set, built from the union of history and feed, to a text snapshot and read it back."""
    data = DataFolder(spark, data_dir)
    combined_df = data.table("telemetry").unionByName(
        unpack_readings(parse_data_lines(data.table("telemetry_feed")))
    )
    return write_telemetry_snapshot(
        select_latest_units(combined_df, n_units), StoragePath.fresh(spark, "snapshots")
    )


def append_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's data lines to the stored history and return the result. Duplicates are kept."""
    data = DataFolder(spark, data_dir)
    schema = "origin string, unit_id bigint, cycle bigint, readings array<double>"
    history_table = AppendTable(StoragePath.fresh(spark, "history"), schema)
    dfs_by_origin = {
        "history": pack_readings(data.table("telemetry")),
        "feed": parse_data_lines(data.table("telemetry_feed")),
    }
    for origin, df in dfs_by_origin.items():
        history_table.append(df.withColumn("origin", F.lit(origin)), load=origin)
    return history_table.read()


def _save_fleet_scaler(spark: SparkSession, data_dir: str) -> StoragePath:
    path = StoragePath.fresh(spark, "scaler") / "ranges.json"
    fit_reading_scaler(DataFolder(spark, data_dir).table("telemetry")).save(path)
    return path
