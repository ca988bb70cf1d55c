"""Preprocess the census table and its JSON updates for the income model."""

import uuid

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.execution import run_concurrently
from freshet.functions.labels import substring_label
from freshet.operators.ordering import add_row_numbers
from freshet.operators.preprocessing import (
    ColumnScaler,
    Preprocessor,
    Roles,
    column_roles,
)
from freshet.operators.validation import validate
from freshet.sources.delimited import write_csv_snapshot
from freshet.sources.fingerprints import claim_for_inputs
from freshet.sources.json_lines import parse_records
from freshet.sources.locations import StoragePath
from freshet.sources.tables import write_table

INCOME_BRACKET_COLUMN = "income_bracket"
HIGH_INCOME_BRACKET = ">50K"
LABEL_COLUMN = "income_label"
FEATURE_CROSSES = (("education", "occupation"), ("native_country", "occupation"))

_NON_FEATURE_COLUMNS = (
    "origin",
    "row_id",
    "line_id",
    "position",
    INCOME_BRACKET_COLUMN,
    LABEL_COLUMN,
)


def with_income_label(df: DataFrame) -> DataFrame:
    """Replace the income bracket with a binary label. A null bracket produces a null label."""
    return df.withColumn(
        LABEL_COLUMN, substring_label(F.col(INCOME_BRACKET_COLUMN), HIGH_INCOME_BRACKET)
    ).drop(INCOME_BRACKET_COLUMN)


def get_labelled_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null income bracket, replacing the bracket with its label."""
    return with_income_label(df.filter(F.col(INCOME_BRACKET_COLUMN).isNotNull()))


def infer_feature_roles(df: DataFrame) -> Roles:
    """Infer the role of each feature column, excluding keys and the target."""
    return column_roles(df, exclude=_NON_FEATURE_COLUMNS)


def fit_preprocessor(
    df: DataFrame,
    order_by: str = "row_id",
    scaler: ColumnScaler | Estimator | Transformer | None = None,
) -> Preprocessor:
    """Fit a preprocessor on all feature columns and the two occupation feature crosses."""
    return Preprocessor.fit(
        df, infer_feature_roles(df.drop(order_by)), order_by, FEATURE_CROSSES, scaler
    )


def append_records(base_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Append records to the base table, adding ``origin`` and ``position`` columns.

    Positions number the base rows first, by ``row_id``, and then the records, by ``line_id``.
    """
    updates_df = records_df.withColumnRenamed("line_id", "row_id").select(
        *base_df.columns, F.lit("update").alias("origin")
    )
    merged_df = add_row_numbers(
        base_df.withColumn("origin", F.lit("base")).unionByName(updates_df),
        ["origin", "row_id"],
    ).rows
    return merged_df.select(
        "origin", "row_id", "position", *base_df.drop("row_id").columns
    )


def merge_updates(
    base_df: DataFrame, update_lines: DataFrame | None, quarantine_path: StoragePath
) -> DataFrame:
    """Parse JSON lines with the base table's schema and append them. Malformed lines go to ``quarantine_path``.

    Neither input is modified, so rerunning the merge returns the same rows.
    """
    if update_lines is None:
        return append_records(base_df, base_df.limit(0))
    records_df, rejected_df = parse_records(
        update_lines, dict(base_df.drop("row_id").dtypes), require_keys=True
    )
    write_table(rejected_df, quarantine_path)
    return append_records(base_df, records_df)


def write_merged_snapshot(
    base_df: DataFrame, update_lines: DataFrame | None, output_dir: StoragePath
) -> DataFrame:
    """Write the result of :func:`merge_updates` as a new CSV snapshot with a header, and return the written data."""
    snapshot_name = uuid.uuid4().hex
    merged_df = merge_updates(
        base_df, update_lines, output_dir / "quarantine" / snapshot_name / "unreadable"
    )
    return write_csv_snapshot(merged_df, output_dir / "snapshots", snapshot_name)


def preprocessor_location(output_dir: StoragePath, preprocessor_id: int) -> StoragePath:
    """Return the path where :func:`build_training_rows` saves a preprocessor."""
    return output_dir / "preprocessors" / preprocessor_id


def build_training_rows(
    base_df: DataFrame,
    output_dir: StoragePath,
    update_lines: DataFrame | None = None,
    preprocessor_id: int = 0,
) -> DataFrame:
    """Merge, label, scale, cross and encode the rows, saving the snapshot and preprocessor under ``preprocessor_id``.

    Id 0 also saves the input column order, which later data is expected to follow. Reusing an id is treated as a
    retry if the inputs are the same, and raises an error otherwise.
    """
    name = f"preprocessor-{preprocessor_id}"
    claim_for_inputs(
        output_dir / "inputs" / f"{name}.json",
        [base_df] if update_lines is None else [base_df, update_lines],
    )
    merged_df = merge_updates(
        base_df, update_lines, output_dir / "quarantine" / name / "unreadable"
    )
    valid_df, unlabelled_df = validate(
        merged_df, {"no_income_bracket": F.col(INCOME_BRACKET_COLUMN).isNotNull()}
    )
    labelled_df = with_income_label(valid_df)
    preprocessor_path = preprocessor_location(output_dir, preprocessor_id)
    actions = (
        lambda: write_csv_snapshot(merged_df, output_dir / "snapshots", name),
        lambda: write_table(
            unlabelled_df, output_dir / "quarantine" / name / "unlabelled"
        ),
        lambda: fit_preprocessor(labelled_df, "position").save(preprocessor_path),
    )
    run_concurrently(output_dir.spark, actions)
    if preprocessor_id == 0:
        input_columns = labelled_df.drop(*_NON_FEATURE_COLUMNS).columns
        (output_dir / "column_order.json").write_once(
            lambda staging_path: staging_path.write_json(input_columns)
        )
    transformed_df = Preprocessor.load(preprocessor_path).transform(labelled_df)
    return transformed_df.select(
        *transformed_df.drop("position", "unseen", LABEL_COLUMN).columns, LABEL_COLUMN
    )
