"""Delimited text with headers: parsing and validation of dirty exports, type inference, and lossless CSV snapshots."""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshet.execution import with_column_evaluated_once
from freshet.functions.numbers import is_full_match, parse_count, parse_number
from freshet.operators.validation import ValidationResult, validate
from freshet.sources.locations import VersionedDirectory, StoragePath

_PARSERS = {"double": parse_number, "int": parse_count, "string": lambda text: text}
_CSV_OPTIONS = {"header": True, "escape": '"'}
_ROWS_PER_SNAPSHOT_FILE = 1_000_000


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on every separator and strip the double quotes enclosing a field. Whitespace is preserved."""
    fields = F.split(line, re.escape(separator))
    unquoted_fields = F.transform(
        fields, lambda field: F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(fields)


def parse_delimited(
    lines_df: DataFrame, fields: Mapping[str, str], separator: str = ";"
) -> ValidationResult:
    """Parse each ``line`` into typed columns. ``fields`` maps column names to types, in file order.

    Header lines may repeat anywhere, as in concatenated exports. They are excluded from both valid and rejected rows.
    """
    split_df = with_column_evaluated_once(
        lines_df, "_fields", split_fields(F.col("line"), separator)
    )
    typed_cols = [
        _PARSERS[data_type](F.get("_fields", i)).alias(name)
        for i, (name, data_type) in enumerate(fields.items())
    ]
    parsed_df = with_column_evaluated_once(
        split_df.filter(~F.col("_fields").eqNullSafe(F.lit(list(fields)))),
        "_values",
        F.struct(*typed_cols),
    )
    checks = {
        "field_count": F.size("_fields") == len(fields),
        "bad_value": F.expr(
            " and ".join(f"_values.`{name}` is not null" for name in fields)
        ),
    }
    valid_df, rejected_df = validate(parsed_df, checks)
    return ValidationResult(
        valid_df.select(*lines_df.drop("line").columns, "_values.*"),
        rejected_df.select(*lines_df.columns, "reason"),
    )


def infer_column_roles(
    lines_df: DataFrame, target_col: str, separator: str = ";"
) -> DataFrame:
    """Infer each column's type from all data rows and derive its modeling role.

    The line with the lowest ``line_id`` is the header. Data rows are lines that differ from the header and have the
    same field count. A column is 'integer' or 'double' only if all its non-empty values parse as that type, so a single
    non-numeric value makes it a categorical 'string'.
    """
    split_df = with_column_evaluated_once(
        lines_df, "fields", split_fields(F.col("line"), separator)
    )
    header_df = lines_df.orderBy("line_id").limit(1)
    header, column_names = header_df.select(
        "line", split_fields(F.col("line"), separator)
    ).first() or ("", [])

    value = F.col("value")
    type_rank = (
        F.when(value == "", None)
        .when(is_full_match(value, "[+-]?[0-9]{1,18}"), 0)
        .when(parse_number(value).isNotNull(), 1)
        .otherwise(2)
    )
    # Keep the header row so every column appears even with no data rows, but exclude it from type inference.
    is_data = F.col("line") != header
    column_stats_df = (
        split_df.filter(F.size("fields") == len(column_names))
        .select(
            is_data.alias("is_data"), F.posexplode("fields").alias("position", "value")
        )
        .groupBy("position")
        .agg(
            F.max(F.when(F.col("is_data"), type_rank)).alias("generality"),
            F.count_if(F.col("is_data") & (value == "")).alias("n_empty"),
        )
    )
    column_name = F.get(F.lit(column_names).cast("array<string>"), "position")
    inferred_type = F.get(
        F.lit(["integer", "double", "string"]), F.coalesce("generality", F.lit(2))
    )
    role = (
        F.when(column_name == target_col, "target")
        .when(inferred_type == "string", "categorical")
        .otherwise("numeric")
    )
    return column_stats_df.select(
        "position",
        column_name.alias("column_name"),
        inferred_type.alias("inferred_type"),
        "n_empty",
        role.alias("role"),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    separator: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read well-formed CSV files with a header, inferring the schema unless one is given.

    An unquoted empty field is read as null and a quoted one as an empty string. ``multi_line`` allows line breaks
    inside quoted values, but makes files non-splittable, so each is read by a single task.
    """
    # Spark reads every field matching nullValue as null, so use a sentinel that cannot collide with real data.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        path,
        schema,
        sep=separator,
        inferSchema=schema is None,
        multiLine=multi_line,
        nullValue=null_sentinel,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def write_csv_snapshot(
    df: DataFrame, snapshots_dir: StoragePath, name: str | None = None
) -> DataFrame:
    """Write a new snapshot as CSV with a header and read it back. All values round-trip unchanged."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.options(
        lineSep="\n",
        maxRecordsPerFile=_ROWS_PER_SNAPSHOT_FILE,
        **whitespace_options,
        **_CSV_OPTIONS,
    )
    snapshot = VersionedDirectory(snapshots_dir).add(
        lambda version: writer.csv(version.location.path), name
    )
    return read_csv(
        snapshots_dir.spark, snapshot.location.path, df.schema, multi_line=True
    )
