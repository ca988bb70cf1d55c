"""Row numbering for files whose rows are identified only by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.ordering import add_row_numbers


def with_file_row_numbers(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, in parallel. Numbering continues across files in path order."""
    order_cols = {
        "_file": F.col("_metadata.file_path"),
        "_split": F.col("_metadata.file_block_start"),
        "_read_order": F.monotonically_increasing_id(),
    }
    numbered_df = add_row_numbers(
        scan_df.withColumns(order_cols), list(order_cols), output_col
    ).rows
    return numbered_df.withColumn(output_col, F.col(output_col) + 1).select(
        output_col, *[f"`{column}`" for column in scan_df.columns]
    )


def read_numbered_lines(
    spark: SparkSession, path: str, line_number_col: str = "line_id"
) -> DataFrame:
    """Read text files into a ``line`` column with line numbers. Blank lines are included."""
    return with_file_row_numbers(
        spark.read.schema("line string").text(path), line_number_col
    )
