"""Column expressions for labels, score thresholding and feature crosses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FAILURE_HORIZON = 30
DECISION_THRESHOLD = 0.5


def failure_label(remaining_life: Column, horizon: int = FAILURE_HORIZON) -> Column:
    """Return 1 if at most ``horizon`` cycles remain, else 0. Return null if ``remaining_life`` is null."""
    return (remaining_life <= horizon).cast("int")


def substring_label(text: Column, substring: str) -> Column:
    """Return 1 if ``text`` contains ``substring``, else 0. Return null if ``text`` is null."""
    return text.contains(substring).cast("int")


def binarize(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if ``score`` is strictly greater than ``threshold``, else 0. Null and NaN scores map to 0."""
    return F.when((score > threshold) & ~F.isnan(score), 1).otherwise(0)


def crossed_column_name(input_columns: Sequence[str]) -> str:
    """Return the column name for the feature cross of ``input_columns``."""
    return "_".join(input_columns)


def crossed_columns(crosses: Sequence[Sequence[str]]) -> dict[str, Column]:
    """Build one column per feature cross by joining its inputs with a hyphen. A null input makes the cross null."""

    def build_cross(input_columns: Sequence[str]) -> Column:
        parts = [part for name in input_columns for part in (F.lit("-"), F.col(name))]
        return F.concat(*parts[1:])

    return {
        crossed_column_name(input_columns): build_cross(input_columns)
        for input_columns in crosses
    }
