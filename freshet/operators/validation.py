"""Row-level validation that separates valid rows from rows to quarantine."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationResult(NamedTuple):
    """The valid rows, and the rejected rows with a ``reason`` column."""

    rows: DataFrame
    rejects: DataFrame


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that evaluates to false or null, or null if all checks pass."""
    return F.coalesce(
        *[
            F.when(~condition.eqNullSafe(True), reason)
            for reason, condition in checks.items()
        ]
    )


def validate(df: DataFrame, checks: Mapping[str, Column]) -> ValidationResult:
    """Split rows into valid and rejected. ``checks`` maps each rejection reason to the condition a row must meet."""
    reason = first_failed_check(checks)
    return ValidationResult(
        df.filter(reason.isNull()),
        df.withColumn("reason", reason).filter("reason is not null"),
    )
