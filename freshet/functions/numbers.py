"""Column expressions for finiteness checks, numeric parsing and safe division."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a numeric literal. Rejects tokens such as NaN and inf, and a bare leading or trailing decimal point.
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def is_finite(value: Column) -> Column:
    """Return whether a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return (F.abs(value) < math.inf).eqNullSafe(True)


def finite_sql(column: str) -> str:
    """Return a SQL expression that casts a column to double, replacing NaN and infinite values with null.

    Wide projections use SQL strings because they need a single JVM call rather than one per operator.
    """
    return f"if(abs(double(`{column}`)) < double('infinity'), double(`{column}`), null)"


def has_no_missing_values(values: Column) -> Column:
    """Return whether an array is non-null and contains no nulls or NaNs.

    ``array_contains`` returns false only if it finds neither NaN nor null, and unlike ``forall`` it supports codegen.
    """
    return F.array_contains(values, F.lit(math.nan).cast("float")).eqNullSafe(False)


def all_finite(values: Column) -> Column:
    """Return whether an array is non-null, non-empty and contains only finite values."""
    return (
        has_no_missing_values(values)
        & is_finite(F.array_min(values))
        & is_finite(F.array_max(values))
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid."""
    value = text.try_cast("double")
    return F.when(is_full_match(text, NUMBER_PATTERN) & is_finite(value), value)


def parse_count(text: Column) -> Column:
    """Parse a string of one to nine digits, which cannot overflow an int. Return null for anything else."""
    return F.when(is_full_match(text, "[0-9]{1,9}"), text.try_cast("int"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the result is undefined, as is conventional for classification metrics."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
