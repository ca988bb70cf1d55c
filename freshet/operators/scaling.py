"""Min-max scaling whose fitted ranges can be saved and applied to other data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.numbers import finite_sql
from freshet.sources.locations import StoragePath


class ColumnRange(NamedTuple):
    """A column's minimum and maximum finite value, and its count of null or non-finite values."""

    lo: float | None
    hi: float | None
    n_missing: int = 0


@dataclass(frozen=True)
class RangeScaler:
    """Scales each column to ``(value - lo) / (hi - lo)``.

    Values outside the fitted range are not clipped. A zero range is treated as 1, so a constant column becomes 0 where
    MLlib's ``MinMaxScaler`` would give 0.5. Null, NaN and infinite values become null, as does a column that had no
    finite value to fit on.
    """

    ranges: Mapping[str, ColumnRange]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> RangeScaler:
        """Compute the ranges of all columns in one pass."""
        if not columns:
            return cls({})
        finite_df = df.selectExpr(
            *[f"{finite_sql(name)} as `{name}`" for name in columns]
        )
        stats_exprs = [
            f"struct(min(`{name}`), max(`{name}`), count(*) - count(`{name}`))"
            for name in columns
        ]
        return cls(
            {
                name: ColumnRange(*stats)
                for name, stats in zip(
                    columns, finite_df.selectExpr(*stats_exprs).first()
                )
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return df.withColumns(
            {name: F.expr(self._scaled_sql(name)) for name in self.ranges}
        )

    def vector(self, columns: Sequence[str], element_type: str = "double") -> Column:
        """Assemble the scaled columns into one array. Columns that were not fitted are included unscaled."""
        value_exprs = (
            self._scaled_sql(name) if name in self.ranges else f"`{name}`"
            for name in columns
        )
        return F.expr(
            f"array({', '.join(f'cast({expr} as {element_type})' for expr in value_exprs)})"
        )

    def save(self, location: StoragePath) -> None:
        records = [
            {"column_name": name, **bounds._asdict()}
            for name, bounds in self.ranges.items()
        ]
        location.write_once(lambda staging_path: staging_path.write_json(records))

    @classmethod
    def load(cls, location: StoragePath) -> RangeScaler:
        return cls(
            {
                record.pop("column_name"): ColumnRange(**record)
                for record in location.read_json()
            }
        )

    @staticmethod
    def read_table(location: StoragePath) -> DataFrame:
        """Read the saved ranges as a DataFrame with one row per column."""
        return location.spark.read.json(
            location.path, "column_name string, lo double, hi double, n_missing bigint"
        )

    def _scaled_sql(self, name: str) -> str:
        lo, hi, _ = self.ranges[name]
        if lo is None:
            return "double(null)"
        return (
            f"({finite_sql(name)} - double('{lo!r}')) / double('{(hi - lo) or 1.0!r}')"
        )
