"""Time helpers that use microseconds, since Spark's timestamp arithmetic depends on the session time zone and DST."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Return a timestamp literal that allows predicate pushdown when used in a filter."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))
