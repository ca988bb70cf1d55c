"""Per-gateway analysis of a stored telemetry feed: bursts, consecutive runs of one unit, and packet loss."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.execution import cached, with_column_evaluated_once
from freshet.functions.times import to_micros, micros_between
from freshet.operators.ordering import add_run_numbers
from freshet.sources.telemetry import (
    parse_data_lines,
    is_data_line,
    is_marker,
    extract_line_keys,
)

IDLE_GAP = timedelta(seconds=3)
SEND_ORDER = ["sent_at", "datagram_id"]


def arrivals(feed: DataFrame) -> DataFrame:
    """Replace each datagram's payload with ``is_marker`` and, for data lines, ``unit_id`` and ``cycle``."""
    payload = F.col("payload")
    key_cols = [
        F.when(F.col("is_line"), value).alias(name)
        for name, value in extract_line_keys(payload).items()
    ]
    flagged = with_column_evaluated_once(feed, "is_line", is_data_line(payload))
    return flagged.select(
        "source", *SEND_ORDER, is_marker(payload).alias("is_marker"), *key_cols
    )


def assign_burst_numbers(datagrams: DataFrame, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Sessionize the output of :func:`arrivals`, adding a ``burst_no`` that starts at 1 for each source.

    A burst ends at a marker or after more than ``gap`` of inactivity. A marker gets the number of the preceding
    burst, or 0 if there is none.
    """

    def is_burst_start(previous: Column, current: Column) -> Column:
        exceeds_gap = micros_between(
            previous["sent_at"], current["sent_at"]
        ) > to_micros(gap)
        return ~current["is_marker"] & (
            previous.isNull() | previous["is_marker"] | exceeds_gap
        )

    return add_run_numbers(
        datagrams,
        "source",
        SEND_ORDER,
        ["sent_at", "is_marker"],
        is_burst_start,
        "burst_no",
    )


def summarize_bursts(
    numbered: DataFrame, *aggregates: Column, gap: timedelta = IDLE_GAP
) -> DataFrame:
    """Aggregate the output of :func:`assign_burst_numbers` to one row per burst.

    Each row has the start and end times, the datagram count, the extra ``aggregates`` and the ``closed_by`` reason.
    """
    non_marker_time = F.when(~F.col("is_marker"), F.col("sent_at"))
    marker_delay = micros_between(
        F.max(non_marker_time), F.min(F.when(F.col("is_marker"), F.col("sent_at")))
    )
    return (
        numbered.filter(F.col("burst_no") > 0)
        .groupBy("source", "burst_no")
        .agg(
            F.min(non_marker_time).alias("started_at"),
            F.max(non_marker_time).alias("ended_at"),
            F.count(non_marker_time).alias("n_datagrams"),
            *aggregates,
            F.when(marker_delay <= to_micros(gap), "marker")
            .otherwise("silence")
            .alias("closed_by"),
        )
    )


def find_bursts(feed: DataFrame, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Return each source's bursts, with counts of data lines and distinct units."""
    with cached(arrivals(feed).drop("cycle")) as datagrams:
        numbered = assign_burst_numbers(datagrams, gap)
    aggregates = F.count("unit_id").alias("n_lines"), F.count_distinct("unit_id").alias(
        "n_units"
    )
    return summarize_bursts(numbered, *aggregates, gap=gap)


def find_unit_runs(feed: DataFrame) -> DataFrame:
    """Return each source's runs of consecutive data lines with the same ``unit_id``, numbered in arrival order."""

    def is_unit_change(previous: Column, current: Column) -> Column:
        return ~previous["unit_id"].eqNullSafe(current["unit_id"])

    with cached(
        parse_data_lines(feed).select("source", "datagram_id", "unit_id")
    ) as lines:
        numbered = add_run_numbers(
            lines, "source", ["datagram_id"], ["unit_id"], is_unit_change, "run_no"
        )
    return numbered.groupBy("source", "run_no", "unit_id").agg(
        F.min("datagram_id").alias("first_datagram_id"),
        F.max("datagram_id").alias("last_datagram_id"),
        F.count("*").alias("n_lines"),
    )


def compute_packet_loss(feed: DataFrame) -> DataFrame:
    """Compute, per source, the fraction of cycles from 1 to each unit's highest that have no valid data line."""
    unit_counts = (
        parse_data_lines(feed)
        .filter(F.col("cycle") >= 1)
        .groupBy("source", "unit_id")
        .agg(
            F.count_distinct("cycle").alias("n_received"),
            F.max("cycle").alias("n_expected"),
        )
    )
    source_counts = unit_counts.groupBy("source").agg(
        F.count("*").alias("n_units"),
        F.sum("n_received").alias("n_received"),
        F.sum("n_expected").alias("n_expected"),
    )
    return source_counts.withColumn(
        "loss_share", (F.col("n_expected") - F.col("n_received")) / F.col("n_expected")
    )
