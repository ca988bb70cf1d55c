"""Text-format telemetry: parsing lines from files or datagrams, writing snapshots, and reading ground truth.

A data line has 26 fields separated by one or more spaces: unit, cycle and the 24 readings. The payload ``complete``
marks the end of a burst. Any other payload is malformed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet import schemas
from freshet.functions.numbers import (
    NUMBER_PATTERN,
    all_finite,
    finite_sql,
    is_full_match,
    parse_count,
)
from freshet.schemas import READINGS
from freshet.sources.file_order import read_numbered_lines
from freshet.sources.locations import VersionedDirectory, StoragePath
from freshet.sources.tables import write_table

END_MARKER = "complete"
FIELD_COUNT = 2 + len(READINGS)

_PADDING = " \r\n"
_KEY_PATTERN = r"[ \r\n]*([0-9]{1,18}) +([0-9]{1,18})"
_LINE_PATTERN = _KEY_PATTERN + f" +{NUMBER_PATTERN}" * len(READINGS) + r"[ \r\n]*"
# Fast path for the common line format: it matches several times faster, and its digit limit rules out double overflow.
_PLAIN_LINE_PATTERN = (
    _KEY_PATTERN + r" -?\d{1,300}(?:\.\d+)?" * len(READINGS) + r"[ \r\n]*"
)

# Missing readings need an explicit null token, because an empty field is indistinguishable from repeated spaces.
_SNAPSHOT_CSV_OPTIONS = {"sep": " ", "nullValue": "NaN"}


def is_marker(payload: Column) -> Column:
    """Check whether a payload exactly matches the end-of-burst marker."""
    return payload.eqNullSafe(END_MARKER)


def is_data_line(payload: Column) -> Column:
    """Check for a valid data line. The common format is validated by regex alone, so key-only jobs skip parsing readings."""
    passes_full_validation = is_full_match(payload, _LINE_PATTERN) & all_finite(
        _parse_readings(payload)
    )
    return payload.isNotNull() & (
        is_full_match(payload, _PLAIN_LINE_PATTERN) | passes_full_validation
    )


def extract_line_keys(payload: Column) -> dict[str, Column]:
    """Extract the leading ``unit_id`` and ``cycle`` from a data line."""
    return {
        name: F.regexp_extract(payload, rf"\A{_KEY_PATTERN}", group).try_cast("long")
        for group, name in enumerate(("unit_id", "cycle"), start=1)
    }


def parse_data_lines(datagrams_df: DataFrame) -> DataFrame:
    """Filter to valid data lines and replace ``payload`` with ``unit_id``, ``cycle`` and the ``readings`` array."""
    payload = F.col("payload")
    parsed_cols = {**extract_line_keys(payload), "readings": _parse_readings(payload)}
    return (
        datagrams_df.filter(is_data_line(payload))
        .withColumns(parsed_cols)
        .drop("payload")
    )


def find_malformed_lines(datagrams_df: DataFrame) -> DataFrame:
    """Return the rows whose ``payload`` is neither a data line nor a marker, adding ``n_fields`` and ``reason``."""
    payload = F.col("payload")
    n_fields = F.when(
        _strip_padding(payload) != "", F.size(_fields(payload))
    ).otherwise(0)
    reason = (
        F.when(F.col("n_fields") == 0, "empty")
        .when(F.col("n_fields") != FIELD_COUNT, "field_count")
        .when(~payload.rlike(rf"\A{_KEY_PATTERN} "), "bad_key")
        .otherwise("bad_reading")
    )
    malformed_df = datagrams_df.filter(~is_marker(payload) & ~is_data_line(payload))
    return malformed_df.withColumn("n_fields", n_fields).withColumn("reason", reason)


def pack_readings(telemetry_df: DataFrame) -> DataFrame:
    """Replace the reading columns with a ``readings`` array, converting NaN and infinite values to null."""
    return telemetry_df.withColumn(
        "readings", F.expr(f"array({', '.join(map(finite_sql, READINGS))})")
    ).drop(*READINGS)


def unpack_readings(packed_df: DataFrame) -> DataFrame:
    """Expand the ``readings`` array into one column per reading, keeping ``unit_id`` and ``cycle``."""
    return packed_df.selectExpr(
        "unit_id",
        "cycle",
        *[f"readings[{i}] as {name}" for i, name in enumerate(READINGS)],
    )


def import_telemetry_text(path: str, quarantine_dir: StoragePath) -> DataFrame:
    """Read headerless, space-delimited files. Malformed lines go to ``quarantine_dir`` instead of failing the read."""
    lines_df = quarantine_dir.spark.read.schema("payload string").text(path)
    write_table(
        find_malformed_lines(lines_df.select("_metadata.file_path", "payload")),
        quarantine_dir,
    )
    return unpack_readings(parse_data_lines(lines_df))


def write_telemetry_snapshot(
    telemetry_df: DataFrame, snapshots_dir: StoragePath, name: str | None = None
) -> DataFrame:
    """Write a new telemetry snapshot as headerless, space-delimited text and read it back."""
    cleaned_df = telemetry_df.selectExpr(
        "unit_id",
        "cycle",
        *[f"{finite_sql(reading)} as {reading}" for reading in READINGS],
    )
    snapshot = VersionedDirectory(snapshots_dir).add(
        lambda version: cleaned_df.write.csv(
            version.location.path, **_SNAPSHOT_CSV_OPTIONS
        ),
        name,
    )
    return snapshots_dir.spark.read.csv(
        snapshot.location.path,
        schemas.TELEMETRY_SCHEMA,
        mode="FAILFAST",
        **_SNAPSHOT_CSV_OPTIONS,
    )


def parse_truth(numbered_lines_df: DataFrame) -> DataFrame:
    """Parse line k into ``more``, unit k's remaining cycles after its last row. Unparseable lines yield null."""
    remaining_cycles = parse_count(_strip_padding(F.col("line"))).cast("long")
    return numbered_lines_df.select(
        F.col("line_no").alias("unit_id"), remaining_cycles.alias("more")
    )


def read_truth_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a ground-truth text file into the columns ``unit_id`` and ``more``."""
    return parse_truth(read_numbered_lines(spark, path, "line_no"))


def _strip_padding(text: Column) -> Column:
    return F.btrim(text, F.lit(_PADDING))


def _fields(payload: Column) -> Column:
    """Split a payload into fields, avoiding a regex split unless it contains consecutive spaces."""
    line = _strip_padding(payload)
    return F.when(line.contains("  "), F.split(line, " +")).otherwise(
        F.split(line, " ")
    )


def _parse_readings(payload: Column) -> Column:
    return F.slice(_fields(payload), 3, len(READINGS)).try_cast("array<double>")
