"""Builders for small synthetic test inputs."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet import schemas
from freshet.sources.locations import StoragePath
from freshet.sources.tables import AppendTable

START = datetime(2025, 1, 1, tzinfo=UTC)
N_PIXELS = 784


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def telemetry_row(unit_id: int, cycle: int, reading: float | None = 1.0) -> tuple:
    return (unit_id, cycle, *[reading] * len(schemas.READINGS))


def degrading_unit_rows(unit_id: int, lifetime: int) -> list[tuple]:
    """Return telemetry rows for a unit whose readings increase as it approaches failure."""
    return [
        telemetry_row(unit_id, cycle, float(100 - (lifetime - cycle)))
        for cycle in range(1, lifetime + 1)
    ]


def telemetry_line(unit_id: int, cycle: int, reading: float | str = 1.0) -> str:
    return " ".join(map(str, telemetry_row(unit_id, cycle, reading))) + "  \n"


def make_digit_pixels(digit: int) -> list[float]:
    """Return a flattened image with one bright band whose position encodes the digit."""
    return [float(pixel // 78 == digit) for pixel in range(N_PIXELS)]


def message_row(message_id: int, topic: str, seconds: float = 0, **fields) -> tuple:
    return (message_id, topic, timestamp_at(seconds), json.dumps(fields))


def request(
    message_id: int, digit: int = 0, request_id: str | None = None, seconds: float = 0
) -> tuple:
    fields = {
        "request_id": request_id or f"r{message_id}",
        "data": make_digit_pixels(digit),
        "label": digit,
    }
    return message_row(message_id, "digit_app", seconds, **fields)


def answer(
    message_id: int, request_id: str, prediction: int, seconds: float = 0
) -> tuple:
    return message_row(
        message_id, "digit_app", seconds, request_id=request_id, prediction=prediction
    )


def announcement_row(message_id: int, version: int) -> tuple:
    return message_row(
        message_id, "digit_train", training_completed=True, model_version=version
    )


def model_row(
    name: str,
    version: int,
    task: str,
    weights,
    bias,
    hidden_weights=None,
    hidden_bias=None,
) -> tuple:
    return (
        name,
        version,
        f"run-{name}-{version}",
        START,
        None,
        task,
        weights,
        bias,
        hidden_weights,
        hidden_bias,
    )


def constant_digit_model_row(version: int, digit: int) -> tuple:
    bias = [float(label == digit) for label in range(10)]
    return model_row(
        "digit_model", version, "multiclass", [[0.0] * N_PIXELS] * 10, bias
    )


class ManualStreamSource:
    """A streaming source that tests append to one batch at a time."""

    def __init__(self, folder: StoragePath, schema: str):
        self._schema = schema
        self._table = AppendTable(folder / "inbox", schema)

    def deliver(self, rows) -> DataFrame:
        """Append tuples or a DataFrame, and return the streaming DataFrame."""
        spark = self._table.location.spark
        batch_df = (
            rows if isinstance(rows, DataFrame) else frame(spark, self._schema, rows)
        )
        self._table.append(batch_df.coalesce(1), f"delivery-{len(self._table.loads())}")
        return self.stream()

    def stream(self) -> DataFrame:
        return self._table.follow()


def inject_failure_after_write(job):
    """Patch a streaming job to fail after its writes complete, so that Spark replays the micro-batch."""
    original_process = job.process

    def process_and_fail(batch_df, load):
        original_process(batch_df, load)
        raise RuntimeError("simulated crash")

    job.process = process_and_fail
    return job
