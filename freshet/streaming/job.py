"""Base class for streaming jobs, and small state stores that persist across restarts."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from freshet.operators.messages import BATCH_SIZE, assign_batches_by_count
from freshet.operators.ordering import add_row_numbers
from freshet.sources.locations import DirectoryVersion, VersionedDirectory, StoragePath
from freshet.sources.tables import AppendTable

ROWS_PER_RANGE = 50_000_000


class StreamJob(ABC):
    """A streaming query that passes each micro-batch to :meth:`process`.

    After a failure, Spark replays the last micro-batch with the same ``load`` name. Table writes are idempotent
    per load name, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, folder: StoragePath):
        self.folder = folder
        self.spark = folder.spark

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`process`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, load: str) -> None:
        """Process one micro-batch."""

    def start(self, stream: DataFrame, interval: str = "1 second") -> StreamingQuery:
        """Run in the background until the returned query is stopped."""
        return self._writer(stream).trigger(processingTime=interval).start()

    def drain(self, stream: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self._writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self

    def drain_in_order(
        self, stream: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE
    ) -> Self:
        """Like :meth:`drain`, but process an unordered stream in order of the unique integer column ``key``.

        Available rows are first staged in arrival order, then processed in ascending key ranges. Both phases run in
        bounded steps, and only the failed step is retried. Rows that arrive later are left for the next run.
        """
        completed_runs = VersionedDirectory(self.folder / "drained")
        is_new_run = False
        while not is_new_run:
            staging = _StagingBuffer(
                self.folder, completed_runs.count() + 1, stream, key
            )
            is_new_run = not staging.is_sealed()
            if is_new_run:
                staging.drain(stream).seal(rows_per_range)
            for lower, upper in staging.ranges():
                self.process_once(
                    staging.rows.read().filter(in_range(key, lower, upper)),
                    f"{staging.number}-{upper}",
                )
            completed_runs.add(lambda _: None)
        return self

    def process_once(self, batch_df: DataFrame, step_name: str) -> None:
        """Process a static DataFrame as a micro-batch, unless the named step has already completed."""

        def run_step(_: DirectoryVersion) -> None:
            self.process(batch_df, f"{self._job_id()}-step-{step_name}")

        VersionedDirectory(self.folder / "completed").add(run_step, f"step-{step_name}")

    def _job_id(self) -> str:
        """Return a persistent job id, so jobs writing to the same table or topic have distinct load names."""
        job_id_path = self.folder / "job_id.json"
        job_id_path.write_once(
            lambda temp_path: temp_path.write_json(uuid.uuid4().hex[:12])
        )
        return job_id_path.read_json()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        job_id = self._job_id()
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(
                lambda batch_df, batch_id: self.process(
                    batch_df, f"{job_id}-{batch_id}"
                )
            )
        )


class _StagingBuffer(StreamJob):
    """Stages the rows of one ordered run. All runs of a job share a checkpoint, so each row is staged once."""

    def __init__(
        self, job_folder: StoragePath, number: int, stream: DataFrame, key: str
    ):
        super().__init__(job_folder / "backlog")
        self.number, self.key = number, key
        self.rows = AppendTable(self.folder / number / "rows", stream.schema)
        self._range_ends = self.folder / number / "range_ends.json"

    def process(self, batch_df: DataFrame, load: str) -> None:
        # Sort each file by key so that a range scan can skip pages outside its range.
        self.rows.append(batch_df.sortWithinPartitions(self.key), load)

    def is_sealed(self) -> bool:
        return self._range_ends.exists()

    def seal(self, rows_per_range: int) -> None:
        """Compute and persist the range boundaries, so that a retry uses the same ranges."""
        keys_df, row_count = add_row_numbers(
            self.rows.read().select(self.key), [self.key]
        )
        boundaries_df = keys_df.filter(
            f"(position + 1) % {rows_per_range:d} = 0 or position + 1 = {row_count}"
        )
        upper_bounds = sorted({row[self.key] for row in boundaries_df.collect()})
        self._range_ends.write_once(
            lambda temp_path: temp_path.write_json(upper_bounds)
        )

    def ranges(self) -> list[tuple[int | None, int]]:
        return list(pairwise([None, *self._range_ends.read_json()]))


def in_range(key: str, lower: int | None, upper: int) -> Column:
    """Return the predicate ``lower < key <= upper``, with no lower bound if ``lower`` is None."""
    return (
        F.col(key) <= upper if lower is None else F.col(key).between(lower + 1, upper)
    )


class JsonStateStore:
    """Persists a small JSON value across loads, with one version per load."""

    def __init__(self, location: StoragePath, initial: Any):
        self._values = VersionedDirectory(location)
        self._initial = initial

    def get(self, before: str | None = None) -> Any:
        """Return the latest value. Pass the current load as ``before`` so that a retry reads the same value."""
        versions = [
            entry
            for entry in self._values.entries(slice(-2, None))
            if entry.name != before
        ]
        return (
            (versions[-1].location / "value.json").read_json()
            if versions
            else self._initial
        )

    def set(self, value: Any, load: str) -> None:
        self._values.add(
            lambda version: (version.location / "value.json").write_json(value), load
        )


class BatchAssigner:
    """Assigns the rows of a stream to sequentially numbered batches of ``size`` rows.

    Only the running row count is stored between micro-batches. Rows are ranked in parallel, whereas a counter in
    keyed state would route them all through a single task.
    """

    def __init__(self, location: StoragePath, size: int = BATCH_SIZE):
        self.size = size
        self._total = JsonStateStore(location, 0)

    def assign(self, df: DataFrame, order_by: Sequence[str], load: str) -> DataFrame:
        """Add the ``batch_id`` and ``closes_batch`` columns. The result is checkpointed and sorted."""
        offset = self._total.get(before=load)
        batched_df, row_count = assign_batches_by_count(df, order_by, self.size, offset)
        self._total.set(offset + row_count, load)
        return batched_df

    def full_batches(self) -> int:
        return self._total.get() // self.size

    def n_waiting(self) -> int:
        return self._total.get() % self.size
