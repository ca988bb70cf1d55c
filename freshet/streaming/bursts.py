"""Sessionization of the live feed into bursts, by event time or by processing time."""

import time
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.execution import broadcast_if_small, cached, checkpoint
from freshet.functions.times import timestamp_literal, to_micros, micros_between
from freshet.operators.feed import (
    IDLE_GAP,
    SEND_ORDER,
    assign_burst_numbers,
    summarize_bursts,
)
from freshet.operators.ordering import add_run_numbers
from freshet.sources.locations import DirectoryVersion, VersionedDirectory, StoragePath
from freshet.sources.tables import AppendTable, KeyedTable
from freshet.sources.telemetry import is_marker
from freshet.streaming.job import StreamJob

# started_at is determined by the first datagram. Including it in the key lets reads skip the files of older bursts.
_BURST_KEY = ["source", "first_datagram_id", "started_at"]


class BurstTracker(StreamJob):
    """Maintains the ``bursts`` table, with one row and an ``is_closed`` flag per burst in the feed.

    A burst closes at a marker, or once any source sends a datagram more than ``gap`` after the burst's end. A
    watermark would either drop late datagrams or delay every burst to wait for them. Instead, a late datagram causes
    its source's bursts to be recomputed from that point, so it can extend, merge or (if a marker) split closed bursts.

    If ``idle_timeout`` is set, all bursts also close when nothing has arrived for that long in processing time.
    """

    def __init__(
        self,
        folder: StoragePath,
        gap: timedelta = IDLE_GAP,
        idle_timeout: timedelta | None = None,
    ):
        super().__init__(folder)
        self.gap, self.quiet_period = gap, idle_timeout
        self._waiting_since: float | None = time.monotonic()
        self._arrivals = AppendTable(
            folder / "arrivals",
            "source string, sent_at timestamp, datagram_id bigint, is_marker boolean",
        )
        self.bursts = KeyedTable(
            folder / "bursts",
            "source string, first_datagram_id bigint, started_at timestamp, ended_at timestamp, n_datagrams bigint, "
            "is_closed boolean",
            _BURST_KEY,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _with_heartbeat(stream_df)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        now = time.monotonic()
        if not batch_df.isEmpty():
            self._waiting_since = now
            self.add_datagrams(batch_df, load_id)
        elif self._has_gone_quiet(now):
            self.close_open_bursts()

    def add_datagrams(self, batch_df: DataFrame, load_id: str) -> None:
        """Append new datagrams and recompute every burst that is open or could be affected by them."""
        new_datagrams_df = self._arrivals.append(
            batch_df.withColumn("is_marker", is_marker(F.col("payload"))), load_id
        )
        earliest_df = new_datagrams_df.groupBy("source").agg(
            F.min(F.struct(*SEND_ORDER)).alias("since")
        )
        stale_bursts_df = (
            self._recent_bursts(new_datagrams_df)
            .join(earliest_df, "source", "left")
            .filter(
                ~F.col("is_closed")
                | (micros_between("ended_at", "since.sent_at") <= to_micros(self.gap))
            )
        )
        lower_bounds_df = (
            earliest_df.unionByName(_starts(stale_bursts_df))
            .groupBy("source")
            .agg(F.min("since").alias("since"))
        )
        self.bursts.merge(
            self._bursts_since(checkpoint(lower_bounds_df)),
            load_id,
            delete=stale_bursts_df,
        )

    def close_open_bursts(self) -> None:
        """Close all open bursts without waiting for the idle gap, for example at the end of the input."""
        open_bursts_df = self.bursts.read().filter(~F.col("is_closed"))
        self.bursts.merge(
            open_bursts_df.withColumn("is_closed", F.lit(True)),
            f"end-{self.bursts.n_loads()}",
        )
        self._waiting_since = None

    def in_closed_bursts(self, datagrams_df: DataFrame, as_of: int) -> DataFrame:
        """Drop datagrams whose burst was open after load ``as_of``. Only a source's last burst can be open."""
        open_starts_df = _starts(self.bursts.read(as_of).filter(~F.col("is_closed")))
        joined_df = datagrams_df.join(
            broadcast_if_small(checkpoint(open_starts_df)), "source", "left"
        )
        return joined_df.filter(
            F.col("since").isNull() | (F.struct(*SEND_ORDER) < F.col("since"))
        ).drop("since")

    def _has_gone_quiet(self, now: float) -> bool:
        if self.quiet_period is None or self._waiting_since is None:
            return False
        return now - self._waiting_since > self.quiet_period.total_seconds()

    def _recent_bursts(self, new_datagrams_df: DataFrame) -> DataFrame:
        """Return bursts from the oldest one that is open or ends no more than ``gap`` before the new datagrams."""
        cutoff_time = timestamp_literal(
            new_datagrams_df.agg(
                F.min(F.unix_micros("sent_at")) - to_micros(self.gap)
            ).first()[0]
        )
        candidates_df = self.bursts.revisions().filter(
            ~F.col("is_closed") | (F.col("ended_at") >= cutoff_time)
        )
        min_started_at = timestamp_literal(
            candidates_df.agg(F.min(F.unix_micros("started_at"))).first()[0]
        )
        return self.bursts.read().filter(F.col("started_at") >= min_started_at)

    def _bursts_since(self, lower_bounds_df: DataFrame) -> DataFrame:
        """Recompute each source's bursts from its ``since`` bound, skipping files that hold only older datagrams."""
        min_sent_at = timestamp_literal(
            lower_bounds_df.agg(F.min(F.unix_micros("since.sent_at"))).first()[0]
        )
        recent_df = self._arrivals.read().filter(F.col("sent_at") >= min_sent_at)
        max_sent_at = timestamp_literal(
            recent_df.agg(F.max(F.unix_micros("sent_at"))).first()[0]
        )

        affected_df = recent_df.join(
            broadcast_if_small(lower_bounds_df), "source"
        ).filter(F.struct(*SEND_ORDER) >= F.col("since"))
        first_id = F.min_by("datagram_id", F.struct(*SEND_ORDER)).alias(
            "first_datagram_id"
        )
        bursts_df = summarize_bursts(
            assign_burst_numbers(affected_df.drop("since"), self.gap),
            first_id,
            gap=self.gap,
        )
        has_timed_out = micros_between("ended_at", max_sent_at) > to_micros(self.gap)
        return bursts_df.withColumn(
            "is_closed", (F.col("closed_by") == "marker") | has_timed_out
        )


def _starts(bursts_df: DataFrame) -> DataFrame:
    return bursts_df.selectExpr(
        "source",
        "struct(started_at as sent_at, first_datagram_id as datagram_id) as since",
    )


def _with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add a heartbeat source that contributes no rows but triggers micro-batches even when the feed is idle."""
    heartbeat_df = stream_df.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return stream_df.unionByName(
        heartbeat_df.filter(F.lit(False)).select(), allowMissingColumns=True
    )


class ProcessingTimeBurstTracker(StreamJob):
    """Closes a source's burst at each marker, or after ``gap`` of idle processing time even if no more data arrives.

    Datagrams in the same trigger are treated as simultaneous and ordered by id. Each state version stores the bursts
    it closed together with those still open, which carry over to the next version.
    """

    _STEP = (
        "source string, first_datagram_id bigint, last_datagram_id bigint, n_datagrams bigint, closed_by string, "
        "deadline double"
    )
    _DEADLINE_FILE = "_deadlines.json"

    def __init__(self, folder: StoragePath, gap: timedelta = IDLE_GAP):
        super().__init__(folder)
        self.gap = gap
        self._steps = VersionedDirectory(folder / "bursts")

    def closed_bursts(self) -> DataFrame:
        """Return each closed burst's source, first and last datagram ids, size and close reason (marker or silence)."""
        return (
            AppendTable(self._steps.location, self._STEP)
            .read()
            .filter("closed_by is not null")
            .drop("deadline")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _with_heartbeat(stream_df)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        now = time.time()
        if batch_df.isEmpty() and all(deadline > now for deadline in self._deadlines()):
            return
        is_marker_row = is_marker(F.col("payload"))
        new_datagrams_df = batch_df.select(
            "source",
            "datagram_id",
            is_marker_row.alias("is_marker"),
            *[
                F.when(~is_marker_row, F.col("datagram_id")).alias(name)
                for name in ("first_datagram_id", "last_datagram_id")
            ],
            (~is_marker_row).cast("long").alias("n_datagrams"),
            F.lit(now + self.gap.total_seconds()).alias("deadline"),
        )
        self._add_step(
            new_datagrams_df.unionByName(self._open_bursts(), allowMissingColumns=True),
            now,
            load_id,
        )

    def drain(self, stream_df: DataFrame) -> Self:
        """Process all available data, then block until every open burst has timed out."""
        super().drain(stream_df)
        while deadlines := self._deadlines():
            time.sleep(max(deadlines[-1] - time.time(), 0))
            self._add_step(self._open_bursts(), time.time())
        return self

    def _deadlines(self) -> list[float]:
        """Return the earliest and latest deadlines of the open bursts, or an empty list if none are open."""
        latest_version = self._steps.latest()
        return (
            (latest_version.location / self._DEADLINE_FILE).read_json()
            if latest_version
            else []
        )

    def _open_bursts(self) -> DataFrame:
        """Return one row per open burst, with a null id so that it sorts before its source's new datagrams."""
        state_df = AppendTable(
            self._steps.folder(self._steps.count()), self._STEP
        ).read()
        return state_df.filter("closed_by is null").selectExpr(
            "*", "bigint(null) as datagram_id", "false as is_marker"
        )

    def _add_step(
        self, partial_bursts_df: DataFrame, now: float, load_id: str | None = None
    ) -> None:
        def starts_new_burst(previous: Column, _: Column) -> Column:
            return previous.isNull() | previous["is_marker"]

        def write_state(version: DirectoryVersion) -> None:
            closed_by = F.when(F.bool_or("is_marker"), "marker").when(
                F.max("deadline") <= now, "silence"
            )
            numbered_df = add_run_numbers(
                partial_bursts_df,
                "source",
                ["datagram_id"],
                ["is_marker"],
                starts_new_burst,
                "stretch",
            )
            bursts_df = numbered_df.groupBy("source", "stretch").agg(
                F.min("first_datagram_id").alias("first_datagram_id"),
                F.max("last_datagram_id").alias("last_datagram_id"),
                F.sum("n_datagrams").alias("n_datagrams"),
                closed_by.alias("closed_by"),
                F.max("deadline").alias("deadline"),
            )
            bursts_df.filter("n_datagrams > 0").drop("stretch").write.parquet(
                version.location.path
            )
            min_deadline, max_deadline = (
                bursts_df.filter("closed_by is null")
                .agg(F.min("deadline"), F.max("deadline"))
                .first()
            )
            (version.location / self._DEADLINE_FILE).write_json(
                [min_deadline, max_deadline] if min_deadline else []
            )

        self._steps.add(write_state, load_id)
