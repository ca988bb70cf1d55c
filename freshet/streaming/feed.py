"""Streaming jobs that ingest, count and score the live telemetry feed. Late datagrams are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet import schemas
from freshet.execution import cached, run_concurrently, repartition_for_decoding
from freshet.jobs.version_studies import score_units
from freshet.models.dense import DenseModel
from freshet.operators.ordering import keep_latest
from freshet.operators.scaling import RangeScaler
from freshet.operators.sequences import build_last_windows
from freshet.operators.units import ROW_KEY, select_last_rows
from freshet.sources.locations import StoragePath
from freshet.sources.tables import AppendTable, KeyedTable
from freshet.sources.telemetry import (
    find_malformed_lines,
    parse_data_lines,
    pack_readings,
    unpack_readings,
)
from freshet.streaming.job import StreamJob

_REJECT_SCHEMA = f"{schemas.FEED_SCHEMA}, n_fields int, reason string"
_LINE_SCHEMA = "datagram_id bigint, source string, sent_at timestamp, unit_id bigint, cycle bigint, readings array<double>"
_SCORE_SCHEMA = (
    "unit_id bigint, last_cycle bigint, probability double, predicted_rul double"
)
# Units arrive sequentially, so bucketing by id range lets a micro-batch touch only a few buckets.
_UNITS_PER_KEY_RANGE = 256
_STATE_BUCKETS = 1024


class FeedIngestionJob(StreamJob):
    """Appends parsed data lines to ``lines`` and malformed payloads to ``rejects``."""

    def __init__(self, folder: StoragePath):
        super().__init__(folder)
        self.lines = AppendTable(folder / "lines", _LINE_SCHEMA)
        self.rejects = AppendTable(folder / "rejects", _REJECT_SCHEMA)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        lines_df = parse_data_lines(repartition_for_decoding(batch_df, "datagram_id"))
        malformed_df = find_malformed_lines(batch_df)
        run_concurrently(
            self.spark,
            [
                lambda: self.lines.append(lines_df, load_id),
                lambda: self.rejects.append(malformed_df, load_id),
            ],
        )


class HistoryUpsertJob(StreamJob):
    """Upserts the latest record per unit and cycle into ``history``, by datagram id rather than processing order."""

    def __init__(self, folder: StoragePath):
        super().__init__(folder)
        schema = (
            "unit_id bigint, cycle bigint, datagram_id bigint, readings array<double>"
        )
        self.history = KeyedTable(
            folder / "history",
            schema,
            ROW_KEY,
            precedence=["datagram_id"],
            compact_every=1000,
        )
        self.rejects = AppendTable(folder / "rejects", _REJECT_SCHEMA)

    def start_from(self, telemetry_df: DataFrame) -> None:
        """Seed ``history`` once from stored telemetry. Its rows have no datagram id, so any data line replaces them."""
        self.history.start_from(
            pack_readings(telemetry_df).withColumn(
                "datagram_id", F.lit(None).cast("long")
            )
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        lines_df = parse_data_lines(repartition_for_decoding(batch_df, "datagram_id"))
        malformed_df = find_malformed_lines(batch_df)
        run_concurrently(
            self.spark,
            [
                lambda: self.history.merge(lines_df, load_id),
                lambda: self.rejects.append(malformed_df, load_id),
            ],
        )


class DeliveryCountJob(StreamJob):
    """Maintains each source's exact line count and approximate distinct unit and row counts in ``counts``.

    The state per source is two HyperLogLog sketches of at most 16 KiB, with a standard error of 0.8 percent.
    """

    output_mode = "update"
    _SKETCH_BITS = 14

    def __init__(self, folder: StoragePath):
        super().__init__(folder)
        schema = (
            "source string, n_lines bigint, approx_units bigint, approx_rows bigint"
        )
        self.counts = KeyedTable(folder / "counts", schema, ["source"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sketch_inputs = {
            "approx_units": F.col("unit_id"),
            "approx_rows": F.xxhash64(*ROW_KEY),
        }
        approx_counts = [
            F.hll_sketch_estimate(F.hll_sketch_agg(column, self._SKETCH_BITS)).alias(
                name
            )
            for name, column in sketch_inputs.items()
        ]
        return (
            parse_data_lines(stream_df)
            .groupBy("source")
            .agg(F.count("*").alias("n_lines"), *approx_counts)
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        self.counts.merge(batch_df, load_id)


class LiveUnitScoringJob(StreamJob):
    """Maintains each unit's failure probability and remaining useful life in ``scores``.

    ``recent`` holds the latest window of rows per unit. A micro-batch updates and rescores only the units it contains.
    """

    def __init__(
        self,
        folder: StoragePath,
        scaler: RangeScaler,
        classifier: DenseModel,
        regressor: DenseModel,
    ):
        super().__init__(folder)
        self.scaler = scaler
        self.classifier = classifier
        self.regressor = regressor
        window_type = (
            "array<struct<cycle: bigint, datagram_id: bigint, readings: array<double>>>"
        )
        bucket = F.expr(f"(unit_id div {_UNITS_PER_KEY_RANGE}) % {_STATE_BUCKETS}")
        self.recent = KeyedTable(
            folder / "recent",
            f"unit_id bigint, window {window_type}",
            ["unit_id"],
            bucket=bucket,
        )
        self.scores = KeyedTable(folder / "scores", _SCORE_SCHEMA, ["unit_id"])

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        with cached(
            parse_data_lines(repartition_for_decoding(batch_df, "datagram_id")).select(
                *ROW_KEY, "datagram_id", "readings"
            )
        ) as lines_df:
            combined_df = lines_df.unionByName(
                self.recent.look_up(lines_df).select("unit_id", F.inline("window"))
            )
            windows_df = (
                select_last_rows(keep_latest(combined_df, ROW_KEY, ["datagram_id"]))
                .groupBy("unit_id")
                .agg(
                    F.collect_list(F.struct("cycle", "datagram_id", "readings")).alias(
                        "window"
                    )
                )
            )
            telemetry_df = unpack_readings(
                self.recent.merge(windows_df, load_id).select(
                    "unit_id", F.inline("window")
                )
            )
        scored_df = score_units(
            build_last_windows(telemetry_df, self.scaler),
            self.classifier,
            self.regressor,
        )
        self.scores.merge(scored_df.withColumnRenamed("cycle", "last_cycle"), load_id)
