"""Continuous training for telemetry models: ingest the feed, retrain when a burst ends, evaluate published versions.

The stages are separate streaming queries that communicate only through tables. Ingestion therefore continues during
training, and each stage can be stopped and restarted independently.
"""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshet.execution import run_concurrently
from freshet.functions.payloads import build_completion_payload
from freshet.jobs.sequence_training import SequenceTrainer
from freshet.models.holdout import Learner, TooFewSamplesError
from freshet.operators.feed import IDLE_GAP
from freshet.operators.ordering import keep_latest
from freshet.operators.units import ROW_KEY, select_first_units, select_latest_units
from freshet.sources.locations import DirectoryVersion, StoragePath
from freshet.sources.tables import LOAD_NUMBER_COL
from freshet.sources.telemetry import pack_readings, unpack_readings
from freshet.sources.topics import MessageBus, MessageLog, build_single_message
from freshet.streaming.bursts import BurstTracker
from freshet.streaming.evaluation import TrainedModelEvaluationJob
from freshet.streaming.feed import FeedIngestionJob
from freshet.streaming.job import JsonStateStore, StreamJob

logger = logging.getLogger(__name__)

ANNOUNCEMENT_TOPIC = "telemetry_models"


class FeedIngestion(BurstTracker):
    """Ingests the feed and tracks its bursts.

    Lines are written first, so a burst is never visible before its lines. They use the bursts table's load number.
    """

    def __init__(self, folder: StoragePath, gap: timedelta = IDLE_GAP):
        super().__init__(folder, gap)
        self.landing = FeedIngestionJob(folder)

    def add_datagrams(self, batch_df: DataFrame, load: str) -> None:
        self.landing.process(batch_df, f"load-{self.bursts.load_number(load)}")
        super().add_datagrams(batch_df, load)

    def lines(self, first_load: int, last_load: int) -> DataFrame:
        """Return the data lines for an inclusive range of bursts table loads, with a ``load_no`` column."""
        lines_df = self.landing.lines.read(
            f"load-{load_no}" for load_no in range(first_load, last_load + 1)
        )
        load_no_col = (
            F.regexp_extract("_metadata.file_path", r"/load-(\d+)/[^/]+$", 1)
            if lines_df.inputFiles()
            else F.lit(0)
        )
        return lines_df.withColumn(LOAD_NUMBER_COL, load_no_col.cast("long"))


class RollingRetraining(StreamJob):
    """Retrains on the ``n_units`` largest unit ids when bursts close. One training run covers all pending bursts.

    Open bursts are excluded, because a unit's latest row would be mistaken for its failure. Once the training set has
    ``n_units`` units its minimum id never decreases, so loads that contain only lower ids are not read again.
    """

    def __init__(
        self,
        folder: StoragePath,
        trainer: SequenceTrainer,
        n_units: int,
        stored_telemetry: DataFrame,
        ingestion: FeedIngestion,
        bus: MessageBus,
    ):
        super().__init__(folder)
        self.trainer = trainer
        self.n_units = n_units
        self.stored_telemetry = stored_telemetry
        self.ingestion, self.bus = ingestion, bus
        self._first_load = JsonStateStore(folder / "first_load", 1)

    def bootstrap(self) -> None:
        """Publish version 1 from the smallest unit ids of the stored telemetry. This is idempotent."""
        self._announce(self.trainer.bootstrap(self.stored_telemetry, self.n_units))

    def closed_bursts(self) -> DataFrame:
        """Return the stream of closed bursts that this job consumes."""
        return self.ingestion.bursts.follow().filter("is_closed")

    def process(self, batch_df: DataFrame, load: str) -> None:
        as_of_load = batch_df.agg(F.max(LOAD_NUMBER_COL)).first()[0]
        if as_of_load is None:
            return
        tag = f"bursts-{as_of_load}"
        try:
            version = self.trainer.published(tag) or self.trainer.train_on_snapshot(
                self._training_set(as_of_load), tag
            )
        except TooFewSamplesError as error:
            # Raising would block the stream permanently, because a restart replays the same bursts.
            logger.warning("%s stays as it is: %s", self.trainer.model_name, error)
        else:
            self._announce(version)

    def _training_set(self, as_of_load: int) -> DataFrame:
        initial_df = pack_readings(
            select_first_units(self.stored_telemetry, self.n_units)
        )
        previous_stats = self.trainer.training_data()
        has_enough_units = previous_stats.get("n_units", 0) >= self.n_units
        unit_filter = (
            F.col("unit_id") >= previous_stats["lowest_unit"]
            if has_enough_units
            else F.lit(True)
        )
        lines_df = self.ingestion.lines(self._first_load.get(), as_of_load).filter(
            unit_filter
        )
        self._first_load.set(
            lines_df.agg(F.min(LOAD_NUMBER_COL)).first()[0] or as_of_load,
            f"bursts-{as_of_load}",
        )

        ingested_df = self.ingestion.in_closed_bursts(lines_df, as_of_load).select(
            *initial_df.columns, "datagram_id"
        )
        history_df = ingested_df.unionByName(
            initial_df.filter(unit_filter), allowMissingColumns=True
        )
        return unpack_readings(
            keep_latest(
                select_latest_units(history_df, self.n_units), ROW_KEY, ["datagram_id"]
            )
        )

    def _announce(self, version: DirectoryVersion) -> None:
        model_name = self.trainer.model_name
        payload = build_completion_payload(
            model_name=F.lit(model_name), model_version=F.lit(version.number)
        )
        message_df = build_single_message(self.spark, version.number, payload)
        self.bus.publish(
            ANNOUNCEMENT_TOPIC, message_df, f"{model_name}-{version.number}"
        )


class TelemetryLoop:
    """Orchestrates a shared ingestion stage, plus a retraining stage and an optional evaluation stage per model."""

    def __init__(
        self,
        folder: StoragePath,
        stored_telemetry: DataFrame,
        gap: timedelta = IDLE_GAP,
        bus: MessageBus | None = None,
    ):
        self.folder = folder
        self.stored_telemetry = stored_telemetry
        self.bus = bus or MessageLog(folder / "topics")
        self.ingestion = FeedIngestion(folder / "ingestion", gap)
        self.retrainings: list[RollingRetraining] = []
        self.evaluations: list[TrainedModelEvaluationJob] = []

    def add_model(
        self, learner: Learner, model_name: str, n_units: int
    ) -> SequenceTrainer:
        """Add a model to retrain on the latest ``n_units`` units. Use the returned trainer to load its versions."""
        trainer = SequenceTrainer(learner, self.folder, model_name)
        folder = self.folder / "retraining" / model_name
        self.retrainings.append(
            RollingRetraining(
                folder,
                trainer,
                n_units,
                self.stored_telemetry,
                self.ingestion,
                self.bus,
            )
        )
        return trainer

    def add_evaluation(
        self,
        trainer: SequenceTrainer,
        test_telemetry_df: DataFrame,
        ground_truth_df: DataFrame,
    ) -> TrainedModelEvaluationJob:
        """Add a stage that evaluates every version of a previously added model."""
        folder = self.folder / "evaluation" / trainer.model_name
        self.evaluations.append(
            TrainedModelEvaluationJob(
                folder, trainer, test_telemetry_df, ground_truth_df
            )
        )
        return self.evaluations[-1]

    def start(
        self, feed_df: DataFrame, idle_timeout: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Run all stages on a live feed until their queries are stopped.

        Retraining is also triggered when no data has arrived for ``idle_timeout``, which defaults to the idle gap.
        Use a longer timeout if the feed is delivered in batches that are further apart than that.
        """
        self.ingestion.quiet_period = idle_timeout or self.ingestion.gap
        queries = [self.ingestion.start(feed_df)]
        run_concurrently(self.folder.spark, [job.bootstrap for job in self.retrainings])
        queries += [job.start(job.closed_bursts()) for job in self.retrainings]
        return queries + [
            job.start(job.published_versions()) for job in self.evaluations
        ]

    def drain(self, feed_df: DataFrame, input_ended: bool = True) -> None:
        """Run all stages on the available data. Unless ``input_ended``, open bursts are deferred to the next run."""

        def ingest() -> None:
            self.ingestion.drain(feed_df)
            if input_ended:
                self.ingestion.close_open_bursts()

        spark = self.folder.spark
        run_concurrently(spark, [ingest, *(job.bootstrap for job in self.retrainings)])
        run_concurrently(
            spark, [partial(job.drain, job.closed_bursts()) for job in self.retrainings]
        )
        run_concurrently(
            spark,
            [partial(job.drain, job.published_versions()) for job in self.evaluations],
        )
