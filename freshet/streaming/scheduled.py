"""Rolling retraining for a feed processed by scheduled batch runs instead of a continuous stream."""

import logging
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet import schemas
from freshet.execution import broadcast_if_small, checkpoint, run_concurrently
from freshet.functions.times import timestamp_literal, to_micros
from freshet.jobs.sequence_training import SequenceTrainer
from freshet.models.holdout import Learner, TooFewSamplesError
from freshet.operators.units import ROW_KEY, select_first_units, select_latest_units
from freshet.sources.locations import DirectoryVersion, VersionedDirectory, StoragePath
from freshet.sources.tables import AppendTable
from freshet.sources.telemetry import (
    find_malformed_lines,
    parse_data_lines,
    unpack_readings,
)
from freshet.streaming.feed import HistoryUpsertJob
from freshet.streaming.job import JsonStateStore

logger = logging.getLogger(__name__)

_WEEK = timedelta(weeks=1)
# Offset from the Unix epoch (a Thursday) to the first Monday.
_FIRST_MONDAY_OFFSET = timedelta(days=4)


class ScheduledRetraining:
    """Upserts each run's new datagrams into a history table and retrains on its ``n_units`` largest unit ids.

    All state shared between runs is stored in ``folder``. Each run stages its input first, so the next run can resume
    it after a failure. A run with no new data lines does not publish a model.
    """

    def __init__(
        self, folder: StoragePath, learner: Learner, model_name: str, n_units: int
    ):
        self.trainer = SequenceTrainer(learner, folder, model_name)
        self.n_units = n_units
        self.folder = folder / "schedule" / model_name
        self.feed = HistoryUpsertJob(self.folder)
        self._intakes = VersionedDirectory(self.folder / "intakes")
        self._finished = VersionedDirectory(self.folder / "finished")

    def bootstrap(self, telemetry_df: DataFrame) -> None:
        """Seed the history and publish version 1 from the smallest unit ids, unless a version already exists."""
        if not self.trainer.registry.n_versions(self.trainer.model_name):
            self.feed.start_from(select_first_units(telemetry_df, self.n_units))
            self.trainer.bootstrap(telemetry_df, self.n_units)

    def run(self, feed_df: DataFrame) -> None:
        """Process the datagrams whose ids no earlier run has ingested, regardless of arrival order."""
        self._finish(self._intakes.latest())
        new_df = checkpoint(self._untaken(feed_df))
        if not new_df.isEmpty():
            self._finish(
                self._intakes.add(
                    lambda staged_batch: new_df.write.parquet(
                        staged_batch.location.path
                    )
                )
            )

    def after_merge(
        self, lines_df: DataFrame, history_df: DataFrame, run_no: int
    ) -> None:
        """Retrain after ``lines_df`` has been merged into ``history_df``. This hook may be called again on retry."""
        try:
            self.trainer.train_on_snapshot(
                select_latest_units(history_df, self.n_units), f"run-{run_no}"
            )
        except TooFewSamplesError as error:
            logger.warning("%s stays as it is: %s", self.trainer.model_name, error)

    def _untaken(self, feed_df: DataFrame) -> DataFrame:
        """Return datagrams not yet ingested. Ids are compared first to skip reading payloads before the first new id."""
        ingested_ids_df = (
            AppendTable(self._intakes.location, schemas.FEED_SCHEMA)
            .read()
            .select("datagram_id")
        )
        (min_new_id,) = (
            feed_df.join(ingested_ids_df, "datagram_id", "left_anti")
            .agg(F.min("datagram_id"))
            .first()
        )
        return feed_df.filter(F.col("datagram_id") >= min_new_id).join(
            ingested_ids_df, "datagram_id", "left_anti"
        )

    def _finish(self, staged_batch: DirectoryVersion | None) -> None:
        if staged_batch:
            self._finished.add(lambda _: self._merge(staged_batch), staged_batch.name)

    def _merge(self, staged_batch: DirectoryVersion) -> None:
        datagrams_df = AppendTable(staged_batch.location, schemas.FEED_SCHEMA).read()
        history = self.feed.history
        self.feed.rejects.append(find_malformed_lines(datagrams_df), staged_batch.name)
        if not parse_data_lines(datagrams_df).isEmpty():
            lines_df = history.merge(parse_data_lines(datagrams_df), staged_batch.name)
            self.after_merge(
                lines_df,
                unpack_readings(history.read()),
                history.load_number(staged_batch.name),
            )


class ScheduledScoring(ScheduledRetraining):
    """Also scores each run's rows with the production regressor from before retraining, and appends to ``scores``."""

    def __init__(
        self, folder: StoragePath, learner: Learner, model_name: str, n_units: int
    ):
        super().__init__(folder, learner, model_name, n_units)
        self.scores = AppendTable(
            self.folder / "scores",
            "run_no int, unit_id bigint, cycle bigint, rul bigint, model_version int, n_windows bigint, "
            "predicted_rul double",
        )
        self._scoring_version = JsonStateStore(self.folder / "scoring_version", None)

    def after_merge(
        self, lines_df: DataFrame, history_df: DataFrame, run_no: int
    ) -> None:
        # Pin the model version on the first attempt, so a retry does not score with the version this run trained.
        self._scoring_version.set(self.trainer.version().number, f"run-{run_no}")
        retrain = super().after_merge
        tasks = (
            lambda: self._score(lines_df, history_df, run_no),
            lambda: retrain(lines_df, history_df, run_no),
        )
        run_concurrently(self.folder.spark, tasks)

    def _score(self, lines_df: DataFrame, history_df: DataFrame, run_no: int) -> None:
        version = self._scoring_version.get()
        unit_ids_df = checkpoint(lines_df.select("unit_id").distinct())
        unit_history_df = checkpoint(
            history_df.join(broadcast_if_small(unit_ids_df), "unit_id", "left_semi")
        )
        scored_df = (
            self.trainer.load(version)
            .predict_all_windows(unit_history_df)
            .join(lines_df, ROW_KEY, "left_semi")
        )
        n_windows = F.lit(self.trainer.training_data(version)["n_samples"]).cast("long")
        metadata_cols = {
            "run_no": F.lit(run_no),
            "model_version": F.lit(version),
            "n_windows": n_windows,
        }
        self.scores.append(scored_df.withColumns(metadata_cols), f"run-{run_no}")


def split_by_week(feed_df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per ``sent_at`` week (starting Monday, UTC) in order, to backfill missed runs."""
    sent_at_us = F.unix_micros("sent_at")
    week_start = sent_at_us - F.pmod(
        sent_at_us - to_micros(_FIRST_MONDAY_OFFSET), F.lit(to_micros(_WEEK))
    )
    for (start_us,) in sorted(feed_df.select(week_start).distinct().collect()):
        yield feed_df.filter(
            F.col("sent_at").between(
                timestamp_literal(start_us),
                timestamp_literal(start_us + to_micros(_WEEK) - 1),
            )
        )
