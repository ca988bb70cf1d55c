"""Streaming jobs that serve digit models on a request stream and retrain them on the served requests."""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshet.execution import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    repartition_for_decoding,
    union_all,
)
from freshet.functions.payloads import build_completion_payload, build_response_payload
from freshet.jobs.images import ImageTrainer
from freshet.jobs.request_archive import get_request_archive
from freshet.models.dense import DenseModel, predict_class, classify_with_versions
from freshet.operators.messages import (
    BATCH_SIZE,
    DIGIT_TOPICS,
    INITIAL_VERSION,
    Topics,
    checkpoint_message_metadata,
    get_valid_announcements,
    with_active_version,
    assign_batches_by_count,
)
from freshet.sources.locations import StoragePath
from freshet.sources.tables import AppendTable
from freshet.sources.topics import (
    MessageBus,
    MessageLog,
    to_outgoing_messages,
    build_single_message,
)
from freshet.streaming.job import (
    ROWS_PER_RANGE,
    BatchAssigner,
    JsonStateStore,
    in_range,
)
from freshet.streaming.messages import (
    MessageJob,
    TrainingImageStore,
    build_retrain_messages,
)

RETRAIN_TRIALS = 2


class ModelProvider(Protocol):
    """Provides the versions of one digit model that a serving job can switch between."""

    def versions(self) -> DataFrame:
        """Return the ``model_version`` numbers currently available to load."""

    def classify(
        self, requests_df: DataFrame, used_versions_df: DataFrame
    ) -> DataFrame:
        """Add a ``prediction`` column by scoring each request's ``data`` with its ``model_version``."""


class ImportedModelProvider:
    """Provides versions from a weights table. ``read_versions`` is called every micro-batch to pick up new ones."""

    def __init__(self, read_versions: Callable[[], DataFrame]):
        self._read_versions = read_versions

    def versions(self) -> DataFrame:
        return self._read_versions().select("model_version")

    def classify(
        self, requests_df: DataFrame, used_versions_df: DataFrame
    ) -> DataFrame:
        weights_df = self._read_versions().join(
            used_versions_df, "model_version", "left_semi"
        )
        return classify_with_versions(requests_df, F.col("data"), weights_df)


class TrainedModelProvider:
    """Provides the versions published by a trainer."""

    def __init__(self, trainer: ImageTrainer):
        self._trainer = trainer

    def versions(self) -> DataFrame:
        spark = self._trainer.registry.location.spark
        latest_version = self._trainer.version().number
        return spark.range(1, latest_version + 1, numPartitions=1).selectExpr(
            "int(id) as model_version"
        )

    def classify(
        self, requests_df: DataFrame, used_versions_df: DataFrame
    ) -> DataFrame:
        empty_df = requests_df.limit(0).withColumn(
            "prediction", F.lit(None).cast("int")
        )
        prediction_dfs = [
            self._trainer.predict(
                requests_df.filter(F.col("model_version") == version), version
            ).select(*empty_df.columns)
            for (version,) in used_versions_df.collect()
        ]
        return union_all([empty_df, *prediction_dfs])


def _build_responses(served_df: DataFrame) -> DataFrame:
    return to_outgoing_messages(
        served_df,
        "message_id",
        build_response_payload(F.col("request_id"), F.col("prediction")),
    )


class RequestScoringJob(MessageJob):
    """Scores valid requests with a fixed model, appends the predictions to ``served`` and publishes the responses."""

    def __init__(
        self,
        folder: StoragePath,
        model: DenseModel,
        bus: MessageBus,
        topics: Topics = DIGIT_TOPICS,
    ):
        super().__init__(folder, topics)
        self.model, self.bus = model, bus
        schema = (
            "message_id bigint, request_id string, model_version int, prediction int"
        )
        self.served = AppendTable(folder / "served", schema)

    def handle(self, decoded_df: DataFrame, load_id: str) -> None:
        version = F.lit(self.model.version)
        prediction = predict_class([self.model], version, F.col("data"))["prediction"]
        scored_df = decoded_df.filter("is_request").withColumns(
            {"model_version": version, "prediction": prediction}
        )
        self.bus.publish(
            self.topics.data,
            _build_responses(self.served.append(scored_df, load_id)),
            load_id,
        )


class ImageServingJob(MessageJob):
    """Scores each request with the model version last announced before it, and stores the request for training.

    Requests are also archived in numbered batches, and each full batch publishes a retrain message.
    """

    def __init__(
        self,
        folder: StoragePath,
        model_provider: ModelProvider,
        image_store: TrainingImageStore,
        bus: MessageBus,
        batch_size: int = BATCH_SIZE,
        topics: Topics = DIGIT_TOPICS,
    ):
        super().__init__(folder, topics)
        self.models = model_provider
        self.images = image_store
        self.bus = bus
        self.archive = get_request_archive(folder / "archive")
        self.served = AppendTable(
            folder / "served",
            "message_id bigint, request_id string, label int, model_version int, prediction int, batch_id bigint, "
            "closes_batch boolean",
        )
        self._counter = BatchAssigner(folder / "counter", batch_size)
        self._active_version = JsonStateStore(
            folder / "active_version", INITIAL_VERSION
        )

    def n_waiting(self) -> int:
        """Return the number of requests in the current incomplete batch."""
        return self._counter.n_waiting()

    def handle(self, decoded_df: DataFrame, load_id: str) -> None:
        valid_df = decoded_df.filter("is_request").select(
            "message_id", "request_id", "data", "label"
        )
        requests_df = self._counter.assign(valid_df, ["message_id"], load_id)

        def serve_requests() -> None:
            version_ranges_df = checkpoint(
                self._version_stretches(requests_df, decoded_df, load_id)
            )
            in_version_range = F.col("message_id").between(
                F.col("first_id"), F.col("last_id")
            )
            versioned_df = requests_df.join(
                broadcast_if_small(version_ranges_df), "batch_id"
            ).filter(in_version_range)
            used_versions_df = version_ranges_df.select("model_version").distinct()
            served_df = self.served.append(
                self.models.classify(versioned_df, used_versions_df), load_id
            )
            self.bus.publish(self.topics.data, _build_responses(served_df), load_id)

        def store_for_training() -> None:
            self.images.add(requests_df, load_id)
            self.bus.publish(
                self.topics.control, build_retrain_messages(requests_df), load_id
            )

        run_concurrently(
            self.spark,
            [
                serve_requests,
                store_for_training,
                lambda: self.archive.append(requests_df, load_id),
            ],
        )

    def _version_stretches(
        self, requests_df: DataFrame, decoded_df: DataFrame, load_id: str
    ) -> DataFrame:
        """Return the model version for each message id range, splitting batches at announcements.

        Resolving versions on id ranges avoids shuffling the pixel data.
        """
        known_versions_df = self.models.versions()
        previous_version = self._active_version.get(before=load_id)
        announced_version = (
            get_valid_announcements(decoded_df, known_versions_df)
            .agg(F.max_by("model_version", "message_id"))
            .first()[0]
        )
        self._active_version.set(
            previous_version if announced_version is None else announced_version,
            load_id,
        )
        events_df = requests_df.selectExpr(
            "message_id", "batch_id", "true as is_request"
        ).unionByName(
            decoded_df.select("message_id", "model_version", "is_announcement"),
            allowMissingColumns=True,
        )
        return (
            with_active_version(
                events_df, known_versions_df, ["batch_id"], previous_version
            )
            .groupBy("batch_id", "announced_by", "model_version")
            .agg(
                F.min("message_id").alias("first_id"),
                F.max("message_id").alias("last_id"),
            )
        )


class ImageRetrainingJob(MessageJob):
    """On a retrain message, tunes a model on all images stored before it, publishes it and announces the version.

    Retrain messages in the same micro-batch share one hyperparameter search, run for the latest of them. Any requests
    in the micro-batch are stored first.
    """

    def __init__(
        self,
        folder: StoragePath,
        trainer: ImageTrainer,
        image_store: TrainingImageStore,
        bus: MessageBus,
        n_trials: int = RETRAIN_TRIALS,
        topics: Topics = DIGIT_TOPICS,
    ):
        super().__init__(folder, topics)
        self.trainer = trainer
        self.images = image_store
        self.bus = bus
        self.n_trials = n_trials

    def handle(self, decoded_df: DataFrame, load_id: str) -> None:
        self.images.add(decoded_df.filter("is_request"), load_id)
        trigger_id = decoded_df.filter("is_retrain").agg(F.max("message_id")).first()[0]
        if trigger_id is None:
            return
        tag = f"retrain-{trigger_id}"
        if not self.trainer.published(tag):
            self.trainer.tune(
                self.images.read(trigger_id),
                TrainingImageStore.ORDER,
                self.n_trials,
                seed=trigger_id,
                tag=tag,
            )
        payload = build_completion_payload(
            model_version=F.lit(self.trainer.published(tag).number)
        )
        self.bus.publish(
            self.topics.control,
            build_single_message(self.spark, trigger_id, payload),
            tag,
        )


class ImageFeedbackLoop:
    """Connects the serving and retraining jobs through a control topic and a shared training image store.

    Full batches trigger retraining, and each new model serves the requests that arrive after it.
    """

    def __init__(
        self,
        folder: StoragePath,
        model_name: str,
        batch_size: int = BATCH_SIZE,
        topics: Topics = DIGIT_TOPICS,
    ):
        self.topics, self.batch_size = topics, batch_size
        self._replayed = JsonStateStore(folder / "replayed", [None])
        self.bus = MessageLog(folder / "topics")
        self.images = TrainingImageStore(folder / "training_images")
        self.trainer = ImageTrainer(folder, model_name)
        model_provider = TrainedModelProvider(self.trainer)
        self.serving = ImageServingJob(
            folder / "serving",
            model_provider,
            self.images,
            self.bus,
            batch_size,
            topics,
        )
        self.retraining = ImageRetrainingJob(
            folder / "retraining", self.trainer, self.images, self.bus, topics=topics
        )

    def bootstrap(self, initial_images_df: DataFrame) -> None:
        """Store the initial images, then train and publish version 1 on them. Idempotent."""
        self.images.start_from(initial_images_df)
        if not self.trainer.published("bootstrap"):
            self.trainer.train(
                self.images.read(), TrainingImageStore.ORDER, tag="bootstrap"
            )

    def start(self, messages_df: DataFrame) -> list[StreamingQuery]:
        """Start the serving and retraining queries, which run until stopped."""
        return [
            self.serving.start(self._serving_input(messages_df)),
            self.retraining.start(self._control()),
        ]

    def drain(self, messages_df: DataFrame) -> None:
        """Serve all available requests, then retrain if a batch is complete."""
        self.serving.drain(self._serving_input(messages_df))
        self.retraining.drain(self._control())

    def catch_up(self, log_df: DataFrame, n_retrainings: int) -> None:
        """Replay the unprocessed part of a stored message log, retraining at evenly spaced batch boundaries.

        Each model serves the requests up to the next retraining, and the last model serves the incomplete batch. If
        ``n_retrainings`` is at least the number of batches, every batch triggers a retraining, as in a live service
        with no backlog.
        """
        messages_df = log_df.filter(F.col("topic") == self.topics.data)
        self._serve_planned(messages_df)
        last_id = self._replayed.get()[-1]
        unprocessed_df = (
            messages_df
            if last_id is None
            else messages_df.filter(F.col("message_id") > last_id)
        )
        if boundary_ids := self._stops(unprocessed_df, n_retrainings):
            self._replayed.set([last_id, *boundary_ids], f"to-{boundary_ids[-1]}")
            self._serve_planned(messages_df)

    def _stops(self, messages_df: DataFrame, n_retrainings: int) -> list[int]:
        """Return the last message id of each replay chunk. Very long logs get extra chunks to bound the chunk size."""
        metadata_df = checkpoint_message_metadata(
            repartition_for_decoding(messages_df, "message_id"), self.topics
        )
        n_pending = self.serving.n_waiting()
        requests_df = metadata_df.filter("is_request").select("message_id")
        batched_df, n_requests = assign_batches_by_count(
            requests_df, ["message_id"], self.batch_size, n_pending
        )
        n_batches = (n_pending + n_requests) // self.batch_size
        n_chunks = min(
            max(n_retrainings, math.ceil(n_requests / ROWS_PER_RANGE)), n_batches
        )
        boundary_batch_ids = [
            (i + 1) * n_batches // n_chunks - 1 for i in range(n_chunks)
        ]
        boundaries_df = batched_df.filter(
            F.col("closes_batch") & F.col("batch_id").isin(boundary_batch_ids)
        ).select("message_id")
        return sorted(
            {
                message_id
                for (message_id,) in boundaries_df.union(
                    metadata_df.agg(F.max("message_id"))
                )
                .dropna()
                .collect()
            }
        )

    def _serve_planned(self, messages_df: DataFrame) -> None:
        for after_id, up_to_id in pairwise(self._replayed.get()):
            # An announcement has the id of the request that triggered it, which is the last id of the previous chunk.
            announcements_df = self.bus.read(self.topics.control).filter(
                F.col("message_id") == after_id
            )
            chunk_df = messages_df.filter(
                in_range("message_id", after_id, up_to_id)
            ).unionByName(announcements_df)
            self.serving.process_once(chunk_df, str(up_to_id))
            self.retraining.drain(self._control())

    def _control(self) -> DataFrame:
        return self.bus.subscribe([self.topics.control])

    def _serving_input(self, messages_df: DataFrame) -> DataFrame:
        """Union the data messages with this loop's own control stream.

        External control messages are excluded because they refer to model versions that this loop does not have.
        """
        return messages_df.filter(F.col("topic") == self.topics.data).unionByName(
            self._control()
        )
