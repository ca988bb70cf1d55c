"""Jobs that decode, store, count and match the messages of the image-scoring service."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet import schemas
from freshet.execution import (
    cached,
    run_concurrently,
    repartition_by_max_rows,
    repartition_for_decoding,
)
from freshet.functions.payloads import build_retrain_payload
from freshet.functions.times import timestamp_literal, to_micros
from freshet.operators.messages import (
    BATCH_SIZE,
    DIGIT_TOPICS,
    MAX_RESPONSE_DELAY,
    MESSAGE_FIELDS,
    Topics,
    decode_messages,
    join_requests_to_responses,
)
from freshet.sources.locations import StoragePath
from freshet.sources.tables import AppendTable
from freshet.sources.topics import MessageBus, assign_message_ids, to_outgoing_messages
from freshet.streaming.job import BatchAssigner, JsonStateStore, StreamJob

# About 70 MB per task after decoding, if every message contains an image.
MESSAGES_PER_TASK = 10_000


class MessageJob(StreamJob):
    """Decodes each micro-batch once, and writes malformed messages and invalid requests to ``rejects``."""

    unused_columns: tuple[str, ...] = ()

    def __init__(self, folder: StoragePath, topics: Topics = DIGIT_TOPICS):
        super().__init__(folder)
        self.topics = topics
        self.rejects = AppendTable(
            folder / "rejects", f"{schemas.MESSAGES_SCHEMA}, reason string"
        )
        self._next_id = JsonStateStore(folder / "next_id", 0)

    @abstractmethod
    def handle(self, decoded_df: DataFrame, load: str) -> None:
        """Process the decoded messages of one micro-batch."""

    def process(self, batch_df: DataFrame, load: str) -> None:
        is_rejected = F.col("reason").isNotNull()
        with_ids_df = (
            repartition_for_decoding(batch_df, "message_id")
            if "message_id" in batch_df.columns
            else self._with_ids(batch_df, load)
        )
        if "data" not in self.unused_columns:
            with_ids_df = repartition_by_max_rows(
                with_ids_df, ["message_id"], MESSAGES_PER_TASK
            )
        messages_df = decode_messages(with_ids_df, self.topics).drop(
            *self.unused_columns
        )
        with cached(
            messages_df.withColumn("payload", F.when(is_rejected, F.col("payload")))
        ) as decoded_df:
            self.rejects.append(decoded_df.filter(is_rejected), load)
            self.handle(decoded_df, load)

    def _with_ids(self, kafka_df: DataFrame, load: str) -> DataFrame:
        first_id = self._next_id.get(before=load)
        messages_df, message_count = assign_message_ids(kafka_df, first_id)
        self._next_id.set(first_id + message_count, load)
        return messages_df


class MessageDecodingJob(MessageJob):
    """Appends every JSON object on the subscribed topics to ``messages``, with one typed column per known key."""

    def __init__(self, folder: StoragePath, topics: Topics = DIGIT_TOPICS):
        super().__init__(folder, topics)
        schema = f"message_id bigint, topic string, {schemas.to_ddl(MESSAGE_FIELDS)}"
        self.messages = AppendTable(folder / "messages", schema)

    def handle(self, decoded_df: DataFrame, load: str) -> None:
        self.messages.append(decoded_df.filter("is_object"), load)


class TrainingImageStore:
    """Stores the training images for digit models: an initial dataset plus every labelled request."""

    ORDER = ("origin", "source_id")

    def __init__(self, folder: StoragePath):
        self._table = AppendTable(
            folder, "origin string, source_id bigint, data array<float>, label int"
        )

    def start_from(self, initial_images_df: DataFrame) -> None:
        images_df = initial_images_df.selectExpr(
            "'initial' as origin", "sample_id as source_id", "data", "label"
        )
        self._table.append(images_df, "initial")

    def add(self, requests_df: DataFrame, load: str) -> None:
        self._table.append(
            requests_df.selectExpr(
                "'request' as origin", "message_id as source_id", "data", "label"
            ),
            load,
        )

    def read(self, max_message_id: int | None = None) -> DataFrame:
        """Return the initial images and all requests, optionally only those up to ``max_message_id`` inclusive."""
        images_df = self._table.read()
        if max_message_id is None:
            return images_df
        return images_df.filter(
            (F.col("origin") == "initial") | (F.col("source_id") <= max_message_id)
        )


class RequestCollectionJob(MessageJob):
    """Adds every valid request to the training images."""

    def __init__(
        self,
        folder: StoragePath,
        image_store: TrainingImageStore,
        topics: Topics = DIGIT_TOPICS,
    ):
        super().__init__(folder, topics)
        self.images = image_store

    def handle(self, decoded_df: DataFrame, load: str) -> None:
        self.images.add(decoded_df.filter("is_request"), load)


def build_retrain_messages(batched_requests_df: DataFrame) -> DataFrame:
    """Build one retrain message for each newly completed batch."""
    return to_outgoing_messages(
        batched_requests_df.filter("closes_batch"),
        "message_id",
        build_retrain_payload(batch_id=F.col("batch_id")),
    )


class RetrainTriggerJob(MessageJob):
    """Counts valid requests, and publishes a retrain message to the control topic for each completed batch."""

    unused_columns = ("data",)

    def __init__(
        self,
        folder: StoragePath,
        bus: MessageBus,
        batch_size: int = BATCH_SIZE,
        topics: Topics = DIGIT_TOPICS,
    ):
        super().__init__(folder, topics)
        self.bus = bus
        self._counter = BatchAssigner(folder / "counter", batch_size)
        self._tallies = AppendTable(
            folder / "tallies",
            "batch_id bigint, n_requests bigint, last_message_id bigint",
        )

    def handle(self, decoded_df: DataFrame, load: str) -> None:
        requests_df = self._counter.assign(
            decoded_df.filter("is_request").select("message_id"), ["message_id"], load
        )
        batch_stats_df = requests_df.groupBy("batch_id").agg(
            F.count("*").alias("n_requests"),
            F.max("message_id").alias("last_message_id"),
        )
        self._tallies.append(batch_stats_df, load)
        self.bus.publish(self.topics.control, build_retrain_messages(requests_df), load)

    def batches(self) -> DataFrame:
        """Return the request count and last message id of every batch, including the incomplete one."""
        agg_exprs = F.sum("n_requests").alias("n_requests"), F.max(
            "last_message_id"
        ).alias("last_message_id")
        return self._tallies.read().groupBy("batch_id").agg(*agg_exprs)


class PredictionMatchingJob(MessageJob):
    """Joins each request to the responses that follow it within ``max_delay``, and appends the result to ``pairs``.

    Both sides of the join are stored in tables instead of watermarked state, so arbitrarily late messages still match.
    Each micro-batch reads back only the time range that can contain matches.
    """

    unused_columns = ("data",)

    def __init__(
        self,
        folder: StoragePath,
        max_delay: timedelta = MAX_RESPONSE_DELAY,
        topics: Topics = DIGIT_TOPICS,
    ):
        super().__init__(folder, topics)
        self.max_delay = max_delay
        base_schema = (
            "load string, message_id bigint, request_id string, sent_at timestamp"
        )
        self._requests = AppendTable(folder / "requests", f"{base_schema}, label int")
        self._answers = AppendTable(
            folder / "answers", f"{base_schema}, prediction int"
        )
        self.pairs = AppendTable(
            folder / "pairs",
            "request_message_id bigint, answer_message_id bigint, request_id string, label int, prediction int, "
            "delay_us bigint",
        )

    def handle(self, decoded_df: DataFrame, load: str) -> None:
        with_load_df = decoded_df.withColumn("load", F.lit(load))
        sent_at_us = F.unix_micros("sent_at")
        max_delay_us = to_micros(self.max_delay)
        tasks = (
            lambda: self._requests.append(with_load_df.filter("is_request"), load),
            lambda: self._answers.append(with_load_df.filter("is_answer"), load),
            decoded_df.agg(
                F.min(sent_at_us) - max_delay_us, F.max(sent_at_us) + max_delay_us
            ).first,
        )
        new_requests_df, new_responses_df, (start_us, end_us) = run_concurrently(
            self.spark, tasks
        )
        in_time_range = F.col("sent_at").between(
            timestamp_literal(start_us), timestamp_literal(end_us)
        )

        # Emit each pair only in the micro-batch where its second message arrives, to avoid duplicates.
        new_request_pairs_df = join_requests_to_responses(
            new_requests_df, self._answers.read().filter(in_time_range), self.max_delay
        )
        old_requests_df = self._requests.read().filter(
            in_time_range & (F.col("load") != load)
        )
        self.pairs.append(
            new_request_pairs_df.union(
                join_requests_to_responses(
                    old_requests_df, new_responses_df, self.max_delay
                )
            ),
            load,
        )
