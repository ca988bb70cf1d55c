"""Streaming jobs for new census records, which arrive as JSON lines."""

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.execution import run_concurrently, repartition_for_decoding
from freshet.functions.payloads import (
    build_completion_payload,
    build_response_payload,
    build_retrain_payload,
    deterministic_request_id,
)
from freshet.jobs.census import INCOME_BRACKET_COLUMN, append_records, get_labelled_rows
from freshet.jobs.income_training import IncomeTrainer
from freshet.operators.messages import BATCH_SIZE
from freshet.operators.preprocessing import Preprocessor
from freshet.schemas import CENSUS_FIELDS, LINES_SCHEMA, to_ddl
from freshet.sources.json_lines import BatchArchive, parse_records
from freshet.sources.locations import StoragePath
from freshet.sources.tables import AppendTable
from freshet.sources.topics import (
    MessageBus,
    to_outgoing_messages,
    build_single_message,
)
from freshet.streaming.job import BatchAssigner, StreamJob

RESPONSE_TOPIC = "app_messages"
RETRAIN_TOPIC = "retrain_topic"
_REJECT_SCHEMA = f"{LINES_SCHEMA}, reason string"


class RecordEncodingJob(StreamJob):
    """Transforms each record with a fitted preprocessor and appends it to ``encoded``.

    An unseen category does not fail the stream. It gets its column's next code and is counted in ``n_unseen``.
    """

    def __init__(
        self,
        folder: StoragePath,
        preprocessor: Preprocessor,
        fields: Mapping[str, str] = CENSUS_FIELDS,
    ):
        super().__init__(folder)
        self.preprocessor = preprocessor
        numeric_cols = preprocessor.roles.numeric
        vocab_sizes = preprocessor.vocabulary.sizes
        self.fields = {
            name: data_type
            for name, data_type in fields.items()
            if name in numeric_cols or name in vocab_sizes
        }
        feature_types = {
            name: "double" if name in numeric_cols else "int"
            for name in (*self.fields, *vocab_sizes)
        }
        self.encoded = AppendTable(
            folder / "encoded", f"line_id bigint, {to_ddl(feature_types)}, n_unseen int"
        )
        self.rejects = AppendTable(folder / "rejects", _REJECT_SCHEMA)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        records_df, rejects_df = parse_records(
            repartition_for_decoding(batch_df, "line_id"), self.fields
        )
        encoded_df = self.preprocessor.transform(records_df).withColumn(
            "n_unseen", F.size("unseen")
        )
        write_tasks = (
            lambda: self.encoded.append(encoded_df, load_id),
            lambda: self.rejects.append(rejects_df, load_id),
        )
        run_concurrently(self.spark, write_tasks)


class IncomeScoringJob(StreamJob):
    """Scores each record with the latest saved income model, picking up retrained models without a restart."""

    def __init__(
        self,
        folder: StoragePath,
        trainer: IncomeTrainer,
        bus: MessageBus,
        fields: Mapping[str, str] = CENSUS_FIELDS,
    ):
        super().__init__(folder)
        self.trainer = trainer
        self.bus = bus
        self.fields = fields
        self.served = AppendTable(
            folder / "served",
            "line_id bigint, model_id int, probability double, prediction int",
        )
        self.rejects = AppendTable(folder / "rejects", _REJECT_SCHEMA)
        self._load_model = lru_cache(maxsize=1)(trainer.load)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        records_df, rejects_df = parse_records(
            repartition_for_decoding(batch_df, "line_id"), self.fields
        )
        self.rejects.append(rejects_df, load_id)
        model_id = self.trainer.latest_model_id()
        scored_df = (
            self._load_model(model_id)
            .predict(records_df, ["line_id"])
            .withColumn("model_id", F.lit(model_id))
        )
        payload = build_response_payload(
            deterministic_request_id("census", F.col("line_id")),
            F.col("prediction").cast("double"),
        )
        self.bus.publish(
            RESPONSE_TOPIC,
            to_outgoing_messages(
                self.served.append(scored_df, load_id), "line_id", payload
            ),
            load_id,
        )


class IncomeRetrainingJob(StreamJob):
    """Refits the preprocessor and income model each time a batch of labelled records is complete.

    Model ``n`` is trained on the base rows and the first ``n`` batches. Batches that complete in the same micro-batch
    share one training run.
    """

    def __init__(
        self,
        folder: StoragePath,
        base_df: DataFrame,
        bus: MessageBus,
        batch_size: int = BATCH_SIZE,
    ):
        super().__init__(folder)
        self.base, self.bus = base_df, bus
        self.fields = dict(base_df.drop("row_id").dtypes)
        record_schema = f"line_id bigint, {to_ddl(self.fields)}"
        self.trainer = IncomeTrainer(folder)
        self.records = AppendTable(
            folder / "records", f"{record_schema}, batch_id bigint"
        )
        self.archive = BatchArchive(folder / "archive", record_schema)
        self.rejects = AppendTable(folder / "rejects", _REJECT_SCHEMA)
        self.counter = BatchAssigner(folder / "counter", batch_size)

    def bootstrap(self) -> None:
        """Train model 0 on the base rows only. Idempotent."""
        self.trainer.train(get_labelled_rows(self.base), model_id=0)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        records_df, rejects_df = parse_records(
            repartition_for_decoding(batch_df, "line_id"), self.fields
        )
        batched_df = self.counter.assign(
            records_df.filter(F.col(INCOME_BRACKET_COLUMN).isNotNull()),
            ["line_id"],
            load_id,
        )
        batch_ends_df = batched_df.filter("closes_batch").withColumn(
            "model_id", (F.col("batch_id") + 1).cast("int")
        )
        retrain_messages_df = to_outgoing_messages(
            batch_ends_df,
            "line_id",
            build_retrain_payload(
                model_id=F.col("model_id"), batch_id=F.col("batch_id")
            ),
        )
        write_tasks = (
            lambda: self.rejects.append(rejects_df, load_id),
            lambda: self.records.append(batched_df, load_id),
            lambda: self.archive.append(batched_df, load_id),
        )
        run_concurrently(self.spark, write_tasks)

        model_id, last_line_id = batch_ends_df.agg(
            F.max("model_id"), F.max("line_id")
        ).first()
        if model_id is not None:
            self.bus.publish(RETRAIN_TOPIC, retrain_messages_df, load_id)
            self._rebuild(model_id)
            completion_df = build_single_message(
                self.spark,
                last_line_id,
                build_completion_payload(model_id=F.lit(model_id)),
            )
            self.bus.publish(RETRAIN_TOPIC, completion_df, f"model-{model_id}")

    def _rebuild(self, model_id: int) -> None:
        training_df = append_records(
            self.base, self.records.read().filter(F.col("batch_id") < model_id)
        )
        self.trainer.train(get_labelled_rows(training_df), model_id, key="position")
