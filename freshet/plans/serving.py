"""Batch queries and streaming jobs over the image-scoring service's message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.execution import repartition_for_decoding
from freshet.jobs.images import ImageTrainer
from freshet.jobs.request_archive import summarize_archive, archive_requests
from freshet.models.dense import load_dense_model
from freshet.operators.images import (
    split_initial_images,
    validate_images,
    with_normalized_pixels,
)
from freshet.operators.messages import (
    DIGIT_TOPICS,
    accuracy_by_active_version,
    decode_messages,
    first_answers,
    checkpoint_message_metadata,
    classify_messages,
    with_active_version,
)
from freshet.plans.images import DIGIT_MODEL
from freshet.sources.data_folder import DataFolder
from freshet.sources.locations import StoragePath
from freshet.sources.topics import MessageLog
from freshet.streaming.image_loop import (
    ImageFeedbackLoop,
    ImageRetrainingJob,
    ImageServingJob,
    ImportedModelProvider,
    RequestScoringJob,
)
from freshet.streaming.messages import (
    MessageDecodingJob,
    PredictionMatchingJob,
    RequestCollectionJob,
    RetrainTriggerJob,
    TrainingImageStore,
)

MESSAGES = "topic_messages"
FEEDBACK_RETRAININGS = 4


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged message by its topic and payload keys."""
    return classify_messages(_read_message_log(DataFolder(spark, data_dir)))


def active_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model version for each logged request, with the message that activated it."""
    data = DataFolder(spark, data_dir)
    return with_active_version(
        checkpoint_message_metadata(_read_message_log(data)),
        _read_digit_versions(data),
        ["request_id"],
    )


def match_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, first prediction and response latency for each request ID."""
    return first_answers(
        decode_messages(_read_message_log(DataFolder(spark, data_dir)))
    )


def served_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the predictions served while each model version was active."""
    data = DataFolder(spark, data_dir)
    return accuracy_by_active_version(
        checkpoint_message_metadata(_read_message_log(data)), _read_digit_versions(data)
    )


def archive_requests_by_batch(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Archive all logged requests and return a per-batch summary of the archive."""
    job_path = StoragePath.for_job(spark, job_folder, "archive")
    return summarize_archive(
        archive_requests(_read_message_log(DataFolder(spark, data_dir)), job_path)
    )


def decode_message_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Decode the JSON objects streamed on the data and control topics into a typed table."""
    job = MessageDecodingJob(StoragePath.for_job(spark, job_folder, "decoding"))
    return job.drain(DataFolder(spark, data_dir).stream(MESSAGES)).messages.read()


def match_predictions_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Join each streamed request to every response that follows it within ten minutes."""
    job = PredictionMatchingJob(StoragePath.for_job(spark, job_folder, "matching"))
    return job.drain(DataFolder(spark, data_dir).stream(MESSAGES)).pairs.read()


def retrain_triggers_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Group streamed requests into batches and attach the retrain message triggered by each full batch."""
    job_path = StoragePath.for_job(spark, job_folder, "triggers")
    message_log = MessageLog(job_path / "topics")
    job = RetrainTriggerJob(job_path, message_log).drain_in_order(
        DataFolder(spark, data_dir).stream(MESSAGES), "message_id"
    )
    batches_df = job.batches()
    triggers_df = message_log.read(DIGIT_TOPICS.control).selectExpr(
        "message_id as last_message_id", "payload"
    )
    return batches_df.join(triggers_df, "last_message_id", "left").select(
        *batches_df.columns, "payload"
    )


def score_request_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Score streamed requests with the production model and return each prediction with its published response."""
    data = DataFolder(spark, data_dir)
    job_path = StoragePath.for_job(spark, job_folder, "scoring")
    message_log = MessageLog(job_path / "topics")
    job = RequestScoringJob(
        job_path,
        load_dense_model(data.table("model_versions"), DIGIT_MODEL),
        message_log,
    )
    served_df = job.drain(data.stream(MESSAGES)).served.read()
    return served_df.join(
        message_log.read(DIGIT_TOPICS.data).select("message_id", "payload"),
        "message_id",
    )


def image_serving_loop(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Serve streamed requests while hot-swapping models, and return each request with the batch it was stored in."""
    data = DataFolder(spark, data_dir)
    job_path = StoragePath.for_job(spark, job_folder, "serving")
    model_provider = ImportedModelProvider(lambda: _read_digit_versions(data))
    job = ImageServingJob(
        job_path,
        model_provider,
        TrainingImageStore(job_path / "training_images"),
        MessageLog(job_path / "topics"),
    )
    return job.drain_in_order(data.stream(MESSAGES), "message_id").served.read()


def append_training_images_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Append every labeled request to the initial training images and return the combined set."""
    data = DataFolder(spark, data_dir)
    job_path = StoragePath.for_job(spark, job_folder, "collection")
    return (
        RequestCollectionJob(job_path, _init_training_images(data, job_path))
        .drain(data.stream(MESSAGES))
        .images.read()
    )


def image_cumulative_retrain(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Score the test images with the latest retrained model. The result is empty if no retrain message arrived."""
    data = DataFolder(spark, data_dir)
    job_path = StoragePath.for_job(spark, job_folder, "retraining")
    trainer = ImageTrainer(job_path, DIGIT_MODEL)
    job = ImageRetrainingJob(
        job_path,
        trainer,
        _init_training_images(data, job_path),
        MessageLog(job_path / "topics"),
    )
    job.drain_in_order(data.stream(MESSAGES), "message_id")
    if not trainer.registry.n_versions(DIGIT_MODEL):
        schema = "sample_id bigint, label int, prediction int, n_stored bigint, model_version int"
        return spark.createDataFrame([], schema)

    test_images_df = with_normalized_pixels(
        validate_images(data.table("digit_images")).rows.filter(
            F.col("origin") == "test"
        )
    )
    return trainer.predict(test_images_df).select(
        "sample_id",
        "label",
        "prediction",
        F.lit(trainer.training_data()["n_samples"]).cast("long").alias("n_stored"),
        F.lit(trainer.version().number).alias("model_version"),
    )


def image_feedback_loop(
    spark: SparkSession,
    data_dir: str,
    n_retrainings: int = FEEDBACK_RETRAININGS,
    job_folder: str | None = None,
) -> DataFrame:
    """Replay the message log, retraining on earlier requests at batch boundaries, and return the served requests."""
    data = DataFolder(spark, data_dir)
    feedback_loop = ImageFeedbackLoop(
        StoragePath.for_job(spark, job_folder, "feedback"), DIGIT_MODEL
    )
    feedback_loop.bootstrap(_read_initial_images(data))
    feedback_loop.catch_up(data.table(MESSAGES), n_retrainings)
    return feedback_loop.serving.served.read()


def _read_message_log(data: DataFolder) -> DataFrame:
    return repartition_for_decoding(data.table(MESSAGES), "message_id")


def _read_digit_versions(data: DataFolder) -> DataFrame:
    return data.table("model_versions").filter(F.col("model_name") == DIGIT_MODEL)


def _read_initial_images(data: DataFolder) -> DataFrame:
    return with_normalized_pixels(
        split_initial_images(validate_images(data.table("digit_images")).rows).head
    )


def _init_training_images(
    data: DataFolder, job_path: StoragePath
) -> TrainingImageStore:
    image_store = TrainingImageStore(job_path / "training_images")
    image_store.start_from(_read_initial_images(data))
    return image_store
