"""Digit image pipelines: storage, request publishing, tensor preparation, training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.execution import run_concurrently, repartition_for_decoding
from freshet.functions.tensors import normalize_pixels
from freshet.jobs.images import ImageStore, ImageTrainer, publish_requests
from freshet.models.dense import predict_class, load_dense_model
from freshet.operators.images import (
    build_pixel_checks,
    split_initial_images,
    build_training_tensors,
    validate_images,
    with_normalized_pixels,
)
from freshet.operators.messages import DIGIT_TOPICS, decode_messages
from freshet.operators.validation import validate
from freshet.sources.data_folder import DataFolder
from freshet.sources.locations import StoragePath
from freshet.sources.tables import write_table
from freshet.sources.topics import MessageLog

DIGIT_MODEL = "digit_model"
IMPORTED_NETWORK = "digit_network"


def image_store_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the image store and return its normalized images, each tagged as ``initial`` or ``later``."""
    store = ImageStore(StoragePath.fresh(spark, "images")).build(
        _read_images(spark, data_dir)
    )
    initial_df = store.initial().withColumn("subset", F.lit("initial"))
    later_df = store.later().withColumn("subset", F.lit("later"))
    return initial_df.unionByName(later_df).select(
        "sample_id", "position", "subset", "data", "label"
    )


def image_training_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid images to tensors with one-hot labels, holding out the last 10%, and quarantine invalid ones."""
    valid_df, rejected_df = validate_images(_read_images(spark, data_dir))
    quarantine_path = StoragePath.fresh(spark, "quarantine")
    return run_concurrently(
        spark,
        [
            lambda: build_training_tensors(valid_df),
            lambda: write_table(rejected_df, quarantine_path),
        ],
    )[0]


def publish_image_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a scoring request for each valid image outside the initial set and return the decoded messages."""
    later_df = split_initial_images(
        validate_images(_read_images(spark, data_dir)).rows
    ).tail
    message_log = MessageLog(StoragePath.fresh(spark, "topics"))
    publish_requests(with_normalized_pixels(later_df), message_log, load="later-images")
    published_df = decode_messages(message_log.read(DIGIT_TOPICS.data))
    return published_df.selectExpr(
        "message_id as sample_id", "topic", "request_id", "payload", "data", "label"
    )


def image_model_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hyperparameter search for the initial digit model and return each trial's held-out predictions."""
    job_path = StoragePath.fresh(spark, "training")
    search = ImageTrainer(job_path, DIGIT_MODEL).bootstrap(
        ImageStore(job_path / "images").build(_read_images(spark, data_dir))
    )
    predictions_df = search.held_out_predictions()
    return predictions_df.select(
        "trial", "sample_id", "label", "width1", "width2", "prediction", "is_best"
    )


def train_image_classifier(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Train and save a classifier on all valid training images, then return its test-set predictions."""
    images_df = with_normalized_pixels(
        validate_images(_read_images(spark, data_dir)).rows
    )
    trainer = ImageTrainer(
        StoragePath.for_job(spark, job_folder, "training"), DIGIT_MODEL
    )
    n_images = trainer.train(
        images_df.filter(F.col("origin") == "train"), ["sample_id"]
    ).split.total
    return trainer.predict(images_df.filter(F.col("origin") == "test")).select(
        "sample_id",
        "label",
        "probabilities",
        "prediction",
        F.lit(n_images).cast("long").alias("n_images"),
    )


def score_imported_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for every image with valid pixels, using an externally trained network."""
    model = load_dense_model(
        DataFolder(spark, data_dir).table("model_versions"), IMPORTED_NETWORK
    )
    images_df = validate(
        _read_images(spark, data_dir), build_pixel_checks()
    ).rows.withColumn("model_version", F.lit(model.version))
    result_col = predict_class(
        [model], F.col("model_version"), normalize_pixels(F.col("pixels"))
    )
    scored_df = images_df.withColumn("result", result_col)
    return scored_df.select(
        "sample_id", "model_version", "result.probabilities", "result.prediction"
    )


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_decoding(
        DataFolder(spark, data_dir).table("digit_images"), "sample_id"
    )
