"""Queries over the census table and its updates: features, preprocessors and the income model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.execution import checkpoint, run_concurrently, repartition_for_decoding
from freshet.functions.labels import crossed_columns
from freshet.functions.tensors import single_step_sequence
from freshet.jobs.census import (
    INCOME_BRACKET_COLUMN,
    FEATURE_CROSSES,
    LABEL_COLUMN,
    build_training_rows,
    infer_feature_roles,
    fit_preprocessor,
    get_labelled_rows,
    write_merged_snapshot,
    with_income_label,
)
from freshet.jobs.income_training import FOLDS, IncomeTrainer
from freshet.operators.preprocessing import Preprocessor
from freshet.operators.splits import with_class_weights, with_stratified_folds
from freshet.operators.vocabulary import Vocabulary
from freshet.schemas import CENSUS_FIELDS
from freshet.sources.data_folder import DataFolder
from freshet.sources.json_lines import parse_records
from freshet.sources.locations import StoragePath
from freshet.sources.tables import write_table
from freshet.sources.topics import MessageLog
from freshet.streaming.census import (
    RESPONSE_TOPIC,
    IncomeRetrainingJob,
    IncomeScoringJob,
    RecordEncodingJob,
)

SHORT_SEARCH_TRIALS = 3


def read_census_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON updates into the base table's schema. Lines that are not JSON objects are quarantined."""
    records_df, rejects_df = parse_records(
        _read_update_lines(DataFolder(spark, data_dir)), CENSUS_FIELDS
    )
    write_table(rejects_df, StoragePath.fresh(spark, "quarantine"))
    return records_df


def append_census_rows(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Write the base rows followed by the updates to a CSV snapshot and read it back."""
    data = DataFolder(spark, data_dir)
    folder = StoragePath.for_job(spark, job_folder, "census")
    return write_merged_snapshot(data.table("census"), _read_update_lines(data), folder)


def census_training_build(
    spark: SparkSession,
    data_dir: str,
    preprocessor_id: int = 0,
    job_folder: str | None = None,
) -> DataFrame:
    """Build labelled training rows from the base table and updates, with scaled, crossed and encoded features."""
    data = DataFolder(spark, data_dir)
    folder = StoragePath.for_job(spark, job_folder, "census")
    return build_training_rows(
        data.table("census"), folder, _read_update_lines(data), preprocessor_id
    )


def census_crossed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's income label and feature crosses."""
    crossed_cols = crossed_columns(FEATURE_CROSSES)
    df = with_income_label(DataFolder(spark, data_dir).table("census"))
    return df.withColumns(crossed_cols).select("row_id", LABEL_COLUMN, *crossed_cols)


def census_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the vocabulary of all categorical columns, including feature crosses, and return its entries."""
    df = (
        DataFolder(spark, data_dir)
        .table("census")
        .withColumns(crossed_columns(FEATURE_CROSSES))
    )
    path = StoragePath.fresh(spark, "vocabulary")
    Vocabulary.fit(df, infer_feature_roles(df).categorical, "row_id").save(path)
    return Vocabulary.load(path).entries.selectExpr(
        "column_name", "code", "value", "first_seen as first_row_id"
    )


def census_transform_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the updates with the saved preprocessor. Rows with an unseen category are quarantined."""
    data = DataFolder(spark, data_dir)
    folder = StoragePath.fresh(spark, "census")
    preprocessor, records_df = run_concurrently(
        spark,
        [
            lambda: _load_preprocessor(data, folder),
            lambda: checkpoint(read_census_updates(spark, data_dir)),
        ],
    )
    known_df, unseen_df = preprocessor.transform_known(
        records_df.drop(INCOME_BRACKET_COLUMN)
    )
    write_table(unseen_df, folder / "quarantine")
    return known_df


def census_transform_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Transform the update stream with the saved preprocessor. Unseen categories get an out-of-vocabulary code."""
    data = DataFolder(spark, data_dir)
    folder = StoragePath.for_job(spark, job_folder, "census")
    return (
        RecordEncodingJob(folder, _load_preprocessor(data, folder))
        .drain(data.stream("census_updates"))
        .encoded.read()
    )


def census_rows_as_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row's numeric columns as a single-step sequence."""
    df = get_labelled_rows(DataFolder(spark, data_dir).table("census"))
    return df.select(
        "row_id",
        single_step_sequence(infer_feature_roles(df).numeric).alias("seq"),
        LABEL_COLUMN,
    )


def census_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row weights that balance the minority and majority income classes."""
    return with_class_weights(
        get_labelled_rows(DataFolder(spark, data_dir).table("census")).select(
            "row_id", LABEL_COLUMN
        ),
        LABEL_COLUMN,
    )


def census_stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = FOLDS
) -> DataFrame:
    """Assign each labelled row to a cross-validation fold, stratified by income label."""
    df = get_labelled_rows(DataFolder(spark, data_dir).table("census")).select(
        "row_id", LABEL_COLUMN
    )
    return with_stratified_folds(df, LABEL_COLUMN, ["row_id"], n_folds)


def train_income_classifier(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Train and save a boosted-tree model on the base table, then score the labelled updates with it."""
    trainer = IncomeTrainer(StoragePath.for_job(spark, job_folder, "income"))
    trainer.train(get_labelled_rows(DataFolder(spark, data_dir).table("census")))
    return trainer.load().predict(
        get_labelled_rows(read_census_updates(spark, data_dir)),
        ["line_id", LABEL_COLUMN],
    )


def score_census_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Score the update stream with the latest income model and join each prediction to its published response."""
    data = DataFolder(spark, data_dir)
    folder = StoragePath.for_job(spark, job_folder, "income")
    trainer = IncomeTrainer(folder)
    message_log = MessageLog(folder / "topics")
    if not trainer.registry.n_versions(trainer.model_name):
        trainer.train(get_labelled_rows(data.table("census")))
    predictions_df = (
        IncomeScoringJob(folder, trainer, message_log)
        .drain(data.stream("census_updates"))
        .served.read()
    )
    return predictions_df.join(
        message_log.read(RESPONSE_TOPIC).selectExpr("message_id as line_id", "payload"),
        "line_id",
    )


def census_tune_by_log_loss(
    spark: SparkSession, data_dir: str, n_trials: int = SHORT_SEARCH_TRIALS
) -> DataFrame:
    """Tune by log loss, refit and save the best model, and return every trial's out-of-fold probabilities."""
    return _run_hyperparameter_search(spark, data_dir, "log_loss", n_trials)


def census_tune_by_f1(
    spark: SparkSession, data_dir: str, n_trials: int = SHORT_SEARCH_TRIALS
) -> DataFrame:
    """Tune by F1, refit and save the best model, and return every trial's out-of-fold probabilities."""
    return _run_hyperparameter_search(spark, data_dir, "f1", n_trials)


def census_incremental_retrain(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Retrain on the update stream and score its labelled rows with the model trained after the last full batch."""
    data = DataFolder(spark, data_dir)
    folder = StoragePath.for_job(spark, job_folder, "income")
    job = IncomeRetrainingJob(
        folder, data.table("census"), MessageLog(folder / "topics")
    )
    job.bootstrap()
    job.drain_in_order(data.stream("census_updates"), "line_id")

    model_id = job.counter.full_batches()
    scored_df = job.trainer.load(model_id).predict(
        get_labelled_rows(job.records.read()), ["line_id", LABEL_COLUMN, "batch_id"]
    )
    return scored_df.select(
        "line_id",
        LABEL_COLUMN,
        (F.col("batch_id") < model_id).alias("in_training"),
        F.lit(model_id).alias("model_id"),
        F.lit(job.trainer.n_training_rows(model_id)).cast("long").alias("n_training"),
        "probability",
    )


def _read_update_lines(data: DataFolder) -> DataFrame:
    return repartition_for_decoding(data.table("census_updates"), "line_id")


def _load_preprocessor(data: DataFolder, folder: StoragePath) -> Preprocessor:
    fit_preprocessor(data.table("census")).save(folder / "preprocessor")
    return Preprocessor.load(folder / "preprocessor")


def _run_hyperparameter_search(
    spark: SparkSession, data_dir: str, metric: str, n_trials: int
) -> DataFrame:
    df = get_labelled_rows(DataFolder(spark, data_dir).table("census"))
    search = IncomeTrainer(StoragePath.fresh(spark, "income")).tune(
        df, metric=metric, n_trials=n_trials
    )
    return search.held_out_scores().selectExpr(
        "trial",
        "row_id",
        f"label as {LABEL_COLUMN}",
        "fold",
        "learning_rate",
        "max_rounds",
        "max_leaves",
        "score as probability",
        "is_best",
    )
