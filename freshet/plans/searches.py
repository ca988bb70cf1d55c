"""Queries over the hyperparameter search tracking log: loss curves, best trials and model registration."""

from pyspark.sql import DataFrame, SparkSession

from freshet.jobs.trial_publishing import VersionCatalog
from freshet.operators.trials import (
    select_best_trials,
    explode_loss_curves,
    apply_early_stopping,
)
from freshet.sources.data_folder import DataFolder
from freshet.sources.locations import StoragePath


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-loss trial of each experiment, with its parameters and run ID."""
    best_trials_df = select_best_trials(DataFolder(spark, data_dir).table("trials"))
    return best_trials_df.select(
        "experiment_id", "trial_id", "run_id", "params", "loss", "n_candidates"
    )


def cv_mean_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation loss per boosting round, averaged across folds, for each cross-validated trial."""
    return explode_loss_curves(DataFolder(spark, data_dir).table("trials"))


def cv_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the early-stopping round of each cross-validated trial and flag the best trial per experiment."""
    return apply_early_stopping(DataFolder(spark, data_dir).table("trials"))


def publish_best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the best run of each experiment and return all model versions with their stages."""
    data = DataFolder(spark, data_dir)
    version_catalog = VersionCatalog(StoragePath.fresh(spark, "catalog"))
    version_catalog.start_from(data.table("model_versions"))
    version_catalog.publish_winners(data.table("trials"))
    return version_catalog.read().select(
        "model_name", "model_version", "run_id", "description", "is_new", "stage"
    )
