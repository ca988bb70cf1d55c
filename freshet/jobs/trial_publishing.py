"""Bulk-register the best trials from logged hyperparameter searches."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators.trials import (
    select_best_trials,
    assign_next_versions,
    with_stage,
)
from freshet.sources.locations import StoragePath
from freshet.sources.tables import AppendTable

_CATALOG_SCHEMA = "model_name string, model_version int, run_id string, description string, params string, loss double"


class VersionCatalog:
    """A persisted table of model versions. Versions published from trials include the run's ``params`` and ``loss``."""

    def __init__(self, catalog_dir: StoragePath):
        self._table = AppendTable(catalog_dir, _CATALOG_SCHEMA)

    def start_from(self, model_versions_df: DataFrame) -> None:
        """Seed the catalog with the versions from an existing registry. Later calls have no effect."""
        null_columns = {
            "params": F.lit(None).cast("string"),
            "loss": F.lit(None).cast("double"),
        }
        self._table.append(model_versions_df.withColumns(null_columns), "copied")

    def publish_winners(self, trials_df: DataFrame) -> None:
        """Atomically append each experiment's best run. Already registered runs are skipped, so retries are idempotent."""
        new_versions_df = assign_next_versions(
            select_best_trials(trials_df), self._table.read()
        )
        self._table.append(
            new_versions_df.withColumn("description", F.col("params")), uuid.uuid4().hex
        )

    def read(self) -> DataFrame:
        """Return all versions with their ``stage``. ``is_new`` is true for published versions, false for seeded ones."""
        return with_stage(self._table.read()).withColumn(
            "is_new", F.col("loss").isNotNull()
        )
