"""Train, tune and publish failure and remaining useful life (RUL) models on run-to-failure telemetry."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.execution import checkpoint, run_concurrently
from freshet.models.holdout import HoldoutSearch, HoldoutTrainer, Learner
from freshet.models.search_space import Params, SearchSpace, sample_configurations
from freshet.models.sequence import SequenceModel, pooled_windows, with_window_features
from freshet.operators.scaling import RangeScaler
from freshet.operators.sequences import fit_reading_scaler, build_sliding_windows
from freshet.operators.splits import DEFAULT_SEED, split_validation_tail
from freshet.operators.units import ROW_KEY, deduplicate_telemetry, select_first_units
from freshet.sources.locations import DirectoryVersion, StoragePath
from freshet.sources.telemetry import write_telemetry_snapshot

VALIDATION_FRACTION = 0.05
CLASSIFIER_UNITS = 100
REGRESSOR_UNITS = 35
SEARCH_TRIALS = 5
_RANGES_FILE = "ranges.json"


class SequenceTrainer(HoldoutTrainer):
    """Trains a named model on sliding windows, holding out the last windows for validation."""

    def __init__(self, learner: Learner, output_dir: StoragePath, model_name: str):
        super().__init__(learner, output_dir, model_name)
        self.snapshots = output_dir / "snapshots" / model_name
        self.studies = output_dir / "studies" / model_name

    def bootstrap(self, telemetry_df: DataFrame, n_units: int) -> DirectoryVersion:
        """Train and publish an initial model on the ``n_units`` lowest unit ids, unless already bootstrapped."""
        tag = "bootstrap"
        return self.published(tag) or self.train_on_snapshot(
            deduplicate_telemetry(select_first_units(telemetry_df, n_units)), tag
        )

    def train_on_snapshot(
        self, training_df: DataFrame, tag: str | None = None
    ) -> DirectoryVersion:
        """Like :meth:`train`, but also snapshot the training set as text and record its unit count and lowest unit id."""
        checkpointed_df = checkpoint(training_df)
        unit_stats_df = checkpointed_df.agg(
            F.count_distinct("unit_id").alias("n_units"),
            F.min("unit_id").alias("lowest_unit"),
        )
        actions = (
            unit_stats_df.first,
            lambda: write_telemetry_snapshot(checkpointed_df, self.snapshots, tag),
        )
        unit_stats, _ = run_concurrently(checkpointed_df.sparkSession, actions)
        return self.train(checkpointed_df, tag, unit_stats.asDict())

    def train(
        self,
        telemetry_df: DataFrame,
        tag: str | None = None,
        data_stats: Mapping[str, int] | None = None,
    ) -> DirectoryVersion:
        """Train from scratch with the learner's default parameters and promote the model to production."""
        if version := self.published(tag):
            return version
        self._search(telemetry_df, [self.learner.default_params], tag, data_stats)
        return self.version()

    def tune(
        self,
        telemetry_df: DataFrame,
        n_trials: int = SEARCH_TRIALS,
        search_space: SearchSpace | None = None,
        seed: int = DEFAULT_SEED,
        tag: str | None = None,
    ) -> HoldoutSearch:
        """Run a random search over ``n_trials`` configurations and promote the best on the holdout set to production."""
        return self._search(
            telemetry_df,
            sample_configurations(
                search_space or self.learner.search_space, n_trials, seed
            ),
            tag,
        )

    def load(self, version: int | None = None) -> SequenceModel:
        """Load a published model and its scaler, defaulting to the production version."""
        model_version = self.version(version)
        return SequenceModel(
            self.learner,
            RangeScaler.load(model_version.location / _RANGES_FILE),
            self._load_pipeline(model_version),
        )

    def _search(
        self,
        telemetry_df: DataFrame,
        configurations: Sequence[Params],
        tag: str | None,
        data_stats: Mapping[str, int] | None = None,
    ) -> HoldoutSearch:
        scaler = fit_reading_scaler(telemetry_df)
        samples_df = checkpoint(
            with_window_features(
                build_sliding_windows(telemetry_df, scaler, cut=pooled_windows)
            )
        )
        search = HoldoutSearch.run(
            self.learner,
            split_validation_tail(samples_df, ROW_KEY, VALIDATION_FRACTION),
            configurations,
        )
        self._publish_best(
            search,
            tag,
            data_stats,
            lambda model_dir: scaler.save(model_dir / _RANGES_FILE),
        )
        return search
