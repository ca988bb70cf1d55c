"""Store images, publish them as scoring requests and train digit classifiers."""

from collections.abc import Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.execution import checkpoint, run_concurrently, repartition_by_max_rows
from freshet.functions.numbers import is_finite
from freshet.functions.payloads import build_request_payload, deterministic_request_id
from freshet.models.holdout import HoldoutSearch, HoldoutTrainer
from freshet.models.networks import ImageClassifier, with_image_features
from freshet.models.search_space import Params, SearchSpace, sample_configurations
from freshet.operators.images import (
    IMAGE_VALIDATION_FRACTION,
    IMAGE_SORT_COLUMNS,
    initial_size,
    with_split_order,
    validate_images,
    with_normalized_pixels,
)
from freshet.operators.messages import DIGIT_TOPICS
from freshet.operators.ordering import add_row_numbers
from freshet.operators.splits import DEFAULT_SEED, split_validation_tail
from freshet.sources.locations import DirectoryVersion, VersionedDirectory, StoragePath
from freshet.sources.tables import write_table
from freshet.sources.topics import MessageBus, to_outgoing_messages

BOOTSTRAP_TRIALS = 10
# About 63 MB of feature vectors, which MLlib caches as one block and reads on every iteration.
IMAGES_PER_TASK = 10_000
_STORED_IMAGE = "sample_id bigint, position bigint, data array<float>, label int"


class ImageStore:
    """Valid images with scaled pixels, as an initial training set and a set that arrives later."""

    def __init__(self, root_dir: StoragePath):
        self.spark = root_dir.spark
        self._generations = VersionedDirectory(root_dir)

    def build(self, images_df: DataFrame) -> Self:
        """Write both splits and the quarantine table, atomically replacing any previous build."""
        valid_df, rejected_df = validate_images(images_df)
        numbered_df, n_images = add_row_numbers(
            with_split_order(valid_df), IMAGE_SORT_COLUMNS
        )
        normalized_df = with_normalized_pixels(numbered_df).select(
            "sample_id", "position", "data", "label"
        )
        is_initial = F.col("position") < initial_size(n_images)
        tables = {
            "initial": normalized_df.filter(is_initial),
            "later": normalized_df.filter(~is_initial),
            "quarantine": rejected_df,
        }

        def write_tables(version: DirectoryVersion) -> None:
            actions = (
                partial(write_table, df, version.location / name)
                for name, df in tables.items()
            )
            run_concurrently(self.spark, actions)

        self._generations.add(write_tables)
        return self

    def initial(self) -> DataFrame:
        return self.spark.read.schema(_STORED_IMAGE).parquet(self._path("initial"))

    def later(self) -> DataFrame:
        return self.spark.read.schema(_STORED_IMAGE).parquet(self._path("later"))

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self._path("quarantine"))

    def _path(self, table: str) -> str:
        latest_version = self._generations.latest()
        if latest_version is None:
            raise FileNotFoundError(
                f"no image store was built in {self._generations.location.path}"
            )
        return (latest_version.location / table).path


def publish_requests(
    images_df: DataFrame, bus: MessageBus, load: str, topic: str = DIGIT_TOPICS.data
) -> None:
    """Publish each image's ``data`` and ``label`` as a scoring request, with an id from ``load`` and ``sample_id``."""
    payload = build_request_payload(
        deterministic_request_id(load, F.col("sample_id")),
        F.col("data"),
        F.col("label"),
    )
    bus.publish(topic, to_outgoing_messages(images_df, "sample_id", payload), load)


class ImageTrainer(HoldoutTrainer):
    """Trains a named digit classifier on ``data`` and ``label``, holding out the last 10% by ``order_by``.

    Images containing infinite values, such as those caused by float overflow, are excluded from training.
    """

    def __init__(self, output_dir: StoragePath, model_name: str):
        super().__init__(ImageClassifier(), output_dir, model_name)

    def bootstrap(
        self, store: ImageStore, n_trials: int = BOOTSTRAP_TRIALS
    ) -> HoldoutSearch:
        """Run ``n_trials`` on the store's initial split and publish the best as the first model, at most once."""
        return self.tune(store.initial(), ["position"], n_trials, tag="bootstrap")

    def train(
        self, images_df: DataFrame, order_by: Sequence[str], tag: str | None = None
    ) -> HoldoutSearch:
        """Train a network with the default architecture and promote it to production."""
        return self._search(images_df, order_by, [self.learner.default_params], tag)

    def tune(
        self,
        images_df: DataFrame,
        order_by: Sequence[str],
        n_trials: int,
        search_space: SearchSpace | None = None,
        seed: int = DEFAULT_SEED,
        tag: str | None = None,
    ) -> HoldoutSearch:
        """Run a random search over ``n_trials`` configurations and promote the most accurate model to production."""
        configurations = sample_configurations(
            search_space or self.learner.search_space, n_trials, seed
        )
        return self._search(images_df, order_by, configurations, tag)

    def predict(self, images_df: DataFrame, version: int | None = None) -> DataFrame:
        """Add ``probabilities`` and ``prediction`` using a published model, defaulting to the production version."""
        return self.learner.predict(
            self._load_pipeline(self.version(version)), with_image_features(images_df)
        )

    def _search(
        self,
        images_df: DataFrame,
        order_by: Sequence[str],
        configurations: Sequence[Params],
        tag: str | None,
    ) -> HoldoutSearch:
        images_df = repartition_by_max_rows(images_df, order_by, IMAGES_PER_TASK)
        finite_df = images_df.filter(
            is_finite(F.array_min("data")) & is_finite(F.array_max("data"))
        )
        samples_df = checkpoint(with_image_features(finite_df).drop("data"))
        split = split_validation_tail(samples_df, order_by, IMAGE_VALIDATION_FRACTION)
        search = HoldoutSearch.run(self.learner, split, configurations)
        self._publish_best(search, tag)
        return search
