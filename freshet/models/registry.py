"""File-based registry of training runs and published model versions on shared storage."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from freshet.operators.trials import with_stage
from freshet.sources.locations import DirectoryVersion, VersionedDirectory, StoragePath

logger = logging.getLogger(__name__)

RUN_SCHEMA = (
    "run_id string, model_name string, params map<string, string>, metrics map<string, double>, "
    "curves map<string, array<double>>, data map<string, bigint>"
)
VERSION_SCHEMA = "model_name string, model_version int, run_id string, created_at timestamp, description string"
_VERSION_FILE = "version.json"


class UnknownModelError(LookupError):
    """Raised when the requested model or model version does not exist."""

    def __init__(self, name: str, version: int | None = None):
        super().__init__(
            f"no model is named {name!r}"
            if version is None
            else f"{name!r} has no version {version}"
        )


@dataclass(frozen=True)
class Run:
    """The parameters and metrics of one training run.

    ``curves`` holds per-iteration values, and ``data`` holds training set statistics.
    """

    run_id: str
    model_name: str
    params: Mapping[str, object]
    metrics: Mapping[str, float | None]
    curves: Mapping[str, Sequence[float]] = field(default_factory=dict)
    data: Mapping[str, int] = field(default_factory=dict)


class ModelRegistry:
    """Stores training runs and versioned models.

    Each model's versions are numbered from 1. The highest is in production, so publishing archives the previous one.
    A version is published atomically with its model files and can be loaded as soon as it is visible. Concurrent
    publishers for the same model name are not supported.
    """

    def __init__(self, location: StoragePath):
        self.location = location

    def record(self, run: Run) -> None:
        (self.location / "runs" / f"{run.run_id}.json").write_once(
            lambda tmp_path: tmp_path.write_json(asdict(run))
        )

    def run_of(self, version: DirectoryVersion) -> Run:
        """Return the run that produced a version."""
        run_id = (version.location / _VERSION_FILE).read_json()["run_id"]
        return Run(**(self.location / "runs" / f"{run_id}.json").read_json())

    def publish(
        self, run: Run, save_model: Callable[[StoragePath], None], tag: str
    ) -> DirectoryVersion:
        """Record the run and publish its model as the next version, unless one already exists for ``tag``.

        The run's parameters are stored in the version's description.
        """

        def write_version(version: DirectoryVersion) -> None:
            save_model(version.location)
            metadata = {
                "model_name": run.model_name,
                "model_version": version.number,
                "run_id": run.run_id,
                "created_at": datetime.now(UTC).isoformat(timespec="milliseconds"),
                "description": json.dumps(run.params),
            }
            (version.location / _VERSION_FILE).write_json(metadata)

        self.record(run)
        published = self._series(run.model_name).add(write_version, tag)
        logger.info(
            "Version %d of %s is in %s",
            published.number,
            run.model_name,
            published.location.path,
        )
        return published

    def published(self, name: str, tag: str) -> DirectoryVersion | None:
        """Return the version published under ``tag``, if any."""
        return self._series(name).find(tag)

    def n_versions(self, name: str) -> int:
        return self._series(name).count()

    def version(self, name: str, number: int | None = None) -> DirectoryVersion:
        """Return a version's number, tag and location, defaulting to the production version."""
        requested = self.n_versions(name) if number is None else number
        matches = (
            self._series(name).entries(slice(requested - 1, requested))
            if requested > 0
            else []
        )
        if not matches:
            raise UnknownModelError(name, number)
        return matches[0]

    def runs(self) -> DataFrame:
        """Return all recorded runs."""
        return self.location.spark.read.json(self._existing("runs"), RUN_SCHEMA)

    def versions(self) -> DataFrame:
        """Return all versions of all models, with their ``stage``."""
        reader = self.location.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=_VERSION_FILE
        )
        return with_stage(reader.json(self._existing("models"), VERSION_SCHEMA))

    def follow(self, name: str) -> DataFrame:
        """Return a streaming DataFrame of a model's existing versions, followed by new ones as they are published."""
        reader = self.location.spark.readStream.options(
            recursiveFileLookup=True, pathGlobFilter=_VERSION_FILE
        )
        return reader.json(self._existing(f"models/{name}"), VERSION_SCHEMA)

    def _series(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self.location / "models" / name)

    def _existing(self, subdir: str) -> str:
        (self.location / subdir).make_folder()
        return (self.location / subdir).path
