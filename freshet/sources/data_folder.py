"""Catalog of the standard tables, each stored as ``<name>.parquet`` in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshet import schemas
from freshet.sources.delimited import read_csv
from freshet.sources.file_order import with_file_row_numbers, read_numbered_lines
from freshet.sources.locations import StoragePath
from freshet.sources.tables import write_table
from freshet.sources.telemetry import import_telemetry_text

TABLE_SCHEMAS = {
    "telemetry": schemas.TELEMETRY_SCHEMA,
    "telemetry_test": schemas.TELEMETRY_SCHEMA,
    "rul_lines": schemas.TRUTH_LINES_SCHEMA,
    "telemetry_feed": schemas.FEED_SCHEMA,
    "digit_images": schemas.IMAGES_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "census": schemas.CENSUS_SCHEMA,
    "census_updates": schemas.LINES_SCHEMA,
    "wine_lines": schemas.LINES_SCHEMA,
    "model_versions": schemas.MODEL_VERSIONS_SCHEMA,
    "trials": schemas.TRIALS_SCHEMA,
    "scored_samples": schemas.SCORED_SAMPLES_SCHEMA,
}
IMPORTABLE_TABLES = (
    "telemetry",
    "telemetry_test",
    "rul_lines",
    "census",
    "census_updates",
    "wine_lines",
)
MAX_MICRO_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class DataFolder:
    """Reads the standard tables with their declared schemas. A table may be a single file or a directory."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. A large backlog is split into size-limited micro-batches, in no guaranteed order."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            maxBytesPerTrigger=MAX_MICRO_BATCH_BYTES
        )
        # The file source accepts directories and globs but not a single file, so use braces to make the name a glob.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")

    def import_files(self, name: str, path: str) -> None:
        """Create one of the ``IMPORTABLE_TABLES`` from raw files.

        Telemetry is parsed as space-delimited text and census data as CSV with a header. The other tables store raw
        lines. IDs are assigned in file order.
        """
        data_dir = StoragePath(self.spark, self.path)
        if name not in IMPORTABLE_TABLES:
            raise ValueError(f"only {IMPORTABLE_TABLES} can be imported")
        if (data_dir / f"{name}.parquet").exists():
            raise FileExistsError(f"{self.path} already has the table {name}")
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        if TABLE_SCHEMAS[name] == schemas.TELEMETRY_SCHEMA:
            df = import_telemetry_text(path, data_dir / "quarantine" / name)
        elif name == "census":
            df = with_file_row_numbers(read_csv(self.spark, path), "row_id")
        else:
            df = read_numbered_lines(self.spark, path, schema.names[0])
        write_table(df.select(*schema.names).to(schema), data_dir / f"{name}.parquet")
