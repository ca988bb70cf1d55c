"""Parquet tables with idempotent appends and upserts, deduplicated by load name."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshet.execution import MAX_BROADCAST_ROWS, broadcast_if_small, checkpoint
from freshet.operators.ordering import keep_latest
from freshet.sources.locations import (
    DirectoryVersion,
    VersionedDirectory,
    StoragePath,
    validate_path_name,
)

LOAD_NUMBER_COL = "load_no"
IS_DELETED_COL = "is_deleted"
_BUCKET_COL = "key_bucket"


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _read_directories(
    spark: SparkSession, schema: StructType, directories: Sequence[StoragePath]
) -> DataFrame:
    df = spark.read.schema(schema).parquet(
        *[directory.path for directory in directories], recursiveFileLookup=True
    )
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
    return df if directories else df.limit(0)


def write_table(rows: DataFrame, location: StoragePath) -> DataFrame:
    """Write ``rows`` as a Parquet table unless it already exists, and return the stored table."""
    location.write_once(lambda staging_path: rows.write.parquet(staging_path.path))
    return _read_directories(location.spark, rows.schema, [location])


class AppendTable:
    """An append-only table that writes each named load exactly once. Supports concurrent writers."""

    def __init__(self, location: StoragePath, schema: str | StructType):
        self.location = location
        self.schema = _to_struct_type(schema)

    def append(self, rows: DataFrame, load: str) -> DataFrame:
        """Append ``rows``, projected to the table's columns, unless ``load`` already exists. Return the stored load."""
        return write_table(
            rows.select(*self.schema.names), self.location / validate_path_name(load)
        )

    def loads(self) -> list[str]:
        """Return the sorted names of the stored loads."""
        return self.location.children()

    def read(self, loads: Iterable[str] | None = None) -> DataFrame:
        """Read all currently stored rows, or only those from the given loads."""
        if loads is None:
            directories = [self.location] if self.location.exists() else []
        else:
            directories = [
                self.location / load
                for load in sorted(set(loads))
                if (self.location / load).exists()
            ]
        return _read_directories(self.location.spark, self.schema, directories)

    def follow(self) -> DataFrame:
        """Read the table as a stream that emits each row once."""
        self.location.make_folder()
        reader = self.location.spark.readStream.schema(self.schema)
        return reader.parquet(self.location.path, recursiveFileLookup=True)


class KeyedTable:
    """A merge-on-read table with one row per key. Supports upserts and deletes from a single writer.

    A merge writes only the changed rows, so its cost is independent of table size. Reads deduplicate by key, keeping
    the row that ranks highest by ``precedence`` and breaking ties by latest load. Every ``compact_every`` loads, the
    table is compacted into a new base snapshot that subsequent reads start from.

    ``bucket`` is an optional expression that maps a key to one of at most a few thousand integers. Rows are then
    partitioned by bucket, and lookups scan only the partitions for the requested keys.
    """

    def __init__(
        self,
        location: StoragePath,
        schema: str | StructType,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        compact_every: int = 50,
        bucket: Column | None = None,
    ):
        self.spark = location.spark
        self.schema = _to_struct_type(schema)
        self.key = list(key)
        self.precedence = list(precedence)
        self.compact_every = compact_every
        self.bucket = bucket
        self._stored_schema = (
            StructType(list(self.schema))
            .add(LOAD_NUMBER_COL, "long")
            .add(IS_DELETED_COL, "boolean")
        )
        self._changes = VersionedDirectory(location / "changes")
        self._compacted = location / "compacted"

    def start_from(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial base snapshot (load 0), unless it already exists."""
        initial_df = rows.select(*self.schema.names).withColumns(
            {LOAD_NUMBER_COL: F.expr("0L"), IS_DELETED_COL: F.lit(False)}
        )
        self._compact(initial_df, 0)

    def merge(
        self, rows: DataFrame, load: str, delete: DataFrame | None = None
    ) -> DataFrame:
        """Delete the keys in ``delete``, then upsert ``rows``. Return the load's upserted rows as stored."""
        changes_df = rows.select(*self.schema.names, F.lit(False).alias(IS_DELETED_COL))
        if delete is not None:
            tombstones_df = delete.select(
                *self.key, *self.precedence, F.lit(True).alias(IS_DELETED_COL)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)

        def write_changes(new_version: DirectoryVersion) -> None:
            self._write(
                changes_df.withColumn(
                    LOAD_NUMBER_COL, F.lit(new_version.number).cast("long")
                ),
                new_version.location,
            )

        version = self._changes.add(write_changes, load)
        if version.number % self.compact_every == 0:
            self._compact(self.revisions(version.number), version.number)
        return (
            self._stored([version.location])
            .filter(~F.col(IS_DELETED_COL))
            .select(*self.schema.names)
        )

    def n_loads(self) -> int:
        """Return the latest load number. Loads are numbered from 1."""
        return self._changes.count()

    def load_number(self, load: str) -> int:
        """Return the number assigned to ``load``, or the next load number if it has not been merged yet."""
        version = self._changes.find(load)
        return version.number if version else self.n_loads() + 1

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state after load number ``as_of``.

        If the changes are small enough to broadcast, unchanged base rows are not shuffled.
        """
        base_dirs, change_dirs = self._folders(as_of)
        base_df = self._stored(base_dirs)
        changes_df = self._stored(change_dirs)
        if not change_dirs:
            merged_df = base_df
        elif base_dirs and changes_df.count() <= MAX_BROADCAST_ROWS:
            changed_keys_df = F.broadcast(
                changes_df.select(F.struct(*self.key).alias("_changed"))
            )
            join_condition = F.struct(*self.key) == F.col("_changed")
            affected_df = base_df.join(
                changed_keys_df, join_condition, "left_semi"
            ).union(changes_df)
            merged_df = base_df.join(
                changed_keys_df, join_condition, "left_anti"
            ).union(self._resolve(affected_df))
        else:
            merged_df = self._resolve(base_df.union(changes_df))
        return merged_df.select(*self.schema.names)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. For a small key set, only matching rows are shuffled."""
        distinct_keys_df = checkpoint(keys_df.select(*self.key).distinct())
        directories = [directory for group in self._folders() for directory in group]
        if directories and self.bucket is not None:
            bucket_ids = ",".join(
                str(bucket)
                for (bucket,) in distinct_keys_df.select(self.bucket)
                .distinct()
                .collect()
            )
            directories = [
                directory / name
                for directory in directories
                for name in directory.children(f"{_BUCKET_COL}={{{bucket_ids}}}")
            ]
        revisions_df = self._stored(directories).join(
            broadcast_if_small(distinct_keys_df), self.key, "left_semi"
        )
        return self._resolve(revisions_df).select(*self.schema.names)

    def revisions(self, as_of: int | None = None) -> DataFrame:
        """Return current rows plus those replaced or deleted since the last compaction. Filters push down to the scan."""
        return self._stored(
            [directory for group in self._folders(as_of) for directory in group]
        )

    def follow(self) -> DataFrame:
        """Read the change log as a stream, including the ``load_no`` and ``is_deleted`` columns."""
        return AppendTable(self._changes.location, self._stored_schema).follow()

    def _folders(
        self, as_of: int | None = None
    ) -> tuple[list[StoragePath], list[StoragePath]]:
        """Return the directories of the latest base snapshot, if any, and of the loads after it."""
        as_of = self.n_loads() if as_of is None else as_of
        compaction_numbers = range(
            as_of - as_of % self.compact_every, -1, -self.compact_every
        )
        base_number = next(
            (
                number
                for number in compaction_numbers
                if (self._compacted / number).exists()
            ),
            None,
        )
        change_dirs = [
            self._changes.folder(number + 1)
            for number in range(base_number or 0, as_of)
        ]
        return (
            [] if base_number is None else [self._compacted / base_number]
        ), change_dirs

    def _stored(self, directories: Sequence[StoragePath]) -> DataFrame:
        return _read_directories(self.spark, self._stored_schema, directories)

    def _compact(self, revisions_df: DataFrame, as_of: int) -> None:
        (self._compacted / as_of).write_once(
            lambda staging_path: self._write(self._resolve(revisions_df), staging_path)
        )

    def _write(self, rows: DataFrame, output_dir: StoragePath) -> None:
        if self.bucket is None:
            rows.write.parquet(output_dir.path)
        else:
            bucketed_df = rows.withColumn(_BUCKET_COL, self.bucket).hint(
                "rebalance", _BUCKET_COL
            )
            bucketed_df.write.parquet(output_dir.path, partitionBy=_BUCKET_COL)

    def _resolve(self, revisions_df: DataFrame) -> DataFrame:
        is_live = ~F.col(IS_DELETED_COL)
        return keep_latest(
            revisions_df, self.key, [*self.precedence, LOAD_NUMBER_COL, is_live]
        ).filter(is_live)
