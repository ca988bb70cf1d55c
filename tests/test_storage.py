from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from freshet.execution import broadcast_if_small, checkpoint
from freshet.models.registry import ModelRegistry, Run, UnknownModelError
from freshet.session import ensure_shared_dir
from freshet.sources.locations import VersionedDirectory, StoragePath
from freshet.sources.tables import AppendTable, KeyedTable
from freshet.sources.topics import (
    MessageLog,
    from_kafka_records,
    assign_message_ids,
    build_single_message,
    to_kafka_records,
)
from tests.builders import timestamp_at, frame, get_executed_plan, collect_sorted_rows


def fake_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_data_is_written_to_shared_dir(spark):
    shared_dir = ensure_shared_dir(spark)
    assert StoragePath.fresh(spark, "job").path.startswith(shared_dir)
    assert (
        shared_dir
        in checkpoint(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_shared_dir_uses_configured_checkpoint_dir(master):
    session = fake_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        ensure_shared_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(ensure_shared_dir(fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(fake_session("yarn", {}))


def test_broadcast_hint_is_added_only_to_small_tables(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert (
        "broadcast"
        in broadcast_if_small(df, max_rows=10)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_failed_write_is_not_committed(folder):
    def write_partial_and_fail(entry):
        (entry.location / "half.json").write_json(1)
        raise OSError("disk full")

    versioned_dir = VersionedDirectory(folder)
    with pytest.raises(OSError):
        versioned_dir.add(write_partial_and_fail, "load")
    assert versioned_dir.entries() == []
    entry = versioned_dir.add(
        lambda new_entry: (new_entry.location / "whole.json").write_json(2), "load"
    )
    assert (entry.number, entry.location.children()) == (1, ["whole.json"])


def test_versioned_directory_finds_entries_without_directory_listing(
    folder, monkeypatch
):
    monkeypatch.delattr(StoragePath, "children")
    versioned_dir = VersionedDirectory(folder)
    for version in range(1, 20):
        assert (
            versioned_dir.add(lambda _: None, f"load-{version}").number
            == versioned_dir.count()
            == version
        )
    assert [
        versioned_dir.add(pytest.fail, f"load-{version}").number
        for version in (1, 8, 19)
    ] == [1, 8, 19]
    assert (
        versioned_dir.find("other") is None and versioned_dir.latest().name == "load-19"
    )


def test_append_is_idempotent_per_load_id(spark, folder):
    table = AppendTable(folder, "id bigint")
    assert table.read().isEmpty()
    for load_id in ("a", "b", "a"):
        table.append(spark.range(2), load_id)
    assert (table.loads(), table.read().count(), table.read(["b"]).count()) == (
        ["a", "b"],
        4,
        2,
    )


@pytest.mark.parametrize("compact_every", [2, 50])
def test_keyed_table_supports_upsert_delete_and_time_travel(
    spark, folder, compact_every
):
    schema = "k int, v string"
    table = KeyedTable(folder, schema, ["k"], compact_every=compact_every)
    table.merge(frame(spark, schema, [(1, "a"), (2, "a"), (3, "a")]), "first")
    table.merge(
        frame(spark, schema, [(2, "b")]),
        "second",
        delete=frame(spark, "k int", [(2,), (3,)]),
    )
    table.merge(frame(spark, schema, [(4, None)]), "third")
    table.merge(frame(spark, schema, [(1, "again")]), "first")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (4, None)]
    assert collect_sorted_rows(table.read(as_of=1)) == [(1, "a"), (2, "a"), (3, "a")]
    assert collect_sorted_rows(
        table.look_up(frame(spark, "k int", [(2,), (2,), (3,), (9,)]))
    ) == [(2, "b")]


def test_keyed_table_read_shuffles_only_changed_keys(spark, folder):
    schema = "k int, rank int"
    table = KeyedTable(folder, schema, ["k"], precedence=["rank"])
    table.start_from(frame(spark, schema, [(1, 5), (1, 4), (2, 5), (3, 5), (None, 5)]))
    assert "Exchange" not in get_executed_plan(table.read())
    table.merge(frame(spark, schema, [(1, 0), (2, 9), (None, 9)]), "load")
    assert collect_sorted_rows(table.read()) == [(None, 9), (1, 5), (2, 9), (3, 5)]
    unchanged_keys_plan, _, changed_keys_plan = get_executed_plan(
        table.read()
    ).partition("Exchange hashpartitioning")
    assert (
        "LeftAnti" in unchanged_keys_plan
        and "LeftSemi" in changed_keys_plan
        and "hashpartitioning" not in changed_keys_plan
    )


def test_lookup_reads_only_matching_buckets(spark, folder):
    table = KeyedTable(
        folder, "id bigint, v int", ["id"], compact_every=2, bucket=F.col("id") % 5
    )
    for load_number in range(3):
        table.merge(
            spark.range(20).withColumn("v", F.lit(load_number)), f"load-{load_number}"
        )
    matched_df = table.look_up(spark.range(7, 8))
    assert collect_sorted_rows(matched_df) == [(7, 2)]
    assert [Path(path).parent.name for path in matched_df.inputFiles()] == [
        "key_bucket=2"
    ] * 2
    assert table.look_up(spark.range(0)).isEmpty()


def test_timestamp_key_supports_predicate_pushdown(spark, folder):
    table = KeyedTable(folder, "t timestamp, v int", ["t"])
    stored_df = table.merge(
        frame(spark, "t timestamp, v int", [(timestamp_at(0), 1)]).coalesce(1), "load"
    )
    statistics = (
        pq.read_metadata(stored_df.inputFiles()[0]).row_group(0).column(0).statistics
    )
    assert statistics.max == timestamp_at(0)
    plan = (
        table.read()
        .filter(F.col("t") >= timestamp_at(5))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "GreaterThanOrEqual(t," in plan


def test_registry_publish_archives_previous_version_and_is_idempotent(folder):
    registry = ModelRegistry(folder)
    for run_id in ("a", "b", "c", "c"):
        registry.publish(
            Run(run_id, "model", {"depth": 2}, {"mae": 0.5}),
            StoragePath.make_folder,
            run_id,
        )

    assert collect_sorted_rows(
        registry.versions(), "model_version", "run_id", "stage", "description"
    ) == [
        (1, "a", "Archived", '{"depth": 2}'),
        (2, "b", "Archived", '{"depth": 2}'),
        (3, "c", "Production", '{"depth": 2}'),
    ]
    assert (
        collect_sorted_rows(registry.runs(), "params.depth", "metrics.mae")
        == [("2", 0.5)] * 3
    )
    assert registry.version("model").number == 3
    assert registry.run_of(registry.version("model", 2)).run_id == "b"
    for name, version in (("model", 4), ("other", None)):
        with pytest.raises(UnknownModelError):
            registry.version(name, version)


def test_message_log_isolates_topics_and_publishes_idempotently(spark, folder):
    log = MessageLog(folder)
    for topic in ("a", "b", "a"):
        log.publish(topic, build_single_message(spark, 7, F.lit(f"to {topic}")), "load")
    assert collect_sorted_rows(log.read("a"), "message_id", "payload") == [(7, "to a")]


def test_kafka_records_are_ordered_by_offset_within_partition_and_otherwise_by_timestamp(
    spark,
):
    record = to_kafka_records("a", build_single_message(spark, 7, F.lit("é"))).first()
    assert (record.topic, record.key, record.value) == ("a", b"7", "é".encode())

    record_metadata = [
        ("a", 0, 5, timestamp_at(0)),
        ("a", 999, 0, timestamp_at(0)),
        ("c", 0, 2**14 - 1, timestamp_at(5)),
        ("c", 0, 2**14, timestamp_at(-9)),
    ]
    record_metadata += [("b", 0, 2**40, timestamp_at(6)), ("a", 0, 6, timestamp_at(7))]
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    records_df = frame(
        spark,
        schema,
        [
            (*metadata, f"é{rank}".encode())
            for rank, metadata in enumerate(record_metadata)
        ][::-1],
    )
    messages_df, count = assign_message_ids(from_kafka_records(records_df), first_id=10)
    assert (
        collect_sorted_rows(messages_df, "message_id", "payload")
        == [(10 + rank, f"é{rank}") for rank in range(6)]
        and count == 6
    )
