"""Test the streaming feed jobs by delivering input in batches and recreating the job each time to simulate a restart."""

import random
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from freshet import schemas
from freshet.models.dense import load_dense_model
from freshet.operators.feed import find_bursts
from freshet.operators.scaling import ColumnRange, RangeScaler
from freshet.streaming.bursts import BurstTracker, ProcessingTimeBurstTracker
from freshet.streaming.evaluation import ImportedModelEvaluationJob
from freshet.streaming.feed import (
    DeliveryCountJob,
    FeedIngestionJob,
    HistoryUpsertJob,
    LiveUnitScoringJob,
)
from tests.builders import (
    ManualStreamSource,
    timestamp_at,
    inject_failure_after_write,
    telemetry_line,
    frame,
    model_row,
    collect_sorted_rows,
    telemetry_row,
    degrading_unit_rows,
)


@pytest.fixture
def inbox(folder):
    return ManualStreamSource(folder, schemas.FEED_SCHEMA)


def datagram(datagram_id, payload="noise", seconds=0.0, source="a"):
    return (datagram_id, source, timestamp_at(seconds), payload)


def test_replayed_micro_batch_is_ingested_exactly_once(folder, inbox):
    stream_df = inbox.deliver(
        [datagram(1, telemetry_line(1, 1)), datagram(2, None), datagram(3, "complete")]
    )
    with pytest.raises(StreamingQueryException):
        inject_failure_after_write(FeedIngestionJob(folder)).drain(stream_df)
    job = FeedIngestionJob(folder).drain(
        inbox.deliver([datagram(4, telemetry_line(1, 1), seconds=-9999)])
    )
    assert collect_sorted_rows(job.lines.read(), "datagram_id") == [(1,), (4,)]
    assert collect_sorted_rows(job.rejects.read(), "datagram_id", "reason") == [
        (2, "empty")
    ]


def test_upsert_keeps_highest_datagram_id_regardless_of_arrival_order(
    spark, folder, inbox
):
    first_batch = [datagram(9, telemetry_line(1, 1, 9.0))]
    second_batch = [
        datagram(3, telemetry_line(1, 1, 3.0)),
        datagram(4, telemetry_line(2, 1)),
    ]
    for batch in (first_batch, second_batch):
        job = HistoryUpsertJob(folder)
        job.start_from(
            frame(
                spark,
                schemas.TELEMETRY_SCHEMA,
                [telemetry_row(1, 1), *[telemetry_row(1, 2, float("nan"))] * 2],
            )
        )
        job.drain(inbox.deliver(batch))
    history = collect_sorted_rows(
        job.history.read(), "unit_id", "cycle", "datagram_id", "readings[23]"
    )
    assert history == [(1, 1, 9, 9.0), (1, 2, None, None), (2, 1, 4, 1.0)]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    folder, inbox
):
    batch = [datagram(k, telemetry_line(k % 2000, k // 2000)) for k in range(6000)]
    batch.append(datagram(6000, telemetry_line(1, 1), source="b"))
    for _ in range(2):
        job = DeliveryCountJob(folder).drain(inbox.deliver(batch))
    source_a_counts, source_b_counts = collect_sorted_rows(job.counts.read())
    assert source_a_counts == (
        "a",
        12000,
        pytest.approx(2000, rel=0.05),
        pytest.approx(6000, rel=0.05),
    )
    assert source_b_counts == ("b", 2, 1, 1)


def test_live_scores_update_on_late_and_corrected_lines(spark, folder, inbox):
    first_setting_sum_weights = [[float(i % 25 == 0) for i in range(625)]]
    rows = [
        model_row(task, 1, task, first_setting_sum_weights, [0.0])
        for task in ("binary", "regression")
    ]
    models = [
        load_dense_model(frame(spark, schemas.MODEL_VERSIONS_SCHEMA, rows), name)
        for name in ("binary", "regression")
    ]
    identity_scaler = RangeScaler(
        dict.fromkeys(schemas.READINGS, ColumnRange(0.0, 1.0))
    )

    first_batch = [
        datagram(100 * unit + cycle, telemetry_line(unit, cycle))
        for unit in (1, 2)
        for cycle in range(unit, 26)
    ]
    second_batch = [
        datagram(900, telemetry_line(1, 5, 11.0)),
        datagram(1, telemetry_line(1, 6, 99.0)),
        datagram(901, telemetry_line(2, 1)),
    ]
    for batch, expected in (
        (first_batch, [(1, 25, 25)]),
        (second_batch, [(1, 25, 35), (2, 25, 25)]),
    ):
        job = LiveUnitScoringJob(folder, identity_scaler, *models).drain(
            inbox.deliver(batch)
        )
        assert (
            collect_sorted_rows(
                job.scores.read(), "unit_id", "last_cycle", "predicted_rul"
            )
            == expected
        )


@pytest.mark.usefixtures("many_blocks")
def test_bursts_split_at_markers_and_when_gap_is_exceeded(spark):
    payloads = ["complete", "x", None, "x", "complete", "complete", "x", "complete"]
    seconds = [0, 1, 4, 7.000001, 8, 8, 8, 12]
    feed_df = frame(
        spark, schemas.FEED_SCHEMA, map(datagram, range(8), payloads, seconds)
    )
    bursts = collect_sorted_rows(
        find_bursts(feed_df), "burst_no", "n_datagrams", "closed_by"
    )
    assert bursts == [(1, 2, "silence"), (2, 1, "marker"), (3, 1, "silence")]


def test_late_datagrams_merge_and_split_closed_bursts(folder, inbox):
    def ingest_and_get_bursts(*batch):
        tracker = BurstTracker(folder).drain(inbox.deliver(batch))
        return collect_sorted_rows(
            tracker.bursts.read(), "first_datagram_id", "n_datagrams", "is_closed"
        )

    assert ingest_and_get_bursts(datagram(1, seconds=0), datagram(2, seconds=5)) == [
        (1, 1, True),
        (2, 1, False),
    ]
    assert ingest_and_get_bursts(
        datagram(3, seconds=3), datagram(4, seconds=60, source="b")
    ) == [(1, 3, True), (4, 1, False)]
    assert ingest_and_get_bursts(datagram(5, "complete", seconds=1)) == [
        (1, 1, True),
        (3, 2, True),
        (4, 1, False),
    ]


def test_streaming_bursts_match_batch_result_despite_out_of_order_data_and_crash(
    spark, folder, inbox
):
    rng = random.Random(3)
    payloads = ["x"] * 4 + ["complete"]
    choose = rng.choice
    feed = [
        datagram(k, choose(payloads), rng.randrange(90), choose("ab"))
        for k in range(120)
    ]
    BurstTracker(folder).drain(inbox.deliver(feed[:100]))
    with pytest.raises(StreamingQueryException):
        inject_failure_after_write(BurstTracker(folder)).drain(
            inbox.deliver(feed[100:116])
        )
    tracker = BurstTracker(folder).drain(inbox.deliver(feed[116:]))
    tracker.close_open_bursts()

    columns = "source", "started_at", "ended_at", "n_datagrams"
    expected_df = find_bursts(frame(spark, schemas.FEED_SCHEMA, feed))
    assert collect_sorted_rows(
        tracker.bursts.read().filter("is_closed"), *columns
    ) == collect_sorted_rows(expected_df, *columns)


def test_processing_time_timeout_closes_burst_without_new_data(folder, inbox):
    feed = [
        datagram(1),
        datagram(2),
        datagram(3, source="b"),
        datagram(4, "complete", source="b"),
    ]
    feed.append(datagram(5, "complete", source="c"))
    start_time = time.monotonic()
    job = ProcessingTimeBurstTracker(folder, timedelta(seconds=2)).drain(
        inbox.deliver(feed)
    )
    assert time.monotonic() - start_time >= 2
    assert collect_sorted_rows(job.closed_bursts()) == [
        ("a", 1, 2, 2, "silence"),
        ("b", 3, 3, 1, "marker"),
    ]


def test_markers_in_one_micro_batch_close_new_and_recovered_bursts(folder, inbox):
    with pytest.raises(StreamingQueryException):
        inject_failure_after_write(
            ProcessingTimeBurstTracker(folder, timedelta(minutes=5))
        ).drain(inbox.deliver([datagram(1)]))
    payloads = ["x", "complete", "complete", "x", "x", "complete", "x"]
    job = ProcessingTimeBurstTracker(folder, timedelta(seconds=1)).drain(
        inbox.deliver(list(map(datagram, range(2, 9), payloads)))
    )
    expected = [
        ("a", 1, 2, 2, "marker"),
        ("a", 5, 6, 2, "marker"),
        ("a", 8, 8, 1, "silence"),
    ]
    assert collect_sorted_rows(job.closed_bursts()) == expected


def test_each_published_version_is_evaluated_once(spark, folder):
    fleet_df = frame(spark, schemas.TELEMETRY_SCHEMA, degrading_unit_rows(1, 25))
    truth_df = frame(spark, schemas.TRUTH_SCHEMA, [(1, 10)])
    model_source = ManualStreamSource(folder, schemas.MODEL_VERSIONS_SCHEMA)
    for batch in ([("life", 2), ("other", 1)], [("life", 2), ("life", 1)]):
        rows = [
            model_row(name, version, "regression", [[0.0] * 625], [version])
            for name, version in batch
        ]
        job = ImportedModelEvaluationJob(folder, "life", fleet_df, truth_df).drain(
            model_source.deliver(rows)
        )
    assert collect_sorted_rows(job.history.read(), "model_version", "mae") == [
        (1, 9),
        (2, 8),
    ]


def burst_datagrams(unit_id, lifetime):
    rows = degrading_unit_rows(unit_id, lifetime)
    return [
        datagram(
            1000 * unit_id + cycle, telemetry_line(unit_id, cycle, value), 10 * unit_id
        )
        for _, cycle, value, *_ in rows
    ]
