"""Small test cases with hand-computed expected results."""

from pyspark.sql import functions as F

from freshet import schemas
from freshet.functions.tensors import single_step_sequence
from freshet.jobs.version_studies import (
    RegressorErrorHistory,
    confusion_matrix_by_version,
    evaluate_version_range,
)
from freshet.operators.feed import find_unit_runs, compute_packet_loss
from freshet.operators.images import build_training_tensors
from freshet.operators.messages import (
    accuracy_by_active_version,
    checkpoint_message_metadata,
)
from freshet.operators.rolling_sets import training_sets_by_burst
from freshet.operators.units import compute_packet_loss_levels
from tests.builders import (
    announcement_row,
    answer,
    timestamp_at,
    telemetry_line,
    frame,
    model_row,
    get_executed_plan,
    request,
    collect_sorted_rows,
    telemetry_row,
)

WINDOWS_SCHEMA = "seq array<array<float>>, rul bigint, label int"


def make_feed_df(spark, datagrams):
    rows = [
        (i, source, timestamp_at(seconds), payload)
        for i, (source, seconds, payload) in enumerate(datagrams)
    ]
    return frame(spark, schemas.FEED_SCHEMA, rows)


def test_packet_loss_counts_distinct_cycles_starting_at_one(spark):
    datagrams = [
        ("a", 0, telemetry_line(*key))
        for key in [(1, 0), (1, 1), (1, 4), (1, 4), (2, 6)]
    ]
    feed_df = make_feed_df(
        spark, [*datagrams, ("a", 0, "1 2 cut"), ("b", 0, telemetry_line(1, 1))]
    )
    assert collect_sorted_rows(compute_packet_loss(feed_df)) == [
        ("a", 2, 3, 10, 0.7),
        ("b", 1, 1, 1, 0),
    ]


def test_packet_loss_rounds_to_nearest_level_and_down_on_ties(spark):
    received_counts = {1: 40, 2: 37, 3: 36, 4: 32, 5: 31, 6: 25, 7: 24}
    keys = [
        (unit_id, cycle)
        for unit_id, count in received_counts.items()
        for cycle in [0, 40, *range(41 - count, 41)]
    ]
    levels_df = compute_packet_loss_levels(
        frame(spark, "unit_id bigint, cycle bigint", keys)
    )
    assert dict(collect_sorted_rows(levels_df)) == {
        1: 0,
        2: 0,
        3: 15,
        4: 15,
        5: 25,
        6: 25,
        7: 50,
    }


def test_run_ends_only_when_unit_changes_within_source(spark):
    payloads = [
        ("a", telemetry_line(1, 1)),
        ("b", telemetry_line(9, 1)),
        ("a", "complete"),
        ("a", telemetry_line(1, 2)),
    ]
    payloads += [("a", telemetry_line(2, 1)), ("a", telemetry_line(1, 3))]
    runs_df = find_unit_runs(
        make_feed_df(spark, [(source, 0, payload) for source, payload in payloads])
    )
    assert collect_sorted_rows(runs_df) == [
        ("a", 1, 1, 0, 3, 2),
        ("a", 2, 2, 4, 4, 1),
        ("a", 3, 1, 5, 5, 1),
        ("b", 1, 9, 1, 1, 1),
    ]


def test_training_set_uses_highest_unit_ids_as_of_burst_end(spark):
    history_df = frame(
        spark,
        schemas.TELEMETRY_SCHEMA,
        [telemetry_row(*key) for key in [(1, 1), (2, 1), (2, 2), (50, 1)]],
    )
    burst_a = [("a", 0, telemetry_line(3, 1)), ("a", 2, telemetry_line(3, 2))]
    burst_b = [("b", 1, telemetry_line(2, 2))]
    feed_df = make_feed_df(
        spark, [*burst_a, *burst_b, ("a", 10, "noise"), ("a", 20, telemetry_line(7, 1))]
    )
    training_sets = collect_sorted_rows(
        training_sets_by_burst(history_df, feed_df, 2),
        "step",
        "source",
        "lowest_unit",
        "highest_unit",
        "n_rows",
    )
    assert training_sets == [(1, "b", 1, 2, 3), (2, "a", 2, 3, 4), (3, "a", 3, 7, 3)]


def test_attributes_request_to_model_version_active_on_arrival(spark):
    rows = [
        request(1, 3),
        announcement_row(2, 2),
        answer(3, "r1", 3),
        request(4, 5),
        announcement_row(5, 99),
        request(6, 1),
    ]
    decoded_df = checkpoint_message_metadata(
        frame(
            spark,
            schemas.MESSAGES_SCHEMA,
            [*rows, answer(7, "r4", 0), answer(8, "r4", 5)],
        )
    )
    known_versions_df = frame(spark, "model_version int", [(1,), (2,)])
    assert collect_sorted_rows(
        accuracy_by_active_version(decoded_df, known_versions_df)
    ) == [(1, 1, 1, 1, 1), (2, 2, 1, 0, 0)]


def make_constant_regressors_df(spark, predictions):
    rows = [
        model_row(name, version, "regression", [[0.0]], [value])
        for (name, version), value in predictions.items()
    ]
    return frame(spark, schemas.MODEL_VERSIONS_SCHEMA, rows)


def test_averages_mae_over_version_range_of_named_model(spark):
    windows_df = frame(spark, WINDOWS_SCHEMA, [([[0.0]], 10, 1), ([[0.0]], 20, 1)])
    versions_df = make_constant_regressors_df(
        spark,
        {("m", 1): 99, ("m", 2): 10, ("m", 4): 30, ("m", 5): 99, ("other", 3): 99},
    )
    metrics_df = evaluate_version_range(windows_df, versions_df, "m", 2, 4)
    assert collect_sorted_rows(metrics_df, "model_version", "mae", "mean_mae") == [
        (2, 5, 10),
        (4, 15, 10),
    ]


def test_error_history_upserts_only_evaluated_versions(spark, folder):
    windows_df = frame(spark, WINDOWS_SCHEMA, [([[0.0]], 10, 1)])
    history = RegressorErrorHistory(folder)
    history.evaluate(
        windows_df,
        make_constant_regressors_df(spark, {("m", 1): 11, ("m", 2): 12}),
        "test",
        "first",
    )
    history.evaluate(
        windows_df,
        make_constant_regressors_df(spark, {("m", 2): 15}),
        "training",
        "second",
    )
    assert collect_sorted_rows(history.table.read()) == [
        ("m", 1, "test", 1),
        ("m", 2, "training", 5),
    ]


def test_confusion_matrix_is_normalized_by_predicted_class(spark):
    windows_df = frame(
        spark,
        WINDOWS_SCHEMA,
        [([[x]], 0, label) for x, label in [(1, 1), (1, 1), (1, 1), (1, 0), (-1, 1)]],
    )
    classifier_df = frame(
        spark,
        schemas.MODEL_VERSIONS_SCHEMA,
        [model_row("m", 1, "binary", [[1.0]], [0.0])],
    )
    cells = collect_sorted_rows(
        confusion_matrix_by_version(windows_df, classifier_df),
        "true_class",
        "predicted_class",
        "n",
        "share",
    )
    assert cells == [(0, 0, 0, 0), (0, 1, 1, 0.25), (1, 0, 1, 1), (1, 1, 3, 0.75)]


def test_single_step_sequence_preserves_nulls(spark):
    df = frame(spark, "a int, b double", [(1, None)])
    assert collect_sorted_rows(df.select(single_step_sequence(["b", "a"]))) == [
        ([[None, 1]],)
    ]


def test_holds_out_last_images_for_validation_without_shuffle(spark):
    images_df = spark.range(10).selectExpr(
        "id as sample_id", "if(id = 3, 'test', 'train') as origin", "1 as label"
    )
    tensors_df = build_training_tensors(
        images_df.withColumn("pixels", F.lit([0, 255])), shape=(2, 1), n_classes=2
    )
    assert "Exchange" not in get_executed_plan(
        tensors_df
    ) and "ExistingRDD" not in get_executed_plan(tensors_df)
    assert collect_sorted_rows(tensors_df.filter("subset = 'validation'")) == [
        (3, [[0], [1]], [0, 1], "validation")
    ]
