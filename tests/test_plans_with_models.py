"""Test queries that have no exact SQL reference, using holdout metrics, round trips and invariants."""

import json
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from freshet.cli import main
from freshet.jobs.census import get_labelled_rows
from freshet.plans import census, feed, images, serving, wine
from freshet.plans.feed_sql import LAND_TELEMETRY_STREAM
from freshet.plans.fleet_sql import BUILD_ALL_TEST_SEQUENCES, UNIT_LIFETIMES
from freshet.plans.images_sql import IMAGES_CTES
from freshet.plans.serving_sql import (
    ACTIVE_MODEL_VERSION,
    APPEND_TRAINING_IMAGES_STREAM,
    ROUTE_MESSAGES,
)
from freshet.plans.wine_sql import READ_WINE_CSV
from freshet.schemas import WINE_FEATURES
from tests.sql_comparison import assert_same_rows, run_sql


def f1_score(scored: pd.DataFrame) -> float:
    actual_positive = scored.income_label == 1
    predicted_positive = scored.probability > 0.5
    return (
        2
        * (actual_positive & predicted_positive).sum()
        / (actual_positive.sum() + predicted_positive.sum())
    )


def f1_gain_over_positive_baseline(scored: pd.DataFrame) -> float:
    return f1_score(scored) - f1_score(scored.assign(probability=1))


def error_ratio_to_majority_baseline(scored: pd.DataFrame) -> float:
    if "predicted_rul" in scored:
        return (scored.predicted_rul - scored.rul).abs().mean() / (
            scored.rul - scored.rul.median()
        ).abs().mean()
    return (scored.prediction != scored.label).mean() / (
        scored.label != scored.label.mode()[0]
    ).mean()


def test_image_classifier_meets_holdout_accuracy_threshold(spark, small):
    scored = images.train_image_classifier(spark, small.path).toPandas()
    probabilities = np.stack(scored.probabilities)
    assert (scored.prediction == scored.label).mean() >= 0.75
    assert (
        probabilities.argmax(axis=1) == scored.prediction
    ).all() and probabilities.sum(axis=1) == pytest.approx(1)


def test_image_bootstrap_selects_first_trial_with_best_accuracy(spark, small):
    scored = images.image_model_bootstrap(spark, small.path).toPandas()
    accuracies = (scored.prediction == scored.label).groupby(scored.trial).mean()
    assert len(accuracies) == 10 and accuracies.max() >= 0.7
    assert set(scored.trial[scored.is_best]) == {accuracies.idxmax()}


def test_cumulative_retraining_uses_all_images_before_last_trigger(spark, small):
    scored = serving.image_cumulative_retrain(spark, small.path).toPandas()
    assert (scored.prediction == scored.label).mean() >= 0.7
    stored_images_sql = f"""
        SELECT source_id FROM ({APPEND_TRAINING_IMAGES_STREAM})
        WHERE origin = 'initial' OR source_id < (SELECT max(message_id) FROM ({ROUTE_MESSAGES}) WHERE kind = 'retrain')
    """
    assert set(scored.n_stored) == {run_sql(stored_images_sql, small.path).num_rows}


def test_income_classifier_beats_positive_baseline(spark, small):
    assert (
        f1_gain_over_positive_baseline(
            census.train_income_classifier(spark, small.path).toPandas()
        )
        >= 0.1
    )


def test_incremental_income_retraining_uses_all_full_batches(spark, small):
    scored = (
        census.census_incremental_retrain(spark, small.path)
        .toPandas()
        .sort_values("line_id")
    )
    n_appended = len(scored) // 200 * 200
    n_base = small.table("census").where("income_bracket is not null").count()
    assert list(scored.in_training) == [i < n_appended for i in range(len(scored))]
    assert set(zip(scored.model_id, scored.n_training)) == {
        (n_appended // 200, n_base + n_appended)
    }
    assert f1_gain_over_positive_baseline(scored) >= 0.1


def test_served_income_predictions_beat_positive_baseline(spark, small):
    labels_df = get_labelled_rows(census.read_census_updates(spark, small.path))
    scored = (
        census.score_census_stream(spark, small.path)
        .join(labels_df, "line_id")
        .toPandas()
    )
    assert [json.loads(payload)["prediction"] for payload in scored.payload] == list(
        scored.prediction
    )
    assert f1_gain_over_positive_baseline(scored) >= 0.1


def log_loss(scored: pd.DataFrame) -> float:
    return -np.log(
        scored.probability.where(scored.income_label == 1, 1 - scored.probability)
    ).mean()


@pytest.mark.parametrize(
    ("query", "loss"),
    [
        (census.census_tune_by_log_loss, log_loss),
        (census.census_tune_by_f1, lambda scored: -f1_score(scored)),
    ],
)
def test_tuning_selects_lowest_loss_trial_and_beats_positive_baseline(
    spark, small, query, loss
):
    result = query(spark, small.path).toArrow()
    folds = census.census_stratified_folds(spark, small.path).toArrow()
    assert_same_rows(result.select(folds.column_names), pa.concat_tables([folds] * 3))
    scored = result.to_pandas()
    losses = (
        scored.groupby(["trial", "fold"])[["income_label", "probability"]]
        .apply(loss)
        .groupby("trial")
        .mean()
    )
    assert set(scored.trial[scored.is_best]) == {losses.idxmin()}
    assert f1_gain_over_positive_baseline(scored[scored.is_best]) >= 0.1


def weekly_histories(data_dir: str, n_units: int):
    """Yield the batch keys, cumulative keys and training window count for run 0 and then for each week."""
    initial_keys_sql = f"SELECT DISTINCT unit_id, cycle FROM telemetry QUALIFY dense_rank() OVER (ORDER BY unit_id) <= {n_units}"
    lines = run_sql(LAND_TELEMETRY_STREAM, data_dir).to_pandas()
    weekly_keys = [
        week[["unit_id", "cycle"]]
        for _, week in lines.groupby(lines.sent_at.dt.strftime("%G-%V"))
    ]
    history = None
    for keys in [run_sql(initial_keys_sql, data_dir).to_pandas(), *weekly_keys]:
        history = (
            pd.concat([history, keys])
            .drop_duplicates()
            .sort_values(["unit_id", "cycle"], ignore_index=True)
        )
        yield keys.drop_duplicates(), history, (
            history.groupby("unit_id").size().tail(n_units) - 25
        ).clip(0).sum()


def test_feedback_loop_switches_model_versions_at_batch_boundaries(
    spark, small, folder
):
    for _ in range(2):
        scored = serving.image_feedback_loop(
            spark, small.path, 2, folder.path
        ).toPandas()
    assert sorted(scored.message_id) == sorted(
        run_sql(ACTIVE_MODEL_VERSION, small.path)["message_id"].to_pylist()
    )
    assert set(scored.groupby("batch_id").model_version.nunique()) == {1}
    accuracy = (scored.prediction == scored.label).groupby(scored.model_version).mean()
    assert (
        list(accuracy.index) == [1, 2, 3]
        and min(accuracy[2], accuracy[3]) > accuracy[1]
    )


def test_approx_feed_counts_are_within_tolerance(spark, tiny):
    exact_counts_sql = f"""
        SELECT source, count(*), count(DISTINCT unit_id), count(DISTINCT (unit_id, cycle))
        FROM ({LAND_TELEMETRY_STREAM}) GROUP BY source ORDER BY source"""
    approx_counts = (
        feed.approx_feed_unit_counts(spark, tiny.path).orderBy("source").toPandas()
    )
    np.testing.assert_allclose(
        approx_counts.iloc[:, 1:],
        run_sql(exact_counts_sql, tiny.path).to_pandas().iloc[:, 1:],
        rtol=0.05,
    )


def test_wall_clock_bursts_split_stored_feed_at_markers(spark, tiny):
    expected_bursts_sql = """
        SELECT source, min(datagram_id) AS first_datagram_id, count(*) AS n_datagrams
        FROM (SELECT *, count(*) FILTER (payload = 'complete') OVER (PARTITION BY source ORDER BY datagram_id) AS n
              FROM telemetry_feed)
        WHERE payload IS DISTINCT FROM 'complete' GROUP BY source, n"""
    bursts_df = feed.wall_clock_bursts(spark, tiny.path).select(
        "source", "first_datagram_id", "n_datagrams"
    )
    assert_same_rows(bursts_df.toArrow(), run_sql(expected_bursts_sql, tiny.path))


def test_published_requests_round_trip_non_initial_images_with_deterministic_ids(
    spark, tiny
):
    first_run, second_run = (
        images.publish_image_requests(spark, tiny.path).toArrow() for _ in range(2)
    )
    expected = run_sql(
        f"WITH {IMAGES_CTES} SELECT sample_id, data, label FROM images WHERE NOT is_initial",
        tiny.path,
    )
    assert_same_rows(first_run.select(expected.column_names), expected)
    assert_same_rows(first_run, second_run)

    requests = first_run.to_pandas()
    assert requests.request_id.is_unique
    assert requests.request_id.str.fullmatch(
        r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    ).all()
    assert all(
        set(json.loads(payload)) == {"request_id", "data", "label"}
        for payload in requests.payload
    )


def test_wine_metrics_are_computed_on_test_split(spark, tiny):
    scored = wine.wine_quality_regression(spark, tiny.path).toPandas()
    test_rows = scored[scored.is_test]
    split = wine.wine_random_split(spark, tiny.path).toPandas()
    assert set(test_rows.line_id) == set(split.line_id[split.subset == "test"])
    errors = test_rows.prediction - test_rows.quality
    assert abs(len(test_rows) - len(scored) / 4) <= 2 * math.sqrt(len(scored))
    expected = [
        math.sqrt((errors**2).mean()),
        errors.abs().mean(),
        1 - (errors**2).mean() / test_rows.quality.var(ddof=0),
    ]
    assert scored[["rmse", "mae", "r2"]].drop_duplicates().to_numpy().tolist() == [
        pytest.approx(expected)
    ]


def test_wine_coefficients_match_coordinate_descent_reference(spark, tiny):
    samples = run_sql(READ_WINE_CSV, tiny.path).to_pandas()[[*WINE_FEATURES, "quality"]]
    covariance = samples.cov(ddof=0).to_numpy()
    weights = np.zeros(len(WINE_FEATURES))
    for j in list(range(len(weights))) * 500:
        partial_residual_cov = (
            covariance[j, -1]
            - covariance[j, :-1] @ weights
            + covariance[j, j] * weights[j]
        )
        weights[j] = (
            np.sign(partial_residual_cov)
            * max(abs(partial_residual_cov) - 0.25, 0)
            / (covariance[j, j] + 0.25)
        )
    expected = {
        **dict(zip(WINE_FEATURES, weights)),
        "intercept": samples.mean() @ [*-weights, 1],
    }
    assert dict(
        wine.elastic_net_coefficients(spark, tiny.path).collect()
    ) == pytest.approx(expected, rel=1e-6, abs=0)


def test_cli_lists_and_runs_queries(spark, tiny, tmp_path, capsys):
    main(["list"])
    assert (
        "first_units_snapshot [n_units]: The initial training set"
        in capsys.readouterr().out
    )
    main(
        [
            "run",
            "first_units_snapshot",
            tiny.path,
            "--set",
            "n_units=2",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .select("unit_id")
        .distinct()
        .count()
        == 2
    )
