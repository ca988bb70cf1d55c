import math

import pytest
from pyspark.sql import functions as F

from freshet import schemas
from freshet.jobs.trial_publishing import VersionCatalog
from freshet.operators import metrics
from freshet.operators.model_outputs import (
    filter_classification_samples,
    with_predictions,
)
from freshet.operators.trials import (
    select_best_trials,
    explode_loss_curves,
    apply_early_stopping,
)
from tests.builders import frame, collect_sorted_rows

PREDICTIONS_SCHEMA = "label int, prediction int"


def trial(
    trial_id, loss=None, folds=None, experiment=1, status="ok", name="model", run=None
):
    return (
        trial_id,
        experiment,
        name,
        run or f"run{trial_id}",
        status,
        f"params{trial_id}",
        loss,
        folds,
    )


def test_confusion_matrix_is_normalized_by_predicted_class(spark):
    predictions_df = frame(
        spark, PREDICTIONS_SCHEMA, zip([0, 0, 0, 1, 1], [0, 1, 1, 1, 0])
    )
    expected = [(0, 0, 1, 1 / 2), (0, 1, 2, 2 / 3), (1, 0, 1, 1 / 2), (1, 1, 1, 1 / 3)]
    assert collect_sorted_rows(metrics.confusion_counts(predictions_df)) == expected
    assert collect_sorted_rows(metrics.binary_confusion_counts(predictions_df)) == [
        (1, 2, 1, 0.4)
    ]
    assert predictions_df.agg(metrics.accuracy()).first()[0] == 0.4


def test_classification_report_scores_unpredicted_class_as_zero(spark):
    predictions_df = frame(spark, PREDICTIONS_SCHEMA, [(0, 0), (0, 0), (0, 0), (1, 0)])
    assert {
        entry: values
        for entry, *values in metrics.build_classification_report(
            predictions_df
        ).collect()
    } == {
        "0": pytest.approx([3 / 4, 1, 6 / 7, 3]),
        "1": [0, 0, 0, 1],
        "macro avg": pytest.approx([3 / 8, 1 / 2, 3 / 7, 4]),
        "weighted avg": pytest.approx([9 / 16, 3 / 4, 9 / 14, 4]),
        "accuracy": [3 / 4, 3 / 4, 3 / 4, 4],
    }
    assert metrics.build_classification_report(predictions_df.limit(0)).isEmpty()


def test_best_threshold_breaks_ties_by_lowest_value(spark):
    scores_df = frame(
        spark,
        "label int, score double",
        [(0, 0.2), (1, 0.6), (1, 0.8), (0, math.nan), (0, None)],
    )
    assert collect_sorted_rows(
        metrics.find_best_threshold(scores_df, candidates=[0.6, 0.1, 0.5, 0.2])
    ) == [(0.2, 1.0)]


def test_r_squared_can_be_negative_and_is_defined_for_constant_labels(spark):
    rows = [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 5),
        ("b", 0.1, 0.1),
        ("b", 0.1, 0.1),
        ("c", 0.1, 0.1),
        ("c", 0.1, 1.1),
    ]
    metrics_df = metrics.regression_metrics(
        frame(spark, "g string, label double, prediction double", rows), ["g"]
    )
    by_group = {row.g: row for row in metrics_df.collect()}
    assert by_group["a"][1:] == pytest.approx((3, 2 / 3, 4 / 3, math.sqrt(4 / 3), -1))
    assert (by_group["b"].r2, by_group["c"].r2) == (1, 0)


def test_log_loss_is_finite_for_zero_probability(spark):
    loss = (
        frame(spark, "p double", [(0.0,), (None,)])
        .agg(metrics.cross_entropy(F.col("p")))
        .first()[0]
    )
    assert loss == pytest.approx(-math.log(1e-7))


def test_predictions_handle_tied_and_malformed_outputs(spark):
    cases = [
        ("binary", [0.5, 0.5], 0.5, 0),
        ("binary", [0.49, 0.51], 0.51, 1),
        ("binary", [0.0, math.nan], None, 0),
        ("binary", None, None, 0),
        ("multiclass", [0.4, 0.4, 0.2], 0.4, 0),
        ("multiclass", [0.4, None, 0.2], None, None),
        ("multiclass", [0.4, -math.inf, 0.2], None, None),
        ("multiclass", [0.4, 0.6], None, None),
        ("regression", [], None, None),
        ("ranking", [1.0, 1.0], None, None),
    ]
    rows = [(k, *case[:2]) for k, case in enumerate(cases)]
    samples_df = frame(spark, "k int, task string, outputs array<double>", rows)
    actual = collect_sorted_rows(
        with_predictions(samples_df, n_classes=3), "k", "score", "prediction"
    )
    assert actual == [(k, *case[2:]) for k, case in enumerate(cases)]


def test_filters_out_invalid_labels(spark):
    rows = [
        ("binary", label, [0.0, 1.0])
        for label in (0.0, 1.0, 2.0, 0.5, 1e300, math.nan, None)
    ]
    samples_df = frame(spark, "task string, label double, outputs array<double>", rows)
    assert collect_sorted_rows(filter_classification_samples(samples_df), "label") == [
        (0,),
        (1,),
    ]


def test_best_trial_excludes_failed_and_non_finite_and_breaks_ties_by_id(spark):
    rows = [trial(1, -9.0, status="fail"), trial(2, math.nan), trial(3, -math.inf)]
    rows += [trial(5, -1.0), trial(4, -1.0), trial(4, -1.0)]
    assert collect_sorted_rows(
        select_best_trials(frame(spark, schemas.TRIALS_SCHEMA, rows)),
        "trial_id",
        "n_candidates",
    ) == [(4, 2)]


def test_loss_curve_is_truncated_at_first_incomplete_round(spark):
    fold_losses = [
        [[4.0, 6.0, 1.0, 1.0], [2.0, 4.0, math.nan, 1.0]],
        [[1.0], None],
        [[1.0], []],
        [],
        [[2.0, 1.0], [4.0]],
    ]
    trials_df = frame(
        spark,
        schemas.TRIALS_SCHEMA,
        [trial(trial_id, folds=losses) for trial_id, losses in enumerate(fold_losses)],
    )
    assert collect_sorted_rows(explode_loss_curves(trials_df)) == [
        (0, 1, 2, 3, 3),
        (0, 2, 2, 5, 3),
        (4, 1, 2, 3, 3),
    ]


def test_early_stopping_ignores_improvements_after_patience_is_exhausted(spark):
    improves_after_stop = [[3.0, 2.0, 2.0, 5.0, 0.0]]
    improves_within_patience = [[3.0, 2.0, 2.0, 1.0]]
    rows = [
        trial(1, folds=improves_after_stop),
        trial(2, folds=improves_within_patience),
        trial(3, folds=improves_within_patience),
    ]
    result_df = apply_early_stopping(
        frame(spark, schemas.TRIALS_SCHEMA, rows), patience=2
    )
    assert collect_sorted_rows(result_df.drop("experiment_id")) == [
        (1, 2, 2, 4, False),
        (2, 4, 1, 4, True),
        (3, 4, 1, 4, False),
    ]


def test_best_trials_are_published_idempotently_in_trial_order(spark, folder):
    schema = "model_name string, model_version int, run_id string, description string"
    existing_versions = [("model", 1, "old", None), ("model", 5, "known", "None")]
    runs = [
        ("model", "b"),
        ("model", "known"),
        ("model", "a"),
        ("model", "b"),
        ("fresh", "known"),
    ]
    trials = [
        trial(trial_id, 1.0, experiment=trial_id, name=name, run=run)
        for trial_id, (name, run) in enumerate(runs)
    ]
    catalog = VersionCatalog(folder)
    for _ in range(2):
        catalog.start_from(frame(spark, schema, existing_versions))
        catalog.publish_winners(frame(spark, schemas.TRIALS_SCHEMA, trials))
    assert collect_sorted_rows(
        catalog.read(),
        "model_name",
        "model_version",
        "run_id",
        "description",
        "loss",
        "stage",
    ) == [
        ("fresh", 1, "known", "params4", 1.0, "Production"),
        ("model", 1, "old", None, None, "Archived"),
        ("model", 5, "known", "None", None, "Archived"),
        ("model", 6, "b", "params0", 1.0, "Archived"),
        ("model", 7, "a", "params2", 1.0, "Production"),
    ]
