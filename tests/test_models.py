import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from freshet import schemas
from freshet.jobs.version_studies import (
    compare_models,
    evaluate_versions,
    build_prediction_trace,
)
from freshet.jobs.wine import load_quality_model, train_quality_model
from freshet.models import dense
from freshet.models.elastic_net import coefficients, fit_elastic_net
from freshet.models.registry import ModelRegistry, UnknownModelError
from freshet.models.search_space import Uniform, sample_configurations
from tests.builders import (
    constant_digit_model_row,
    frame,
    model_row,
    make_digit_pixels,
    collect_sorted_rows,
    degrading_unit_rows,
)

WINDOWS_SCHEMA = "seq array<array<float>>, rul bigint, label int"


def test_sampled_configurations_are_distinct_reproducible_and_in_bounds():
    space = {"width": range(3), "kind": ["a", "b"]}
    assert (
        len({tuple(config.values()) for config in sample_configurations(space, 6)}) == 6
    )
    assert sample_configurations(space, 4, seed=1) == sample_configurations(
        space, 4, seed=1
    )
    assert all(
        2 <= config["rate"] <= 3
        for config in sample_configurations({"rate": Uniform(2, 3)}, 50)
    )
    with pytest.raises(ValueError):
        sample_configurations(space, 7)


def test_imported_models_load_by_version_and_validate_input_size(spark):
    rows = [
        model_row("m", 1, "regression", [[1.0, 1.0]], [0.5]),
        model_row(
            "m",
            4,
            "binary",
            [[1.0]],
            [0.0],
            hidden_weights=[[1.0, -1.0]],
            hidden_bias=[0.0],
        ),
    ]
    versions_df = frame(spark, schemas.MODEL_VERSIONS_SCHEMA, rows)
    models = [
        dense.load_dense_model(versions_df, "m", 1),
        dense.load_dense_model(versions_df, "m"),
    ]
    input_df = frame(spark, "x array<float>", [([1.0, 3.0],), ([2.0, None],)])
    scores = [
        row[0]
        for row in collect_sorted_rows(
            input_df.select(dense.predict_scores(models, F.col("x")))
        )
    ]
    assert scores == [[2.5, pytest.approx(1 / (1 + math.exp(-2)))], [4.5, 0.5]]

    with pytest.raises(UnknownModelError, match="no version 2"):
        dense.load_dense_model(versions_df, "m", 2)
    with pytest.raises(PythonException, match="takes 2 inputs"):
        input_df.select(dense.predict_scores(models, F.slice("x", 1, 1))).collect()


def test_all_models_are_applied_when_weights_exceed_per_pass_limit(spark, monkeypatch):
    monkeypatch.setattr(dense, "MAX_WEIGHTS_PER_PASS", 1)
    rows = [
        model_row("m", version, "regression", [[1.0]], [version])
        for version in (1, 2, 3)
    ]
    regressors_df = frame(spark, schemas.MODEL_VERSIONS_SCHEMA, rows)
    metrics_df = evaluate_versions(
        frame(spark, WINDOWS_SCHEMA, [([[5.0]], 5, 1)]), regressors_df
    )
    assert collect_sorted_rows(metrics_df, "model_version", "mae") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]

    classifiers_df = frame(
        spark,
        schemas.MODEL_VERSIONS_SCHEMA,
        [constant_digit_model_row(1, 7), constant_digit_model_row(2, 3)],
    )
    requests_df = frame(
        spark,
        "model_version int, data array<float>",
        [(version, make_digit_pixels(0)) for version in (1, 2, 9)],
    )
    predictions_df = dense.classify_with_versions(
        requests_df, F.col("data"), classifiers_df
    )
    assert collect_sorted_rows(predictions_df, "model_version", "prediction") == [
        (1, 7),
        (2, 3),
        (9, None),
    ]


def test_evaluation_handles_empty_test_set_and_breaks_ties_by_lowest_version(spark):
    rows = [
        model_row("m", version, "binary", [[0.0]], [version - 1.5])
        for version in (1, 2, 3)
    ]
    versions_df = frame(spark, schemas.MODEL_VERSIONS_SCHEMA, rows)
    windows_df = frame(spark, WINDOWS_SCHEMA, [([[1.0]], 5, 1)])
    metrics_df = evaluate_versions(windows_df.limit(0), versions_df)
    assert (
        collect_sorted_rows(metrics_df, "n_samples", "accuracy", "report[1].f1_score")
        == [(0, None, 0)] * 3
    )
    assert collect_sorted_rows(compare_models(windows_df, versions_df, 1, 9)) == [
        ("m", "accuracy", 3, 2 / 3, 1, 2)
    ]
    assert compare_models(windows_df, versions_df, 7, 9).isEmpty()


def test_prediction_trace_numbers_windows_across_units_and_handles_missing_versions(
    spark,
):
    fleet_df = frame(
        spark,
        schemas.TELEMETRY_SCHEMA,
        [row for unit in (1, 2, 3, 4) for row in degrading_unit_rows(unit, 27)],
    )
    versions_df = frame(
        spark,
        schemas.MODEL_VERSIONS_SCHEMA,
        [model_row("m", 1, "regression", [[0.0] * 625], [7.0])],
    )
    models_by_column = {"absent": ("m", 2), "present": ("m", 1)}
    trace_df = build_prediction_trace(
        fleet_df,
        frame(spark, schemas.TRUTH_SCHEMA, [(2, 10)]),
        versions_df,
        models_by_column,
        range(3, 5),
    )
    assert collect_sorted_rows(trace_df) == [
        (3, 2, 27, 10, None, 7),
        (4, 3, 26, None, None, 7),
    ]


@pytest.mark.parametrize(
    ("n_rows", "alpha", "l1_ratio"),
    [(200, 0.5, 0.5), (200, 0.1, 1.0), (200, 2.0, 0.0), (1, 0.5, 0.5)],
)
def test_elastic_net_satisfies_optimality_conditions(spark, n_rows, alpha, l1_ratio):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n_rows, 4)) * [30, 1, 0.003, 0] + [100, 0, 1, 5]
    y = x @ [0.1, -3, 1, 0] + rng.normal(size=n_rows)
    train_df = frame(
        spark,
        "a double, b double, c double, d double, y double",
        np.column_stack([x, y]).tolist(),
    )
    *weights, intercept = coefficients(
        fit_elastic_net(train_df, list("abcd"), "y", alpha, l1_ratio)
    ).values()

    residuals = y - x @ weights - intercept
    neg_gradients = x.T @ residuals / n_rows - alpha * (1 - l1_ratio) * np.array(
        weights
    )
    assert residuals.mean() == pytest.approx(0, abs=1e-8)
    for weight, neg_gradient in zip(weights, neg_gradients):
        assert neg_gradient == pytest.approx(
            alpha * l1_ratio * np.sign(weight),
            abs=1e-5 + alpha * l1_ratio * (weight == 0),
        )


def test_wine_training_registers_one_version_per_run_id(tiny, folder):
    for run_id, alpha in (("a", 0.5), ("b", 0.1), ("b", 0.1)):
        train_quality_model(tiny.table("wine_lines"), folder, alpha, run_id=run_id)
    registry = ModelRegistry(folder / "registry")
    assert collect_sorted_rows(registry.versions(), "model_version", "run_id") == [
        (1, "a"),
        (2, "b"),
    ]
    logged_runs = collect_sorted_rows(
        registry.runs(), "params.alpha", "sort_array(map_keys(metrics))"
    )
    assert logged_runs == [
        ("0.1", ["mae", "r2", "rmse"]),
        ("0.5", ["mae", "r2", "rmse"]),
    ]
    assert coefficients(load_quality_model(folder)) != coefficients(
        load_quality_model(folder, 1)
    )


def make_census_df(spark, n_rows, occupation_expr, label_expr):
    columns = (
        "id as row_id",
        "'e' as education",
        f"string({occupation_expr}) as occupation",
        "'n' as native_country",
    )
    return spark.range(n_rows).selectExpr(
        *columns, f"int({label_expr}) as income_label"
    )
