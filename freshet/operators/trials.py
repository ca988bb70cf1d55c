"""Operators on hyperparameter search logs: loss curves, early stopping, best trials and model versioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.execution import with_column_evaluated_once
from freshet.functions.numbers import is_finite
from freshet.operators.ordering import add_run_numbers

EARLY_STOPPING_PATIENCE = 20
STAGE_PRODUCTION = "Production"
STAGE_ARCHIVED = "Archived"


def select_best_trials(trials: DataFrame) -> DataFrame:
    """Return each experiment's finished trial with the lowest finite loss (earliest on ties), with ``n_candidates``."""
    trial_cols = ["loss", "trial_id", "model_name", "run_id", "params"]
    candidates_df = (
        _finished(trials)
        .filter(is_finite(F.col("loss")))
        .select("experiment_id", *trial_cols)
        .distinct()
    )
    return (
        candidates_df.groupBy("experiment_id")
        .agg(
            F.min(F.struct(*trial_cols)).alias("best"),
            F.count("*").alias("n_candidates"),
        )
        .select("experiment_id", "best.*", "n_candidates")
    )


def compute_mean_loss_curves(trials: DataFrame) -> DataFrame:
    """Return one row per finished, cross-validated trial, with ``n_folds`` and its ``curve`` of mean loss per round.

    The curve is truncated before the first round in which any fold lacks a finite loss. Empty curves are dropped.
    """
    finite_length_expr = """
        coalesce(
            nullif(array_position(transform(fold, loss -> abs(loss) < double('infinity') <=> true), false), 0) - 1,
            array_size(fold),
            0)
    """
    n_rounds = F.expr(
        f"array_min(transform(fold_losses, fold -> {finite_length_expr}))"
    )
    curve_expr = """
        transform(
            sequence(0, int(n_rounds) - 1),
            i -> aggregate(fold_losses, 0d, (total, fold) -> total + fold[i]) / size(fold_losses))
    """
    cross_validated_df = _finished(trials).filter(F.array_size("fold_losses") > 0)
    return (
        with_column_evaluated_once(cross_validated_df, "n_rounds", n_rounds)
        .filter("n_rounds > 0")
        .selectExpr(
            "trial_id",
            "experiment_id",
            "size(fold_losses) as n_folds",
            f"{curve_expr} as curve",
        )
        .dropDuplicates(["trial_id"])
    )


def explode_loss_curves(trials: DataFrame) -> DataFrame:
    """Explode mean loss curves to one row per trial and ``round_no``, with the running minimum as ``best_so_far``."""
    points_df = compute_mean_loss_curves(trials).select(
        "trial_id", "n_folds", F.posexplode("curve").alias("index", "mean_loss")
    )
    window = (
        Window.partitionBy("trial_id")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    best_so_far = F.min("mean_loss").over(window).alias("best_so_far")
    return points_df.select(
        "trial_id",
        (F.col("index") + 1).alias("round_no"),
        "n_folds",
        "mean_loss",
        best_so_far,
    )


def find_early_stop(curve: Column, patience: int = EARLY_STOPPING_PATIENCE) -> Column:
    """Scan a loss curve until ``patience`` consecutive rounds fail to improve on the best loss.

    Returns a struct of ``best_round``, ``best_loss`` and ``stop_round``.
    """

    def make_state(best_round: Column, best_loss: Column, stop_round: Column) -> Column:
        return F.struct(
            best_round.alias("best_round"),
            best_loss.alias("best_loss"),
            stop_round.alias("stop_round"),
        )

    def update_state(acc: Column, loss: Column) -> Column:
        current_round = acc["stop_round"] + 1
        return (
            F.when(acc["stop_round"] - acc["best_round"] >= patience, acc)
            .when(
                loss < acc["best_loss"], make_state(current_round, loss, current_round)
            )
            .otherwise(make_state(acc["best_round"], acc["best_loss"], current_round))
        )

    return F.aggregate(
        curve, make_state(F.lit(0), F.lit(float("inf")), F.lit(0)), update_state
    )


def apply_early_stopping(
    trials: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return each cross-validated trial's early stop. ``is_best`` flags the lowest ``best_loss`` per experiment."""
    early_stops_df = (
        compute_mean_loss_curves(trials)
        .select(
            "trial_id",
            "experiment_id",
            find_early_stop(F.col("curve"), patience).alias("stop"),
        )
        .select("trial_id", "experiment_id", "stop.*")
    )
    best_trial_id = F.min_by("trial_id", F.struct("best_loss", "trial_id"))
    best_trials_df = early_stops_df.groupBy("experiment_id").agg(
        best_trial_id.alias("winner")
    )
    joined_df = early_stops_df.join(
        best_trials_df.select("winner"), F.col("trial_id") == F.col("winner"), "left"
    )
    return joined_df.select(
        *early_stops_df.columns, F.col("winner").isNotNull().alias("is_best")
    )


def assign_next_versions(best_trials: DataFrame, versions: DataFrame) -> DataFrame:
    """Assign each best trial the next ``model_version`` of its model, in trial order, skipping registered runs."""
    run_key = ["model_name", "run_id"]
    unregistered_df = (
        best_trials.groupBy(*run_key)
        .agg(F.min(F.struct("trial_id", "params", "loss")).alias("first"))
        .select(*run_key, "first.*")
        .join(versions, run_key, "left_anti")
    )
    numbered_df = add_run_numbers(
        unregistered_df,
        "model_name",
        ["trial_id"],
        ["trial_id"],
        lambda *_: F.lit(True),
        "place",
    )
    next_version = (F.coalesce("highest_version", F.lit(0)) + F.col("place")).cast(
        "int"
    )
    return numbered_df.join(
        _get_latest_versions(versions), "model_name", "left"
    ).select(*unregistered_df.columns, next_version.alias("model_version"))


def with_stage(versions: DataFrame) -> DataFrame:
    """Add ``stage``: each model's latest version is in production and all others are archived."""
    production_df = _get_latest_versions(versions).select(
        "model_name",
        F.col("highest_version").alias("model_version"),
        F.lit(STAGE_PRODUCTION).alias("stage"),
    )
    return versions.join(production_df, ["model_name", "model_version"], "left").fillna(
        {"stage": STAGE_ARCHIVED}
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("model_name").agg(
        F.max("model_version").alias("highest_version")
    )


def _finished(trials: DataFrame) -> DataFrame:
    return trials.filter(F.col("status") == "ok")
