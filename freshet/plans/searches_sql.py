"""DuckDB SQL reference implementations used to test the tracking-log queries."""

_FINISHED_TRIALS_CTE = (
    "finished AS (SELECT DISTINCT ON (trial_id) * FROM trials WHERE status = 'ok')"
)

_BEST_TRIALS_CTES = f"""{_FINISHED_TRIALS_CTE},
winners AS (
    SELECT *, count(*) OVER (PARTITION BY experiment_id) AS n_candidates FROM finished WHERE isfinite(loss)
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY loss, trial_id) = 1)"""

_LOSS_CURVES_CTES = f"""{_FINISHED_TRIALS_CTE},
losses AS (
    SELECT trial_id, experiment_id, round_no::INT AS round_no, len(fold_losses)::INT AS n_folds,
           [fold[round_no] FOR fold IN fold_losses IF isfinite(fold[round_no])] AS finite
    FROM (SELECT *, unnest(generate_series(1, len(fold_losses[1]))) AS round_no FROM finished)
    QUALIFY bool_and(len(finite) = n_folds) OVER (PARTITION BY trial_id ORDER BY round_no)),
curves AS (
    SELECT *, list_sum(finite) / n_folds AS mean_loss,
           min(mean_loss) OVER (PARTITION BY trial_id ORDER BY round_no) AS best_so_far
    FROM losses)"""

BEST_TRIAL = f"WITH {_BEST_TRIALS_CTES} SELECT experiment_id, trial_id, run_id, params, loss, n_candidates FROM winners"

CV_MEAN_CURVES = f"WITH {_LOSS_CURVES_CTES} SELECT trial_id, round_no, n_folds, mean_loss, best_so_far FROM curves"

CV_EARLY_STOPPING = f"""
WITH {_LOSS_CURVES_CTES},
progress AS (
    SELECT *, min(round_no) OVER (PARTITION BY trial_id, best_so_far) AS best_round FROM curves
    QUALIFY round_no - best_round = 20 OR round_no = max(round_no) OVER (PARTITION BY trial_id)),
stops AS (SELECT * FROM progress QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY round_no) = 1)
SELECT trial_id, experiment_id, best_round, best_so_far AS best_loss, round_no AS stop_round,
       row_number() OVER (PARTITION BY experiment_id ORDER BY best_so_far, trial_id) = 1 AS is_best
FROM stops"""

PUBLISH_BEST_TRIALS = f"""
WITH {_BEST_TRIALS_CTES},
unregistered AS (
    SELECT * FROM winners ANTI JOIN model_versions USING (model_name, run_id)
    QUALIFY row_number() OVER (PARTITION BY model_name, run_id ORDER BY trial_id) = 1),
registry AS (
    SELECT model_name, model_version, run_id, description, false AS is_new FROM model_versions
    UNION ALL
    SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY trial_id) + coalesce(highest, 0))::INT,
           run_id, params, true
    FROM unregistered
    LEFT JOIN (SELECT model_name, max(model_version) AS highest FROM model_versions GROUP BY ALL) USING (model_name))
SELECT *, if(model_version = max(model_version) OVER (PARTITION BY model_name), 'Production', 'Archived') AS stage
FROM registry"""
