"""DuckDB SQL reference implementations used to test the telemetry scoring queries."""

from freshet.plans.feed_sql import PARSED_FEED_CTES, UNPACKED_READINGS
from freshet.plans.fleet_sql import TEST_WINDOWS_CTES, window_ctes

_MODEL_INPUT_EXPR = "[coalesce(feature, 0)::DOUBLE FOR feature IN flatten(seq)] AS x"
_LAST_WINDOW_INPUTS_CTES = f"""{TEST_WINDOWS_CTES},
inputs AS (SELECT more AS rul, {_MODEL_INPUT_EXPR} FROM final JOIN truth USING (unit_id) WHERE more IS NOT NULL)"""


def _linear_output_sql(model_alias: str) -> str:
    return f"(list_dot_product({model_alias}.weights[1], x) + {model_alias}.bias[1])"


def _probability_sql(model_alias: str) -> str:
    return f"(1 / (1 + exp(-{_linear_output_sql(model_alias)})))"


def _production_model_sql(model_name: str) -> str:
    return f"(SELECT * FROM model_versions WHERE model_name = '{model_name}' ORDER BY model_version DESC LIMIT 1)"


_PRODUCTION_MODEL_JOINS = f"""
JOIN {_production_model_sql("classification_test")} c ON true
JOIN {_production_model_sql("regression_loss_0")} r ON true"""
_ACCURACY_EXPR = f"avg((({_probability_sql('m')} > 0.5) = (rul <= 30))::INT)"
_MAE_EXPR = f"avg(abs({_linear_output_sql('m')} - rul))"

SCORE_TEST_UNITS = f"""
WITH {window_ctes("telemetry_test", "telemetry")}
SELECT unit_id, c.model_version AS classifier_version, {_probability_sql("c")} AS probability,
       (probability > 0.5)::INT AS prediction, r.model_version AS regressor_version, {_linear_output_sql("r")} AS predicted_rul
FROM (SELECT unit_id, {_MODEL_INPUT_EXPR} FROM final) {_PRODUCTION_MODEL_JOINS}"""

SCORE_LIVE_UNITS_STREAM = f"""
WITH {PARSED_FEED_CTES},
last_arrivals AS (
    SELECT unit_id, cycle, {UNPACKED_READINGS}
    FROM lines QUALIFY row_number() OVER (PARTITION BY unit_id, cycle ORDER BY datagram_id DESC) = 1),
{window_ctes("last_arrivals", "telemetry")}
SELECT unit_id, cycle AS last_cycle, {_probability_sql("c")} AS probability, {_linear_output_sql("r")} AS predicted_rul
FROM (SELECT unit_id, cycle, {_MODEL_INPUT_EXPR} FROM final) {_PRODUCTION_MODEL_JOINS}"""

FAILURE_EVALUATION_ON_PUBLISH = f"""
WITH {_LAST_WINDOW_INPUTS_CTES},
judged AS (
    SELECT model_version, ['Normal', 'Broken'][1 + (rul <= 30)::INT] AS actual,
           ['Normal', 'Broken'][1 + ({_probability_sql("m")} > 0.5)::INT] AS predicted,
           unnest(['Normal', 'Broken']) AS class_name
    FROM model_versions m LEFT JOIN inputs ON true WHERE model_name = 'classification_test')
SELECT model_version, class_name, count(*) FILTER (actual = class_name) AS support,
       count(*) FILTER (predicted = class_name) AS n_predicted,
       count(*) FILTER (actual = class_name AND predicted = class_name) AS n_correct,
       n_correct / greatest(n_predicted, 1) AS precision_score, n_correct / greatest(support, 1) AS recall_score,
       2 * n_correct / greatest(support + n_predicted, 1) AS f1_score,
       coalesce(avg((actual = predicted)::INT), 0) AS accuracy
FROM judged GROUP BY model_version, class_name"""

RUL_EVALUATION_ON_PUBLISH = f"""
WITH {_LAST_WINDOW_INPUTS_CTES}
SELECT model_version, count(rul) AS n_units, {_MAE_EXPR} AS mae
FROM model_versions m LEFT JOIN inputs ON true WHERE model_name = 'regression_loss_0' GROUP BY model_version"""

FAILURE_VERSION_SWEEP = f"""
WITH {_LAST_WINDOW_INPUTS_CTES}
SELECT model_version, count(rul) AS n_units, {_ACCURACY_EXPR} AS accuracy, avg(accuracy) OVER () AS mean_accuracy
FROM model_versions m LEFT JOIN inputs ON true
WHERE model_name = 'classification_loss_45' AND model_version BETWEEN 38 AND 67 GROUP BY model_version"""

FAILURE_CONFUSION_BY_VERSION = f"""
WITH {_LAST_WINDOW_INPUTS_CTES},
judged AS (
    SELECT model_name, model_version, (rul <= 30)::INT AS label, ({_probability_sql("m")} > 0.5)::INT AS prediction
    FROM model_versions m JOIN inputs ON true WHERE task = 'binary' AND model_version BETWEEN 38 AND 67),
classes AS (SELECT DISTINCT model_name, model_version, unnest([label, prediction]) AS class FROM judged)
SELECT model_name, model_version, t.class AS true_class, p.class AS predicted_class,
       count(*) FILTER (label = t.class AND prediction = p.class) AS n,
       n / greatest(count(*) FILTER (prediction = p.class), 1) AS share
FROM classes t JOIN classes p USING (model_name, model_version) JOIN judged USING (model_name, model_version)
GROUP BY model_name, model_version, t.class, p.class"""

RUL_VERSION_SWEEP = f"""
WITH {TEST_WINDOWS_CTES},
inputs AS (SELECT to_last + more AS rul, {_MODEL_INPUT_EXPR} FROM sliding JOIN truth USING (unit_id) WHERE more IS NOT NULL)
SELECT model_version, count(rul) AS n_windows, {_MAE_EXPR} AS mae, avg(mae) OVER () AS mean_mae
FROM model_versions m LEFT JOIN inputs ON true
WHERE model_name = 'regression_loss_50' AND model_version BETWEEN 38 AND 67 GROUP BY model_version"""

PACKET_LOSS_COMPARISON = f"""
WITH {_LAST_WINDOW_INPUTS_CTES},
quality AS (
    SELECT model_name, model_version, if(task = 'binary', 'accuracy', 'mae') AS metric,
           if(task = 'binary', {_ACCURACY_EXPR}, {_MAE_EXPR}) AS value, if(task = 'binary', -value, value) AS loss
    FROM model_versions m JOIN inputs ON true
    WHERE task IN ('binary', 'regression') AND model_version BETWEEN 38 AND 67
    GROUP BY model_name, model_version, task)
SELECT model_name, metric, count(*)::INT AS n_versions, avg(value) AS mean_value,
       first(value ORDER BY loss) AS best_value, first(model_version ORDER BY loss, model_version) AS best_version
FROM quality GROUP BY model_name, metric"""

RUL_PREDICTION_TRACE = f"""
WITH {TEST_WINDOWS_CTES},
stretch AS (
    SELECT *, row_number() OVER (ORDER BY unit_id, cycle) - 1 AS position
    FROM sliding QUALIFY position BETWEEN 1000 AND 1999)
SELECT position, unit_id, cycle, to_last + more AS rul, {_linear_output_sql("a")} AS loss_0, {_linear_output_sql("b")} AS loss_15,
       {_linear_output_sql("c")} AS loss_25, {_linear_output_sql("d")} AS loss_50
FROM (SELECT *, {_MODEL_INPUT_EXPR} FROM stretch) LEFT JOIN truth USING (unit_id)
LEFT JOIN model_versions a ON a.model_name = 'regression_loss_0' AND a.model_version = 16
LEFT JOIN model_versions b ON b.model_name = 'regression_loss_15' AND b.model_version = 57
LEFT JOIN model_versions c ON c.model_name = 'regression_loss_25' AND c.model_version = 47
LEFT JOIN model_versions d ON d.model_name = 'regression_loss_50' AND d.model_version = 45"""

UPSERT_EVALUATION_HISTORY = f"""
WITH {_LAST_WINDOW_INPUTS_CTES}, {window_ctes("telemetry_test", "telemetry", prefix="training_")},
both_scalings AS (
    SELECT 'test' AS scaling, * FROM inputs
    UNION ALL SELECT 'training', more, {_MODEL_INPUT_EXPR} FROM training_final JOIN truth USING (unit_id) WHERE more IS NOT NULL)
SELECT model_name, model_version, scaling, {_MAE_EXPR} AS mae
FROM (SELECT *, if(model_version >= 38, 'training', 'test') AS scaling FROM model_versions) m
LEFT JOIN both_scalings USING (scaling) WHERE model_name = 'regression_loss_0' GROUP BY ALL"""
