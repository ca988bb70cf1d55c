"""DuckDB SQL reference implementations used to test the model evaluation metrics."""

_PREDICTIONS_CTES = """
checked AS (
    SELECT *, task = 'multiclass' AND len(outputs) = 10 AND len([p FOR p IN outputs IF isfinite(p)]) = 10 AS has_ten
    FROM scored_samples),
predicted AS (
    SELECT *, nullif(CASE WHEN task = 'binary' THEN outputs[2] WHEN task = 'regression' THEN outputs[1]
                          WHEN has_ten THEN list_max(outputs) END, 'NaN'::DOUBLE) AS score,
           CASE WHEN task = 'binary' THEN coalesce(score > 0.5, false)::INT
                WHEN has_ten THEN (list_position(outputs, score) - 1)::INT END AS prediction
    FROM checked),
classified AS (
    SELECT * REPLACE (TRY_CAST(label AS INT) AS label) FROM predicted
    WHERE prediction IS NOT NULL AND label IN range(if(task = 'binary', 2, 10))::DOUBLE[]),
classes AS (SELECT DISTINCT model_name, model_version, task, unnest([label, prediction]) AS class FROM classified)"""

_GROUP_KEYS = "model_name, model_version, task"

PREDICTED_CLASSES = (
    f"WITH {_PREDICTIONS_CTES} SELECT score_id, score, prediction FROM predicted"
)

CLASSIFIER_ACCURACY = f"""
WITH {_PREDICTIONS_CTES}
SELECT {_GROUP_KEYS}, count(*) AS n, avg((label = prediction)::INT) AS accuracy FROM classified GROUP BY ALL"""

CONFUSION_MATRIX = f"""
WITH {_PREDICTIONS_CTES}
SELECT {_GROUP_KEYS}, t.class AS true_class, p.class AS predicted_class,
       count(*) FILTER (label = t.class AND prediction = p.class) AS n,
       n / greatest(count(*) FILTER (prediction = p.class), 1) AS share
FROM classes t JOIN classes p USING ({_GROUP_KEYS}) JOIN classified USING ({_GROUP_KEYS})
GROUP BY {_GROUP_KEYS}, t.class, p.class"""

CLASSIFICATION_REPORT = f"""
WITH {_PREDICTIONS_CTES},
scores AS (
    SELECT {_GROUP_KEYS}, if(task = 'binary', ['Normal', 'Broken'][class + 1], class::VARCHAR) AS entry,
           count(*) FILTER (label = class AND prediction = class) AS tp, count(*) FILTER (label = class) AS n_true,
           count(*) FILTER (prediction = class) AS n_predicted, tp / greatest(n_predicted, 1) AS p,
           tp / greatest(n_true, 1) AS r, 2 * tp / (n_true + n_predicted) AS f
    FROM classes JOIN classified USING ({_GROUP_KEYS}) GROUP BY {_GROUP_KEYS}, class)
SELECT {_GROUP_KEYS}, entry, p AS precision_score, r AS recall_score, f AS f1_score, n_true AS support FROM scores
UNION ALL SELECT {_GROUP_KEYS}, 'macro avg', avg(p), avg(r), avg(f), sum(n_true)::BIGINT FROM scores GROUP BY ALL
UNION ALL SELECT {_GROUP_KEYS}, 'weighted avg', weighted_avg(p, n_true), weighted_avg(r, n_true), weighted_avg(f, n_true),
                 sum(n_true)::BIGINT FROM scores GROUP BY {_GROUP_KEYS}
UNION ALL SELECT {_GROUP_KEYS}, 'accuracy', sum(tp) / sum(n_true), sum(tp) / sum(n_true), sum(tp) / sum(n_true),
                 sum(n_true)::BIGINT FROM scores GROUP BY ALL"""

BINARY_F1 = f"""
WITH {_PREDICTIONS_CTES}
SELECT model_name, model_version, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp, count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM classified WHERE task = 'binary' GROUP BY model_name, model_version"""

BEST_F1_THRESHOLD = f"""
WITH {_PREDICTIONS_CTES}
SELECT model_name, model_version, threshold,
       2 * count(*) FILTER (label = 1 AND score > threshold)
           / greatest(count(*) FILTER (label = 1) + count(*) FILTER (score > threshold), 1) AS f1_score
FROM (SELECT *, unnest(range(10, 90)) / 100 AS threshold FROM classified WHERE task = 'binary')
GROUP BY model_name, model_version, threshold
QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY f1_score DESC, threshold) = 1"""

REGRESSION_ERRORS = """
SELECT model_name, model_version, count(*) AS n, avg(abs(label - outputs[1])) AS mae,
       avg((label - outputs[1]) ^ 2) AS mse, sqrt(mse) AS rmse,
       if(min(label) = max(label), (mae = 0)::DOUBLE, 1 - mse / var_pop(label)) AS r2
FROM scored_samples WHERE task = 'regression' AND isfinite(label) AND isfinite(outputs[1])
GROUP BY model_name, model_version"""

LOG_LOSS = f"""
WITH {_PREDICTIONS_CTES},
likelihoods AS (
    SELECT *, if(task = 'binary', if(label = 1, score, 1 - score), outputs[label + 1]) AS p
    FROM classified WHERE isfinite(score))
SELECT {_GROUP_KEYS}, count(*) AS n, avg(-ln(least(greatest(p, 1e-7), 1 - 1e-7))) AS log_loss
FROM likelihoods GROUP BY ALL"""
