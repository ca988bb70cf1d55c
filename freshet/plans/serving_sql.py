"""DuckDB reference SQL used to test the message log queries."""

from freshet.operators.messages import MESSAGE_FIELDS
from freshet.plans.images_sql import IMAGES_CTES
from freshet.plans.json_sql import json_object_or_null, typed_json_fields

_MESSAGE_LOG_CTES = f"""
documents AS (SELECT *, {json_object_or_null("payload")} AS document FROM topic_messages),
decoded AS (
    SELECT message_id, topic, sent_at, 'prediction' IN json_keys(document) AS has_prediction,
           {typed_json_fields("document", MESSAGE_FIELDS)}
    FROM documents WHERE topic IN ('digit_app', 'digit_train') AND document IS NOT NULL),
requests AS (
    SELECT message_id, sent_at, request_id, data, label, row_number() OVER (ORDER BY message_id) - 1 AS k
    FROM decoded
    WHERE topic = 'digit_app' AND NOT has_prediction AND request_id IS NOT NULL
      AND len(data) = 784 AND list_count(data) = 784 AND label BETWEEN 0 AND 9),
answers AS (
    SELECT message_id, sent_at, request_id, prediction
    FROM decoded WHERE topic = 'digit_app' AND request_id IS NOT NULL AND prediction IS NOT NULL),
first_answers AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_answers
    FROM answers QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY message_id) = 1),
digit_models AS (SELECT * FROM model_versions WHERE model_name = 'digit_model'),
announcements AS (
    SELECT message_id, model_version FROM decoded SEMI JOIN digit_models USING (model_version)
    WHERE topic = 'digit_train' AND training_completed),
versioned AS (
    SELECT r.*, coalesce(a.model_version, 1) AS model_version, a.message_id AS announced_by
    FROM requests r ASOF LEFT JOIN announcements a ON r.message_id > a.message_id)"""

_LOGITS_EXPR = "[list_dot_product(w, data::DOUBLE[]) + bias[i] FOR w, i IN weights]"
_PREDICTION_EXPR = (
    f"(list_position({_LOGITS_EXPR}, list_max({_LOGITS_EXPR})) - 1)::INT AS prediction"
)

ROUTE_MESSAGES = f"""
WITH {_MESSAGE_LOG_CTES}
SELECT message_id, topic, CASE
    WHEN topic NOT IN ('digit_app', 'digit_train') THEN 'ignored'
    WHEN document IS NULL THEN 'malformed'
    WHEN topic = 'digit_app' THEN if(has_prediction, 'response', 'request')
    WHEN training_completed THEN 'completed'
    WHEN retrain THEN 'retrain'
    ELSE 'ignored' END AS kind
FROM documents LEFT JOIN decoded USING (message_id, topic)"""

DECODE_MESSAGE_STREAM = (
    f"WITH {_MESSAGE_LOG_CTES} SELECT * EXCLUDE (sent_at, has_prediction) FROM decoded"
)

ACTIVE_MODEL_VERSION = f"WITH {_MESSAGE_LOG_CTES} SELECT message_id, request_id, model_version, announced_by FROM versioned"

MATCH_PREDICTIONS = f"""
WITH {_MESSAGE_LOG_CTES}
SELECT request_id, count(*) OVER (PARTITION BY request_id) AS n_requests, coalesce(n_answers, 0) AS n_answers, label,
       prediction, epoch_us(a.sent_at) - epoch_us(r.sent_at) AS delay_us, prediction = label AS is_correct
FROM requests r LEFT JOIN first_answers a USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY r.message_id) = 1"""

MATCH_PREDICTIONS_STREAM = f"""
WITH {_MESSAGE_LOG_CTES}
SELECT r.message_id AS request_message_id, a.message_id AS answer_message_id, request_id, label, prediction,
       epoch_us(a.sent_at) - epoch_us(r.sent_at) AS delay_us
FROM requests r JOIN answers a USING (request_id) WHERE delay_us BETWEEN 0 AND 600000000"""

SERVED_ACCURACY_BY_VERSION = f"""
WITH {_MESSAGE_LOG_CTES}
SELECT model_version, count(*) AS n_requests, count(prediction) AS n_answered,
       count(*) FILTER (prediction = label) AS n_correct, n_correct / nullif(n_answered, 0) AS accuracy
FROM versioned LEFT JOIN first_answers USING (request_id) GROUP BY model_version"""

ARCHIVE_REQUESTS_BY_BATCH = f"""
WITH {_MESSAGE_LOG_CTES}
SELECT k // 200 AS batch_id, count(*) AS n_requests, min(message_id) AS first_message_id,
       max(message_id) AS last_message_id, max(k) + 1 AS n_archived
FROM requests GROUP BY batch_id"""

RETRAIN_TRIGGERS_STREAM = f"""
WITH {_MESSAGE_LOG_CTES}
SELECT k // 200 AS batch_id, count(*) AS n_requests, max(message_id) AS last_message_id,
       if(n_requests = 200, json_object('retrain', true, 'batch_id', batch_id)::VARCHAR, NULL) AS payload
FROM requests GROUP BY batch_id"""

SCORE_REQUEST_STREAM = f"""
WITH {_MESSAGE_LOG_CTES}
SELECT message_id, request_id, model_version, {_PREDICTION_EXPR},
       json_object('request_id', request_id, 'prediction', prediction)::VARCHAR AS payload
FROM requests JOIN (SELECT * FROM digit_models ORDER BY model_version DESC LIMIT 1) ON true"""

IMAGE_SERVING_LOOP = f"""
WITH {_MESSAGE_LOG_CTES}
SELECT message_id, request_id, label, model_version, {_PREDICTION_EXPR}, k // 200 AS batch_id,
       (k + 1) % 200 = 0 AS closes_batch
FROM versioned LEFT JOIN digit_models USING (model_version)"""

APPEND_TRAINING_IMAGES_STREAM = f"""
WITH {_MESSAGE_LOG_CTES}, {IMAGES_CTES}
SELECT 'initial' AS origin, sample_id AS source_id, data, label FROM images WHERE is_initial
UNION ALL SELECT 'request', message_id, data, label FROM requests"""
