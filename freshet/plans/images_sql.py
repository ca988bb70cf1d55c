"""DuckDB SQL reference implementations used to test the image queries."""

# Defines two CTEs: `sound` (images with valid pixels) and `images` (those that also have a valid label,
# numbered in canonical order).
IMAGES_CTES = """
sound AS (
    SELECT *, [(pixel / 255::DOUBLE)::FLOAT FOR pixel IN pixels] AS data
    FROM digit_images WHERE len(pixels) = 784 AND len([p FOR p IN pixels IF p BETWEEN 0 AND 255]) = 784),
images AS (
    SELECT *, row_number() OVER (ORDER BY origin <> 'train', sample_id) - 1 AS position, count(*) OVER () AS n,
           position < least(10000, ceil(n / 7)) AS is_initial
    FROM sound WHERE label BETWEEN 0 AND 9)"""

IMAGE_STORE_BOOTSTRAP = f"""
WITH {IMAGES_CTES}
SELECT sample_id, position, if(is_initial, 'initial', 'later') AS subset, data, label FROM images"""

IMAGE_TRAINING_TENSORS = f"""
WITH {IMAGES_CTES}
SELECT sample_id, [[[data[28 * r + c + 1]] FOR c IN range(28)] FOR r IN range(28)] AS tensor,
       [(digit = label)::FLOAT FOR digit IN range(10)] AS one_hot,
       if(position < 9 * n // 10, 'train', 'validation') AS subset
FROM images"""

SCORE_IMPORTED_NETWORK = f"""
WITH {IMAGES_CTES},
network AS (SELECT * FROM model_versions WHERE model_name = 'digit_network' ORDER BY model_version DESC LIMIT 1),
hidden AS (
    SELECT sample_id, model_version, weights, bias,
           [greatest(0, list_dot_product(w, data::DOUBLE[]) + hidden_bias[j]) FOR w, j IN hidden_weights] AS h
    FROM sound JOIN network ON true),
logits AS (SELECT sample_id, model_version, [list_dot_product(w, h) + bias[i] FOR w, i IN weights] AS z FROM hidden)
SELECT sample_id, model_version, [exp(logit) / list_sum([exp(other) FOR other IN z]) FOR logit IN z] AS probabilities,
       (list_position(z, list_max(z)) - 1)::INT AS prediction
FROM logits"""
