"""DuckDB SQL reference implementations used to test the telemetry queries."""

from freshet.plans.feed_sql import FINITE_READINGS, PARSED_FEED_CTES, UNPACKED_READINGS
from freshet.schemas import READINGS, STEP_FEATURES

TRUTH_CTE = """
truth AS (
    SELECT line_no AS unit_id, TRY_CAST(regexp_extract(trim(line, e' \\r\\n'), '^[0-9]{1,9}$') AS BIGINT) AS more
    FROM rul_lines)"""


def window_ctes(source_table: str, fit_table: str, prefix: str = "") -> str:
    """Build ``scaled``, ``sliding`` and ``final`` CTEs for ``source_table``, min-max scaled by ``fit_table`` ranges."""
    bounds_sql = ", ".join(
        f"{agg_func}({name}) FILTER (isfinite({name})) AS {agg_func}_{name}"
        for name in READINGS
        for agg_func in ("min", "max")
    )
    scaled_exprs = {
        name: f"(if(isfinite({name}), {name}, NULL) - min_{name}) / coalesce(nullif(max_{name} - min_{name}, 0), 1)"
        for name in READINGS
    }
    return f"""
{prefix}scaled AS (
    SELECT DISTINCT ON (unit_id, cycle) unit_id, cycle,
           [{", ".join(scaled_exprs.get(name, name) for name in STEP_FEATURES)}]::DOUBLE[] AS features
    FROM {source_table} JOIN (SELECT {bounds_sql} FROM {fit_table}) ON true),
{prefix}sliding AS (
    SELECT unit_id, cycle, max(cycle) OVER (PARTITION BY unit_id) - cycle AS to_last,
           list(features::FLOAT[])
               OVER (PARTITION BY unit_id ORDER BY cycle ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) AS seq
    FROM {prefix}scaled QUALIFY len(seq) = 25),
{prefix}final AS (
    SELECT unit_id, max(cycle) AS cycle, list(features::FLOAT[] ORDER BY cycle)[-25:] AS seq
    FROM {prefix}scaled GROUP BY unit_id HAVING count(*) >= 25)"""


TEST_WINDOWS_CTES = f"{TRUTH_CTE}, {window_ctes('telemetry_test', 'telemetry_test')}"

UNIT_LIFETIMES = """
SELECT unit_id, max(cycle) AS last_cycle, count(*) AS n_rows, count(DISTINCT cycle) AS n_cycles,
       n_cycles >= 25 AS has_history, greatest(n_cycles - 25, 0) AS n_windows
FROM telemetry GROUP BY unit_id"""

READ_TRUTH_FILE = f"WITH {TRUTH_CTE} SELECT * FROM truth"

LABEL_RUN_TO_FAILURE = """
SELECT DISTINCT unit_id, cycle, max(cycle) OVER (PARTITION BY unit_id) - cycle AS rul, (rul <= 30)::INT AS label
FROM telemetry"""

LABEL_FROM_TRUTH = f"""
WITH {TRUTH_CTE}
SELECT DISTINCT unit_id, cycle, max(cycle) OVER (PARTITION BY unit_id) + more - cycle AS rul, (rul <= 30)::INT AS label
FROM telemetry_test LEFT JOIN truth USING (unit_id)"""

FIT_READING_RANGES = f"""
SELECT reading, min(value) AS lo, max(value) AS hi, count(*) - count(value) AS n_missing
FROM (SELECT unnest({list(READINGS)}) AS reading, unnest([{FINITE_READINGS}]) AS value FROM telemetry)
GROUP BY reading"""

SCALE_WITH_TRAINING_RANGES = (
    f"WITH {window_ctes('telemetry_test', 'telemetry')} SELECT * FROM scaled"
)

BUILD_TRAINING_SEQUENCES = f"""
WITH {window_ctes("telemetry", "telemetry")}
SELECT unit_id, cycle, seq, to_last AS rul, (rul <= 30)::INT AS label FROM sliding"""

BUILD_LAST_TEST_SEQUENCES = f"""
WITH {TEST_WINDOWS_CTES}
SELECT unit_id, cycle, seq, more AS rul, (rul <= 30)::INT AS label FROM final LEFT JOIN truth USING (unit_id)"""

BUILD_ALL_TEST_SEQUENCES = f"""
WITH {TEST_WINDOWS_CTES}
SELECT unit_id, cycle, seq, to_last + more AS rul, (rul <= 30)::INT AS label
FROM sliding LEFT JOIN truth USING (unit_id)"""

SEQUENCE_VALIDATION_SPLIT = """
WITH windows AS (
    SELECT DISTINCT unit_id, cycle FROM telemetry QUALIFY dense_rank() OVER (PARTITION BY unit_id ORDER BY cycle) > 25)
SELECT unit_id, cycle, row_number() OVER (ORDER BY unit_id, cycle) - 1 AS position,
       if(position < 95 * count(*) OVER () // 100, 'train', 'validation') AS subset
FROM windows"""

FIRST_UNITS_SNAPSHOT = f"""
SELECT unit_id, cycle, {UNPACKED_READINGS}
FROM (SELECT unit_id, cycle, [{FINITE_READINGS}] AS readings FROM telemetry)
QUALIFY dense_rank() OVER (ORDER BY unit_id) <= 100"""

APPEND_TELEMETRY = f"""
WITH {PARSED_FEED_CTES}
SELECT 'history' AS origin, unit_id, cycle, [{FINITE_READINGS}] AS readings FROM telemetry
UNION ALL SELECT 'feed', unit_id, cycle, readings FROM lines"""

LATEST_UNITS_SNAPSHOT = f"""
SELECT unit_id, cycle, {UNPACKED_READINGS}
FROM ({APPEND_TELEMETRY}) QUALIFY dense_rank() OVER (ORDER BY unit_id DESC) <= 35"""
