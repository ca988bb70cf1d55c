"""DuckDB SQL reference implementations of the census queries, used in tests."""

from freshet.plans.json_sql import json_object_or_null, typed_json_fields
from freshet.schemas import CENSUS_FIELDS

_NUMERIC_COLUMNS = [
    name for name, data_type in CENSUS_FIELDS.items() if data_type != "string"
]
_FEATURE_COLUMNS = [*CENSUS_FIELDS][:-1] + [
    "education_occupation",
    "native_country_occupation",
]
_CATEGORICAL_COLUMNS = [
    name for name in _FEATURE_COLUMNS if name not in _NUMERIC_COLUMNS
]

_LABEL_EXPR = "contains(income_bracket, '>50K')::INT AS income_label"
_FEATURE_CROSS_EXPRS = """education || '-' || occupation AS education_occupation,
       native_country || '-' || occupation AS native_country_occupation"""

_RECORDS_CTES = f"""
records AS (
    SELECT line_id, {typed_json_fields("document", CENSUS_FIELDS)}
    FROM (SELECT line_id, {json_object_or_null("line")} AS document FROM census_updates) WHERE document IS NOT NULL),
merged AS (
    SELECT origin, row_id, row_number() OVER (ORDER BY origin, row_id) - 1 AS position, * EXCLUDE (origin, row_id)
    FROM (SELECT 'base' AS origin, * FROM census UNION ALL SELECT 'update', * FROM records))"""


def _vocabulary_cte(table: str, order_by: str) -> str:
    return f"""
vocabulary AS (
    SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY min({order_by})) - 1)::INT AS code,
           value, min({order_by}) AS first_row_id
    FROM (SELECT {order_by}, unnest({_CATEGORICAL_COLUMNS}) AS column_name, unnest([{", ".join(_CATEGORICAL_COLUMNS)}]) AS value
          FROM (SELECT *, {_FEATURE_CROSS_EXPRS} FROM {table}))
    GROUP BY column_name, value)"""


def _transformed_cte(table: str, training_table: str, passthrough_cols: str) -> str:
    """Build the ``transformed`` CTE, which encodes unseen categories as null."""

    def feature_expr(name: str) -> str:
        if name in _CATEGORICAL_COLUMNS:
            return f"(SELECT code FROM vocabulary WHERE column_name = '{name}' AND value IS NOT DISTINCT FROM r.{name})"
        finite_rows = f"FROM {training_table} WHERE isfinite({name})"
        min_expr = f"(SELECT min({name}::DOUBLE) {finite_rows})"
        max_expr = f"(SELECT max({name}::DOUBLE) {finite_rows})"
        return f"(if(isfinite(r.{name}), r.{name}, NULL) - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1)"

    feature_exprs = ", ".join(
        f"{feature_expr(name)} AS {name}" for name in _FEATURE_COLUMNS
    )
    return f"transformed AS (SELECT {passthrough_cols}, {feature_exprs} FROM (SELECT *, {_FEATURE_CROSS_EXPRS} FROM {table}) r)"


_TRANSFORMED_RECORDS_CTES = f"{_RECORDS_CTES}, {_vocabulary_cte('census', 'row_id')}, {_transformed_cte('records', 'census', 'line_id')}"
_N_UNSEEN_EXPR = f"({len(_CATEGORICAL_COLUMNS)} - list_count([{', '.join(_CATEGORICAL_COLUMNS)}]))::INT"
_OOV_CODE_EXPRS = ", ".join(
    f"coalesce({name}, (SELECT count(*) FROM vocabulary WHERE column_name = '{name}'))::INT AS {name}"
    for name in _CATEGORICAL_COLUMNS
)

READ_CENSUS_UPDATES = f"WITH {_RECORDS_CTES} SELECT * FROM records"

APPEND_CENSUS_ROWS = f"WITH {_RECORDS_CTES} SELECT * FROM merged"

CENSUS_CROSSED_COLUMNS = (
    f"SELECT row_id, {_LABEL_EXPR}, {_FEATURE_CROSS_EXPRS} FROM census"
)

CENSUS_VOCABULARY = (
    f"WITH {_vocabulary_cte('census', 'row_id')} SELECT * FROM vocabulary"
)

CENSUS_TRAINING_BUILD = f"""
WITH {_RECORDS_CTES},
stated AS (SELECT * FROM merged WHERE income_bracket IS NOT NULL),
{_vocabulary_cte("stated", "position")},
{_transformed_cte("stated", "stated", f"origin, row_id, {_LABEL_EXPR}")}
SELECT * EXCLUDE (income_label), income_label FROM transformed"""

CENSUS_TRANSFORM_UPDATES = f"WITH {_TRANSFORMED_RECORDS_CTES} SELECT * FROM transformed WHERE {_N_UNSEEN_EXPR} = 0"

CENSUS_TRANSFORM_STREAM = f"""
WITH {_TRANSFORMED_RECORDS_CTES}
SELECT * REPLACE ({_OOV_CODE_EXPRS}), {_N_UNSEEN_EXPR} AS n_unseen FROM transformed"""

CENSUS_ROWS_AS_SEQUENCES = f"""
SELECT row_id, [[{", ".join(_NUMERIC_COLUMNS)}]]::DOUBLE[][] AS seq, {_LABEL_EXPR} FROM census WHERE income_bracket IS NOT NULL"""

CENSUS_CLASS_WEIGHTS = f"""
SELECT row_id, income_label, max(class_size) OVER () / class_size AS weight
FROM (SELECT row_id, {_LABEL_EXPR}, count(*) OVER (PARTITION BY income_label) AS class_size
      FROM census WHERE income_bracket IS NOT NULL)"""
