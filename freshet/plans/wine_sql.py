"""DuckDB reference SQL used to test the wine queries."""

from freshet.plans.feed_sql import NUMBER_REGEX
from freshet.schemas import WINE_FIELDS

_SPLIT_LINES_CTE = """
split AS (
    SELECT *, [if(field LIKE '"%"', field[2:-2], field) FOR field IN string_split(line, ';')] AS fields
    FROM wine_lines)"""
_IS_NUMBER_EXPR = (
    f"regexp_full_match(value, {NUMBER_REGEX}) AND isfinite(TRY_CAST(value AS DOUBLE))"
)
_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(fields[{position}] AS {data_type}) AS {name}"
    for position, (name, data_type) in enumerate(WINE_FIELDS.items(), start=1)
)

READ_WINE_CSV = f"""
WITH {_SPLIT_LINES_CTE}
SELECT line_id, {_TYPED_FIELDS}
FROM split
WHERE len(fields) = 12 AND len([value FOR value IN fields[1:11] IF {_IS_NUMBER_EXPR}]) = 11
  AND regexp_full_match(fields[12], '[0-9]{{1,9}}')"""

INFER_CSV_ROLES = f"""
WITH {_SPLIT_LINES_CTE},
header AS (SELECT * FROM split ORDER BY line_id LIMIT 1),
cells AS (
    SELECT unnest(range(len(h.fields)))::INT AS position, unnest(h.fields) AS column_name, unnest(s.fields) AS value
    FROM header h LEFT JOIN split s ON s.line <> h.line AND len(s.fields) = len(h.fields))
SELECT position, column_name,
       CASE WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) FILTER (value <> '') THEN 'integer'
            WHEN bool_and({_IS_NUMBER_EXPR}) FILTER (value <> '') THEN 'double' ELSE 'string' END AS inferred_type,
       count(*) FILTER (value = '') AS n_empty,
       CASE WHEN column_name = 'quality' THEN 'target'
            WHEN inferred_type = 'string' THEN 'categorical' ELSE 'numeric' END AS role
FROM cells GROUP BY position, column_name"""
