"""DuckDB SQL helpers for extracting typed top-level JSON fields, shared by the reference queries."""

from collections.abc import Mapping

_JSON_TYPES = {
    "string": ["VARCHAR"],
    "boolean": ["BOOLEAN"],
    "int": ["BIGINT", "UBIGINT"],
    "bigint": ["BIGINT", "UBIGINT"],
    "double": ["BIGINT", "UBIGINT", "DOUBLE"],
}


def json_object_or_null(text_expr: str) -> str:
    """Build a SQL expression that returns ``text_expr`` if it is a JSON object and null otherwise."""
    return f"if(json_type(if(json_valid({text_expr}), {text_expr}, NULL)) = 'OBJECT', {text_expr}, NULL)"


def typed_json_fields(json_expr: str, field_types: Mapping[str, str]) -> str:
    """Build a select list that extracts each field as its declared type, or null on a JSON type mismatch."""

    def build_field_expr(key: str, data_type: str) -> str:
        type_expr = f"json_type({json_expr}, '$.{key}')"
        if data_type in _JSON_TYPES:
            return f"if({type_expr} IN {_JSON_TYPES[data_type]}, TRY_CAST({json_expr} ->> '$.{key}' AS {data_type}), NULL)"
        is_numeric = f"list_has_all({[*_JSON_TYPES['double'], 'NULL']}, json_type({json_expr}, '$.{key}[*]'))"
        return f"if({type_expr} = 'ARRAY' AND {is_numeric}, TRY_CAST({json_expr} -> '$.{key}' AS DOUBLE[])::FLOAT[], NULL)"

    return ", ".join(
        f"{build_field_expr(key, data_type)} AS {key}"
        for key, data_type in field_types.items()
    )
