"""Strict parsing of JSON objects into typed columns.

Plain ``from_json`` is too permissive for training data: it coerces numbers to strings, accepts single quotes and
trailing text, and cannot distinguish a null value from a missing key.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.execution import with_column_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# The variant types accepted for each Spark column type.
_ACCEPTED_JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
}
_NUMERIC_ARRAY_TYPES = ("array<float>", "array<double>")
# The envelope and sentinel keys that wrap each input. They are random, so no input can close the envelope and forge one.
_BODY, _SEAL = (f"{prefix}_{secrets.token_hex(12)}" for prefix in ("body", "seal"))


def parse_json_objects(
    df: DataFrame, column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Extract top-level keys from the JSON string in ``column``. ``fields`` maps each key to its Spark type.

    Adds one column per key, which is null if the key is missing, null or of the wrong type. An invalid value does not
    affect the other fields. Also adds ``is_object``, whether the string is exactly one complete JSON object, and
    ``has_key``, a struct that flags whether each scalar key is present, even with a null value.
    """
    unsupported_types = set(fields.values()) - {
        *_ACCEPTED_JSON_TYPES,
        *_NUMERIC_ARRAY_TYPES,
    }
    if unsupported_types:
        raise ValueError(f"cannot decode JSON values as {sorted(unsupported_types)}")
    scalar_keys = [
        key for key, data_type in fields.items() if data_type in _ACCEPTED_JSON_TYPES
    ]

    # Arrays parse several times faster as doubles than as variants. Corrupt records are reparsed: first with no fields
    # to distinguish a syntax error from an array type mismatch, then with variants to recover the remaining values.
    typed_df = with_column_evaluated_once(
        df, "_typed", _parse_with_sentinel(column, fields, "array<double>")
    )
    is_corrupt = F.col("_typed.flaw").isNotNull()
    has_type_mismatch = (
        is_corrupt & _parse_with_sentinel(column, {}, "variant")["flaw"].isNull()
    )
    parsed_df = with_column_evaluated_once(
        typed_df,
        "_untyped",
        F.when(
            has_type_mismatch,
            _extract_body(_parse_with_sentinel(column, fields, "variant")),
        ),
    )
    fallback_fields = [
        (
            F.col("_untyped")[key].alias(key)
            if key in scalar_keys
            else _extract_numeric_array(key)
        )
        for key in fields
    ]
    fallback_fields.append(F.lit(False).alias(_SEAL))
    body = F.when(~is_corrupt, _extract_body(F.col("_typed"))).when(
        F.col("_untyped").isNotNull(), F.struct(*fallback_fields)
    )

    has_key_sql = ", ".join(
        f"_object.`{key}` is not null as `{key}`" for key in scalar_keys
    )
    return with_column_evaluated_once(parsed_df, "_object", body).selectExpr(
        *[f"`{name}`" for name in df.columns],
        "_object is not null as is_object",
        f"struct({has_key_sql}) as has_key",
        *[
            f"{_typed_value_sql(f'_object.`{key}`', data_type)} as `{key}`"
            for key, data_type in fields.items()
        ],
    )


def _parse_with_sentinel(
    column: str, fields: Mapping[str, str], array_type: str
) -> Column:
    """Parse the input in an array with a sentinel, which is second only if the input is complete with no trailing text."""
    envelope = F.concat(
        F.lit(f'{{"{_BODY}":['), F.col(column), F.lit(f',{{"{_SEAL}":true}}]}}')
    )
    field_ddls = [
        f"`{key}`: {array_type if data_type in _NUMERIC_ARRAY_TYPES else 'variant'}"
        for key, data_type in fields.items()
    ]
    element_schema = ", ".join([*field_ddls, f"{_SEAL}: boolean"])
    return F.from_json(
        envelope,
        f"{_BODY} array<struct<{element_schema}>>, flaw string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_body(envelope: Column) -> Column:
    elements = envelope[_BODY]
    return F.when(F.get(elements, 1)[_SEAL], F.get(elements, 0))


def _extract_numeric_array(key: str) -> Column:
    value = F.col("_untyped")[key]
    is_numeric_array = F.schema_of_variant(value).rlike(
        f"^ARRAY<({_ACCEPTED_JSON_TYPES['double']}|VOID)"
    )
    return F.when(is_numeric_array, value.cast("array<double>")).alias(key)


def _typed_value_sql(value_sql: str, data_type: str) -> str:
    if data_type in _NUMERIC_ARRAY_TYPES:
        return f"cast({value_sql} as {data_type})"
    type_check_sql = (
        f"schema_of_variant({value_sql}) rlike '^({_ACCEPTED_JSON_TYPES[data_type]})'"
    )
    return f"if({type_check_sql}, try_cast({value_sql} as {data_type}), null)"
