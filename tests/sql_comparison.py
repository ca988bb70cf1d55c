"""Helpers for comparing a query result against its reference SQL, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from freshet.sources.data_folder import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            if table_path.exists():
                connection.read_parquet(
                    str(table_path / "*.parquet" if table_path.is_dir() else table_path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-list columns, floats last. The short `readings` lists, if present, break ties on duplicate keys."""
    sort_keys = [
        column for column in table.columns if not pa.types.is_list(column.type)
    ]
    sort_keys.sort(key=lambda column: pa.types.is_floating(column.type))
    if "readings" in table.column_names:
        sort_keys.append(
            pa.array(
                [str(values) for values in table["readings"].to_pylist()], pa.string()
            )
        )
    key_names = [str(i) for i in range(len(sort_keys))]
    key_table = pa.table(
        [*sort_keys, pa.array(np.arange(table.num_rows))], [*key_names, "row"]
    )
    return table.take(
        key_table.sort_by([(name, "ascending") for name in key_names])["row"]
    )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} is null in other places"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    assert (
        actual.type.id == expected.type.id
    ), f"{name} is {actual.type}, not {expected.type}"
    values = [
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    ]
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-12, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)
