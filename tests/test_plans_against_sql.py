"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
import importlib.util

import pytest

from freshet.cli import discover_queries
from tests.sql_comparison import assert_same_rows, run_sql

# The tiny dataset has too few rows for these queries to return a full batch, or any rows at all.
QUERIES_NEEDING_MORE_ROWS = {
    "rul_prediction_trace",
    "archive_requests_by_batch",
    "retrain_triggers_stream",
    "image_serving_loop",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_queries_with_sql():
    for name, query in discover_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module_name) and hasattr(
            importlib.import_module(sql_module_name), name.upper()
        ):
            yield pytest.param(
                query,
                getattr(importlib.import_module(sql_module_name), name.upper()),
                id=name,
            )


@pytest.mark.parametrize(("query", "statement"), list(get_queries_with_sql()))
def test_query_matches_reference_sql(spark, tiny, small, query, statement):
    dataset = small if query.__name__ in QUERIES_NEEDING_MORE_ROWS else tiny
    expected = run_sql(statement, dataset.path)
    assert expected.num_rows > 0
    result_df = query(spark, dataset.path)
    assert_same_rows(result_df.toArrow(), expected)

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
