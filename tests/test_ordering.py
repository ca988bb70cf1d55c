import itertools
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freshet.operators.ordering import (
    forward_fill,
    keep_latest,
    add_row_numbers,
    add_run_numbers,
    top_n_per_group,
)
from freshet.operators.rolling_sets import running_top_units
from tests.builders import frame, get_executed_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_blocks")
few_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def test_row_numbers_are_consecutive_across_partitions_and_key_gaps(spark):
    keys = [(group, value**5) for group in "ba" for value in range(-40, 40)]
    random.Random(1).shuffle(keys)
    numbered_df, row_count = add_row_numbers(
        frame(spark, "g string, k bigint", keys), ["g", "k"]
    )
    assert row_count == len(keys)
    assert collect_sorted_rows(numbered_df) == [
        (*key, position) for position, key in enumerate(sorted(keys))
    ]


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = add_row_numbers(spark.range(5000), [F.xxhash64("id")]).rows
    expected = collect_sorted_rows(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(numbered_df) == expected
    assert "ReliableCheckpointRDD" in numbered_df.rdd.toDebugString().decode()


def test_add_row_numbers_handles_empty_input(spark):
    numbered_df, row_count = add_row_numbers(frame(spark, "k int", []), ["k"])
    assert (row_count, numbered_df.collect(), numbered_df.dtypes[-1]) == (
        0,
        [],
        ("position", "bigint"),
    )


def test_skewed_group_is_distributed_across_partitions(spark):
    skewed_df = spark.range(4000).withColumn("g", F.lit("hot"))
    numbered_df = add_run_numbers(
        skewed_df, "g", ["id"], ["id"], lambda *_: F.lit(True), "n"
    )
    assert numbered_df.where("n != id + 1").isEmpty()
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "cold", None]), st.booleans()),
        min_size=30,
        max_size=80,
    )
)
def test_run_numbers_match_sequential_reference(spark, values):
    rows = [(key, group, value) for key, (group, value) in enumerate(values)]
    expected = []
    for group in {group for group, _ in values}:
        runs = itertools.groupby(
            (row for row in rows if row[1] == group), key=lambda row: row[2]
        )
        expected += [
            (*row, run_number)
            for run_number, (_, run) in enumerate(runs, start=1)
            for row in run
        ]

    def has_changed(previous, current):
        return ~previous["v"].eqNullSafe(current["v"])

    numbered_df = add_run_numbers(
        frame(spark, "k int, g string, v boolean", rows),
        "g",
        ["k"],
        ["v"],
        has_changed,
        "run",
    )
    assert collect_sorted_rows(numbered_df) == sorted(expected)


def test_forward_fill_crosses_all_null_partitions(spark):
    values_by_key = {7: "b", 8: "a", 90: "c"}
    filled_df = forward_fill(
        frame(
            spark, "k int, v string", [(k, values_by_key.get(k)) for k in range(100)]
        ),
        ["k"],
        "v",
    )
    assert [value for _, value in collect_sorted_rows(filled_df)] == [None] * 7 + [
        "b"
    ] + ["a"] * 82 + ["c"] * 10


def test_keep_latest_returns_whole_row_and_ranks_nulls_lowest(spark):
    df = frame(
        spark,
        "k int, rank int, v string",
        [(1, None, "x"), (1, 5, None), (1, 2, "y"), (2, None, "z")],
    )
    assert collect_sorted_rows(keep_latest(df, ["k"], ["rank"])) == [
        (1, 5, None),
        (2, None, "z"),
    ]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("g", F.col("id") % 2), "g", F.desc("id"), 2
    )
    assert collect_sorted_rows(top_df, "id") == [(96,), (97,), (98,), (99,)]
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("steps_per_block", [1, 4, 100])
def test_running_top_units_match_sequential_reference(spark, steps_per_block):
    rng = random.Random(2)
    increments = [
        (step, unit, rng.randint(1, 9))
        for step in range(30)
        for unit in rng.sample(range(step + 6), rng.randint(1, 5))
    ]
    increments.append((30, None, None))
    increments_df = frame(
        spark, "step bigint, unit_id bigint, n_rows bigint", increments
    )
    result_df = running_top_units(increments_df, 3, steps_per_block)

    expected = {}
    for step in range(31):
        history = [increment for increment in increments[:-1] if increment[0] <= step]
        top_unit_ids = sorted({unit for _, unit, _ in history})[-3:]
        expected[step] = [
            (unit, sum(n for _, row_unit, n in history if row_unit == unit))
            for unit in top_unit_ids
        ]
    assert {
        row.step: sorted(map(tuple, row.units)) for row in result_df.collect()
    } == expected
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
