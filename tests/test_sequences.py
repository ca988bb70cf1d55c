import math

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freshet import schemas
from freshet.operators.scaling import RangeScaler
from freshet.operators.sequences import (
    build_last_windows,
    build_sliding_windows,
    get_window_keys,
)
from freshet.operators.units import (
    select_first_units,
    select_latest_units,
    compute_unit_lifetimes,
    with_rul_labels,
)
from tests.builders import frame, collect_sorted_rows

KEYS_SCHEMA = "unit_id bigint, cycle bigint"
THREE_CYCLE_WINDOW_ARGS = {"length": 3, "features": ["cycle"]}


def test_label_becomes_positive_exactly_at_rul_horizon(spark):
    labelled_df = with_rul_labels(
        frame(spark, KEYS_SCHEMA, [(1, cycle) for cycle in range(1, 34)]),
        cycles_per_chunk=5,
    )
    assert collect_sorted_rows(labelled_df, "cycle", "rul", "label") == [
        (c, 33 - c, int(c > 2)) for c in range(1, 34)
    ]


def test_ground_truth_is_left_joined_on_unit_id(spark):
    truth_df = frame(spark, schemas.TRUTH_SCHEMA, [(7, 30), (8, None), (99, 1)])
    labelled_df = with_rul_labels(
        frame(spark, KEYS_SCHEMA, [(7, 1), (7, 2), (8, 1), (9, 1)]), truth_df
    )
    assert collect_sorted_rows(labelled_df) == [
        (7, 1, 31, 0),
        (7, 2, 30, 1),
        (8, 1, None, None),
        (9, 1, None, None),
    ]


def test_sliding_windows_exclude_current_row_and_last_windows_include_it(spark):
    unit_df = frame(spark, KEYS_SCHEMA, [(1, cycle) for cycle in range(1, 6)])
    assert collect_sorted_rows(
        build_sliding_windows(unit_df, **THREE_CYCLE_WINDOW_ARGS), "flatten(seq)", "rul"
    ) == [([1, 2, 3], 1), ([2, 3, 4], 0)]
    last_windows_df = build_last_windows(
        unit_df,
        truth=frame(spark, schemas.TRUTH_SCHEMA, [(1, 10)]),
        **THREE_CYCLE_WINDOW_ARGS,
    )
    assert collect_sorted_rows(
        last_windows_df, "cycle", "flatten(seq)", "rul", "label"
    ) == [(5, [3, 4, 5], 10, 1)]


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(-5, 40)), min_size=20, max_size=60
    ),
    st.integers(1, 8),
)
@example(
    [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 1),
        (3, 2),
        (3, 5),
        (3, 5),
        (3, 10**6),
    ],
    1,
)
def test_windows_are_unaffected_by_chunk_size_gaps_and_duplicates(
    spark, keys, cycles_per_chunk
):
    cycles_by_unit = {
        unit: sorted({cycle for row_unit, cycle in keys if row_unit == unit})
        for unit in (1, 2, 3)
    }
    expected_sliding = [
        (u, c[i], c[i - 3 : i], c[-1] - c[i])
        for u, c in cycles_by_unit.items()
        for i in range(3, len(c))
    ]
    expected_last = [
        (u, c[-1], c[-3:]) for u, c in cycles_by_unit.items() if len(c) >= 3
    ]

    df = frame(spark, KEYS_SCHEMA, keys)
    options = {"cycles_per_chunk": cycles_per_chunk, **THREE_CYCLE_WINDOW_ARGS}
    assert (
        collect_sorted_rows(
            build_sliding_windows(df, **options),
            "unit_id",
            "cycle",
            "flatten(seq)",
            "rul",
        )
        == expected_sliding
    )
    assert (
        collect_sorted_rows(
            build_last_windows(df, **options), "unit_id", "cycle", "flatten(seq)"
        )
        == expected_last
    )
    assert collect_sorted_rows(get_window_keys(df, 3)) == [
        window[:2] for window in expected_sliding
    ]
    assert compute_unit_lifetimes(df, 3).agg(F.sum("n_windows")).first()[0] == len(
        expected_sliding
    )


def test_conflicting_rows_are_deduplicated_per_cycle(spark):
    df = frame(
        spark,
        f"{KEYS_SCHEMA}, x double",
        [(1, 1, 0.0), (1, 2, 1.0), (1, 2, 0.5), (1, 3, None), (1, 4, 0.0)],
    )
    windows_df = build_sliding_windows(df, length=3, features=["cycle", "x"])
    assert collect_sorted_rows(windows_df, "cycle", "seq") == [
        (4, [[1, 0], [2, 0.5], [3, None]])
    ]


@pytest.mark.usefixtures("many_blocks")
def test_windows_of_skewed_unit_are_distributed_across_partitions(spark):
    unit_df = spark.range(8000).selectExpr("1L as unit_id", "id as cycle")
    partition_sizes = collect_sorted_rows(
        build_sliding_windows(unit_df, cycles_per_chunk=50, **THREE_CYCLE_WINDOW_ARGS)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert sum(size for _, size in partition_sizes) == 7997
    assert max(size for _, size in partition_sizes) < 2000


def test_units_are_selected_by_id_not_arrival_order(spark):
    df = frame(spark, KEYS_SCHEMA, [(7, 1), (9, 1), (9, 1), (3, 1)])
    assert collect_sorted_rows(select_first_units(df, 2), "unit_id") == [(3,), (7,)]
    assert collect_sorted_rows(select_latest_units(df, 2), "unit_id") == [
        (7,),
        (9,),
        (9,),
    ]
    assert select_latest_units(df.limit(0), 2).isEmpty()


def test_scaler_round_trips_and_handles_null_and_non_finite_values(spark, folder):
    schema = "varied double, constant double, empty double"
    train_rows = [
        (10.0, 5.0, None),
        (30.0, 5.0, math.nan),
        (math.nan, math.inf, -math.inf),
    ]
    RangeScaler.fit(
        frame(spark, schema, train_rows), ["varied", "constant", "empty"]
    ).save(folder / "ranges.json")
    scaler = RangeScaler.load(folder / "ranges.json")

    assert scaler.ranges == {
        "varied": (10, 30, 1),
        "constant": (5, 5, 1),
        "empty": (None, None, 3),
    }
    scaled_df = scaler.transform(
        frame(
            spark,
            schema,
            [(20.0, 5.0, 1.0), (40.0, 7.0, None), (math.inf, math.nan, 0.0)],
        )
    )
    assert collect_sorted_rows(scaled_df) == [
        (None, None, None),
        (0.5, 0, None),
        (1.5, 2, None),
    ]
