import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet import schemas
from freshet.functions.labels import crossed_columns, substring_label
from freshet.functions.tensors import reshape
from freshet.jobs.images import ImageStore
from freshet.operators.images import (
    initial_size,
    build_training_tensors,
    validate_images,
)
from freshet.operators.splits import (
    split_validation_tail,
    is_test_row,
    with_class_weights,
    with_stratified_folds,
)
from tests.builders import frame, collect_sorted_rows

INPUT_SCHEMA = "k bigint, x double, a string, b string"


def test_feature_crosses_accept_any_number_of_columns_and_propagate_nulls(spark):
    df = frame(
        spark,
        "a string, b string, c string",
        [("a-b", "c", "d"), ("a", "b-c", ""), ("a", None, "d")],
    )
    crossed_df = df.withColumns(crossed_columns([("a", "b"), ("a", "b", "c")]))
    assert collect_sorted_rows(crossed_df, "a_b", "a_b_c") == [
        (None, None),
        ("a-b-c", "a-b-c-"),
        ("a-b-c", "a-b-c-d"),
    ]


def test_income_label_uses_case_sensitive_substring_match(spark):
    expected = {">50K": 1, " >50K.": 1, ">50k": 0, "<=50K": 0, None: None}
    df = frame(spark, "text string", [(text,) for text in expected])
    assert (
        dict(df.select("text", substring_label(F.col("text"), ">50K")).collect())
        == expected
    )


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize(
    ("total", "share", "n_head"),
    [(60, 0.05, 57), (10, 0.9, 1), (19, 0.1, 17), (5, 0, 5)],
)
def test_validation_split_is_exact_and_can_fall_within_a_group(
    spark, total, share, n_head
):
    split = split_validation_tail(
        spark.range(total).selectExpr("id", "id div 7 as g", "id % 7 as k"),
        ["g", "k"],
        share,
    )
    assert collect_sorted_rows(split.head, "id") == [(key,) for key in range(n_head)]
    assert collect_sorted_rows(split.tail, "id") == [
        (key,) for key in range(n_head, total)
    ]


def test_random_split_matches_fraction_and_depends_only_on_seed(spark):
    def collect_test_rows(n_partitions, seed):
        return collect_sorted_rows(
            spark.range(0, 4000, numPartitions=n_partitions).filter(
                is_test_row(F.col("id"), 0.25, seed)
            )
        )

    assert (
        collect_test_rows(1, 40) == collect_test_rows(7, 40) != collect_test_rows(7, 41)
    )
    assert abs(len(collect_test_rows(1, 40)) - 1000) < 2 * math.sqrt(4000)


@pytest.mark.usefixtures("many_blocks")
def test_stratified_folds_are_balanced_and_deterministic(spark):
    df = spark.range(103).selectExpr("id", "int(id % 10 = 0) as label")
    fold_rows = collect_sorted_rows(with_stratified_folds(df, "label", ["id"], 4))
    assert fold_rows == collect_sorted_rows(
        with_stratified_folds(df.repartition(3), "label", ["id"], 4)
    )
    for label in (0, 1):
        fold_sizes = Counter(
            fold for _, row_label, fold in fold_rows if row_label == label
        )
        assert (
            len(fold_sizes) == 4
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )


def test_class_weights_balance_classes(spark):
    df = frame(spark, "y int", [(0,), (0,), (0,), (1,), (1,)])
    assert dict(collect_sorted_rows(with_class_weights(df, "y"))) == {0: 1, 1: 1.5}
    assert dict(collect_sorted_rows(with_class_weights(df.filter("y = 1"), "y"))) == {
        1: 1
    }


@pytest.mark.parametrize("shape", [(12,), (3, 4), (2, 6, 1), (2, 3, 2)])
def test_reshape_is_row_major(spark, shape):
    df = frame(spark, "flat array<int>", [(list(range(12)),), (list(range(11)),)])
    assert collect_sorted_rows(df.select(reshape(F.col("flat"), shape))) == [
        (None,),
        (np.arange(12).reshape(shape).tolist(),),
    ]


def test_validate_images_rejects_invalid_shapes_pixels_and_labels(spark):
    invalid_images = [
        (None, 0),
        ([0], 0),
        ([0, None], 0),
        ([0, 256], 0),
        ([-1, 0], 0),
        ([0, 0], 3),
        ([0, 0], None),
    ]
    rows = [(k, "train", *image) for k, image in enumerate(invalid_images)]
    rows += [(7, "test", [0, 0], 0), (8, "train", [0, 255], 2)]
    valid_df, rejected_df = validate_images(
        frame(spark, schemas.IMAGES_SCHEMA, rows), shape=(2, 1), n_classes=3
    )
    reasons = [
        reason for _, reason in collect_sorted_rows(rejected_df, "sample_id", "reason")
    ]
    assert reasons == ["bad_shape"] * 2 + ["bad_pixel"] * 3 + ["bad_label"] * 2
    assert collect_sorted_rows(build_training_tensors(valid_df, (2, 1), 3)) == [
        (7, [[0], [0]], [1, 0, 0], "validation"),
        (8, [[0], [1]], [0, 0, 1], "train"),
    ]


def test_initial_size_is_one_seventh_of_total_up_to_cap():
    assert [initial_size(total) for total in (0, 1, 7, 8, 70_000, 10**9)] == [
        0,
        1,
        1,
        2,
        10_000,
        10_000,
    ]


def test_rebuilding_image_store_overwrites_initial_and_later_sets(spark, folder):
    images_df = frame(
        spark, schemas.IMAGES_SCHEMA, [(k, "train", [0] * 784, k) for k in range(12)]
    )
    store = ImageStore(folder).build(images_df).build(images_df.filter("sample_id > 6"))
    assert collect_sorted_rows(store.initial(), "sample_id") == [(7,)]
    assert collect_sorted_rows(store.later(), "sample_id", "position") == [
        (8, 1),
        (9, 2),
    ]
    assert collect_sorted_rows(store.quarantine(), "sample_id") == [(10,), (11,)]
