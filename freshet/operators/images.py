"""Validation, ordering and tensor conversion for labeled images."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.numbers import has_no_missing_values
from freshet.functions.tensors import MAX_PIXEL, normalize_pixels, one_hot, reshape
from freshet.operators.splits import SplitResult, split_validation_tail, split_at
from freshet.operators.validation import ValidationResult, validate
from freshet.schemas import IMAGE_CLASSES, IMAGE_SHAPE

IMAGE_SORT_COLUMNS = ["stack_part", "sample_id"]
MAX_INITIAL_IMAGES = 10_000
INITIAL_SPLIT_DIVISOR = 7
IMAGE_VALIDATION_FRACTION = 0.1


def build_pixel_checks(shape: Sequence[int] = IMAGE_SHAPE) -> dict[str, Column]:
    """Return the conditions that ``pixels`` must satisfy, keyed by rejection reason."""
    pixels = F.col("pixels")
    return {
        "bad_shape": F.size(pixels) == math.prod(shape),
        "bad_pixel": has_no_missing_values(pixels)
        & (F.array_min(pixels) >= 0)
        & (F.array_max(pixels) <= MAX_PIXEL),
    }


def validate_images(
    images: DataFrame,
    shape: Sequence[int] = IMAGE_SHAPE,
    n_classes: int = IMAGE_CLASSES,
) -> ValidationResult:
    """Validate that each image matches ``shape``, has pixel values in 0..255 and has a label in range."""
    return validate(
        images,
        {
            **build_pixel_checks(shape),
            "bad_label": F.col("label").between(0, n_classes - 1),
        },
    )


def with_split_order(images: DataFrame) -> DataFrame:
    """Add the ``stack_part`` sort key, so that ordering by ``IMAGE_SORT_COLUMNS`` puts the training set first."""
    return images.withColumn("stack_part", (F.col("origin") != "train").cast("int"))


def with_normalized_pixels(images: DataFrame) -> DataFrame:
    """Replace ``pixels`` with ``data``, the pixel values scaled to [0, 1]."""
    return images.withColumn("data", normalize_pixels(F.col("pixels"))).drop("pixels")


def initial_size(total: int) -> int:
    """Return the number of images used to train the initial model. The rest are reserved for later ingestion."""
    return min(MAX_INITIAL_IMAGES, -(-total // INITIAL_SPLIT_DIVISOR))


def split_initial_images(valid_images: DataFrame) -> SplitResult:
    """Split the images into the initial training set and those reserved for later ingestion."""
    return split_at(with_split_order(valid_images), IMAGE_SORT_COLUMNS, initial_size)


def build_training_tensors(
    valid_images: DataFrame,
    shape: Sequence[int] = IMAGE_SHAPE,
    n_classes: int = IMAGE_CLASSES,
    validation_fraction: float = IMAGE_VALIDATION_FRACTION,
) -> DataFrame:
    """Return each image as a nested ``tensor`` with a ``one_hot`` target and its ``subset`` (train or validation).

    The pixel data does not go through a shuffle.
    """
    train, validation, _ = split_validation_tail(
        with_split_order(valid_images), IMAGE_SORT_COLUMNS, validation_fraction
    )
    images = with_normalized_pixels(
        train.withColumn("subset", F.lit("train")).union(
            validation.withColumn("subset", F.lit("validation"))
        )
    )
    tensor = reshape(F.col("data"), shape)
    target = one_hot(F.col("label"), n_classes)
    return images.select(
        "sample_id", tensor.alias("tensor"), target.alias("one_hot"), "subset"
    )
