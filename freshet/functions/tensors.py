"""Array expressions for model inputs and outputs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PIXEL = 255


def normalize_pixels(pixels: Column) -> Column:
    """Scale pixel values from 0..255 to 32-bit floats in [0, 1]."""
    return F.transform(pixels, lambda pixel: (pixel / MAX_PIXEL).cast("float"))


def reshape(values: Column, shape: Sequence[int]) -> Column:
    """Reshape a flat array into nested arrays in row-major order. Return null if its length does not match ``shape``."""

    def nest(flat_array: Column, dims: Sequence[int]) -> Column:
        outer_dim, *inner_dims = dims
        if not inner_dims:
            return flat_array
        if inner_dims == [1]:
            return F.transform(flat_array, lambda value: F.array(value))
        stride = math.prod(inner_dims)
        starts = F.sequence(F.lit(1), F.lit(outer_dim * stride), F.lit(stride))
        chunks = F.transform(starts, lambda start: F.slice(flat_array, start, stride))
        return F.transform(chunks, lambda chunk: nest(chunk, inner_dims))

    return F.when(F.size(values) == math.prod(shape), nest(values, shape))


def one_hot(label: Column, n_classes: int) -> Column:
    """One-hot encode a 0-based label as an array of ``n_classes`` floats."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_classes - 1)),
        lambda index: (index == label).cast("float"),
    )


def argmax(scores: Column) -> Column:
    """Return the 0-based index of the highest score, taking the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def get_output_at(outputs: Column, index: int) -> Column:
    """Return the model output at a 0-based index, or null if it is missing or NaN."""
    return F.nanvl(F.get(outputs, index), F.lit(None).cast("double"))


def single_step_sequence(columns: Sequence[str]) -> Column:
    """Wrap ``columns`` in a single-timestep sequence so that sequence models can consume tabular data."""
    return F.array(F.array(*[F.col(name).cast("double") for name in columns]))


def last_elements(values: Column, count: int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(values), 1, count))
