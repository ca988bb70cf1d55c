"""Run vectorized code on bounded-size slices, so that task memory usage does not depend on Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

MAX_SLICE_BYTES = 4 * 2**20
MAX_SLICE_ROWS = 10_000
# For code that stores several numbers per word and therefore needs about 30x the input text size in memory.
SMALL_SLICE_BYTES = 2**20


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release freed memory to the OS on exit, since a reused worker would otherwise stay at its peak memory usage.

    Inside the context, Arrow shares NumPy's allocator so that each can reuse memory freed by the other.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    previous_pool.release_unused()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        system_pool.release_unused()
        pa.set_memory_pool(previous_pool)


def iter_slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_SLICE_BYTES,
    max_rows: int = MAX_SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, in order, into slices of at most ``max_rows`` rows and ``max_bytes`` of ``column``.

    An oversized value gets its own slice. Slice boundaries depend only on the rows, not on the input batching.
    """
    with returning_memory():
        chunks, n_bytes, n_rows = [], 0, 0
        for batch in batches:
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch[column]).to_numpy()
            )
            start = 0
            while start < len(batch):
                max_end = (
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + max_bytes - n_bytes, "right"
                    )
                    - 1
                )
                end = min(max(max_end, start + (not chunks)), start + max_rows - n_rows)
                # Copy the rows so that the slice does not hold a reference to the whole batch.
                chunks.append(batch.take(np.arange(start, end)))
                n_bytes, n_rows = (
                    n_bytes + byte_offsets[end] - byte_offsets[start],
                    n_rows + end - start,
                )
                if end < len(batch):
                    output_batch, chunks, n_bytes, n_rows = (
                        pa.concat_batches(chunks),
                        [],
                        0,
                        0,
                    )
                    yield output_batch
                start = end
        if chunks:
            yield pa.concat_batches(chunks)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: pa.DataType, **slice_limits: int
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps an array of non-null texts to an array of the same length."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(
            (pa.record_batch({"text": texts}) for texts in batches), **slice_limits
        ):
            yield func(batch["text"]).cast(result_type)

    # Mark the UDF as nondeterministic so that the optimizer does not evaluate it again in a filter on its result.
    return F.arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    **slice_limits: int,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return the resulting rows. ``text`` must be non-null."""
    return df.mapInArrow(
        lambda batches: map(func, iter_slices(batches, **slice_limits)), schema
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Zip named arrays into one array of structs."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` and return the bytes of each segment as a binary array."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    array: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`to_binary` without copying the values. String arrays are read as UTF-8 bytes."""
    large_array = array.cast(pa.large_binary())
    _, offset_buffer, data = large_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_array) + 1, large_array.offset * 8
    )
    values = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
    return values, (offsets - offsets[0]) // values.itemsize
