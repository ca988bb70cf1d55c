import tracemalloc

import numpy as np
import pyarrow as pa

from freshet.llm.batches import iter_slices
from freshet.llm.jaccard import JaccardSimilarity
from tests.llm.corpora import generate_text


def test_slices_do_not_retain_parent_batch_buffers():
    batch = pa.record_batch({"text": ["a" * 1000] * 1000})
    original_backend = pa.default_memory_pool().backend_name
    buffer_sizes = [
        chunk.get_total_buffer_size()
        for chunk in iter_slices([batch, batch[:0], batch], max_bytes=30_000)
    ]
    assert len(buffer_sizes) == 67 and max(buffer_sizes) < 31_000
    assert pa.default_memory_pool().backend_name == original_backend


def test_verifying_block_of_duplicates_has_bounded_peak_memory():
    block = pa.table(
        {
            "component": np.arange(1500),
            "buckets": [[1]] * 1500,
            "text": [generate_text(0, 1000)] * 1500,
        }
    )
    tracemalloc.start()
    try:
        edges = JaccardSimilarity().spanning_links(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert edges["parent"].to_pylist() == [0] * 1499 and peak_bytes < 6 * block.nbytes
