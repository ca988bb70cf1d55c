"""Exact Jaccard verification of candidate pairs within a block of documents."""

from contextlib import nullcontext
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from freshet.llm.batches import (
    SMALL_SLICE_BYTES,
    lengths_to_offsets,
    ranges,
    returning_memory,
)
from freshet.llm.minhash import compute_shingle_sets

Numbers = TypeVar("Numbers", np.ndarray, Column)
_MEMBERS_PER_STEP = 2**18


def _steps(sizes: np.ndarray, max_chunk_size: int) -> list[slice]:
    """Split items into consecutive chunks whose total size, excluding the first item, is below ``max_chunk_size``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_chunk_size, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


class _SetIndex:
    """An index of non-empty integer sets, optimized for one-to-many intersections."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets])
        self._offsets = lengths_to_offsets(self.sizes)
        unique_members, member_counts = np.unique(
            np.concatenate(sets), return_counts=True
        )
        self._members = np.concatenate(
            [
                np.searchsorted(unique_members, members).astype(np.uint32)
                for members in sets
            ]
        )
        self.n_shared = np.add.reduceat(
            (member_counts > 1)[self._members], self._offsets[:-1], dtype=np.int64
        )
        self._marks = np.zeros(len(member_counts), bool)

    def overlaps(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        query_members = self._members[
            self._offsets[query_index] : self._offsets[query_index + 1]
        ]
        self._marks[query_members] = True
        starts = self._offsets[candidates]
        sizes = self.sizes[candidates]
        counts = np.zeros(len(candidates), np.int64)
        for chunk in _steps(sizes, _MEMBERS_PER_STEP):
            is_shared = self._marks[self._members[ranges(starts[chunk], sizes[chunk])]]
            counts[chunk] = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[chunk])[:-1], dtype=np.int64
            )
        self._marks[query_members] = False
        return counts


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        chunks = _steps(pc.binary_length(texts).to_numpy(), SMALL_SLICE_BYTES)
        return [
            shingles
            for chunk in chunks
            for shingles in compute_shingle_sets(texts[chunk], self.shingle_words)
        ]

    def is_reached(self, intersection_size: Numbers, summed_sizes: Numbers) -> Numbers:
        return 100 * intersection_size >= self.percent * (
            summed_sizes - intersection_size
        )

    def spanning_links(self, block: pa.Table) -> pa.Table:
        """Merge the components of a block's rows (``component``, ``buckets``, ``text``) using verified matches.

        Returns one edge per merged component, regardless of how many pairs match. A pair's shingles are intersected
        only if the rows share a bucket, are not yet connected, and both have enough shingles that occur elsewhere in
        the block.
        """
        with returning_memory() if block.nbytes > SMALL_SLICE_BYTES else nullcontext():
            return self._spanning_links(block)

    def _spanning_links(self, block: pa.Table) -> pa.Table:
        shingles = _SetIndex(self.sets(block["text"].combine_chunks()))
        buckets = _SetIndex(list(block["buckets"].to_numpy()))
        initial_labels = block["component"].to_numpy()
        labels = initial_labels.copy()
        for row in range(len(block) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            summed_sizes = shingles.sizes + shingles.sizes[row]
            max_overlap = np.minimum(
                shingles.n_shared[candidates], shingles.n_shared[row]
            )
            candidates = candidates[
                self.is_reached(max_overlap, summed_sizes[candidates])
            ]
            if len(candidates):
                candidates = candidates[buckets.overlaps(row, candidates) > 0]
                matches = candidates[
                    self.is_reached(
                        shingles.overlaps(row, candidates), summed_sizes[candidates]
                    )
                ]
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        nodes, first_rows = np.unique(initial_labels, return_index=True)
        return pa.table({"node": nodes, "parent": labels[first_rows]}).filter(
            nodes != labels[first_rows]
        )
