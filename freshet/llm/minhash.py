"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from freshet.llm.batches import lengths_to_offsets, to_struct_array
from freshet.llm.hashing import mix64
from freshet.llm.words import to_utf8_bytes, split_words

LSH_BUCKETS_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "buckets": pa.list_(pa.int64())}
)
_SHINGLES_PER_STEP = 1024


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles (lowercased word n-grams) as 64-bit hashes.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = split_words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(words.distinct)), np.uint64
    )
    # Zero-pad each text so that short texts fill one shingle and no shingle spans two texts.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    shingles = padded
    for offset in range(1, shingle_size):
        shingles = mix64(shingles[:-1]) ^ padded[offset:]
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    counts = np.maximum(
        words.lengths - (shingle_size - 1), np.minimum(words.lengths, 1)
    )
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures from two permutations of ``range(universe)`` and splits them into LSH bands.

    The initial permutation randomizes the set's indices. Signature element k is the minimum, over those indices, of
    the second permutation circularly shifted by k. Two sets with Jaccard similarity s share no band with probability
    ``(1 - s ** band_size) ** n_bands``: by default about 5 in a million at 0.8, and 6 in a billion at 0.85.
    """

    n_bands: int = 40
    band_size: int = 6
    universe: int = 2**21
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set, which must not be empty."""
        initial_perm, shifted_perms = self._permutations
        indices = initial_perm[shingles % self.universe]
        starts = range(0, len(indices), _SHINGLES_PER_STEP)
        return np.minimum.reduce(
            [
                shifted_perms[indices[start : start + _SHINGLES_PER_STEP]].min(axis=0)
                for start in starts
            ]
        )

    def band(self, shingle_sets: list[np.ndarray]) -> pa.StructArray:
        """Return each set's size and one LSH bucket key per band. Empty sets have no buckets."""
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets if len(shingles)],
            np.uint64,
        )
        bands = signatures.reshape(-1, self.n_bands, self.band_size)
        keys = np.arange(self.n_bands, dtype=np.uint64)
        for i in range(self.band_size):
            keys = mix64(keys) ^ bands[:, :, i]
        buckets = pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * self.n_bands), keys.ravel().view(np.int64)
        )
        return to_struct_array(n_shingles=sizes, buckets=buckets)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and a view whose row i holds the second permutation's value at i for every shift."""
        rng = np.random.default_rng(self.seed)
        initial_perm, circulant_perm = (
            rng.permutation(self.universe).astype(np.int32) for _ in range(2)
        )
        n_hashes = self.n_bands * self.band_size
        return initial_perm, np.lib.stride_tricks.sliding_window_view(
            np.resize(circulant_perm, self.universe + n_hashes - 1), n_hashes
        )
