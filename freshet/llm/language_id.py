"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each character maps to a random bipolar (+1/-1) vector. A trigram is encoded by binding its character vectors, each
rotated by its position, and a text by bundling (summing) its trigram vectors. A language's prototype is the bundle of
its training texts, and prediction selects the prototype with the highest cosine similarity. The model stores one
vector per language, regardless of corpus size or the scripts it contains.
"""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.batches import map_slices, to_struct_array, make_text_udf
from freshet.llm.documents import sanitize_text
from freshet.llm.hashing import mix64

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 2_000
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_SLICE_LIMITS = {"max_rows": 128, "max_bytes": 2**20}
_TRIGRAMS_PER_STEP = 512
_LANE_BITS = 64


class SparseTrigramMatrix(NamedTuple):
    """Text-by-trigram weight matrix in coordinate (COO) format, with entries sorted by trigram.

    Text ``rows[i]`` contains trigram ``columns[i]`` with weight ``weights[i]``.
    """

    code_points: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def count_trigrams(texts: pa.Array) -> SparseTrigramMatrix:
    """Count the lowercased trigrams centered on each letter, treating anything but letters and marks as a space.

    Weights are square roots of relative frequencies, so each text has unit L2 norm and repeated words do not dominate.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    text_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    unique_points = np.flatnonzero(np.bincount(text_points))
    categories = np.array(
        [unicodedata.category(chr(point))[0] for point in unique_points]
    )
    alphabet = np.concatenate(
        [[ord(" ")], unique_points[categories == "M"], unique_points[categories == "L"]]
    )
    alphabet_index = np.zeros(unique_points[-1] + 1, np.int64)
    alphabet_index[alphabet] = np.arange(len(alphabet))

    char_ids = alphabet_index[text_points]
    base = len(alphabet)
    text_indices = np.repeat(np.arange(len(padded)), [len(text) for text in padded])[
        1:-1
    ]
    keys = ((char_ids[:-2] * base + char_ids[1:-1]) * base + char_ids[2:]) * len(
        padded
    ) + text_indices
    unique_keys, counts = np.unique(
        keys[char_ids[1:-1] > np.sum(categories == "M")], return_counts=True
    )
    trigrams, rows = np.divmod(unique_keys, len(padded))
    is_new = np.diff(trigrams, prepend=-1) > 0
    code_points = alphabet[
        np.stack(np.unravel_index(trigrams[is_new], (base,) * 3), axis=1)
    ]
    return SparseTrigramMatrix(
        code_points,
        rows,
        np.cumsum(is_new) - 1,
        np.sqrt(counts / np.bincount(rows, counts)[rows]),
    )


@dataclass(frozen=True)
class HypervectorSpace:
    """A space of bipolar vectors. ``dimensions`` must be a multiple of 64.

    Character vectors are computed by hashing code points rather than stored.
    """

    dimensions: int = 2048
    seed: int = 0

    def bind(self, code_points: np.ndarray) -> np.ndarray:
        """Encode each row of code points as a hypervector. Signs are bit-packed, so multiplication is an XOR."""
        n_lanes = self.dimensions // _LANE_BITS
        lane_seeds = mix64(np.arange(n_lanes, dtype=np.uint64) + self.seed * n_lanes)
        bits = np.zeros((len(code_points), n_lanes), np.uint64)
        for chars in code_points.T.astype(np.uint64):
            bits = np.roll(bits, 1, axis=1) ^ mix64(lane_seeds ^ chars[:, None])
        return (
            1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)

    def bundle(self, trigrams: SparseTrigramMatrix, n_rows: int) -> np.ndarray:
        """Return the weighted sum of each row's trigram vectors."""
        bundles = np.zeros((n_rows, self.dimensions), np.float32)
        for start in range(0, len(trigrams.code_points), _TRIGRAMS_PER_STEP):
            vectors = self.bind(
                trigrams.code_points[start : start + _TRIGRAMS_PER_STEP]
            )
            chunk = slice(
                *np.searchsorted(trigrams.columns, [start, start + len(vectors)])
            )
            flat_indices = (
                trigrams.rows[chunk] * len(vectors) + trigrams.columns[chunk] - start
            )
            weights = np.bincount(
                flat_indices, trigrams.weights[chunk], n_rows * len(vectors)
            )
            bundles += weights.reshape(n_rows, -1).astype(np.float32) @ vectors
        return bundles


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier with one L2-normalized prototype for each of the sorted ``languages``."""

    space: HypervectorSpace
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, space: HypervectorSpace = HypervectorSpace()
    ) -> "LanguageProfiles":
        """Fit prototypes on all rows with a non-null ``lang`` and at least one letter.

        Rows are weighted equally and are not deduplicated.
        """

        def bundle_by_language(batch: pa.RecordBatch) -> pa.RecordBatch:
            labels = batch["lang"].dictionary_encode()
            trigrams = count_trigrams(batch["text"])
            label_ids, label_rows = np.unique(
                labels.indices.to_numpy()[trigrams.rows], return_inverse=True
            )
            sums = space.bundle(trigrams._replace(rows=label_rows), len(label_ids))
            vectors = pa.ListArray.from_arrays(
                np.arange(len(label_ids) + 1) * space.dimensions, sums.ravel()
            )
            return pa.record_batch(
                {"lang": labels.dictionary.take(label_ids), "vector": vectors}
            )

        labeled_docs = docs.filter("lang is not null").select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        if labeled_docs.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        sums = (
            map_slices(
                labeled_docs,
                bundle_by_language,
                "lang string, vector array<float>",
                max_bytes=2**20,
                max_rows=512,
            )
            .select("lang", F.posexplode("vector").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by([("lang", "ascending"), ("dimension", "ascending")])
        )
        prototypes = sums["value"].to_numpy().reshape(-1, space.dimensions)
        return cls(space, sums["lang"].unique().to_pylist(), _l2_normalize(prototypes))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

        ``score`` is the cosine similarity to the nearest prototype, clipped at 0. Predictions use only the text, and
        rows with null or duplicate ids are included. The result is ``und`` with score 0 if the text is null, has no
        letters, or the model has no languages. Ties resolve to the first language in sort order.
        """
        predict_udf = make_text_udf(self._nearest, _PREDICTION_TYPE, **_SLICE_LIMITS)
        return docs.select(
            "doc_id", predict_udf(sanitize_text()).alias("nearest")
        ).select("doc_id", "nearest.*")

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        trigrams = count_trigrams(texts)
        predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.bincount(trigrams.rows, minlength=len(texts)) > 0
            similarities = (
                _l2_normalize(self.space.bundle(trigrams, len(texts))[has_letters])
                @ self.prototypes.T
            )
            predictions[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1)
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
