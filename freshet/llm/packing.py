"""Pack documents into training sequences in id order, choosing split points by dynamic programming.

Texts are range-partitioned by id in a single shuffle; each partition is called a *run*. A task tokenizes its partition
in slices of a few megabytes and splits each slice optimally. Slice boundaries add an overhead of less than one
sequence in several hundred.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.batches import ranges, iter_slices, to_binary
from freshet.llm.documents import sanitize_text
from freshet.llm.tokens import (
    TokenizedDocuments,
    Vocabulary,
    make_worker_encoder_getter,
)

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long, ids binary"
)
MAX_RUNS = 100_000
_RUN_SHIFT = 32
_SAMPLES_PER_RUN = 32


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document across sequences, measured in padding tokens.

    A sentence can be split only if it exceeds ``long_sentence`` tokens or the sequence length. In that case, a split
    is allowed every ``step`` tokens.
    """

    between_sentences: int = 8
    within_sentence: int = 64
    long_sentence: int = 128
    step: int = 8

    def candidates(
        self, tokens: TokenizedDocuments, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted candidate split positions, starting at 0, and their penalties."""
        boundaries = np.union1d(tokens.document_offsets, tokens.sentence_offsets)
        lengths = np.diff(boundaries)
        step = min(self.step, window)
        n_inner_splits = np.where(
            lengths > min(self.long_sentence, window), (lengths - 1) // step, 0
        )
        inner_splits = np.repeat(boundaries[:-1], n_inner_splits) + step * ranges(
            np.ones_like(n_inner_splits), n_inner_splits
        )

        positions = np.sort(np.concatenate([boundaries, inner_splits]))
        penalties = np.full(len(positions), self.within_sentence)
        penalties[np.searchsorted(positions, boundaries)] = self.between_sentences
        penalties[np.searchsorted(positions, tokens.document_offsets)] = 0
        return positions, penalties


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    split_penalties: SplitPenalties = SplitPenalties(),
    docs_per_run: int | None = None,
) -> DataFrame:
    """Pack documents, each terminated by the end token, into sequences of at most ``window`` tokens.

    Returns one row per document piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence's ``sequence_tokens``, and the token ``ids`` as little-endian
    32-bit integers. Sequence ids increase with document ids but are not consecutive. The result does not depend on how
    ``docs`` is partitioned.

    A null or empty text produces just the end token, and long texts span as many sequences as needed. All rows are
    packed: null ids sort first, and rows with duplicate ids are ordered by text. Empty input gives an empty result.
    """
    get_encoder = make_worker_encoder_getter(docs.sparkSession, vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n_sequences = get_encoder(), 0
        for batch in iter_slices(batches):
            tokens = encoder.encode(batch["text"])
            positions, penalties = split_penalties.candidates(tokens, window)
            splits = np.array(
                choose_split_points(positions.tolist(), penalties.tolist(), window)
            )
            yield _build_pieces_batch(
                batch["doc_id"],
                tokens,
                splits,
                (batch["run"][0].as_py() << _RUN_SHIFT) + n_sequences,
            )
            n_sequences += len(splits) - 1

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return (
        _partition_by_id_range(texts, docs_per_run)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


def choose_split_points(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Choose split points, at most ``window`` apart, that minimize total padding plus penalties.

    The result includes the first and last positions. The total token count is fixed, so charging each sequence a full
    window is equivalent to charging its padding. A position's optimal predecessor is then the lowest-cost position in
    the preceding window, a sliding-window minimum tracked with a monotonic queue.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, 0)])
    for index in range(1, len(positions)):
        while positions[queue[0][1]] < positions[index] - window:
            queue.popleft()
        min_cost, predecessors[index] = queue[0]
        cost = min_cost + window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, index))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _build_pieces_batch(
    doc_ids: pa.Array,
    tokens: TokenizedDocuments,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(splits, tokens.document_offsets)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(tokens.document_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - tokens.document_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(tokens.document_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "sequence_tokens": np.diff(splits)[sequence_indices],
            "ids": to_binary(tokens.ids, piece_offsets),
        }
    )


def _partition_by_id_range(texts: DataFrame, docs_per_run: int | None) -> DataFrame:
    """Range-partition rows by ``doc_id`` and add the partition index as ``run``.

    Range bounds come from a hash-based sample of the ids. Unlike those of ``repartitionByRange``, they are
    deterministic and do not require scanning the texts. By default, partitions are large enough for most words to
    repeat within them, but a small corpus is still split into several.
    """
    n_docs = texts.count()
    n_partitions = (
        min(
            math.ceil(n_docs / (docs_per_run or np.clip(n_docs / 8, 1_000, 25_000))),
            MAX_RUNS,
        )
        or 1
    )
    is_sampled = (
        F.pmod(
            F.xxhash64("doc_id"),
            F.lit(max(n_docs // (n_partitions * _SAMPLES_PER_RUN), 1)),
        )
        == 0
    )
    sample = (
        texts.filter(is_sampled)
        .select("doc_id")
        .dropna()
        .distinct()
        .toArrow()["doc_id"]
        .to_numpy()
    )
    bounds = (
        np.unique(
            np.quantile(sample.astype(float), np.arange(1, n_partitions) / n_partitions)
        )
        if len(sample)
        else []
    )
    if not len(bounds):
        return texts.withColumn("run", F.lit(0)).repartition(1)
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds.tolist(), math.inf], inputCol="key", outputCol="run"
    )
    keyed = texts.withColumn(
        "key", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    )
    bucketed = bucketizer.transform(keyed).select(
        "doc_id", "text", F.col("run").cast("int").alias("run", metadata={})
    )
    return bucketed.repartitionById(len(bounds) + 1, "run")
