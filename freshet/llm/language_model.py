"""Text scoring with a hidden Markov language model, trained on the full corpus with Baum-Welch.

Texts are lowercased, split on whitespace and terminated with an end token. The most frequent words have their own
emission symbols. Every other word is emitted as a suffix class, with an add-one smoothed probability within that
class. All word counts are exact. A bounded set of frequent words is broadcast to the tasks, and only the remaining
words are joined against the word count table, which avoids join skew from hot keys.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.execution import checkpoint
from freshet.llm.batches import (
    from_binary,
    map_slices,
    lengths_to_offsets,
    ranges,
    iter_slices,
    to_struct_array,
    make_text_udf,
    to_binary,
)
from freshet.llm.documents import sanitize_text
from freshet.llm.hmm import HiddenMarkovModel
from freshet.llm.words import EncodedWords, split_words

END_TOKEN = ""
N_CLASSES = 256
ENDING_LENGTH = 2
MAX_BROADCAST_WORD_BYTES = 64
_SYMBOL_TYPE = np.dtype("<u2")
_SYMBOL_BYTES_PER_SLICE = 2**20
_PARTIAL_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "log_counts": pa.float64(),
        "log_likelihood": pa.float64(),
        "other_words": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Training uses every token, split into segments of ``segment_tokens`` that are processed as a batch; scoring never
    splits a text. ``shipped_words`` caps the number of broadcast words and must be at least ``emitted_words``. It
    affects only the size of the join, not the result.
    """

    n_states: int = 8
    iterations: int = 6
    emitted_words: int = 16_384
    shipped_words: int = 262_144
    segment_tokens: int = 512
    seed: int = 0

    def __post_init__(self):
        if self.emitted_words > min(
            self.shipped_words, np.iinfo(_SYMBOL_TYPE).max - N_CLASSES
        ):
            raise ValueError(
                "emitted_words must fit in shipped_words, and in 16 bits together with the classes"
            )


@dataclass(frozen=True)
class _Alphabet:
    """Maps words to HMM symbols: the suffix classes, followed by the top ``n_emitted`` of the frequent ``words``."""

    words: pa.Array
    counts: np.ndarray
    n_emitted: int
    class_totals: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        return to_binary(
            self._symbols(tokens.distinct, self._ranks(tokens.distinct))[tokens.codes],
            tokens.offsets,
        )

    def partial_scores(self, texts: pa.Array, hmm: HiddenMarkovModel) -> pa.StructArray:
        """Compute all score terms except the counts of ``other_words``, which are not broadcast and require a join."""
        tokens = _tokenize(texts)
        ranks = self._ranks(tokens.distinct)
        symbols = self._symbols(tokens.distinct, ranks)
        log_counts = np.log10(np.append(self.counts, 0)[ranks] + 1)
        in_class_log_probs = np.where(
            symbols < N_CLASSES,
            log_counts - np.log10(self.class_totals)[symbols % N_CLASSES],
            0,
        )
        hmm_log_likelihoods = hmm.log10_likelihoods(
            symbols[tokens.codes], tokens.offsets
        )
        needs_lookup = (ranks == len(self.words))[tokens.codes]
        lookup_words = tokens.distinct.take(tokens.codes[needs_lookup])
        return to_struct_array(
            n_tokens=tokens.lengths,
            log_counts=tokens.reduce(log_counts[tokens.codes]),
            log_likelihood=hmm_log_likelihoods
            + tokens.reduce(in_class_log_probs[tokens.codes]),
            other_words=pa.ListArray.from_arrays(
                lengths_to_offsets(needs_lookup)[tokens.offsets], lookup_words
            ),
        )

    def _ranks(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def _symbols(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(words, -ENDING_LENGTH).dictionary_encode()
        classes = np.array(
            [
                zlib.crc32(suffix.encode()) % N_CLASSES
                for suffix in suffixes.dictionary.to_pylist()
            ]
        )
        symbols = np.where(
            ranks < self.n_emitted,
            N_CLASSES + ranks,
            classes[suffixes.indices.to_numpy()],
        )
        return symbols.astype(_SYMBOL_TYPE)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with its full word count table (``word``, ``count``) and corpus totals."""

    hmm: HiddenMarkovModel
    alphabet: _Alphabet
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on all rows, including duplicates. Empty input gives a uniform distribution over word classes."""
        texts = docs.select(sanitize_text().alias("text"))
        partial_counts = map_slices(texts, _count_tokens, "word string, count long")
        word_counts = checkpoint(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = word_counts.agg(F.sum("count"), F.count("*")).first()
        alphabet = _build_alphabet(word_counts, config)

        encoded = checkpoint(
            texts.select(
                make_text_udf(alphabet.encode, pa.binary())("text").alias("symbols")
            )
        )
        symbol_counts = np.append(
            alphabet.class_totals, alphabet.counts[: alphabet.n_emitted]
        )
        hmm = HiddenMarkovModel.around(symbol_counts, config.n_states, config.seed)
        for _ in range(config.iterations):
            hmm = HiddenMarkovModel.from_counts(
                _compute_expected_counts(encoded, hmm, config.segment_tokens)
            )
        return cls(hmm, alphabet, word_counts, n_tokens or 0, n_distinct)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

        ``score`` comes from the hidden Markov model and ``unigram_score`` from an add-one smoothed unigram model. A
        null or empty text is scored as just the end token. Rows with null or duplicate ids are included, and empty
        input gives an empty result.
        """
        alphabet, hmm = self.alphabet, self.hmm
        score_udf = make_text_udf(
            lambda texts: alphabet.partial_scores(texts, hmm), _PARTIAL_SCORES_TYPE
        )
        scored = docs.select("doc_id", score_udf(sanitize_text()).alias("scores"))
        partial_scores = checkpoint(
            scored.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "scores.*"
            )
        )
        lookup_totals = (
            partial_scores.select("row", F.explode("other_words").alias("word"))
            .join(self.word_counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("count") + 1)).alias("log_found"),
            )
        )
        log_found = F.coalesce("log_found", F.lit(0.0))
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        return (
            partial_scores.withColumn(
                "n_frequent", F.col("n_tokens") - F.size("other_words")
            )
            .join(lookup_totals, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_frequent") + F.coalesce("n_found", F.lit(0))).alias(
                    "n_known"
                ),
                (F.col("log_counts") + log_found - F.col("n_tokens") * log_total).alias(
                    "unigram_score"
                ),
                (F.col("log_likelihood") + log_found).alias("score"),
            )
        )


def _tokenize(texts: pa.Array) -> EncodedWords:
    words = split_words(texts)
    return EncodedWords(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_tokens(rows: pa.RecordBatch) -> pa.RecordBatch:
    tokens = _tokenize(rows["text"])
    return pa.record_batch(
        {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
    )


def _build_alphabet(word_counts: DataFrame, config: TrainingConfig) -> _Alphabet:
    """Build the alphabet from short words whose count exceeds a threshold.

    The threshold comes from a histogram of the counts, which avoids sorting the full vocabulary.
    """
    is_short = F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    histogram = (
        word_counts.filter(is_short).groupBy("count").agg(F.count("*").alias("n_words"))
    )
    top_bins = (
        histogram.orderBy(F.desc("count")).limit(config.shipped_words + 1).toArrow()
    )
    counts = np.append(top_bins["count"].to_numpy(), 0)
    cumulative_words = np.cumsum(top_bins["n_words"].to_numpy())
    is_broadcast, is_emitted = (
        is_short
        & (
            F.col("count")
            > int(counts[np.searchsorted(cumulative_words, limit, "right")])
        )
        for limit in (config.shipped_words, config.emitted_words)
    )
    frequent_words = (
        word_counts.filter(is_broadcast).withColumn("is_emitted", is_emitted).toArrow()
    )
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )

    # Start each class at 1 to reserve probability mass for out-of-vocabulary words.
    class_totals = np.ones(N_CLASSES)
    word_class = F.crc32(F.right("word", F.lit(ENDING_LENGTH))) % N_CLASSES
    for class_id, total in (
        word_counts.filter(~is_emitted)
        .groupBy(word_class)
        .agg(F.sum(F.col("count") + 1))
        .collect()
    ):
        class_totals[class_id] += total
    n_emitted = int(frequent_words["is_emitted"].to_numpy().sum())
    return _Alphabet(
        frequent_words["word"].combine_chunks(),
        frequent_words["count"].to_numpy(),
        n_emitted,
        class_totals,
    )


def _compute_expected_counts(
    encoded: DataFrame, hmm: HiddenMarkovModel, segment_tokens: int
) -> np.ndarray:
    """Run one Baum-Welch E-step, pre-aggregating counts within each partition and summing them with a shuffle."""
    state_cols = [f"state_{i}" for i in range(len(hmm.initial))]
    shape = (1 + len(state_cols) + len(hmm.emission), len(state_cols))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for rows in iter_slices(batches, "symbols", _SYMBOL_BYTES_PER_SLICE):
            symbols, offsets = from_binary(rows["symbols"], _SYMBOL_TYPE)
            n_segments = -(-np.diff(offsets) // segment_tokens)
            segment_indices = ranges(np.zeros_like(n_segments), n_segments)
            starts = (
                np.repeat(offsets[:-1], n_segments) + segment_tokens * segment_indices
            )
            counts += hmm.expected_counts(symbols, np.append(starts, len(symbols)))
        events = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([events, *counts[events].T], ["event", *state_cols])

    schema = ", ".join(["event long", *[f"{name} double" for name in state_cols]])
    totals = (
        encoded.mapInArrow(count_partition, schema)
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
    )
    counts = np.zeros(shape)
    counts[totals["event"].to_numpy()] = np.stack(
        [column.to_numpy() for column in totals.columns[1:]], axis=1
    )
    return counts
