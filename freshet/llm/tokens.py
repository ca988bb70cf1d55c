"""Tokenizes texts with a ``tokenizers`` file, caching ids per word, which is much cheaper than encoding directly."""

import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from freshet.llm.batches import from_binary, lengths_to_offsets, to_binary
from freshet.llm.words import WHITE_SPACE

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 64 * 2**20
_WORDS_PER_CALL = 256
_PROBE_WORDS = (
    "It's",
    " a",
    "  Test",
    ",",
    "\n\nof",
    " 12",
    " wörds",
    ".",
    " café",
    ".com",
    ".,'s",
    " \n",
)
# UTF-8 lead byte of U+00C0 to U+00FF. All are letters except the two signs whose continuation bytes are listed below.
_LATIN_LEAD = 0xC3
_TIMES_AND_DIVIDE = b"\x97\xb7"


class TokenizedDocuments(NamedTuple):
    """Concatenated token ids of several documents, with the offsets of document and sentence boundaries."""

    ids: np.ndarray
    document_offsets: np.ndarray
    sentence_offsets: np.ndarray


class Vocabulary(NamedTuple):
    """A serialized tokenizer definition to send to executors, and the end-of-document token id."""

    definition: str
    end_id: int
    size: int

    @classmethod
    def load(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer file. Tokens must not span a word and the whitespace, comma or period that follows it."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        text_encoding, *word_encodings = tokenizer.encode_batch(
            ["".join(_PROBE_WORDS), *_PROBE_WORDS], add_special_tokens=False
        )
        if (
            tokenizer.truncation
            or tokenizer.padding
            or text_encoding.ids
            != [token for encoding in word_encodings for token in encoding.ids]
        ):
            raise ValueError(f"{path} does not encode a text word by word")
        return cls(definition, end_id, max(tokenizer.get_vocab_size(), end_id + 1))


class CachingWordEncoder:
    """Tokenizes each distinct word, including its leading whitespace, once and caches the result."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.end_id = vocabulary.end_id
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        added_tokens = self._tokenizer.get_added_tokens_decoder().items()
        separators = [
            (token.content, token_id)
            for token_id, token in added_tokens
            if not (token.lstrip or token.rstrip)
        ]
        self._separator, self._separator_id = min(separators, default=("", -1))

    def encode(self, texts: pa.Array) -> TokenizedDocuments:
        """Tokenize each text and append the end id. A sentence ends at a line break, or at a space after . ! or ?."""
        data, text_offsets = from_binary(texts, np.uint8)
        is_space = _is_in_byte_set(data, WHITE_SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[_find_punctuation_after_letters(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary(data, boundaries).view(pa.string()).dictionary_encode()
        ids, word_offsets = from_binary(
            self._look_up(words.dictionary).take(words.indices), ID_TYPE
        )
        text_ends = word_offsets[np.searchsorted(boundaries, text_offsets[1:])]
        inner_boundaries = boundaries[1:-1]
        sentence_ends = word_offsets[1:-1][
            _is_in_byte_set(data[inner_boundaries - 1], b".!?")
            | _is_in_byte_set(data[inner_boundaries], b"\r\n")
        ]
        return TokenizedDocuments(
            np.insert(ids, text_ends, self.end_id),
            np.append(0, text_ends) + np.arange(len(texts) + 1),
            sentence_ends + np.searchsorted(text_ends, sentence_ends, "right"),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. New words are cached if they fit within the cache size limit."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        pending = new_words.to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(pending), _WORDS_PER_CALL)
        ids = pa.concat_arrays(
            [
                self._ids,
                *[
                    self._tokenize(pending[i : i + _WORDS_PER_CALL])
                    for i in batch_starts
                ],
            ]
        )
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= MAX_REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _tokenize(self, words: list[str]) -> pa.Array:
        """Encode words as one string joined by a special token, or individually if the boundaries are ambiguous."""
        (joined,) = self._tokenizer.encode_batch_fast(
            [self._separator.join(words)], add_special_tokens=False
        )
        ids = np.array(joined.ids, ID_TYPE)
        separator_indices = np.flatnonzero(ids == self._separator_id)
        if len(separator_indices) == len(words) - 1:
            return to_binary(
                np.delete(ids, separator_indices),
                lengths_to_offsets(
                    np.diff(separator_indices, prepend=-1, append=len(ids)) - 1
                ),
            )
        ids_per_word = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        return to_binary(
            np.fromiter(chain.from_iterable(ids_per_word), ID_TYPE),
            lengths_to_offsets(list(map(len, ids_per_word))),
        )


def make_worker_encoder_getter(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], CachingWordEncoder]:
    """Return a getter for the current Python worker's encoder, whose word cache is reused across tasks.

    The encoder is stored in the tokenizer's broadcast value, because a worker retains that between tasks. The cache
    only affects performance: a new worker produces the same ids.
    """
    vocabulary_broadcast = spark.sparkContext.broadcast(
        {"vocabulary": tuple(vocabulary)}
    )

    def get_encoder() -> CachingWordEncoder:
        worker_state = vocabulary_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingWordEncoder(
                Vocabulary(*worker_state["vocabulary"])
            )
        return worker_state["encoder"]

    return get_encoder


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Return the offsets of commas and periods after a Latin letter. Splitting there avoids extra cache entries."""
    punctuation_offsets = 2 + np.flatnonzero(_is_in_byte_set(data[2:], b",."))
    prev_bytes = data[punctuation_offsets - 1]
    is_accented = (data[punctuation_offsets - 2] == _LATIN_LEAD) & ~_is_in_byte_set(
        prev_bytes, _TIMES_AND_DIVIDE
    )
    return punctuation_offsets[
        _is_in_byte_set(prev_bytes, string.ascii_letters.encode()) | is_accented
    ]


def _is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )
