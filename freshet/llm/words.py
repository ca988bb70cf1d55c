"""Vectorized word splitting with dictionary encoding, so that downstream work runs once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from freshet.llm.batches import lengths_to_offsets, to_binary

WHITE_SPACE = b" \t\n\v\f\r"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def reduce(self, values: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-word values into one value per text. Texts with no words get 0."""
        result = np.zeros(len(self.lengths))
        has_words = self.lengths > 0
        result[has_words] = operation.reduceat(
            values, self.offsets[:-1][has_words], dtype=np.float64
        )
        return result


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> EncodedWords:
    """Split texts on runs of ASCII ``separators``, which must include the space. ``lower`` lowercases only A to Z."""
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    utf8_texts = to_utf8_bytes(texts)
    joined = b" ".join([b"", *utf8_texts, b""]).translate(
        translation_table.lower() if lower else translation_table
    )
    is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(joined.translate(None, b" "), np.uint8)
    words = (
        to_binary(word_bytes, lengths_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in utf8_texts])
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, text_starts)
    )


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of UTF-8 ``bytes`` objects."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
