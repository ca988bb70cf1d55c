import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freshet.llm import tokens
from freshet.llm.batches import iter_slices
from freshet.llm.tokens import Vocabulary, CachingWordEncoder
from freshet.llm.words import split_words
from tests.llm.corpora import tokenize_on_whitespace

FRAGMENTS = [
    *"aZ É.!'s1\t\n\r\0 ́Σİ語😀",
    "  ",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
def test_split_words_matches_regex_tokenizer(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    words_by_doc = np.split(
        words.distinct.take(words.codes).to_numpy(zero_copy_only=False),
        words.offsets[1:-1],
    )
    assert [list(doc_words) for doc_words in words_by_doc] == [
        tokenize_on_whitespace(text) for text in texts
    ]


@given(TEXTS, st.integers(1, 4))
def test_slices_are_bounded_and_independent_of_batch_size(texts, batch_size):
    def collect_slices(size):
        batches = pa.table({"text": texts}).to_batches(size)
        return [
            chunk["text"].to_pylist()
            for chunk in iter_slices(batches, max_bytes=30, max_rows=3)
        ]

    assert collect_slices(batch_size) == collect_slices(100)
    assert sum(collect_slices(batch_size), []) == texts
    assert all(
        len(chunk) == 1 or len(chunk) <= 3 and len("".join(chunk).encode()) <= 30
        for chunk in collect_slices(batch_size)
    )


@pytest.mark.parametrize("remembered_bytes", [0, 2**20])
def test_per_word_encoding_matches_full_text_encoding(
    vocabulary, encode, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", remembered_bytes)
    encoder = CachingWordEncoder(vocabulary)

    @given(TEXTS)
    @settings(deadline=None, max_examples=300)
    def assert_encodings_match(texts):
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            ids.tolist()
            for ids in np.split(encoded.ids, encoded.document_offsets[1:-1])
        ] == [*map(encode, texts)]

    assert_encodings_match()


def test_supports_whitespace_preserving_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " It's  two lines.\n\n\tAnd a trailing space "
    encoded = CachingWordEncoder(Vocabulary.load(path, end_id=50256)).encode(
        pa.array([text])
    )
    assert encoded.ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 50256]


def test_sentences_split_at_terminal_punctuation_and_newlines_but_not_before_eos(
    vocabulary,
):
    encoded = CachingWordEncoder(vocabulary).encode(
        pa.array(["a b. c\nd 3.5 e.\n", "", "f! g"])
    )
    assert encoded.document_offsets.tolist() == [0, 11, 12, 16]
    assert np.setdiff1d(
        encoded.sentence_offsets, encoded.document_offsets
    ).tolist() == [3, 4, 14]
