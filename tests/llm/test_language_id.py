from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from freshet.llm.language_id import HypervectorSpace, LanguageProfiles, count_trigrams
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    collect_sorted_doc_ids,
    generate_text,
)

ALPHABETS = {
    "aa": "abcdefghij",
    "bb": "abcdefklmé",
    "el": "αβγδεζηθ",
    "ja": "日本語のです",
}


def test_text_vector_is_weighted_sum_of_order_sensitive_trigram_vectors():
    space = HypervectorSpace()
    texts = ["Abab, ÉB 12 aba", "", "語"]
    for text, actual in zip(
        texts, space.bundle(count_trigrams(pa.array(texts)), len(texts))
    ):
        normalized = (
            " "
            + "".join(char if char.isalpha() else " " for char in text.lower())
            + " "
        )
        counts = Counter(
            normalized[i - 1 : i + 2]
            for i, char in enumerate(normalized)
            if char != " "
        )
        expected = np.zeros(space.dimensions)
        for trigram, count in counts.items():
            expected += (
                np.sqrt(count / counts.total())
                * space.bind(np.array([[*map(ord, trigram)]]))[0]
            )
        assert actual == pytest.approx(expected, abs=1e-5)
    abc, cba, abd, xyc, xyd = space.bind(
        np.array([[*map(ord, word)] for word in ("abc", "cba", "abd", "xyc", "xyd")])
    )
    assert abs(np.mean(abc * cba)) < 0.1 and abs(np.mean(abc * abd)) < 0.1
    assert (abc * abd == xyc * xyd).all()


def test_predicts_language_of_unseen_texts_ignoring_lang_column(spark):
    rows = [
        (seed, generate_text(seed, 80, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(5)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "digits only"),
        (2, "unlabelled", None),
        rows[0],
    ]
    profiles = LanguageProfiles.fit(documents(spark, rows + edge_case_rows))
    assert profiles.languages == list(ALPHABETS)

    cases = {
        generate_text(9, n_words, letters): lang
        for lang, letters in ALPHABETS.items()
        for n_words in (15, 50_000)
    }
    cases |= {None: "und", "": "und", "12 + ½ _ ́😀": "und"}
    actual = collect_by_doc_id(
        profiles.predict(
            documents(
                spark, [(doc_id, text, "wrong") for doc_id, text in enumerate(cases)]
            )
        )
    )
    assert [actual[doc_id].lang_pred for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert all(
        0 < row.score <= 1 or (row.lang_pred, row.score) == ("und", 0)
        for row in actual.values()
    )
    assert collect_sorted_doc_ids(
        profiles.predict(documents(spark, [(1, "a"), (1, "a"), (None, "b")]))
    ) == [1, 1, None]
    assert profiles.predict(documents(spark, [])).collect() == []


def test_breaks_ties_alphabetically_and_handles_empty_training_set(spark):
    docs_df = documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    assert {
        row.lang_pred
        for row in LanguageProfiles.fit(docs_df).predict(docs_df).collect()
    } == {"yy"}
    assert {
        row.lang_pred
        for row in LanguageProfiles.fit(documents(spark, [])).predict(docs_df).collect()
    } == {"und"}
