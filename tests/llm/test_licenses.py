import random

import pytest

from freshet.llm.license_expressions import (
    MalformedExpressionError,
    evaluate,
    to_postfix,
)
from freshet.llm.licenses import NOTICE_PHRASES, find_licenses
from tests.llm.corpora import (
    alphanumeric_words,
    collect_by_doc_id,
    documents,
    collect_sorted_doc_ids,
    generate_text,
)


@pytest.mark.parametrize(
    ("expression", "terms", "labels"),
    [
        ("MIT", "permissive", ["mit"]),
        ("MIT OR GPL-3.0-or-later */", "permissive", ["gpl-3", "mit"]),
        ("MIT or ISC and GPL-2.0+", "permissive", ["gpl-2", "isc", "mit"]),
        ("(MIT OR ISC) AND GPL-2.0", "copyleft", ["gpl-2", "isc", "mit"]),
        (
            "MIT AND GPL-2.0-only WITH Classpath-exception-2.0",
            "weak-copyleft",
            ["gpl-2", "mit"],
        ),
        ("CC-BY-NC-SA-4.0. And so on", "restricted", ["cc-by-nc-sa-4"]),
        (
            "Apache-2.0 AND LicenseRef-Own\nOR MIT",
            "unknown",
            ["apache-2", "licenseref-own"],
        ),
        pytest.param(
            "(" * 5000 + "0BSD" + ")" * 5000,
            "public-domain",
            ["0bsd"],
            id="deeply nested",
        ),
    ],
)
def test_expressions_follow_operator_precedence(expression, terms, labels):
    assert evaluate(to_postfix(expression)) == (terms, labels)


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "(MIT", "AND MIT", "()", "(MIT OR ISC) WITH x"]
)
def test_malformed_expressions_raise(expression):
    with pytest.raises(MalformedExpressionError):
        evaluate(to_postfix(expression))


def test_notices_match_brute_force_phrase_search(spark):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "BY-NC",
        "nc",
        "écc",
        "under the",
        "MIT_License",
        "licenses",
        "Apache License,\nVersion 2.0",
    ]
    texts = [" ".join(rng.choices(fragments, k=30)) for _ in range(100)] + [
        None,
        "",
        generate_text(0, 100_000) + " cc by nc",
    ]
    phrases = [
        (phrase.split(), phrase, label)
        for label, label_phrases in NOTICE_PHRASES.items()
        for phrase in label_phrases
    ]
    actual = collect_by_doc_id(find_licenses(documents(spark, enumerate(texts))))
    for doc_id, words in enumerate(map(alphanumeric_words, texts)):
        expected = [
            (start, phrase, label)
            for start, word in enumerate(words)
            for phrase_words, phrase, label in phrases
            if word == phrase_words[0]
            and words[start : start + len(phrase_words)] == phrase_words
        ]
        row = actual[doc_id]
        assert (row.n_words, row.notices, row.score > 0) == (
            len(words),
            expected,
            bool(expected),
        )
        assert row.labels == sorted({label for _, _, label in expected})


def test_spdx_tag_overrides_only_notices_for_its_licenses(spark):
    tagged_text = "é // SPDX-License-Identifier: MIT OR GPL-3.0\nGNU General Public License, version 3"
    texts = [
        tagged_text,
        tagged_text + " Images: CC BY-NC",
        "SPDX-License-Identifier: (",
        "an SPDX license identifier is",
    ]
    rows = collect_by_doc_id(find_licenses(documents(spark, enumerate(texts))))
    assert rows[0].tags == [(1, ["gpl-3", "mit"], "permissive")]
    assert [rows[doc_id].terms for doc_id in range(4)] == [
        "permissive",
        "restricted",
        "unknown",
        None,
    ]


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    assert collect_sorted_doc_ids(
        find_licenses(documents(spark, [(1, "a"), (1, "a"), (None, "b")]))
    ) == [1, 1, None]
    assert find_licenses(documents(spark, [])).collect() == []
