"""Detect license notices and SPDX tags with an Aho-Corasick automaton, in a single pass without a shuffle."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freshet.llm.batches import make_text_udf
from freshet.llm.documents import sanitize_text
from freshet.llm.license_expressions import (
    LICENSE_CATEGORIES,
    MalformedExpressionError,
    evaluate,
    get_license_category,
    to_postfix,
)
from freshet.llm.words import to_utf8_bytes

SPDX_TAG = "spdx license identifier"
# Common notice phrases for each license. Identifiers are included only if they cannot be mistaken for prose.
NOTICE_PHRASES = {
    "mit": (
        "under the mit license",
        "under the mit licence",
        "permission is hereby granted free of charge",
    ),
    "apache-2": (
        "apache license version 2",
        "apache license 2 0",
        "apache org licenses license 2 0",
    ),
    "bsd": ("redistribution and use in source and binary forms",),
    "bsd-2-clause": ("bsd 2 clause",),
    "bsd-3-clause": ("bsd 3 clause",),
    "isc": (
        "under the isc license",
        "permission to use copy modify and or distribute this software",
    ),
    "mpl-2": (
        "mozilla public license version 2",
        "mozilla public license v 2",
        "mpl 2 0",
    ),
    "epl": ("eclipse public license",),
    "lgpl": ("gnu lesser general public license", "gnu library general public license"),
    "gpl": ("terms of the gnu general public license",),
    "gpl-2": (
        "gnu general public license version 2",
        "gnu general public license v2",
        "gpl 2 0",
        "gplv2",
    ),
    "gpl-3": (
        "gnu general public license version 3",
        "gnu general public license v3",
        "gpl 3 0",
        "gplv3",
    ),
    "agpl-3": ("gnu affero general public license", "agpl 3 0", "agplv3"),
    "gfdl": ("gnu free documentation license",),
    "cc0-1": ("cc0 1 0", "creative commons zero"),
    "cc-by": (
        "cc by 3 0",
        "cc by 4 0",
        "creative commons attribution 3 0",
        "creative commons attribution 4 0",
    ),
    "cc-by-sa": (
        "cc by sa",
        "creative commons attribution sharealike",
        "creative commons attribution share alike",
    ),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial"),
    "cc-by-nd": ("cc by nd", "creative commons attribution noderivatives"),
    "unlicense": ("free and unencumbered software released into the public domain",),
    "proprietary": (
        "proprietary and confidential",
        "may not be reproduced without permission",
    ),
}
# Confidence that a single match means the document is under a license, rather than just mentioning one.
NOTICE_CONFIDENCE = 0.8
TAG_CONFIDENCE = 0.95

_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_TAG_TYPE = pa.struct(
    {"word": pa.int64(), "labels": pa.list_(pa.string()), "terms": pa.string()}
)
_REPORT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "tags": pa.list_(_TAG_TYPE),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def find_licenses(
    docs: DataFrame, notice_phrases: Mapping[str, Sequence[str]] = NOTICE_PHRASES
) -> DataFrame:
    """Detect the licenses in each row. Phrases match whole words, ignoring ASCII case and punctuation.

    Returns ``doc_id``, ``n_words``, all ``notices`` and ``tags`` with their zero-based start index (``word``), the
    sorted ``labels``, the most restrictive applicable category (``terms``), and a confidence ``score`` from 0 to 1
    that increases with each match. An SPDX expression takes precedence over notices for the licenses it references,
    and a malformed expression is categorized as ``unknown``.

    Rows with null or duplicate ids are included. A null or empty text has zero words, and a text without matches has
    null ``terms`` and score 0. Empty input gives an empty result.
    """
    scan_udf = make_text_udf(_LicenseScanner(notice_phrases).scan, _REPORT_TYPE)
    return docs.select("doc_id", scan_udf(sanitize_text()).alias("report")).select(
        "doc_id", "report.*"
    )


@dataclass(frozen=True)
class _LicenseScanner:
    notices: Mapping[str, Sequence[str]]

    def scan(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._report(text) for text in to_utf8_bytes(texts)], _REPORT_TYPE
        )

    def _report(self, text: bytes) -> dict:
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = sorted(self._matches(words), key=lambda match: match["word"])
        notices = [match for match in matches if match["label"]]
        tags = _parse_spdx_tags(
            text, [match["word"] for match in matches if not match["label"]]
        )

        tag_labels = {label for tag in tags for label in tag["labels"]}
        notice_labels = {notice["label"] for notice in notices}
        categories = [tag["terms"] for tag in tags] + [
            get_license_category(label) for label in notice_labels - tag_labels
        ]
        false_positive_prob = math.prod(
            [1 - NOTICE_CONFIDENCE] * len(notices) + [1 - TAG_CONFIDENCE] * len(tags)
        )
        return {
            "n_words": len(words),
            "notices": notices,
            "tags": tags,
            "labels": sorted(tag_labels | notice_labels),
            "terms": max(categories, key=LICENSE_CATEGORIES.index, default=None),
            "score": 1.0 - false_positive_prob,
        }

    def _matches(self, words: list[bytes]) -> Iterator[dict]:
        padded = _pad_words(words)
        n_words_seen = 0
        position = 0
        for match_end, (phrase, label, n_words) in self._automaton.iter(padded):
            n_words_seen = n_words_seen + padded.count(" ", position, match_end)
            position = match_end
            yield {"word": n_words_seen - n_words, "phrase": phrase, "label": label}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for label, phrases in {**self.notices, None: [SPDX_TAG]}.items():
            for phrase in phrases:
                words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
                automaton.add_word(_pad_words(words), (phrase, label, len(words)))
        automaton.make_automaton()
        return automaton


def _pad_words(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends. Decodes as Latin-1 so that each byte maps to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _parse_spdx_tags(text: bytes, tag_word_indices: list[int]) -> list[dict]:
    """Parse and evaluate the license expression after each SPDX tag, skipping tags not followed by a colon."""
    if not tag_word_indices:
        return []
    is_word_byte = np.frombuffer(
        text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    ) != ord(" ")
    word_ends = np.flatnonzero(is_word_byte[:-1] & ~is_word_byte[1:]) + 1
    raw_text = text.decode("latin-1")
    tags = []
    for word_index in tag_word_indices:
        tag_end = int(word_ends[word_index + SPDX_TAG.count(" ")])
        if raw_text.startswith(":", tag_end):
            try:
                category, labels = evaluate(to_postfix(raw_text, tag_end + 1))
            except MalformedExpressionError:
                category, labels = "unknown", []
            tags.append({"word": word_index, "labels": labels, "terms": category})
    return tags
