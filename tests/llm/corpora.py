"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from functools import cache

# Column names that the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "score features probability raw words row_key row bucket home component kept count document documents listed run ids"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows, and add the clashing columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs_df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string"
    ).coalesce(n_partitions)
    return docs_df.selectExpr(
        "*",
        *[f"'other' as `{name}`" for name in CLASHING_COLUMNS],
        "map(1, 2) as `a.b`",
    )


def generate_text(seed, n_words, letters=string.ascii_lowercase, n_distinct=5000):
    """Generate random words from a vocabulary that is seeded by ``letters`` and independent of ``seed``."""
    return " ".join(
        random.Random(seed).choices(
            _generate_vocabulary(letters, n_distinct), k=n_words
        )
    )


@cache
def _generate_vocabulary(letters, size):
    rng = random.Random(letters)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(size)]


def lowered(text):
    return (text or "").translate(_LOWER)


def tokenize_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def collect_sorted_doc_ids(df):
    return sorted(
        (row.doc_id for row in df.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
