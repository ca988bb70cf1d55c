"""Column expressions and joins shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.execution import broadcast_if_small


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    If there are no duplicate ids, only the id column is read and shuffled.
    """
    duplicate_ids = (
        docs.filter("doc_id is not null")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return docs
    row_struct = F.struct("*")
    duplicates_df = _join_on_doc_id(docs, duplicate_ids, "left_semi").select(
        "doc_id", "text", row_struct.alias("row")
    )
    deduplicated_df = duplicates_df.groupBy("doc_id").agg(
        F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
    )
    return exclude_documents(docs, duplicate_ids).union(deduplicated_df.select("row.*"))


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the sanitized ``text``, with one row per non-null id."""
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return deduplicate_by_id(texts.filter("doc_id is not null"))


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``, preserving all columns."""
    return _join_on_doc_id(docs, ids, "left_anti")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_df = broadcast_if_small(ids.select("doc_id")).alias("listed")
    return docs.alias("documents").join(
        lookup_df, F.col("documents.doc_id") == F.col("listed.doc_id"), how
    )
