"""Exact deduplication by most-significant-digit (MSD) radix partitioning, which compares bytes rather than hashes.

All documents start in one bucket. Each level splits every unresolved bucket by the next digit (a range of bytes). A
bucket is resolved once it holds a single document or its texts are fully consumed. The first level resolves most
documents and shuffles only their first digits. Only the unread bytes of unresolved buckets are passed to the next
level. The digit width grows geometrically, so even long texts need only a few levels.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.execution import broadcast_if_small, checkpoint, union_all
from freshet.llm.documents import get_texts_by_id, deduplicate_by_id, exclude_documents

DIGIT_GROWTH_FACTOR = 16
MAX_DIGIT_BYTES = 2**22
_ROWS_PER_SALT = 256

Normalizer = Callable[[Column], Column]


def find_exact_duplicate_groups(
    docs: DataFrame, normalize: Normalizer | None = None, first_digit_bytes: int = 64
) -> DataFrame:
    """Group documents whose texts are identical after ``normalize``.

    For each document, returns ``doc_id``, ``keep_id`` (the largest id in its group), ``group_size`` and ``kept``.
    Null and empty texts form one group. Rows that share an id count as one document, using the text that sorts last.
    Rows with a null id are omitted, and empty input produces an empty result.
    """
    texts = get_texts_by_id(docs)
    text_bytes = (normalize(F.col("text")) if normalize else F.col("text")).cast(
        "binary"
    )
    max_salts = F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    first_digits = checkpoint(
        texts.select(
            "doc_id", F.substring(text_bytes, 1, first_digit_bytes).alias("unread")
        )
    )
    unresolved_df = first_digits.withColumns(
        {"bucket": F.lit(0).cast("long"), "n_salts": max_salts}
    )
    resolved_dfs, digit_bytes = [], first_digit_bytes
    while True:
        level_df = checkpoint(_split_buckets(unresolved_df, digit_bytes))
        resolved_dfs.append(
            level_df.filter("unread is null").select(
                "doc_id", F.col("bucket").alias("keep_id"), "group_size"
            )
        )
        n_salts = F.least(F.ceil(F.col("group_size") / _ROWS_PER_SALT), max_salts)
        unresolved_df = level_df.filter("unread is not null").select(
            "doc_id", "bucket", n_salts.alias("n_salts"), "unread"
        )
        if unresolved_df.isEmpty():
            return union_all(resolved_dfs).withColumn(
                "kept", F.col("doc_id") == F.col("keep_id")
            )
        if len(resolved_dfs) == 1:
            unresolved_texts = texts.join(
                broadcast_if_small(unresolved_df.drop("unread")), "doc_id"
            )
            unresolved_df = unresolved_texts.withColumn(
                "unread", F.substr(text_bytes, F.lit(digit_bytes + 1))
            )
        digit_bytes = min(digit_bytes * DIGIT_GROWTH_FACTOR, MAX_DIGIT_BYTES)


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None
) -> DataFrame:
    """Keep one row per group of identical texts, preserving all columns. Rows with a null id pass through unchanged."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_exact_duplicate_groups(docs, normalize).filter("not kept")
    )


def _split_buckets(df: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each bucket by the next digit, identifying each new bucket by its largest ``doc_id``.

    ``unread`` is set to null in resolved buckets. To avoid skew, large buckets are aggregated and joined on a salted
    key, so that only one summary row per salt has to be combined in a single task.
    """
    salted_key = ["bucket", "digit", "salt"]
    df = df.select(
        "doc_id",
        "bucket",
        F.substring("unread", 1, digit_bytes).alias("digit"),
        F.pmod(F.xxhash64("doc_id"), F.col("n_salts")).alias("salt"),
        F.substr("unread", F.lit(digit_bytes + 1)).alias("unread"),
    )
    digit_window = Window.partitionBy("bucket", "digit")
    multi_doc_buckets = (
        df.groupBy(*salted_key)
        .agg(F.max("doc_id").alias("largest_id"), F.count("*").alias("size"))
        .withColumns(
            {
                "largest_id": F.max("largest_id").over(digit_window),
                "size": F.sum("size").over(digit_window),
            }
        )
        .filter("size > 1")
    )
    is_unresolved = F.col("size").isNotNull() & (F.length("digit") == digit_bytes)
    return df.join(multi_doc_buckets, salted_key, "left").select(
        "doc_id",
        F.coalesce("largest_id", "doc_id").alias("bucket"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.when(is_unresolved, F.col("unread")).alias("unread"),
    )
