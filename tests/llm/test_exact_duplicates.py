import random
from collections import defaultdict

from pyspark.sql import functions as F

from freshet.llm.documents import lower_ascii
from freshet.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.llm.corpora import documents, collect_sorted_doc_ids, lowered, generate_text


def test_duplicate_groups_match_in_memory_reference(spark):
    rng = random.Random(0)
    long_text = generate_text(0, 30_000)
    short_texts = [
        "".join(rng.choices("aAé\0É", k=rng.randint(0, 5))) for _ in range(300)
    ]
    boundary_texts = [
        "x" * length for length in (2, 2, 3, 33, 34, 34, 35, 546, 546, 547)
    ]
    texts = [
        *short_texts,
        *boundary_texts,
        None,
        "",
        long_text,
        long_text.upper(),
        long_text + "!",
        long_text[:-1] + "?",
        *["hot copy"] * 900,
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts, -5):
        ids_by_text[lowered(text)].append(doc_id)

    actual = find_exact_duplicate_groups(
        documents(spark, enumerate(texts, -5)), lower_ascii, first_digit_bytes=2
    ).collect()
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_deduplication_preserves_columns_and_handles_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (2, "a"),
            (3, "A"),
            (4, "b"),
            (4, "c"),
            (None, "a"),
            (None, "a"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_doc_ids(deduplicated_df) == [2, 3, 4, None, None]
    assert deduplicated_df.filter("doc_id = 4").first().text == "c"


def test_replaces_invalid_utf8_bytes(spark):
    docs_df = spark.range(2).select(
        F.col("id").alias("doc_id"), F.unhex(F.lit("41FF")).cast("string").alias("text")
    )
    assert [
        row.keep_id
        for row in find_exact_duplicate_groups(docs_df, lower_ascii).collect()
    ] == [1, 1]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).collect() == []
