import random

import pytest

from freshet.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.corpora import (
    alphanumeric_words,
    collect_by_doc_id,
    documents,
    collect_sorted_doc_ids,
    generate_text,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 as words", "2 as doc_id"
    )


def brute_force_contamination(text, items, window):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1):
            if ngram_size and tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(("window", "vocabulary_size"), [(13, 2), (13, 40), (4, 3)])
def test_overlap_matches_brute_force_search(spark, window, vocabulary_size):
    rng = random.Random(window + vocabulary_size)

    def generate_words(count):
        return [f"É{rng.randrange(vocabulary_size)}x" for _ in range(count)]

    items = [
        (item_id, " ".join(generate_words(length)))
        for item_id, length in enumerate([3, 5, 7, 8, 12, 13, 14, 30, 50])
    ]
    items += [
        items[-1],
        (20, items[-2][1]),
        (21, None),
        (22, "?!"),
        (23, "lone"),
        (None, "no id"),
    ]
    texts = [None, "", "...", "LONE", "no, ID", "no"]
    for _ in range(150):
        item_words = rng.choice(items[:9])[1].upper().split()
        start = rng.choice([0, rng.randrange(len(item_words))])
        excerpt = item_words[start : start + rng.randint(1, 20)]
        texts.append(
            ", ".join(
                generate_words(rng.choice([0, 2, 30]))
                + excerpt
                + generate_words(rng.choice([0, 2, 300]))
            )
        )

    actual = collect_by_doc_id(
        compute_benchmark_overlap(
            documents(spark, enumerate(texts)), benchmark(spark, items), window
        )
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(text, items, window)
        assert row.n_hit == len(hit_positions)


def test_finds_overlap_at_end_of_long_document(spark):
    item_text = generate_text(1, 13)
    docs_df = documents(spark, [(1, f"{generate_text(2, 200_000)} {item_text}")])
    row = compute_benchmark_overlap(docs_df, benchmark(spark, [(7, item_text)])).first()
    assert (row.spans, row.item_ids, row.contaminated) == (
        [(200_000, 200_013)],
        [7],
        False,
    )


def test_drop_contaminated_evaluates_each_row_independently(spark):
    item_text = generate_text(1, 13)
    at_threshold = f"{item_text} {generate_text(2, 247)}"
    below_threshold = f"{item_text} {generate_text(2, 248)}"
    rows = [
        (1, at_threshold),
        (1, at_threshold),
        (2, below_threshold),
        (2, below_threshold),
        (3, item_text),
        (3, "clean"),
    ]
    docs_df = documents(spark, [*rows, (None, item_text), (None, None)])
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(7, item_text)]))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_doc_ids(clean_df) == [2, 2, 3, None]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        compute_benchmark_overlap(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    row = compute_benchmark_overlap(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).first()
    assert tuple(row) == (1, 2, 0, [], [], False)
