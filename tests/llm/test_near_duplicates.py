import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from freshet.llm import near_duplicates
from freshet.llm.components import connected_components
from freshet.llm.jaccard import JaccardSimilarity
from freshet.llm.minhash import CirculantMinHash
from freshet.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    documents,
    collect_sorted_doc_ids,
    generate_text,
    tokenize_on_whitespace,
)


def brute_force_near_duplicates(texts, width):
    def build_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [build_shingles(tokenize_on_whitespace(text)) for text in texts]
    labels = np.arange(len(texts))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            labels[np.isin(labels, labels[[left_id, right_id]])] = labels[
                [left_id, right_id]
            ].min()
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels.tolist())
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def generate_mixed_corpus():
    rng = random.Random(1)
    base_text = generate_text(1, 100)
    shared_prefix = generate_text(2, 60)
    long_text = generate_text(3, 40_000)
    edit_chain = [generate_text(4, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [
        *[apply_random_edits(base_text, rng.randint(0, 8), rng) for _ in range(90)],
        *[base_text.upper()] * 20,
        *[
            f"{shared_prefix} {generate_text(seed, rng.randint(3, 30))}"
            for seed in range(10, 50)
        ],
        *edit_chain,
        *[
            None,
            "",
            " \n",
            "one",
            "ONE",
            "one two",
            "one\ttwo",
            "É",
            "é",
            long_text,
            apply_random_edits(long_text, 300, rng),
        ],
        *["a b c d e", "a b c d e f", "p q r s", "p q r s t"],
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(2, 2**23), (2, 20_000), (5, 40_000)]
)
def test_groups_match_brute_force_pairwise_comparison(spark, width, block_bytes):
    texts = generate_mixed_corpus()
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)),
        JaccardSimilarity(width),
        block_bytes=block_bytes,
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_near_duplicates(
        texts, width
    )


def test_skewed_group_with_near_misses_is_verified_in_small_blocks_with_linear_work(
    spark, monkeypatch
):
    block_sizes = []
    original_verify = near_duplicates._verify

    def verify_spy(blocks, similarity):
        block_sizes.extend(
            row["count"] for row in blocks.groupBy("home", "block").count().collect()
        )
        return original_verify(blocks, similarity)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    rng = random.Random(2)
    base_text = generate_text(5, 100)
    texts = [apply_random_edits(base_text, 1, rng) for _ in range(1500)] + [
        apply_random_edits(base_text, 9, rng) for _ in range(300)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), JaccardSimilarity(2), block_bytes=130_000
    )
    assert groups_df.filter("kept").count() == 301
    assert max(block_sizes) < 100 and sum(block_sizes) < 3 * len(texts)


def test_circulant_minhash_matches_definition_and_estimates_jaccard():
    minhash = CirculantMinHash(universe=2**12)
    initial_permutation, shifts = minhash._permutations
    left = np.arange(0, 900, dtype=np.uint64)
    right = np.arange(100, 1000, dtype=np.uint64)
    expected_signature = [
        np.roll(shifts[:, 0], -shift)[initial_permutation[left]].min()
        for shift in range(240)
    ]
    assert sorted(initial_permutation) == sorted(shifts[:, 0]) == list(range(2**12))
    assert minhash.signature(left).tolist() == expected_signature
    assert np.mean(
        minhash.signature(left) == minhash.signature(right)
    ) == pytest.approx(0.8, abs=0.08)


def test_connected_components_on_shuffled_path_graph(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [(101, 100)] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert sorted(map(tuple, components_df.collect())) == [
        *[(node, 0) for node in range(1, 40)],
        (101, 100),
    ]


def test_deduplication_preserves_columns_and_handles_duplicate_and_null_ids(spark):
    text = generate_text(6, 200)
    docs_df = documents(
        spark,
        [(1, text), (1, text), (2, text + " more"), (None, text), (3, None), (4, None)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_doc_ids(deduplicated_df) == [1, 3, 4, None]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    groups_df = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert sorted(map(tuple, groups_df.collect())) == brute_force_near_duplicates(
        texts, 5
    )
