import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm.training_order import (
    FeistelPermutation,
    read_training_shards,
    write_training_shards,
)
from tests.llm.corpora import documents, generate_text


@given(st.integers(0, 3000), st.text(max_size=5))
@settings(deadline=None)
def test_feistel_permutation_is_bijective(size, key):
    assert sorted(FeistelPermutation(size, key)(np.arange(size))) == list(range(size))


def test_permutation_depends_on_key_and_is_uncorrelated_with_input_order():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(len(indices), key)(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    assert FeistelPermutation(2**60 + 1, "a")(np.array([2**60]))[0] <= 2**60
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a")(np.array([5]))


def test_shards_round_trip_all_tokens_and_resume_from_any_slot(
    spark, folder, vocabulary, encode
):
    edge_cases = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(0, 3000) + " " * 5 * 2**20),
    ]
    rows = [
        *edge_cases,
        *[(10 + seed, generate_text(seed, 5 * seed)) for seed in range(30)],
    ]
    output_dir = folder / "shards"
    index = (
        write_training_shards(
            documents(spark, rows), vocabulary, output_dir, "key", 32, 50
        )
        .sort("sequence_no")
        .collect()
    )
    sequences = [ids.tolist() for ids in read_training_shards(output_dir.path)]

    assert (
        sorted(row.slot for row in index)
        == [row.sequence_no for row in index]
        == list(range(len(sequences)))
    )
    assert [row.slot for row in index] == FeistelPermutation(len(index), "key")(
        np.arange(len(index))
    ).tolist()
    expected = iter(
        [
            (doc_index, token)
            for doc_index, (_, text) in enumerate(rows)
            for token in encode(text)
        ]
    )
    for row in index:
        doc_indices, tokens = zip(*[next(expected) for _ in range(row.n_tokens)])
        assert sequences[row.slot] == [
            *tokens,
            *[vocabulary.end_id] * (32 - row.n_tokens),
        ]
        assert row.doc_ids == [
            rows[doc_index][0] for doc_index in sorted(set(doc_indices))
        ]
        assert row.crc32 == zlib.crc32(
            Path(output_dir.path, row.shard).read_bytes()[row.byte_offset :][:64]
        )
    assert next(expected, None) is None
    for slot in (1, 50, 73, len(sequences)):
        assert [
            ids.tolist() for ids in read_training_shards(output_dir.path, slot)
        ] == sequences[slot:]


def test_empty_input_writes_no_shards_and_existing_output_raises(
    spark, folder, vocabulary
):
    assert (
        write_training_shards(
            documents(spark, []), vocabulary, folder / "shards", "key"
        ).collect()
        == []
    )
    assert list(read_training_shards((folder / "shards").path)) == []
    with pytest.raises(FileExistsError):
        write_training_shards(
            documents(spark, [(1, "a")]), vocabulary, folder / "shards", "key"
        )
