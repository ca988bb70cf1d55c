import random
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from freshet.llm.packing import choose_split_points, pack_documents
from tests.llm.corpora import documents, generate_text


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_split_points_minimize_cost(segments):
    positions = list(accumulate((length for length, _ in segments), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def total_cost(split_points):
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else np.inf
            for start, end in pairwise(split_points)
        )

    candidates = (
        interior_points
        for size in range(len(segments))
        for interior_points in combinations(positions[1:-1], size)
    )
    split_points = choose_split_points(positions, list(penalties.values()), 10)
    assert (split_points[0], split_points[-1]) == (0, positions[-1])
    assert total_cost(split_points) == min(
        total_cost([0, *interior_points, positions[-1]])
        for interior_points in candidates
    )


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def test_packed_pieces_reconstruct_all_documents_in_order(spark, vocabulary, encode):
    rng = random.Random(0)
    texts = [
        ". ".join(generate_text(seed, rng.randint(1, 90)).split(" a"))
        for seed in range(60)
    ]
    edge_cases = [
        (None, "no id"),
        (-(2**63), None),
        (-1, ""),
        (0, "a"),
        (0, "a"),
        (0, "b <|endoftext|>"),
        (1, generate_text(0, 30_000)),
    ]
    rows = [
        *edge_cases,
        *[(10**i // 7**i + 2 * i + 2, text) for i, text in enumerate(texts)],
    ]
    docs_df = documents(spark, rng.sample(rows, len(rows)))
    pieces = collect_sorted_pieces(
        pack_documents(docs_df, vocabulary, window=64, docs_per_run=20)
    )

    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.start, piece.length) == (
            len(reconstructed[-1][2]),
            len(piece.ids) // 4,
        )
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert reconstructed == [
        (doc_id, len(encode(text)), encode(text)) for doc_id, text in rows
    ]
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths, totals = zip(
            *[
                (piece.offset, piece.length, piece.sequence_tokens)
                for piece in sequence_pieces
            ]
        )
        assert [*offsets, *set(totals)] == list(
            accumulate(lengths, initial=0)
        ) and totals[0] <= 64
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 4
    assert pieces == collect_sorted_pieces(
        pack_documents(docs_df.repartition(7), vocabulary, window=64, docs_per_run=20)
    )


def test_splits_prefer_document_then_sentence_boundaries(spark, vocabulary):
    def get_piece_lengths(texts):
        pieces = collect_sorted_pieces(
            pack_documents(documents(spark, enumerate(texts)), vocabulary, window=10)
        )
        return [(piece.sequence_id, piece.length) for piece in pieces]

    assert get_piece_lengths(["a b. c d.", "a b. c d."]) == [(0, 7), (1, 7)]
    assert get_piece_lengths(["a b c d e f. a b c d e f."]) == [(0, 7), (1, 8)]


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
