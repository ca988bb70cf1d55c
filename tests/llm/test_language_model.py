import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from freshet.llm.batches import lengths_to_offsets
from freshet.llm.hmm import HiddenMarkovModel
from freshet.llm.language_model import N_CLASSES, LanguageModel, TrainingConfig
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    collect_sorted_doc_ids,
    generate_text,
    tokenize_on_whitespace,
)

TRAINING_PLAN = TrainingConfig(
    n_states=3, iterations=3, emitted_words=30, shipped_words=50, segment_tokens=40
)


def test_forward_backward_matches_brute_force_path_enumeration():
    hmm = HiddenMarkovModel.from_counts(np.random.default_rng(0).random((1 + 3 + 4, 3)))
    sequences = [[2], [0, 1, 1, 3, 2], [3, 3], [1, 0, 2, 2, 0]]
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        path_probs = {
            path: hmm.initial[path[0]]
            * math.prod(hmm.transition[state_pair] for state_pair in pairwise(path))
            * hmm.emission[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            count_rows = [
                0,
                *[1 + state for state in path[:-1]],
                *[4 + symbol for symbol in symbols],
            ]
            np.add.at(counts, (count_rows, path * 2), prob / likelihoods[-1])

    batch = np.concatenate(sequences), lengths_to_offsets(
        [len(symbols) for symbols in sequences]
    )
    assert hmm.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert hmm.expected_counts(*batch) == pytest.approx(counts)


def generate_two_style_corpus(seeds):
    return [
        generate_text(seed, 60, "abcdef" if seed % 2 else "uvwxyÉ", n_distinct=40)
        for seed in seeds
    ]


def test_scores_match_reference_and_beat_unigram_baseline(spark):
    train_texts = [
        *generate_two_style_corpus(range(40)),
        None,
        "",
        "Rare\tRARE " + "x" * 100,
        *generate_two_style_corpus([0]),
    ]
    texts = [
        *generate_two_style_corpus([50, 51]),
        None,
        "",
        "rare unseen " + "x" * 100,
        " ".join(generate_two_style_corpus(range(200))),
    ]
    model = LanguageModel.fit(documents(spark, enumerate(train_texts)), TRAINING_PLAN)
    actual = collect_by_doc_id(model.score(documents(spark, enumerate(texts))))

    counts = Counter(
        token for text in train_texts for token in [*tokenize_on_whitespace(text), ""]
    )
    emitted_words = model.alphabet.words[: model.alphabet.n_emitted].to_pylist()

    def word_to_symbol(word):
        return (
            N_CLASSES + emitted_words.index(word)
            if word in emitted_words
            else zlib.crc32(word[-2:].encode()) % N_CLASSES
        )

    symbol_totals = Counter(range(N_CLASSES))
    for word, count in counts.items():
        symbol_totals[word_to_symbol(word)] += count + 1
    for doc_id, text in enumerate(texts):
        tokens, state_probs, score = (
            [*tokenize_on_whitespace(text), ""],
            model.hmm.initial,
            0.0,
        )
        for token in tokens:
            state_probs = (
                state_probs
                * model.hmm.emission[word_to_symbol(token)]
                * (counts[token] + 1)
                / symbol_totals[word_to_symbol(token)]
            )
            score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.hmm.transition
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert tuple(actual[doc_id]) == pytest.approx(
            (doc_id, len(tokens), n_known, unigram_score, score), rel=1e-9
        )
    assert (
        model.n_tokens == counts.total()
        and len(emitted_words) <= 30 < len(model.alphabet.words) <= 50
    )
    assert all(
        actual[doc_id].score > actual[doc_id].unigram_score + 5 for doc_id in (0, 1)
    )

    refit_model = LanguageModel.fit(
        documents(spark, enumerate(train_texts), 1),
        replace(TRAINING_PLAN, shipped_words=1000),
    )
    assert refit_model.hmm.emission == pytest.approx(model.hmm.emission)


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    model = LanguageModel.fit(
        documents(spark, []), replace(TRAINING_PLAN, iterations=1)
    )
    scores_df = model.score(documents(spark, [(1, "a"), (1, "a"), (None, "b")]))
    assert collect_sorted_doc_ids(scores_df) == [1, 1, None]
    assert tuple(scores_df.first())[1:] == pytest.approx(
        (2, 0, 0, -2 * math.log10(N_CLASSES))
    )
    assert model.score(documents(spark, [])).collect() == []
