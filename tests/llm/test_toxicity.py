"""The insults in this module are synthetic test data."""

import random

import pyarrow as pa
import pytest

from freshet.llm.toxicity import ToxicityModel
from freshet.llm.toxicity_features import FEATURE_NAMES, extract_dense_features
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    collect_sorted_doc_ids,
    generate_text,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").selectExpr(
        "*", "'other' as text", "7 as label"
    )


def generate_toxic_text(seed):
    suffixes = random.Random(seed).choices(["a", "en", "ist", "ung", "ö"], k=3)
    return " ".join(
        [generate_text(seed, 60), *[f"Grumpf{suffix}," for suffix in suffixes]]
    )


def test_dense_features_match_hand_computed_values():
    texts = ["You STUPID 1d10t!! a b c d e grumpfen grumpf", "you", "", "looooser"]
    toxic, pronoun_only, empty, elongated = (
        dict(zip(FEATURE_NAMES, row))
        for row in extract_dense_features(pa.array(texts), ["grumpf-"]).to_pylist()
    )
    assert toxic == pytest.approx(
        dict.fromkeys(FEATURE_NAMES, 0)
        | {
            "hits": 3,
            "hit_density": 0.3,
            "hits_in_densest_passage": 3,
            "learned_density": 0.1,
            "insult_density": 0.2,
        }
        | {"second_person_density": 0.1, "hits_near_second_person": 2 / 3}
        | {
            "capital_rate": 7 / 44,
            "shouted_word_rate": 0.1,
            "punctuation_rate": 2 / 44,
            "exclamation_rate": 2 / 44,
        }
        | {"obfuscation_rate": 0.1, "obfuscated_hit_rate": 1 / 3}
    )
    assert pronoun_only == empty | {"second_person_density": 1} and not any(
        empty.values()
    )
    assert (elongated["insult_density"], elongated["hits_near_second_person"]) == (1, 0)


def test_learns_lexicon_from_labels_and_detects_unseen_toxic_texts(spark):
    rows = [
        (seed, generate_toxic_text(seed) if seed % 6 == 0 else generate_text(seed, 60))
        for seed in range(240)
    ]
    label_rows = [(seed, int(seed % 6 == 0)) for seed in range(240)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 5),
        (None, 1),
        (300, 0),
        (301, 0),
        (999, 1),
    ]
    docs_df = documents(
        spark, [*rows, rows[0], (300, None), (301, ""), (None, "no id")]
    )
    model = ToxicityModel.fit(
        docs_df, labels(spark, label_rows + edge_case_labels), n_trees=5
    )
    assert model.lexicon == ("grumpf-",)

    texts = [
        generate_toxic_text(500),
        " ".join([generate_toxic_text(501)] * 2000),
        generate_text(502, 60),
        generate_text(503, 100_000),
        "",
        None,
    ]
    scores = collect_by_doc_id(model.score(documents(spark, enumerate(texts))))
    assert [round(scores[doc_id].score) for doc_id in range(6)] == [1, 1, 0, 0, 0, 0]
    assert scores[4].score == scores[5].score

    mixed_df = documents(
        spark,
        [
            (1, generate_toxic_text(7)),
            (1, "fine"),
            (2, None),
            (2, None),
            (None, generate_toxic_text(8)),
            (None, "fine"),
        ],
    )
    assert model.drop_toxic(mixed_df).columns == mixed_df.columns
    assert collect_sorted_doc_ids(model.drop_toxic(mixed_df)) == [1, 2, 2, None]
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("marked", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, marked, score):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    assert [
        row.score
        for row in ToxicityModel.fit(docs_df, labels(spark, marked))
        .score(docs_df)
        .collect()
    ] == [score] * 2


def test_uninformative_training_texts_yield_valid_scores(spark):
    docs_df = documents(spark, [(doc_id, " " * doc_id) for doc_id in range(20)])
    model = ToxicityModel.fit(
        docs_df,
        labels(spark, [(doc_id, doc_id % 2) for doc_id in range(20)]),
        n_trees=2,
    )
    assert model.lexicon == () and all(
        0 <= row.score <= 1 for row in model.score(docs_df).collect()
    )
