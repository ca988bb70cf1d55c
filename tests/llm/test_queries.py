import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from freshet.llm import queries, queries_sql
from tests.llm.corpora import documents, collect_sorted_doc_ids, generate_text


def table(folder, name):
    return pd.read_parquet(f"{folder.path}/{name}.parquet")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_duplicates,
            queries_sql.EXACT_DUPLICATES_SQL,
            id="exact_duplicates",
        ),
        pytest.param(
            queries.benchmark_contamination,
            queries_sql.BENCHMARK_CONTAMINATION_SQL,
            id="contamination",
        ),
    ],
)
def test_exact_queries_match_reference_sql(spark, small, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{small.path}/{name}.parquet").create_view(name)
    assert sorted(map(tuple, query(spark, small.path).collect())) == sorted(
        connection.sql(sql).fetchall()
    )


def test_identifies_language_of_held_out_documents(spark, small):
    results_pdf = (
        queries.document_languages(spark, small.path)
        .toPandas()
        .merge(table(small, "documents"))
    )
    assert list(results_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in results_pdf.doc_id
    ]
    assert (results_pdf.lang_pred == results_pdf.lang)[
        results_pdf.held_out
    ].mean() > 0.97


def test_detects_held_out_toxic_documents(spark, small):
    results_pdf = (
        queries.toxicity_scores(spark, small.path)
        .toPandas()
        .merge(table(small, "labels"))
        .query("held_out")
    )
    assert (
        results_pdf.predicted[results_pdf.toxic == 1].mean() > 0.8
        and results_pdf.predicted[results_pdf.toxic == 0].mean() < 0.03
    )


def test_hmm_beats_unigram_baseline_on_held_out_text(spark, small):
    results_pdf = queries.language_model_scores(spark, small.path).toPandas()
    assert set(results_pdf.train_tokens) == {
        results_pdf.n_tokens[~results_pdf.held_out].sum()
    }
    assert (
        results_pdf.score[results_pdf.held_out].sum()
        > results_pdf.base_score[results_pdf.held_out].sum()
    )


def test_packing_has_low_padding_overhead(spark, small, encode):
    pieces_pdf = (
        queries.packed_sequences(spark, small.path)
        .toPandas()
        .merge(table(small, "documents"))
    )
    assert pieces_pdf.length.sum() / (2048 * pieces_pdf.sequence_id.nunique()) > 0.98
    for piece in pieces_pdf.sample(100, random_state=0).itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(encode(piece.text), "<u4")[piece.start :][: piece.length]
        )


def write_corpus(spark, path, doc_rows, label_rows, benchmark_rows):
    documents(spark, doc_rows).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(label_rows, "doc_id long, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        str(path / "benchmark.parquet")
    )


def test_each_pipeline_stage_removes_expected_documents(
    spark, tmp_path, encode, monkeypatch
):
    clean_docs = {doc_id: generate_text(doc_id, 150) for doc_id in range(80)} | {
        80: None
    }
    # The insults are synthetic test data.
    toxic_docs = {
        doc_id: generate_text(doc_id, 100) + " you stupid idiot"
        for doc_id in range(100, 120)
    }
    benchmark_text = generate_text(200, 20)
    injected_docs = {
        -1: clean_docs[1].upper(),
        201: clean_docs[2] + " more",
        202: f"{generate_text(202, 100)} {benchmark_text}",
    }
    label_rows = [
        (doc_id, int(doc_id in toxic_docs)) for doc_id in clean_docs | toxic_docs
    ]
    write_corpus(
        spark,
        tmp_path,
        [*(clean_docs | toxic_docs | injected_docs).items(), (3, clean_docs[3])],
        label_rows,
        [(1, benchmark_text)],
    )

    pieces = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "job"))
        .sort("sequence_id", "offset")
        .collect()
    )
    expected_ids_by_stage = [
        sorted([*clean_docs, *extra_ids])
        for extra_ids in ([3, -1, 201, 202], [201, 202], [202], [])
    ]
    for (name, _), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / "job" / name))
        assert (
            collect_sorted_doc_ids(stage_df) == expected_ids
            and stage_df.columns == documents(spark, []).columns
        )
    packed_tokens = np.frombuffer(
        b"".join(piece.ids for piece in pieces), "<u4"
    ).tolist()
    assert packed_tokens == [
        token for text in clean_docs.values() for token in encode(text)
    ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "job")
    ).count() == len(pieces)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
