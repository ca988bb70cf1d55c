"""Predefined report queries that run each corpus operator on all documents in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.corpus_folder import CorpusFolder, load_vocabulary
from freshet.llm.decontamination import compute_benchmark_overlap
from freshet.llm.documents import get_texts_by_id, in_fold, lower_ascii
from freshet.llm.exact_duplicates import find_exact_duplicate_groups
from freshet.llm.jaccard import JaccardSimilarity
from freshet.llm.language_id import LanguageProfiles
from freshet.llm.language_model import LanguageModel
from freshet.llm.licenses import find_licenses
from freshet.llm.near_duplicates import find_near_duplicate_groups
from freshet.llm.packing import pack_documents
from freshet.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from freshet.llm.training_order import write_training_shards
from freshet.sources.locations import StoragePath

# The fold each model holds out of training for evaluation, as (fold index, number of folds).
LANGUAGE_MODEL_HOLD_OUT = (2, 7)
LANGUAGE_HOLD_OUT = (2, 4)
TOXICITY_HOLD_OUT = (0, 5)
# License notice phrases whose word positions are reported.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and hidden Markov models, holding out 1 of 7 folds."""
    docs = CorpusFolder(spark, data_dir).documents()
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's near-duplicate group, linking documents at 80% Jaccard similarity of word shingles."""
    return find_near_duplicate_groups(
        CorpusFolder(spark, data_dir).documents(), JaccardSimilarity(shingle_words)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    corpus = CorpusFolder(spark, data_dir)
    return compute_benchmark_overlap(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_with_commas(F.sort_array(F.col("item_ids").cast("array<string>"))),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    key: str = "epoch-0",
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to a new folder as shuffled shards of 2,048-token sequences, and return their index."""
    output_path = (
        StoragePath(spark, folder) if folder else StoragePath.fresh(spark, "shards")
    )
    index_df = write_training_shards(
        CorpusFolder(spark, data_dir).documents(),
        load_vocabulary(tokenizer),
        output_path,
        key,
    )
    return index_df.withColumn(
        "doc_ids", _join_with_commas(F.col("doc_ids").cast("array<string>"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using hyperdimensional profiles, holding out 1 of 4 folds."""
    docs = CorpusFolder(spark, data_dir).documents()
    is_held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions_df = LanguageProfiles.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens, and return each chunk's position and token id checksum."""
    chunks_df = pack_documents(
        CorpusFolder(spark, data_dir).documents(), load_vocabulary(tokenizer)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and their terms, with the word positions of the three most common notices."""
    licenses_df = find_licenses(CorpusFolder(spark, data_dir).documents())
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return licenses_df.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _join_with_commas(F.sort_array(F.array_distinct("base.label"))).alias(
            "base_labels"
        ),
        _join_with_commas(F.col("labels")).alias("labels"),
        "score",
        "terms",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability, holding out the labels of 1 of 5 folds."""
    corpus = CorpusFolder(spark, data_dir)
    is_held_out = in_fold(*TOXICITY_HOLD_OUT)
    docs = corpus.documents()
    scores_df = ToxicityModel.fit(docs, corpus.labels().filter(~is_held_out)).score(
        docs
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, with a text digest for comparing corpora."""
    docs = CorpusFolder(spark, data_dir).documents()
    digests_df = get_texts_by_id(docs).select(
        "doc_id", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicate_groups(docs, lower_ascii).join(digests_df, "doc_id")


def _join_with_commas(strings: Column) -> Column:
    return F.array_join(strings, ",")
