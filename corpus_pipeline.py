"""Turn raw documents into packed training sequences, filtering out toxic, duplicate and contaminated documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and all but the last return a
subset of ``docs`` with rows unmodified. Null text is treated as empty, and empty input produces empty output. Rows with
the same id are collapsed by exact deduplication. Rows with a null id are never treated as duplicates, but are filtered
and packed as usual.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.corpus_folder import CorpusFolder, load_vocabulary
from freshet.llm.decontamination import drop_contaminated
from freshet.llm.documents import in_fold, lower_ascii
from freshet.llm.exact_duplicates import drop_exact_duplicates
from freshet.llm.near_duplicates import drop_near_duplicates
from freshet.llm.packing import pack_documents
from freshet.llm.queries import TOXICITY_HOLD_OUT
from freshet.llm.toxicity import ToxicityModel
from freshet.sources.locations import StoragePath
from freshet.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the corpus's toxicity model, the same model used to report holdout scores."""
    corpus = CorpusFolder(spark, sf_dir)
    model = ToxicityModel.fit(
        corpus.documents(), corpus.labels().filter(~in_fold(*TOXICITY_HOLD_OUT))
    )
    return model.drop_toxic(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, lower_ascii)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of documents with 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, CorpusFolder(spark, sf_dir).benchmark())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens. Return one row per chunk, with token ids and their CRC32."""
    return pack_documents(docs, load_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, job_folder: str | None = None) -> DataFrame:
    """Run all stages on a corpus, writing each stage's output as Parquet for the next stage to read.

    Pass the ``job_folder`` of an interrupted run on the same corpus to resume after its last completed stage.
    """
    job_dir = (
        StoragePath(spark, job_folder)
        if job_folder
        else StoragePath.fresh(spark, "corpus")
    )
    docs = CorpusFolder(spark, sf_dir).documents()
    for name, stage in STAGES:
        output = job_dir / name
        docs = (
            spark.read.parquet(output.path)
            if output.exists()
            else write_table(stage(spark, docs, sf_dir), output)
        )
    return docs
