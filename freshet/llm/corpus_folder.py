"""Load the tables in a corpus folder and the tokenizer used by the built-in queries."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from freshet.execution import repartition_for_decoding
from freshet.llm.tokens import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


@dataclass(frozen=True)
class CorpusFolder:
    """Reads the ``documents``, ``labels`` and ``benchmark`` tables, each a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Read the documents, with ``doc_id``, ``text``, ``lang`` and any additional columns."""
        return repartition_for_decoding(self._table("documents"), "doc_id")

    def labels(self) -> DataFrame:
        """Read the toxicity labels (``doc_id``, ``toxic``), which cover a subset of the documents."""
        return self._table("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items (``item_id``, ``text``) that must be excluded from the training data."""
        return self._table("benchmark")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")


def load_vocabulary(
    path: str | None = None, eos_token_id: int = EOS_TOKEN_ID
) -> Vocabulary:
    """Load the tokenizer vocabulary from ``path``, defaulting to ``TOKENIZER_FILE`` under ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer file, or set TOKENIZER_DIR to the folder of {TOKENIZER_FILE}"
        )
    return Vocabulary.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), eos_token_id
    )
