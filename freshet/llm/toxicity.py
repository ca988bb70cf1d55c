"""Scores toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.execution import checkpoint, repartition_for_training
from freshet.llm.batches import SMALL_SLICE_BYTES, make_text_udf
from freshet.llm.documents import sanitize_text
from freshet.llm.toxicity_features import extract_dense_features
from freshet.llm.toxicity_lexicon import learn_lexicon

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 30_000
_CALIBRATION_FOLDS = 5
_MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, GBT classifier and calibration model. If ``trees`` is None, all texts score ``base_rate``."""

    base_rate: float
    lexicon: tuple[str, ...] = ()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        n_trees: int = 20,
        max_depth: int = 3,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on the documents of at most ``max_rows`` labels (``doc_id``, ``toxic`` 0 or 1), sampled by hash.

        One fifth of the texts is held out of lexicon and tree training for calibration. Labels with a null id or a
        value other than 0 or 1 are ignored. Labels are deduplicated by id, and an id is toxic if any of its labels is.
        If the training split lacks either class, every text scores the fraction of toxic examples (0 if there are none).
        """
        examples_df = checkpoint(_build_training_examples(docs, labels, max_rows, seed))
        counts = {
            (row.calibrates, row.label): row[2]
            for row in examples_df.groupBy("calibrates", "label").count().collect()
        }
        n_rows = sum(counts.values())
        base_rate = sum(count for (_, label), count in counts.items() if label) / max(
            n_rows, 1
        )
        if not {(False, 0), (False, 1)} <= counts.keys():
            return cls(base_rate)

        lexicon = tuple(learn_lexicon(examples_df.filter("not calibrates")))
        features_df = checkpoint(
            examples_df.select("label", "calibrates", _feature_vector(lexicon))
        )
        features_df = repartition_for_training(features_df, n_rows, _MIN_ROWS_PER_TASK)
        trees = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.2,
            minInstancesPerNode=5,
            maxBins=64,
            seed=seed,
        ).fit(features_df.filter("not calibrates"))

        # Add anchor points at (0, 0) and (1, 1) so that a small single-class calibration set cannot flatten all scores.
        anchors_df = docs.sparkSession.range(0, 2, numPartitions=1).selectExpr(
            "double(id) as raw", "double(id) as label"
        )
        calibration_df = _with_raw_score(
            features_df.filter("calibrates"), trees
        ).select("raw", "label")
        calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
            calibration_df.union(anchors_df)
        )
        return cls(base_rate, lexicon, trees, calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, its estimated probability of being toxic, without a shuffle.

        Only the text is used, and null text is treated as empty. Every row is scored, including rows with a null or
        duplicate id. Empty input returns an empty result.
        """
        return self._scored(docs).select("document.doc_id", "score")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all input columns."""
        return (
            self._scored(docs).filter(F.col("score") < threshold).select("document.*")
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        document = F.struct("*").alias("document")
        if self.trees is None:
            return docs.select(document, F.lit(self.base_rate).alias("score"))
        return self.calibration.transform(
            _with_raw_score(
                docs.select(document, _feature_vector(self.lexicon)), self.trees
            )
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    valid_df = labels.select("doc_id", F.col("toxic").cast("double")).filter(
        "doc_id is not null and toxic in (0, 1)"
    )
    deduplicated_df = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled_df = deduplicated_df.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_rows)
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    # Split by text hash so that duplicates cannot leak between the training and calibration sets.
    is_calibration = (
        F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    return (
        texts_df.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("calibrates", is_calibration)
    )


def _feature_vector(lexicon: tuple[str, ...]) -> Column:
    return_type = pa.list_(pa.float64())
    features_udf = make_text_udf(
        lambda texts: extract_dense_features(texts, lexicon),
        return_type,
        max_bytes=SMALL_SLICE_BYTES,
    )
    return array_to_vector(features_udf(sanitize_text())).alias("features")


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )
