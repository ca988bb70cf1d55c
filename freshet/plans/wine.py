"""Wine lab result queries: CSV ingestion, train/test split, and linear regression on quality."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.execution import checkpoint, repartition_for_decoding
from freshet.jobs.wine import TARGET_COLUMN, import_lab_results, train_quality_model
from freshet.models.elastic_net import (
    DEFAULT_ALPHA,
    DEFAULT_L1_RATIO,
    coefficients,
    fit_elastic_net,
)
from freshet.operators.splits import DEFAULT_SEED, TEST_FRACTION, is_test_row
from freshet.schemas import WINE_FEATURES, WINE_FIELDS
from freshet.sources.data_folder import DataFolder
from freshet.sources.delimited import infer_column_roles, parse_delimited
from freshet.sources.locations import StoragePath

_TERM_SCHEMA = "term string, coefficient double"


def read_wine_csv(
    spark: SparkSession, data_dir: str, separator: str = ";"
) -> DataFrame:
    """Import the lab results into a numeric table and return it. Malformed lines are quarantined."""
    return import_lab_results(
        _read_wine_lines(spark, data_dir), StoragePath.fresh(spark, "wine"), separator
    )


def infer_csv_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's data type and modeling role (target, categorical or numeric)."""
    return infer_column_roles(_read_wine_lines(spark, data_dir), TARGET_COLUMN)


def wine_random_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each sample to the train or test set using a reproducible random split."""
    subset = F.when(is_test_row(F.col("line_id"), test_share, seed), "test").otherwise(
        "train"
    )
    return parse_delimited(_read_wine_lines(spark, data_dir), WINE_FIELDS).rows.select(
        "line_id", TARGET_COLUMN, subset.alias("subset")
    )


def wine_quality_regression(
    spark: SparkSession,
    data_dir: str,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
) -> DataFrame:
    """Train and register an elastic net, and return each sample's predicted quality with the test error metrics."""
    return train_quality_model(
        _read_wine_lines(spark, data_dir),
        StoragePath.fresh(spark, "wine"),
        alpha,
        l1_ratio,
    )


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net on all samples and return its coefficients and intercept. Empty input yields no rows."""
    samples_df = checkpoint(
        parse_delimited(_read_wine_lines(spark, data_dir), WINE_FIELDS).rows
    )
    terms = (
        {}
        if samples_df.isEmpty()
        else coefficients(fit_elastic_net(samples_df, WINE_FEATURES, TARGET_COLUMN))
    )
    return spark.createDataFrame(
        pa.table([terms.keys(), terms.values()], ["term", "coefficient"]), _TERM_SCHEMA
    )


def _read_wine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_decoding(
        DataFolder(spark, data_dir).table("wine_lines"), "line_id"
    )
