"""Spark session setup and the shared directory for checkpoints and job output."""

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96 encoding, this has column statistics, so timestamp filters can skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming jobs checkpoint in every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "freshet",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if none is set.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="freshet-"))
    return configured_dir or sc.getCheckpointDir()
