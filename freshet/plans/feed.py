"""Batch and streaming queries over the telemetry feed: validation, bursts, runs, packet loss and derived tables."""

from pyspark.sql import DataFrame, SparkSession

from freshet.jobs.sequence_training import REGRESSOR_UNITS
from freshet.operators.feed import find_bursts, find_unit_runs, compute_packet_loss
from freshet.operators.rolling_sets import training_sets_by_burst
from freshet.sources.data_folder import DataFolder
from freshet.sources.locations import StoragePath
from freshet.sources.tables import write_table
from freshet.sources.telemetry import find_malformed_lines
from freshet.streaming.bursts import BurstTracker, ProcessingTimeBurstTracker
from freshet.streaming.feed import DeliveryCountJob, FeedIngestionJob, HistoryUpsertJob

FEED = "telemetry_feed"


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed datagrams and their rejection reasons to a quarantine table and return it."""
    rejects_df = find_malformed_lines(
        DataFolder(spark, data_dir).table(FEED).drop("sent_at")
    )
    return write_table(rejects_df, StoragePath.fresh(spark, "quarantine"))


def unit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each gateway's lines into numbered runs, starting a new run whenever the unit changes."""
    return find_unit_runs(DataFolder(spark, data_dir).table(FEED))


def idle_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stored feed into bursts, each closed by an inactivity gap or an end marker."""
    return find_bursts(DataFolder(spark, data_dir).table(FEED))


def feed_packet_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of its units' cycles that each gateway failed to deliver."""
    return compute_packet_loss(DataFolder(spark, data_dir).table(FEED))


def rolling_training_sets(
    spark: SparkSession, data_dir: str, n_units: int = REGRESSOR_UNITS
) -> DataFrame:
    """Return the size and unit range of the rolling training set as of the end of each burst."""
    data = DataFolder(spark, data_dir)
    return training_sets_by_burst(data.table("telemetry"), data.table(FEED), n_units)


def land_telemetry_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Ingest the feed stream and return the landing table, which has one typed row per data line."""
    job = FeedIngestionJob(StoragePath.for_job(spark, job_folder, "landing"))
    return job.drain(DataFolder(spark, data_dir).stream(FEED)).lines.read()


def upsert_telemetry_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Upsert the feed stream into the history table, keeping the latest record for each unit and cycle."""
    data = DataFolder(spark, data_dir)
    job = HistoryUpsertJob(StoragePath.for_job(spark, job_folder, "history"))
    job.start_from(data.table("telemetry"))
    return job.drain(data.stream(FEED)).history.read()


def approx_feed_unit_counts(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Return running approximate counts of the distinct units and rows delivered by each gateway."""
    job = DeliveryCountJob(StoragePath.for_job(spark, job_folder, "counts"))
    return job.drain(DataFolder(spark, data_dir).stream(FEED)).counts.read()


def idle_bursts_stream(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Sessionize the feed stream into bursts, updating them for late data and closing all of them at end of input."""
    tracker = BurstTracker(StoragePath.for_job(spark, job_folder, "bursts"))
    tracker.drain(DataFolder(spark, data_dir).stream(FEED)).close_open_bursts()
    return tracker.bursts.read().filter("is_closed").drop("is_closed")


def wall_clock_bursts(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Return processing-time bursts, closed by an end marker or idle timeout. A stored feed arrives all at once."""
    job = ProcessingTimeBurstTracker(StoragePath.for_job(spark, job_folder, "bursts"))
    return job.drain(DataFolder(spark, data_dir).stream(FEED)).closed_bursts()
