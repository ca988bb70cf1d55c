"""Archive scoring requests in numbered batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.execution import cached
from freshet.operators.messages import (
    BATCH_SIZE,
    decode_messages,
    assign_batches_by_count,
)
from freshet.sources.json_lines import BatchArchive
from freshet.sources.locations import StoragePath


def get_request_archive(archive_dir: StoragePath) -> BatchArchive:
    """Return the archive in ``archive_dir``, which stores each request's ids, image and label."""
    return BatchArchive(
        archive_dir,
        "message_id bigint, request_id string, data array<float>, label int",
    )


def archive_requests(
    messages_df: DataFrame, archive_dir: StoragePath, batch_size: int = BATCH_SIZE
) -> BatchArchive:
    """Incrementally archive valid requests from a message log. Reruns append only new ones and continue the numbering."""
    archive = get_request_archive(archive_dir)
    n_archived, last_message_id = 0, None
    if latest_load := archive.latest_load():
        load_name, latest_df = latest_load
        n_latest, last_message_id = latest_df.agg(
            F.count("*"), F.max("message_id")
        ).first()
        n_archived = int(load_name.removeprefix("from-")) + n_latest
    new_messages_df = (
        messages_df.filter(F.col("message_id") > last_message_id)
        if n_archived
        else messages_df
    )
    valid_df = (
        decode_messages(new_messages_df)
        .filter("is_request")
        .select("message_id", "request_id", "data", "label")
    )
    with cached(valid_df) as requests_df:
        batched_df, n_new = assign_batches_by_count(
            requests_df, ["message_id"], batch_size, start=n_archived
        )
    if n_new:
        archive.append(batched_df, f"from-{n_archived}")
    return archive


def summarize_archive(archive: BatchArchive, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return each batch's size, message id range and cumulative request count (``n_archived``).

    A batch starts only once the previous one is full, so the running total needs no scan of earlier batches.
    """
    batch_stats_df = (
        archive.read()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
        )
    )
    return batch_stats_df.withColumn(
        "n_archived", F.col("batch_id") * batch_size + F.col("n_requests")
    )
