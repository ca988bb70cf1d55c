"""The requests in this module are synthetic test data."""

from freshet import schemas
from freshet.streaming import messages
from tests.builders import frame, request
from tests.test_task_sizes import max_partition_row_count


def test_image_messages_are_decoded_in_bounded_partitions(spark, folder, monkeypatch):
    class PartitionSizeSpyJob(messages.MessageJob):
        def handle(self, decoded, load):
            self.n_requests, self.largest = decoded.filter(
                "is_request"
            ).count(), max_partition_row_count(decoded)

    monkeypatch.setattr(messages, "MESSAGES_PER_TASK", 50)
    log_path = (folder / "log").path
    frame(spark, schemas.MESSAGES_SCHEMA, map(request, range(120))).coalesce(
        1
    ).write.parquet(log_path)
    job = PartitionSizeSpyJob(folder)
    job.process(spark.read.parquet(log_path), "first")
    assert job.n_requests == 120 and job.largest <= 50
