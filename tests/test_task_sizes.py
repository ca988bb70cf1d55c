from pyspark.sql import functions as F

from freshet.execution import repartition_by_max_rows
from freshet.jobs import images
from tests.builders import frame, make_digit_pixels, collect_sorted_rows


def max_partition_row_count(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_repartitions_only_when_partitions_exceed_max_rows(spark):
    for n_rows in (1000, 4000):
        repartitioned_df = repartition_by_max_rows(
            spark.range(n_rows, numPartitions=2), ["id"], 200
        )
        assert max_partition_row_count(repartitioned_df) < 260 and collect_sorted_rows(
            repartitioned_df
        ) == collect_sorted_rows(spark.range(n_rows))
    for df in (spark.range(0), spark.range(400, numPartitions=2)):
        assert repartition_by_max_rows(df, ["id"], 200) is df


def test_image_training_limits_partition_size(spark, folder, monkeypatch):
    monkeypatch.setattr(images, "IMAGES_PER_TASK", 50)
    rows = [
        (sample_id, make_digit_pixels(sample_id % 10), sample_id % 10)
        for sample_id in range(120)
    ]
    images_df = frame(
        spark, "sample_id bigint, data array<float>, label int", rows
    ).coalesce(1)
    search = images.ImageTrainer(folder, "digits").tune(
        images_df, ["sample_id"], 1, {"iterations": [1]}
    )
    assert (
        search.split.total == 120 and max_partition_row_count(search.split.head) <= 50
    )
