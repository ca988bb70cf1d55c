"""Operators for the message log of an image-scoring service: requests, responses and control events on shared topics.

``message_id`` defines the log order across topics. Most functions here take the output of :func:`decode_messages`.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.execution import broadcast_if_small, checkpoint
from freshet.functions.numbers import has_no_missing_values
from freshet.functions.times import to_micros
from freshet.operators.json_objects import parse_json_objects
from freshet.operators.ordering import NumberedRows, forward_fill, add_row_numbers
from freshet.operators.validation import first_failed_check
from freshet.schemas import IMAGE_CLASSES, IMAGE_SHAPE

MESSAGE_FIELDS = {
    "request_id": "string",
    "data": "array<float>",
    "label": "int",
    "prediction": "int",
    "retrain": "boolean",
    "batch_id": "bigint",
    "training_completed": "boolean",
    "model_version": "int",
}
BATCH_SIZE = 200
INITIAL_VERSION = 1
MAX_RESPONSE_DELAY = timedelta(minutes=10)
MESSAGES_PER_SALT = 1024


class Topics(NamedTuple):
    """Topic names: ``data`` for requests and responses, ``control`` for retrain commands and model announcements."""

    data: str
    control: str


DIGIT_TOPICS = Topics(data="digit_app", control="digit_train")


def classify_messages(
    messages_df: DataFrame, topics: Topics = DIGIT_TOPICS
) -> DataFrame:
    """Return each message's ``kind``: request, response, retrain, completed, malformed or ignored.

    On the data topic, any message with a ``prediction`` key is a response, regardless of its value.
    """
    marker_fields = {
        key: MESSAGE_FIELDS[key]
        for key in ("prediction", "retrain", "training_completed")
    }
    kind = (
        F.when(~F.col("topic").isin(*topics), "ignored")
        .when(~F.col("is_object"), "malformed")
        .when(
            F.col("topic") == topics.data,
            F.when(F.col("has_key.prediction"), "response").otherwise("request"),
        )
        .when(F.col("training_completed"), "completed")
        .when(F.col("retrain"), "retrain")
        .otherwise("ignored")
    )
    return parse_json_objects(messages_df, "payload", marker_fields).select(
        "message_id", "topic", kind.alias("kind")
    )


def decode_messages(messages_df: DataFrame, topics: Topics = DIGIT_TOPICS) -> DataFrame:
    """Parse the messages on the data and control topics into typed columns and validate them.

    Adds the flags ``is_request``, ``is_answer``, ``is_retrain`` and ``is_announcement``, which are true only if the
    message has all required fields, and a quarantine ``reason`` for malformed messages and invalid requests.
    """
    is_data_topic = F.col("topic") == topics.data
    is_control_topic = F.col("topic") == topics.control
    is_request_candidate = (
        is_data_topic & F.col("is_object") & ~F.col("has_key.prediction")
    )
    request_error = first_failed_check(
        {
            "no_request_id": F.col("request_id").isNotNull(),
            "bad_shape": (F.size("data") == math.prod(IMAGE_SHAPE))
            & has_no_missing_values(F.col("data")),
            "bad_label": F.col("label").between(0, IMAGE_CLASSES - 1),
        }
    )
    flags = {
        "is_request": is_request_candidate & F.col("reason").isNull(),
        "is_answer": is_data_topic
        & F.col("request_id").isNotNull()
        & F.col("prediction").isNotNull(),
        "is_retrain": is_control_topic & F.expr("retrain is true"),
        "is_announcement": is_control_topic
        & F.expr("training_completed is true and model_version is not null"),
    }
    return (
        parse_json_objects(
            messages_df.filter(F.col("topic").isin(*topics)), "payload", MESSAGE_FIELDS
        )
        .withColumn(
            "reason",
            F.when(~F.col("is_object"), "malformed").when(
                is_request_candidate, request_error
            ),
        )
        .withColumns(flags)
    )


def assign_batches_by_count(
    df: DataFrame, order_by: Sequence[str], batch_size: int = BATCH_SIZE, start: int = 0
) -> NumberedRows:
    """Add ``batch_id`` and ``closes_batch``, offsetting the row numbers by ``start`` earlier rows."""
    numbered_df, row_count = add_row_numbers(df, order_by, "_rank")
    batch_cols = {
        "batch_id": F.expr(f"(_rank + {start:d}) div {batch_size:d}"),
        "closes_batch": F.expr(f"(_rank + {start:d} + 1) % {batch_size:d} = 0"),
    }
    return NumberedRows(numbered_df.withColumns(batch_cols).drop("_rank"), row_count)


def with_active_version(
    decoded_df: DataFrame,
    known_versions_df: DataFrame,
    columns: Sequence[str] = (),
    initial_version: int = INITIAL_VERSION,
) -> DataFrame:
    """Return each request's ``message_id`` and ``columns``, with the latest ``model_version`` announced before it.

    ``announced_by`` is that announcement's message id. If there is none, it is null and ``initial_version`` is used.
    Announcements of versions that are not in ``known_versions_df`` are ignored.
    """
    announcement = F.struct(
        F.col("message_id").alias("announced_by"), "model_version"
    ).alias("active")
    announcements_df = get_valid_announcements(decoded_df, known_versions_df).select(
        "message_id", announcement
    )
    requests_df = decoded_df.filter("is_request").select(
        "message_id", "is_request", *columns
    )
    timeline_df = forward_fill(
        requests_df.unionByName(announcements_df, allowMissingColumns=True),
        ["message_id"],
        "active",
    )
    version = F.coalesce("active.model_version", F.lit(initial_version)).alias(
        "model_version"
    )
    return timeline_df.filter("is_request").select(
        "message_id", *columns, version, "active.announced_by"
    )


def get_valid_announcements(
    decoded_df: DataFrame, known_versions_df: DataFrame
) -> DataFrame:
    """Return the ``message_id`` and ``model_version`` of announcements that reference a known version."""
    announcements_df = decoded_df.filter("is_announcement").select(
        "message_id", "model_version"
    )
    return announcements_df.join(known_versions_df, "model_version", "left_semi")


def checkpoint_message_metadata(
    messages_df: DataFrame, topics: Topics = DIGIT_TOPICS
) -> DataFrame:
    """Checkpoint the decoded log without payloads and pixel data, for analyses that scan it more than once."""
    return checkpoint(
        decode_messages(messages_df, topics).drop("payload", "data", "has_key")
    )


def first_answers(decoded_df: DataFrame) -> DataFrame:
    """Return one row per requested id, pairing its first request with its first response.

    Uses a single aggregation instead of a join, so hot keys are partially aggregated before the shuffle.
    """

    def first_message(flag_col: str, value_col: str) -> Column:
        return F.min(
            F.when(F.col(flag_col), F.struct("message_id", "sent_at", value_col))
        )

    per_request_id_df = (
        decoded_df.filter("is_request or is_answer")
        .groupBy("request_id")
        .agg(
            F.count_if("is_request").alias("n_requests"),
            F.count_if("is_answer").alias("n_answers"),
            first_message("is_request", "label").alias("request"),
            first_message("is_answer", "prediction").alias("answer"),
        )
    )
    return per_request_id_df.filter("n_requests > 0").selectExpr(
        "request_id",
        "n_requests",
        "n_answers",
        "request.label",
        "answer.prediction",
        "unix_micros(answer.sent_at) - unix_micros(request.sent_at) as delay_us",
        "answer.prediction = request.label as is_correct",
    )


def join_requests_to_responses(
    requests_df: DataFrame,
    responses_df: DataFrame,
    max_delay: timedelta = MAX_RESPONSE_DELAY,
    tile_size: int = MESSAGES_PER_SALT,
) -> DataFrame:
    """Join each request to every response with the same id that was sent at most ``max_delay`` after it.

    The join key includes a time bucket of that length, so a request only matches responses in its bucket and the next.
    Ids that are skewed within a bucket are salted, with about ``tile_size`` messages per salt on each side.
    """
    max_delay_us = to_micros(max_delay)
    time_bucket = F.expr(f"unix_micros(sent_at) div {max(max_delay_us, 1)}")
    bucketed_requests_df = requests_df.select(
        F.col("message_id").alias("request_message_id"),
        "request_id",
        "label",
        F.unix_micros("sent_at").alias("asked_us"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    bucketed_responses_df = responses_df.select(
        F.col("message_id").alias("answer_message_id"),
        "request_id",
        "prediction",
        F.unix_micros("sent_at").alias("answered_us"),
        time_bucket.alias("slot"),
    )
    return (
        _salted_join(bucketed_requests_df, bucketed_responses_df, tile_size)
        .withColumn("delay_us", F.col("answered_us") - F.col("asked_us"))
        .filter(F.col("delay_us").between(0, max_delay_us))
        .select(
            "request_message_id",
            "answer_message_id",
            "request_id",
            "label",
            "prediction",
            "delay_us",
        )
    )


def _salted_join(
    requests_df: DataFrame, responses_df: DataFrame, tile_size: int
) -> DataFrame:
    """Join both sides, salting skewed keys by message id and replicating their rows for every salt of the other side."""
    join_key = ["request_id", "slot"]
    dfs_by_side = {"request": requests_df, "answer": responses_df}
    salt_counts = [
        F.ceil(F.count(f"{side}_message_id") / tile_size).alias(f"{side}_salts")
        for side in dfs_by_side
    ]
    salt_counts_df = (
        requests_df.unionByName(responses_df, allowMissingColumns=True)
        .groupBy(*join_key)
        .agg(*salt_counts)
    )
    skewed_keys_df = checkpoint(
        salt_counts_df.filter("request_salts * answer_salts > 1")
    )
    if skewed_keys_df.isEmpty():
        return requests_df.join(responses_df, join_key)

    skewed_keys_df, salted_key = broadcast_if_small(skewed_keys_df), [
        *join_key,
        "request_salt",
        "answer_salt",
    ]
    # Fix the partition count: AQE coalesces partitions by input size, which is a poor predictor of the join output size.
    n_partitions = int(
        requests_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def add_salts(side: str, other_side: str) -> DataFrame:
        salt_sql = f"pmod(xxhash64({side}_message_id), coalesce({side}_salts, 1)) as {side}_salt"
        other_salts_sql = f"explode(sequence(0, coalesce({other_side}_salts, 1) - 1)) as {other_side}_salt"
        salted_df = (
            dfs_by_side[side]
            .join(skewed_keys_df, join_key, "left")
            .selectExpr(*dfs_by_side[side].columns, salt_sql, other_salts_sql)
        )
        return salted_df.repartition(n_partitions, *salted_key).hint("merge")

    return add_salts("request", "answer").join(
        add_salts("answer", "request"), salted_key
    )


def accuracy_by_active_version(
    decoded_df: DataFrame, known_versions_df: DataFrame
) -> DataFrame:
    """Compute total, answered and correct request counts and accuracy, by the model version active at request time."""
    request_counts_df = (
        with_active_version(decoded_df, known_versions_df, ["request_id", "label"])
        .groupBy("request_id", "model_version", "label")
        .agg(F.count("*").alias("n"))
    )
    first_responses_df = (
        decoded_df.filter("is_answer")
        .groupBy("request_id")
        .agg(F.min_by("prediction", "message_id").alias("answer"))
    )
    return (
        request_counts_df.join(first_responses_df, "request_id", "left")
        .groupBy("model_version")
        .agg(
            F.sum("n").alias("n_requests"),
            F.expr("sum(if(answer is not null, n, 0)) as n_answered"),
            F.expr("sum(if(answer = label, n, 0)) as n_correct"),
        )
        .withColumn("accuracy", F.try_divide("n_correct", "n_answered"))
    )
