"""Streaming job tests that send synthetic messages in batches, recreating the job each time to simulate a restart."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from freshet import schemas
from freshet.jobs.census import fit_preprocessor
from freshet.jobs.images import ImageTrainer
from freshet.jobs.request_archive import summarize_archive, archive_requests
from freshet.models.dense import load_dense_model
from freshet.operators.messages import (
    Topics,
    decode_messages,
    first_answers,
    classify_messages,
    join_requests_to_responses,
)
from freshet.sources import data_folder
from freshet.sources.topics import MessageLog
from freshet.streaming.census import (
    RESPONSE_TOPIC,
    RETRAIN_TOPIC,
    IncomeRetrainingJob,
    IncomeScoringJob,
    RecordEncodingJob,
)
from freshet.streaming.image_loop import (
    ImageFeedbackLoop,
    ImageRetrainingJob,
    ImageServingJob,
    ImportedModelProvider,
    RequestScoringJob,
)
from freshet.streaming.messages import (
    MessageDecodingJob,
    PredictionMatchingJob,
    RequestCollectionJob,
    RetrainTriggerJob,
    TrainingImageStore,
)
from tests.builders import (
    ManualStreamSource,
    announcement_row,
    answer,
    timestamp_at,
    constant_digit_model_row,
    inject_failure_after_write,
    frame,
    message_row,
    make_digit_pixels,
    request,
    collect_sorted_rows,
)

CENSUS_SCHEMA = "row_id bigint, age int, education string, occupation string, native_country string, income_bracket string"


@pytest.fixture
def inbox(folder):
    return ManualStreamSource(folder, schemas.MESSAGES_SCHEMA)


@pytest.fixture
def log(folder):
    return MessageLog(folder / "topics")


def make_initial_images_df(spark, digits):
    rows = [
        (sample_id, make_digit_pixels(digit), digit)
        for sample_id, digit in enumerate(digits)
    ]
    return frame(spark, "sample_id bigint, data array<float>, label int", rows)


def census_line(line_id, education="e", income_bracket="low"):
    record = {
        "age": 30,
        "education": education,
        "occupation": "o",
        "native_country": "n",
    }
    return line_id, json.dumps({**record, "income_bracket": income_bracket})


def test_classifies_messages_by_top_level_keys(spark):
    cases = [
        ("digit_app", '{"prediction": null}', "response"),
        (
            "digit_app",
            '{"inner": {"prediction": 1}, "Prediction": "prediction"}',
            "request",
        ),
        ("digit_app", '["prediction"]', "malformed"),
        ("digit_app", '{"label":1}],"x":[1', "malformed"),
        ("digit_app", '{"label":1}],"sealed":true} junk', "malformed"),
        ("digit_app", '{"label":1}],"body":[{"label":2}', "malformed"),
        ("digit_app", '{"label":1},{"seal":true}]} junk', "malformed"),
        ("digit_train", None, "malformed"),
        ("digit_train", '{"retrain": true, "training_completed": true}', "completed"),
        ("digit_train", '{"retrain": true, "training_completed": 1}', "retrain"),
        ("digit_train", '{"retrain": "true"}', "ignored"),
        ("elsewhere", None, "ignored"),
    ]
    messages_df = frame(
        spark,
        schemas.MESSAGES_SCHEMA,
        [
            (i, topic, timestamp_at(0), payload)
            for i, (topic, payload, _) in enumerate(cases)
        ],
    )
    assert [
        kind for *_, kind in collect_sorted_rows(classify_messages(messages_df))
    ] == [kind for *_, kind in cases]


def test_matches_request_to_first_response_even_if_response_arrives_earlier(spark):
    rows = [
        answer(1, "a", 3, 1),
        request(2, 3, "a", 2),
        request(3, 4, "a"),
        answer(4, "a", 4),
        request(5, 0, "b"),
    ]
    matched_df = first_answers(
        decode_messages(
            frame(spark, schemas.MESSAGES_SCHEMA, [*rows, answer(6, "orphan", 1)])
        )
    )
    assert collect_sorted_rows(matched_df) == [
        ("a", 2, 2, 3, 3, -1_000_000, True),
        ("b", 1, 0, 0, None, None, None),
    ]


def test_archive_rerun_appends_only_new_requests(spark, folder):
    for n_logged in (3, 3, 5):
        archive = archive_requests(
            frame(spark, schemas.MESSAGES_SCHEMA, map(request, range(n_logged))),
            folder,
            batch_size=2,
        )
    assert collect_sorted_rows(summarize_archive(archive, batch_size=2)) == [
        (0, 2, 0, 1, 2),
        (1, 2, 2, 3, 4),
        (2, 1, 4, 4, 5),
    ]


def test_decodes_only_subscribed_topics(folder, inbox):
    rows = [
        message_row(1, "asks"),
        message_row(2, "orders", batch_id=5),
        request(3),
        (4, "asks", timestamp_at(0), "{"),
    ]
    job = MessageDecodingJob(folder, Topics(data="asks", control="orders")).drain(
        inbox.deliver(rows)
    )
    assert collect_sorted_rows(job.messages.read(), "message_id", "batch_id") == [
        (1, None),
        (2, 5),
    ]
    assert collect_sorted_rows(
        job.rejects.read().where("reason = 'malformed'"), "message_id", "payload"
    ) == [(4, "{")]


def test_request_count_persists_across_restarts(folder, inbox, log):
    for ids in (range(5), range(5, 9)):
        rows = [request(10 * i, request_id="same") for i in ids] + [
            answer(10 * ids[0] + 1, "same", 1)
        ]
        job = RetrainTriggerJob(folder, log, batch_size=4).drain(inbox.deliver(rows))
    assert collect_sorted_rows(job.batches()) == [(0, 4, 30), (1, 4, 70), (2, 1, 80)]
    assert collect_sorted_rows(log.read("digit_train"), "payload") == [
        (f'{{"retrain":true,"batch_id":{i}}}',) for i in (0, 1)
    ]


def test_counts_unordered_files_in_id_order_across_micro_batches_and_failure(
    spark, folder, log, monkeypatch
):
    monkeypatch.setattr(data_folder, "MAX_MICRO_BATCH_BYTES", 1)
    stream = data_folder.DataFolder(spark, folder.path).stream("topic_messages")

    def write_request_files(*ids_per_file):
        for ids in ids_per_file:
            requests_df = frame(
                spark, schemas.MESSAGES_SCHEMA, map(request, ids)
            ).coalesce(1)
            requests_df.write.parquet(
                (folder / "topic_messages.parquet").path, mode="append"
            )

    def make_trigger_job():
        return RetrainTriggerJob(folder / "job", log, batch_size=2)

    write_request_files([6, 1], [5, 0, 3], [4, 2])
    with pytest.raises(RuntimeError, match="simulated"):
        inject_failure_after_write(make_trigger_job()).drain_in_order(
            stream, "message_id", rows_per_range=3
        )
    assert collect_sorted_rows(make_trigger_job().batches()) == [(0, 2, 1), (1, 1, 2)]
    write_request_files([8, 7])
    for _ in range(2):
        job = make_trigger_job().drain_in_order(stream, "message_id", rows_per_range=3)
    assert collect_sorted_rows(job.batches()) == [
        (0, 2, 1),
        (1, 2, 3),
        (2, 2, 5),
        (3, 2, 7),
        (4, 1, 8),
    ]
    assert log.read("digit_train").count() == 4


def test_assigns_sequential_message_ids_across_restarts(folder):
    source = ManualStreamSource(
        folder,
        "topic string, partition int, offset bigint, sent_at timestamp, payload string",
    )
    for offsets in ([1, 0], [2]):
        rows = [
            (
                "digit_train",
                0,
                offset,
                timestamp_at(-offset),
                f'{{"batch_id": {offset}}}',
            )
            for offset in offsets
        ]
        job = MessageDecodingJob(folder).drain(source.deliver(rows))
    assert collect_sorted_rows(job.messages.read(), "message_id", "batch_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_responds_to_each_request_exactly_once_after_failure(spark, folder, inbox, log):
    model = load_dense_model(
        frame(spark, schemas.MODEL_VERSIONS_SCHEMA, [constant_digit_model_row(4, 7)]),
        "digit_model",
    )
    stream = inbox.deliver([request(1), answer(2, "r1", 0)])
    with pytest.raises(StreamingQueryException):
        inject_failure_after_write(RequestScoringJob(folder, model, log)).drain(stream)
    job = RequestScoringJob(folder, model, log).drain(
        inbox.deliver([request(3, request_id="r1")])
    )
    assert collect_sorted_rows(job.served.read()) == [(1, "r1", 4, 7), (3, "r1", 4, 7)]
    assert (
        collect_sorted_rows(log.read("digit_app"), "payload")
        == [('{"request_id":"r1","prediction":7}',)] * 2
    )


def test_appends_requests_to_training_images_exactly_once_after_failure(folder, inbox):
    image_store = TrainingImageStore(folder / "images")
    with pytest.raises(StreamingQueryException):
        inject_failure_after_write(RequestCollectionJob(folder, image_store)).drain(
            inbox.deliver([request(1, 5), request(2, 10)])
        )
    RequestCollectionJob(folder, image_store).drain(inbox.deliver([request(3, 6)]))
    assert collect_sorted_rows(image_store.read()) == [
        ("request", 1, make_digit_pixels(5), 5),
        ("request", 3, make_digit_pixels(6), 6),
    ]


def test_excludes_images_with_infinite_pixels_from_training(spark, folder, inbox, log):
    image_store = TrainingImageStore(folder / "images")
    trainer = ImageTrainer(folder, "digits")
    image_store.start_from(make_initial_images_df(spark, [0, 1] * 5))
    *metadata, payload = request(1)
    rows = [
        (*metadata, payload.replace("1.0", "1e400", 1)),
        message_row(2, "digit_train", retrain=True),
    ]
    ImageRetrainingJob(folder, trainer, image_store, log, n_trials=1).drain(
        inbox.deliver(rows)
    )
    assert (image_store.read().count(), trainer.training_data()["n_samples"]) == (
        11,
        10,
    )
    assert collect_sorted_rows(
        trainer.predict(make_initial_images_df(spark, [0, 1])), "label", "prediction"
    ) == [(0, 0), (1, 1)]


def test_join_spreads_skewed_key_with_same_timestamp_across_partitions(spark):
    skewed_df = spark.range(41).selectExpr(
        "id as message_id",
        "if(id < 40, 'probe', 'rare') as request_id",
        "timestamp_seconds(id div 40) as sent_at",
    )
    pairs_df = join_requests_to_responses(
        skewed_df.withColumn("label", F.lit(1)),
        skewed_df.withColumn("prediction", F.lit(1)),
        tile_size=8,
    )
    pairs_pdf = pairs_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(pairs_pdf)
        == len(pairs_pdf.drop(columns="task").drop_duplicates())
        == 40 * 40 + 1
    )
    assert pairs_pdf.task.value_counts().max() < len(pairs_pdf) / 2


def test_matches_pairs_exactly_once_regardless_of_arrival_order(folder, inbox):
    first_batch = [
        request(1, 1, "a", 599),
        answer(2, "b", 2, 700),
        answer(3, "a", 1, 599),
        request(4, 0, "z", 10**6),
    ]
    second_batch = [
        answer(5, "a", 9, 1199),
        answer(6, "a", 9, 1199.000001),
        answer(7, "a", 9, 598),
        request(8, 2, "b", 100),
    ]
    PredictionMatchingJob(folder).drain(inbox.deliver(first_batch))
    with pytest.raises(StreamingQueryException):
        inject_failure_after_write(PredictionMatchingJob(folder)).drain(
            inbox.deliver(second_batch)
        )
    pairs_df = PredictionMatchingJob(folder).drain(inbox.stream()).pairs.read()
    actual = collect_sorted_rows(
        pairs_df, "request_message_id", "answer_message_id", "delay_us div 1000000"
    )
    assert actual == [(1, 3, 0), (1, 5, 600), (8, 2, 600)]


def test_serving_recovers_model_version_and_request_count_after_failure(
    spark, folder, inbox, log
):
    versions_df = frame(
        spark,
        schemas.MODEL_VERSIONS_SCHEMA,
        [constant_digit_model_row(1, 7), constant_digit_model_row(2, 8)],
    )

    def make_serving_job():
        image_store = TrainingImageStore(folder / "images")
        return ImageServingJob(
            folder,
            ImportedModelProvider(lambda: versions_df),
            image_store,
            log,
            batch_size=2,
        )

    bad_shape_request = message_row(
        5, "digit_app", request_id="short", data=[0.0], label=1
    )
    first_batch = [
        request(1),
        announcement_row(2, version=2),
        request(3),
        announcement_row(4, version=99),
        bad_shape_request,
        request(6),
    ]
    with pytest.raises(StreamingQueryException):
        inject_failure_after_write(make_serving_job()).drain(inbox.deliver(first_batch))
    job = make_serving_job().drain(
        inbox.deliver([request(7), announcement_row(8, version=1), request(9)])
    )

    served_rows = collect_sorted_rows(
        job.served.read(), "message_id", "model_version", "prediction", "batch_id"
    )
    assert served_rows == [
        (1, 1, 7, 0),
        (3, 2, 8, 0),
        (6, 2, 8, 1),
        (7, 2, 8, 1),
        (9, 1, 7, 2),
    ]
    assert collect_sorted_rows(
        job.served.read().where("closes_batch"), "message_id"
    ) == [(3,), (7,)]
    assert collect_sorted_rows(log.read("digit_app"), "payload")[0] == (
        '{"request_id":"r1","prediction":7}',
    )
    assert (
        log.read("digit_app").count(),
        log.read("digit_train").count(),
        job.images.read().count(),
    ) == (5, 2, 5)
    assert collect_sorted_rows(job.archive.read_batch(1), "message_id", "data") == [
        (6, make_digit_pixels(0)),
        (7, make_digit_pixels(0)),
    ]
    assert collect_sorted_rows(job.rejects.read(), "message_id", "reason") == [
        (5, "bad_shape")
    ]


def test_retraining_uses_requests_before_last_retrain_trigger(
    spark, folder, inbox, log
):
    image_store = TrainingImageStore(folder / "images")
    trainer = ImageTrainer(folder, "digits")
    image_store.start_from(make_initial_images_df(spark, [0, 1] * 5))
    no_retrain_message = message_row(2, "digit_train", retrain=False)
    ImageRetrainingJob(folder, trainer, image_store, log).drain(
        inbox.deliver([request(1), no_retrain_message])
    )
    assert trainer.registry.n_versions("digits") == 0

    rows = [
        message_row(3, "digit_train", retrain=True),
        request(4),
        message_row(5, "digit_train", retrain=True),
        request(6),
    ]
    with pytest.raises(StreamingQueryException):
        inject_failure_after_write(
            ImageRetrainingJob(folder, trainer, image_store, log)
        ).drain(inbox.deliver(rows))
    ImageRetrainingJob(folder, trainer, image_store, log).drain(inbox.stream())
    assert trainer.registry.n_versions("digits") == 1
    assert collect_sorted_rows(trainer.registry.runs(), "data.n_samples") == [
        (12,),
        (12,),
    ]
    assert collect_sorted_rows(log.read("digit_train"), "payload") == [
        ('{"training_completed":true,"model_version":1}',)
    ]


def test_feedback_loop_hot_swaps_retrained_model_then_goes_idle(spark, folder, inbox):
    loop = ImageFeedbackLoop(folder, "digits", batch_size=10)
    loop.bootstrap(make_initial_images_df(spark, [0, 1] * 5))
    serving_query, retraining_query = loop.start(
        inbox.deliver([request(i, digit=2) for i in range(10)])
    )
    try:
        serving_query.processAllAvailable()
        retraining_query.processAllAvailable()
        inbox.deliver([request(10, digit=2)])
        serving_query.processAllAvailable()
    finally:
        serving_query.stop()
        retraining_query.stop()
    served_rows = collect_sorted_rows(
        loop.serving.served.read(), "model_version", "prediction = label"
    )
    assert served_rows == [(1, False)] * 10 + [(2, True)]


def test_encoding_handles_unseen_categories(spark, folder):
    preprocessor = fit_preprocessor(
        frame(
            spark,
            CENSUS_SCHEMA,
            [(1, 20, "e", "o", "n", None), (2, 40, None, "o", "n", None)],
        )
    )
    source = ManualStreamSource(folder, schemas.LINES_SCHEMA)
    for rows in ([census_line(1), (2, "cut {")], [census_line(3, education="new")]):
        job = RecordEncodingJob(folder, preprocessor).drain(source.deliver(rows))
    assert collect_sorted_rows(
        job.encoded.read(), "line_id", "age", "education", "n_unseen"
    ) == [(1, 0.5, 0, 0), (3, 0.5, 2, 2)]
    assert collect_sorted_rows(job.rejects.read(), "line") == [("cut {",)]


def test_income_model_is_retrained_on_full_batches_and_used_for_scoring(
    spark, folder, log
):
    base_df = frame(
        spark,
        CENSUS_SCHEMA,
        [(age, age, "e", "o", "n", ">50K" if age > 50 else "low") for age in range(90)],
    )
    source = ManualStreamSource(folder, schemas.LINES_SCHEMA)
    for rows in (
        [census_line(1), census_line(2, income_bracket=None)],
        map(census_line, range(3, 7)),
    ):
        job = IncomeRetrainingJob(folder, base_df, log, batch_size=2).drain(
            source.deliver(list(rows))
        )

    assert (job.trainer.has_model(1), job.trainer.n_training_rows(2)) == (False, 94)
    assert collect_sorted_rows(job.archive.read_batch(0), "line_id") == [(1,), (3,)]
    assert collect_sorted_rows(log.read(RETRAIN_TOPIC), "payload") == [
        ('{"retrain":true,"model_id":1,"batch_id":0}',),
        ('{"retrain":true,"model_id":2,"batch_id":1}',),
        ('{"training_completed":true,"model_id":2}',),
    ]

    scoring_job = IncomeScoringJob(folder / "scoring", job.trainer, log).drain(
        source.stream()
    )
    assert collect_sorted_rows(
        scoring_job.served.read(), "line_id", "model_id", "prediction"
    ) == [(i, 2, 0) for i in range(1, 7)]
    assert [
        json.loads(row.payload)["prediction"]
        for row in log.read(RESPONSE_TOPIC).collect()
    ] == [0.0] * 6
