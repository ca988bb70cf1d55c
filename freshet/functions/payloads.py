"""Builders for the JSON payloads exchanged by clients, scorers and trainers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_json_object(**fields: Column) -> Column:
    """Serialize fields as a JSON object. Null fields are kept because messages are routed by which keys are present."""
    return F.to_json(
        F.struct(*[value.alias(key) for key, value in fields.items()]),
        {"ignoreNullFields": "false"},
    )


def build_request_payload(request_id: Column, data: Column, label: Column) -> Column:
    """Build a prediction request. The label is included so the request can later be used as training data."""
    return _to_json_object(request_id=request_id, data=data, label=label)


def build_response_payload(request_id: Column, prediction: Column) -> Column:
    """Build the response to a prediction request."""
    return _to_json_object(request_id=request_id, prediction=prediction)


def build_retrain_payload(**identifiers: Column) -> Column:
    """Build a retraining request with the completed ``batch_id`` and, optionally, the ``model_id`` to train."""
    return _to_json_object(retrain=F.lit(True), **identifiers)


def build_completion_payload(**identifiers: Column) -> Column:
    """Build a notification that the model with the given ``model_version`` or ``model_id`` is ready to load."""
    return _to_json_object(training_completed=F.lit(True), **identifiers)


def deterministic_request_id(namespace: str, key: Column) -> Column:
    """Derive a UUID-formatted id from ``namespace`` and ``key`` that is stable across task retries and reruns."""
    digest = F.md5(F.concat(F.lit(f"{namespace}/"), key.cast("string")))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
