"""Fuzz tests that compare the Spark parsers with pure Python references on randomly mutated lines."""

import json
import math
import random
import re

from freshet.operators.json_objects import parse_json_objects
from freshet.sources.telemetry import parse_data_lines
from tests.builders import telemetry_line, frame

N_MUTATIONS = 20_000


def generate_mutations(original: str, tokens: list[str]) -> list[str]:
    """Return distinct variants of the input, each with up to three random deletions, replacements or insertions."""
    rng, mutations = random.Random(0), set()
    for _ in range(N_MUTATIONS):
        text = original
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(tokens)
                + text[start + rng.choice([0, 0, 1, 1, 2, 5]) :]
            )
        mutations.add(text)
    return sorted(mutations)


def parse_typed_json_fields(text: str) -> tuple | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        record = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None

    def get_typed(key: str, *types: type):
        return record[key] if type(record.get(key)) in types else None

    numbers = get_typed("a", list)
    if numbers and any(
        type(element) not in (int, float, type(None)) for element in numbers
    ):
        numbers = None
    return (
        get_typed("s", str),
        numbers,
        get_typed("i", int),
        get_typed("d", int, float),
        get_typed("b", bool),
        "i" in record,
    )


def test_json_parser_matches_python_reference(spark):
    tokens = [
        *' \n"\\,:{}[]-+.e01sai',
        "",
        "null",
        "true",
        "NaN",
        "[]",
        "{}",
        '""',
        '"i":',
        ', "a": [1]',
    ]
    texts = generate_mutations(
        '{"s": "x", "a": [1, 2.5, 3], "i": 7, "d": 0.5, "b": true}', tokens
    )
    field_types = {
        "s": "string",
        "a": "array<double>",
        "i": "int",
        "d": "double",
        "b": "boolean",
    }
    parsed_df = parse_json_objects(
        frame(spark, "text string", zip(texts)), "text", field_types
    ).filter("is_object")

    actual = {
        text: tuple(values)
        for text, *values in parsed_df.select(
            "text", *field_types, "has_key.i"
        ).collect()
    }
    assert [
        (text, actual.get(text))
        for text in texts
        if actual.get(text) != parse_typed_json_fields(text)
    ] == []
    assert len(actual) > 500


def parse_telemetry_line(text: str) -> tuple | None:
    fields = [field for field in text.strip(" \r\n").split(" ") if field]
    patterns = ["[0-9]{1,18}"] * 2 + [r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"] * 24
    if len(fields) != len(patterns) or not all(map(re.fullmatch, patterns, fields)):
        return None
    readings = [float(field) for field in fields[2:]]
    return (
        (int(fields[0]), int(fields[1]), readings)
        if all(map(math.isfinite, readings))
        else None
    )


def test_telemetry_parser_matches_python_reference(spark):
    texts = generate_mutations(
        telemetry_line(12, 345, "-67.89"),
        [*" \t\r\n+-.eE09,x", "", "  ", "e999", "e-3", "9" * 17],
    )
    parsed_df = parse_data_lines(
        frame(spark, "text string, payload string", zip(texts, texts))
    )

    actual = {text: tuple(values) for text, *values in parsed_df.collect()}
    assert [
        (text, actual.get(text))
        for text in texts
        if actual.get(text) != parse_telemetry_line(text)
    ] == []
    assert len(actual) > 500
