"""Tests for reading and writing text formats. Malformed input lines are intentional."""

import math

import pytest

from freshet import schemas
from freshet.operators.json_objects import parse_json_objects
from freshet.sources.data_folder import DataFolder
from freshet.sources.delimited import (
    infer_column_roles,
    parse_delimited,
    read_csv,
    write_csv_snapshot,
)
from freshet.sources.telemetry import (
    find_malformed_lines,
    parse_data_lines,
    import_telemetry_text,
    read_truth_text,
    write_telemetry_snapshot,
)
from tests.builders import telemetry_line, frame, collect_sorted_rows, telemetry_row


def test_classifies_payloads_as_data_marker_or_malformed(spark):
    valid_payloads = [
        telemetry_line(1, 2, "-1.5"),
        " \r\n1   2" + " -15e-1" * 24 + "\r\n",
        telemetry_line("01", "002", "-01.50"),
    ]
    reject_reasons = {
        None: "empty",
        " \n": "empty",
        "complete\n": "field_count",
        telemetry_line(1, 2) * 2: "field_count",
        telemetry_line(1, 2).replace(" ", "\t"): "field_count",
        telemetry_line(-1, 2): "bad_key",
        telemetry_line(1, 10**18): "bad_key",
        telemetry_line("٣", 2): "bad_key",
        **{
            telemetry_line(1, 2, value): "bad_reading"
            for value in ("NaN", "1.", ".5", "1,5", "1e999", "9" * 400, "1d")
        },
    }
    feed_df = frame(
        spark,
        "payload string",
        [(payload,) for payload in (*valid_payloads, "complete", *reject_reasons)],
    )
    assert collect_sorted_rows(parse_data_lines(feed_df)) == [(1, 2, [-1.5] * 24)] * 3
    assert (
        dict(collect_sorted_rows(find_malformed_lines(feed_df), "payload", "reason"))
        == reject_reasons
    )


def test_text_import_quarantines_malformed_lines(spark, folder, tmp_path):
    (tmp_path / "fleet.txt").write_text(
        telemetry_line(1, 1) + "cut 1\n" + telemetry_line(1, 1).replace("\n", "\r\n")
    )
    assert (
        collect_sorted_rows(
            import_telemetry_text(str(tmp_path / "fleet.txt"), folder / "bad")
        )
        == [telemetry_row(1, 1)] * 2
    )
    assert collect_sorted_rows(
        spark.read.parquet((folder / "bad").path), "payload", "reason"
    ) == [("cut 1", "field_count")]


def test_snapshots_preserve_column_alignment_and_earlier_snapshots(spark, folder):
    readings = [None, math.nan, math.inf, 1e-320, -1.7e308, 0.1 + 0.2] * 4
    first_df = write_telemetry_snapshot(
        frame(spark, schemas.TELEMETRY_SCHEMA, [(1, 1, *readings)]), folder
    )
    second_df = write_telemetry_snapshot(
        frame(spark, schemas.TELEMETRY_SCHEMA, [telemetry_row(2, 2, None)]), folder
    )
    assert collect_sorted_rows(first_df) == [
        (1, 1, *[None, None, None, 1e-320, -1.7e308, 0.1 + 0.2] * 4)
    ]
    assert collect_sorted_rows(second_df) == [telemetry_row(2, 2, None)]


def test_malformed_truth_lines_do_not_shift_ids_across_file_splits(spark, tmp_path):
    lines = ["12 ", "", "-1", "3.5", " 7\r", "1 2", *map(str, range(200))]
    (tmp_path / "truth.txt").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        truth_rows = collect_sorted_rows(
            read_truth_text(spark, str(tmp_path / "truth.txt"))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert truth_rows == list(
        enumerate([12, None, None, None, 7, None, *range(200)], start=1)
    )


def test_accepts_only_a_single_complete_json_object(spark):
    valid_texts = ["{}", ' {"n": 1}\n', '{"list": [1, "x"]}', '{"n": 1, "n": 2}']
    invalid_texts = [
        None,
        "",
        "null",
        "[{}]",
        '"x"',
        '{"n": 1',
        '{"n": 1} x',
        "{}{}",
        "{},{}",
        "{'n': 1}",
        '{"list": [NaN]}',
    ]
    texts_df = frame(
        spark, "text string", [(text,) for text in valid_texts + invalid_texts]
    )
    parsed_df = parse_json_objects(
        texts_df, "text", {"n": "int", "list": "array<float>"}
    )
    assert dict(collect_sorted_rows(parsed_df, "text", "is_object")) == {
        text: text in valid_texts for text in valid_texts + invalid_texts
    }


def test_json_type_mismatch_nulls_only_the_affected_field(spark):
    fields = {
        "s": "string",
        "i": "int",
        "d": "double",
        "b": "boolean",
        "a": "array<float>",
    }
    cases = {
        '{"a": [null, 2.5], "b": false, "d": 3, "i": -4, "\\u0073": " \\u00e9"}': (
            " é",
            -4,
            3,
            False,
            [None, 2.5],
        ),
        '{"s": 1, "i": "1", "d": "1", "b": "true", "a": "[1]"}': (None,) * 5,
        '{"a": [1, "2", {"i": 9}], "i": 7, "d": 1e2, "b": 1}': (
            None,
            7,
            100,
            None,
            None,
        ),
        '{"i": 7.0, "S": "x", "inner": {"s": "x"}, "a": []}': (
            None,
            None,
            None,
            None,
            [],
        ),
        '{"i": 2147483648, "s": ""}': ("", None, None, None, None),
    }
    parsed_df = parse_json_objects(
        frame(spark, "text string", [(text,) for text in cases]), "text", fields
    )
    assert {
        text: tuple(values)
        for text, *values in parsed_df.select("text", *fields).collect()
    } == cases


def test_csv_snapshot_round_trips_all_values(spark, folder):
    texts = [None, "", " a ", '"', '""', 'a"b', "a,b", "a\nb", "a\r\nb", "\r"]
    texts += ["\\", "\x00", "#x", "é", "null", "x" * 9000]
    rows = [
        (key, text, text, [None, math.inf, 0.1][key % 3])
        for key, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            write_csv_snapshot(
                frame(spark, "k int, a string, b string, x double", rows), folder
            )
        )
        == rows
    )


def test_infers_schema_of_csv_with_header(spark, tmp_path):
    (tmp_path / "table.csv").write_text('"n";"x";"word"\n1;1.5;a\n;2;b\n')
    df = read_csv(spark, str(tmp_path / "table.csv"), separator=";")
    assert df.dtypes == [("n", "int"), ("x", "double"), ("word", "string")]
    assert collect_sorted_rows(df) == [(None, 2, "b"), (1, 1.5, "a")]


def test_imports_raw_files_as_catalog_tables(spark, tmp_path):
    census_row_template = '"low, very",n,40,0,7,o,m,e,,{age}'
    files = {
        "telemetry": telemetry_line(1, 1),
        "wine_lines": "a;b\n\n1;2\n",
        "census": "\n".join(
            [
                ",".join(reversed(schemas.CENSUS_FIELDS)),
                *[census_row_template.format(age=age) for age in (9, 3)],
            ]
        ),
    }
    catalog = DataFolder(spark, str(tmp_path / "tables"))
    for name, text in files.items():
        (tmp_path / name).write_text(text)
        catalog.import_files(name, str(tmp_path / name))

    assert collect_sorted_rows(catalog.table("telemetry")) == [telemetry_row(1, 1)]
    assert collect_sorted_rows(catalog.table("wine_lines")) == [
        (1, "a;b"),
        (2, ""),
        (3, "1;2"),
    ]
    census_rows = collect_sorted_rows(
        catalog.table("census"),
        "row_id",
        "age",
        "workclass",
        "capital_gain",
        "income_bracket",
    )
    assert census_rows == [
        (1, 9, None, 7.0, "low, very"),
        (2, 3, None, 7.0, "low, very"),
    ]
    with pytest.raises(FileExistsError):
        catalog.import_files("census", str(tmp_path / "census"))


def test_skips_headers_and_rejects_malformed_lines(spark):
    lines_df = frame(
        spark,
        schemas.LINES_SCHEMA,
        enumerate(['"x"|"n"', '"1.5"|2', "x|n", "1,5|2", "1|-2", "|2", "1|2|", " 1|2"]),
    )
    valid_df, rejects_df = parse_delimited(lines_df, {"x": "double", "n": "int"}, "|")
    assert collect_sorted_rows(valid_df) == [(1, 1.5, 2)]
    reject_reasons = dict(collect_sorted_rows(rejects_df, "line_id", "reason"))
    assert reject_reasons == {
        3: "bad_value",
        4: "bad_value",
        5: "bad_value",
        6: "field_count",
        7: "bad_value",
    }


def test_infers_column_roles_from_all_values(spark):
    lines_df = frame(
        spark,
        schemas.LINES_SCHEMA,
        enumerate(["a;b;c;d;y", "1;1;1;;1", "a;b;c;d;y", '-2;"2.5";two;;', "x;x"]),
    )
    assert collect_sorted_rows(infer_column_roles(lines_df, "y")) == [
        (0, "a", "integer", 0, "numeric"),
        (1, "b", "double", 0, "numeric"),
        (2, "c", "string", 0, "categorical"),
        (3, "d", "string", 2, "categorical"),
        (4, "y", "integer", 1, "target"),
    ]
    assert infer_column_roles(lines_df.filter("line_id = 0"), "y").count() == 5
    assert infer_column_roles(lines_df.limit(0), "y").isEmpty()
