"""Edge-case tests for column expressions."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from syncgauge.catalog import normalize_prefix
from syncgauge.functions import exposition, labels, numbers, text, times
from syncgauge.functions.documents import (
    extract_json_paths,
    extract_json_shape,
    is_valid_json,
    parse_json_document,
    extract_json_paths_with_fallback,
)
from syncgauge.functions.outputs import sync_totals
from tests.tables import at, evaluate_expression, stats


@pytest.mark.parametrize(
    ("configured", "used"),
    [
        (" My-App_ ", "my_app"),
        ("__", "elt"),
        ("", "elt"),
        ("-_a--b-", "a__b"),
        ("x9", "x9"),
    ],
)
def test_prefix_is_normalized(configured, used):
    assert normalize_prefix(configured) == used


@pytest.mark.parametrize("configured", ["9x", "_9x", "a.b", "a b", "_ a", "é", "a\n_"])
def test_invalid_prefix_is_rejected(configured):
    with pytest.raises(ValueError, match="metric prefix"):
        normalize_prefix(configured)


def test_normalizers_handle_null_and_empty_strings(spark):
    normalized = F.array(
        text.display_name("x"),
        text.normalize_status("x"),
        labels.normalize_label_value("x"),
    )
    assert evaluate_expression(spark, "string", [None, "", " A"], normalized) == [
        ["unknown", "unknown", "unknown"],
        ["unknown", "", ""],
        [" A", " a", " A"],
    ]


def test_label_values_are_truncated_by_code_point(spark):
    assert evaluate_expression(
        spark, "string", ["😀" * 250], labels.normalize_label_value("x")
    ) == ["😀" * 200]


def test_label_key_canonicalizes_label_json(spark):
    label_jsons = [
        '{"b": "\\u00e9\\n", "a":"null"}',
        '{ "a" : "null","b":"é\\u000a"}',
        "{ }",
    ]
    key = '{"a":"null","b":"é\\n"}'
    assert evaluate_expression(spark, "string", label_jsons, labels.label_key("x")) == [
        key,
        key,
        "{}",
    ]


def test_gauge_value_falls_back_to_default(spark):
    assert evaluate_expression(
        spark, "string", [None, "x", "1.5"], numbers.to_gauge_value("x", 7)
    ) == [7, 7, 1.5]


def test_durations_preserve_microseconds_across_dst_transition(spark):
    end_times = [at("03-10 02:30:00.000001"), at("03-10 00:59"), None]
    duration = times.duration_seconds(times.timestamp_literal(at("03-10 01:00")), "x")
    assert evaluate_expression(spark, "timestamp_ntz", end_times, duration) == [
        5400.000001,
        0,
        0,
    ]


def test_floor_and_ceil_time_round_to_interval(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    timestamps = [at("03-10 02:00"), at("03-10 02:00:00.000001"), before_epoch]
    rounded = F.array(
        times.floor_time("x", times.HOUR), times.ceil_time("x", times.HOUR)
    )
    assert evaluate_expression(spark, "timestamp_ntz", timestamps, rounded) == [
        [at("03-10 02:00"), at("03-10 02:00")],
        [at("03-10 02:00"), at("03-10 03:00")],
        [datetime(1969, 12, 31, 23), datetime(1970, 1, 1)],
    ]


def test_check_aligned_converts_to_utc_and_rejects_misaligned_times():
    tz_aware = at("01-31 02:00").replace(tzinfo=timezone(timedelta(hours=2)))
    assert times.check_aligned(tz_aware, times.DAY) == at("01-31")
    with pytest.raises(ValueError):
        times.check_aligned(at("01-31 00:30"), times.HOUR)


def test_json_validation_requires_single_well_formed_value(spark):
    valid = ["null", " {} ", "[]", '"a"', "-1.5e3"]
    # Synthetic malformed inputs.
    invalid = [
        None,
        "",
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        "{'a':1}",
        "[1,]",
        "NaN",
        "01",
        '{"a":',
    ]
    invalid += ['1,"a":2', '1],"a":[2', '"\\q"', '"\n"']
    invalid += ['{"' + "n" * 60_000 + '\\q":1}', "[" * 1200]
    for predicate in (parse_json_document("x").isNotNull(), is_valid_json("x")):
        results = evaluate_expression(spark, "string", valid + invalid, predicate)
        assert results == [True] * len(valid) + [False] * len(invalid)


def test_extracts_volumes_and_paths_from_json_exceeding_fast_parser_limits(spark):
    long_key = "n" * 60_000
    extra_fields = {
        ("$.x" + "[]" * 1200, "number"): '"x":' + "[" * 1200 + "1" + "]" * 1200,
        (f"$.{long_key}.é", "null"): f'"{long_key}" : {{"\\u00e9": null}}',
        ("$.x[]", "string"): '"x":[{},' + "9" * 1200 + ',"]"]',
        ("$.sync", "boolean"): '"sync":false',
    }
    base_output = stats(1, '"2"', 3.5, "null")
    outputs = ["{" + field + "," + base_output[1:] for field in extra_fields.values()]
    totals = evaluate_expression(
        spark, "string", outputs, sync_totals("x", strict=True)
    )
    assert list(map(tuple, totals)) == [(1, 2, 3.5, 0)] * len(outputs)

    shapes = evaluate_expression(
        spark, "string", [base_output, *outputs], extract_json_shape("x")
    )
    base_paths, *path_sets = map(
        set,
        evaluate_expression(
            spark, "string", shapes, extract_json_paths_with_fallback("x")
        ),
    )
    assert all(
        base_paths | {extra_path} <= paths
        for extra_path, paths in zip(extra_fields, path_sets)
    )
    assert [len(paths - base_paths) for paths in path_sets] == [1201, 2, 4, 1]


def test_duplicate_json_key_uses_last_value_and_overflow_is_infinite(spark):
    outputs = [stats('1,"recordsCommitted":2'), stats("1e400", '"1e400"')]
    totals = evaluate_expression(
        spark, "string", outputs, sync_totals("x", strict=True)
    )
    assert list(map(tuple, totals)) == [(2, 0, 0, 0), (math.inf, math.inf, 0, 0)]


def test_expression_is_cached_by_arguments_and_reusable_across_dataframes(spark):
    assert sync_totals("x", strict=False) is sync_totals("x", strict=False)
    assert sync_totals("x", strict=False) is not sync_totals("x", strict=True)
    for committed in (1, 2):
        [totals] = evaluate_expression(
            spark, "string", [stats(committed)], sync_totals("x", strict=False)
        )
        assert totals.records_committed == committed


def test_json_paths_match_recursive_traversal(spark):
    rng = random.Random(5)
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def generate_document(depth):
        if depth == 0 or rng.random() < 0.3:
            return rng.choice(
                [None, True, 0, -2.5e-9, 10**30, "7", '"[{\\', 'a":1', ""]
            )
        keys = rng.sample(
            ["a", "A", "a.b", "", 'q"', "é", "[]", "9", "\\"], rng.randrange(4)
        )
        fields = {key: generate_document(depth - 1) for key in keys}
        return fields if rng.random() < 0.6 else list(fields.values())

    def walk(path, value):
        yield path, json_types.get(type(value), "number")
        if isinstance(value, dict):
            for key, child in value.items():
                yield from walk(f"{path}.{key}", child)
        elif isinstance(value, list):
            for element in value:
                yield from walk(f"{path}[]", element)

    documents = [generate_document(5) for _ in range(200)] + [
        json.loads("[" * 150 + "1" + "]" * 150)
    ]
    json_strings = [
        json.dumps(value, indent=rng.choice([None, 1])) for value in documents
    ]
    expected = [sorted(set(walk("$", value))) for value in documents]
    shapes = evaluate_expression(spark, "string", json_strings, extract_json_shape("x"))
    assert len(set(shapes)) < len(set(json_strings))
    for inputs in (json_strings, shapes):
        actual = evaluate_expression(spark, "string", inputs, extract_json_paths("x"))
        assert [sorted(map(tuple, paths)) for paths in actual] == expected


def test_missing_volumes_default_to_zero_in_strict_mode(spark):
    outputs = [
        stats(90, '"1e2"', 12345678901, "null"),
        None,
        "[]",
        '{"sync":"skipped"}',
    ]
    totals = evaluate_expression(
        spark, "string", outputs, sync_totals("x", strict=True)
    )
    assert list(map(tuple, totals)) == [(90, 100, 12345678901, 0)] + [(0, 0, 0, 0)] * 3


# Synthetic malformed outputs.
@pytest.mark.parametrize(
    ("output", "fault"),
    [
        (stats('"secret"'), "recordsCommitted"),
        (stats(0, "true"), "recordsEmitted"),
        (stats(0, 0, '"1d"'), "bytesCommitted"),
        ('{"secret', "malformed_json"),
        ("", "malformed_json"),
    ],
)
def test_malformed_volumes_raise_only_in_strict_mode(spark, output, fault):
    assert tuple(
        *evaluate_expression(spark, "string", [output], sync_totals("x", False))
    ) == (0, 0, 0, 0)
    with pytest.raises(SparkRuntimeException, match=fault) as exc_info:
        evaluate_expression(spark, "string", [output], sync_totals("x", strict=True))
    assert "secret" not in str(exc_info.value)


def test_sample_labels_round_trip(spark):
    values = [
        "",
        "\\n",
        "\n",
        '\\"',
        '",b="c"} 1',
        "\\\\",
        "é😀 #\r\t",
        'a\\"\n' * 20_000,
    ]
    series = exposition.format_series(
        F.lit("m"), F.create_map(F.lit("z"), "x", F.lit("a"), "x")
    )
    line = F.concat(series, F.lit(" 1"))
    parsed = F.when(
        exposition.is_sample_line(line), exposition.parse_sample_labels(line)
    )
    assert [
        list(map(tuple, pairs))
        for pairs in evaluate_expression(spark, "string", values, parsed)
    ] == [[("a", value), ("z", value)] for value in values]


def test_sample_values_round_trip(spark):
    values = [
        0.1 + 0.2,
        1e7,
        -5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
    ]
    line = F.concat(F.lit("m "), exposition.format_value("x"))
    parsed = F.when(
        exposition.is_sample_line(line), exposition.parse_sample_value(line)
    )
    assert repr(evaluate_expression(spark, "double", values, parsed)) == repr(values)
