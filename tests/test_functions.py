import json
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions import strict_json
from fleetgauge.functions.alerts import group_key, parse_severity_code, severity_label
from fleetgauge.functions.numbers import parse_digits, parse_number, round_half_away
from fleetgauge.functions.slopes import least_squares_slope, theil_sen_slope
from fleetgauge.functions.times import (
    epoch_seconds_to_day,
    epoch_seconds,
    epoch_day_to_timestamp,
    parse_time,
    utc_text,
)
from tests.awkward_fleet import NUMERIC_EDGE_CASES
from tests.builders import make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each input and returns the results in input order."""

    def apply(column_fn, inputs, input_type="string") -> list:
        df = make_df(spark, f"place int, input {input_type}", list(enumerate(inputs)))
        return [
            result
            for _, result in sorted(
                df.select("place", column_fn(F.col("input"))).collect()
            )
        ]

    return apply


@pytest.fixture
def check(evaluate):
    def assert_results(column_fn, expected: dict, input_type="string") -> None:
        assert (
            dict(zip(expected, evaluate(column_fn, expected, input_type))) == expected
        )

    return assert_results


def test_parse_number_accepts_only_plain_finite_decimals(check):
    valid_cases = {
        "7": 7.0,
        "-0.5": -0.5,
        "1E+2": 100.0,
        "1e-999": 0.0,
        "18446744073709551615": 2.0**64,
    }
    near_overflow = {"1" + "0" * 305: 1e305, "1" + "0" * 310: None}
    check(parse_number, valid_cases | near_overflow | dict.fromkeys(NUMERIC_EDGE_CASES))


def test_parse_digits_rejects_overflow_and_non_digits(check):
    invalid_cases = dict.fromkeys(
        ["2147483648", "-1", "+1", " 1", "1.0", "", "٣", None]
    )
    check(
        lambda text: parse_digits(text, "int"),
        {"007": 7, "2147483647": 2**31 - 1, **invalid_cases},
    )


def test_rounds_half_away_from_zero(check):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        1.0049999999: 1.01,
        1.004999: 1.0,
        1e19: 1e19,
        None: None,
    }
    check(lambda value: round_half_away(value, 2), expected, "double")


def test_time_functions_use_utc_during_session_time_zone_dst_gap(check):
    dst_gap_clock = parse_time("2025-03-09 02:30")
    check(
        utc_text,
        {dst_gap_clock: "2025-03-09 02:30:00", -1: "1969-12-31 23:59:59"},
        "bigint",
    )
    expected_days = {dst_gap_clock: datetime(2025, 3, 9), -1: datetime(1969, 12, 31)}
    check(
        lambda clock: epoch_day_to_timestamp(epoch_seconds_to_day(clock)),
        expected_days,
        "bigint",
    )
    expected_seconds = {
        datetime(2025, 3, 9, 2, 30, 0, 999_999): dst_gap_clock,
        datetime(1969, 12, 31, 23, 59, 59, 5): -1,
    }
    check(epoch_seconds, expected_seconds, "timestamp_ntz")


def test_group_key_masks_instance_ids_and_versions(check):
    masked = {
        'Helper "sync_14fa09" (Sync_14FA09) stopped': 'Helper "sync_*" (Sync_*) stopped',
        "job_12345 job_1234567890": "job_* job_*",
        "job_abcde_abcde": "job_abcde_*",
        "Updater40.0.1202.3 on 10.0.0.7": "Updater* on *",
        "3.1.0.7.2": "*.2",
        "３.１.４": "*",
    }
    unchanged = [
        "job_1a2b",
        "job_123456789ab",
        "job_abcdeé",
        "1.5GB",
        " Disk is LOW (over 80%) ",
        "",
    ]
    check(group_key, masked | dict(zip(unchanged, unchanged)))


def test_custom_masks_override_defaults(check):
    check(
        lambda name: group_key(name, [(r"Rack \d+", "Rack N")]),
        {"Rack 12 job_abcde": "Rack N job_abcde"},
    )


def test_severity_labels(check):
    expected = {
        None: "Not classified",
        "1": "Information",
        "5": "Disaster",
        "6": "Unknown",
        "05": "Unknown",
    }
    check(lambda text: severity_label(parse_severity_code(text)), expected)


def test_slopes(evaluate):
    flat = [(0, 94.996), (1, 94.996), (5, 94.996)]
    spiked = list(enumerate([1.0, 2.0, 9e11, 4.0, 5.0]))
    series = [[], [(3, 5.0)], flat, spiked]
    points_type = "array<struct<x: int, y: double>>"
    assert evaluate(lambda _: least_squares_slope("input"), series, points_type) == [
        None,
        None,
        0.0,
        1.0,
    ]
    assert evaluate(lambda _: theil_sen_slope("input"), series, points_type) == [
        None,
        None,
        0.0,
        1.0,
    ]


def _parse_strict_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def _generate_fuzzed_json(count: int) -> list[str]:
    """Generate synthetic JSON documents, most of them corrupted by a few random mutations."""
    rng = Random(7)
    seeds = [
        '{"a": "x{y}", "b": [1, {"a": 2}], "a": "l\\"a\\\\"}',
        ' {"a": 1.5e3} ',
        '[{"a": "~é"}, {}]',
        '"a"',
        "{}",
    ]
    fragments = [
        *"{}[]\",:\\' \n\t",
        '"end"',
        "null",
        "NaN",
        '"a"',
        '{"a": "z"}',
        "01",
        "x",
    ]
    texts = []
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randrange(4)):
            position = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randrange(2) :]
            )
        texts.append(text)
    return texts


def test_strict_parsing_matches_stdlib_json(evaluate):
    def extract_member_a(text):
        members = strict_json.members(strict_json.parse(text), ["a"])
        return F.struct(members.isNotNull(), strict_json.as_string(members["a"]))

    texts = _generate_fuzzed_json(5_000)
    for text, actual in zip(texts, evaluate(extract_member_a, texts)):
        document = _parse_strict_json(text)
        is_object = isinstance(document, dict)
        expected = (
            document["a"] if is_object and isinstance(document.get("a"), str) else None
        )
        assert tuple(actual) == (is_object, expected), text


def test_extract_first_object_matches_brute_force_search(evaluate):
    def get_brace_depth(text: str, position: int) -> int | None:
        """Return the brace nesting depth just before `position`, or None inside a quoted string."""
        depth, chars = 0, iter(text[:position])
        for char in chars:
            depth += (char == "{") - (char == "}")
            while char == '"' and (quoted_char := next(chars, None)) != '"':
                if quoted_char is None or (
                    quoted_char == "\\" and next(chars, None) is None
                ):
                    return None
        return depth

    def find_first_object(text: str):
        starts = [
            position
            for position, char in enumerate(text)
            if char == "{" and get_brace_depth(text, position) == 0
        ]
        substrings = (
            text[start:end] for start in starts for end in range(start, len(text) + 1)
        )
        return next(
            (
                document
                for document in map(_parse_strict_json, substrings)
                if document is not None
            ),
            None,
        )

    texts = _generate_fuzzed_json(2_000)
    extracted = evaluate(
        lambda text: strict_json.to_plain_text(strict_json.extract_first_object(text)),
        texts,
    )
    for text, document in zip(texts, extracted):
        assert (document and json.loads(document)) == find_first_object(text), text


def test_extract_first_object_does_not_truncate_long_input(evaluate):
    long_value = 'x\\"{' * 200_000
    text = "{no} " * 2_000 + json.dumps({"a": long_value})
    [extracted] = evaluate(
        lambda reply: strict_json.to_plain_text(
            strict_json.extract_first_object(reply)
        ),
        [text],
    )
    assert json.loads(extracted) == {"a": long_value}
