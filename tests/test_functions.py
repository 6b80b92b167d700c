"""Tests for column expressions. The malformed inputs here are synthetic."""

import itertools
import math
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, size

from farehouse.functions import csv, keys, labels, numbers, parsing, times
from farehouse.runtime import literal_table


def evaluate(spark, data_type, values, expression):
    return (
        literal_table(spark, {"x": data_type}, [(value,) for value in values])
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def assert_evaluates_to(spark, data_type, cases, expression):
    assert (
        dict(zip(cases, evaluate(spark, data_type, cases, expression), strict=True))
        == cases
    )


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_parse_double_is_strict(spark):
    valid = {
        "1": 1.0,
        ".50": 0.5,
        "1.": 1.0,
        " -7.4E+01 ": -74.0,
        "+3": 3.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "1e",
        "1d",
        "1f",
        "0x10",
        "1,5",
        "$1",
        "\t1",
        "1\n",
        "١",
        "Infinity",
        "NaN",
        "1e999",
        None,
    ]
    assert_evaluates_to(
        spark, "string", valid | dict.fromkeys(invalid), parsing.parse_double("x")
    )


def test_parse_formatted_number_rejects_ambiguous_input(spark):
    valid = {
        "1.2000000E+01": 12.0,
        "$1,234.50": 1234.5,
        " 3.2 miles ": 3.2,
        "$-5.00": -5.0,
        "-$1,000,000": -1e6,
    }
    invalid = [
        "4,32",
        "0,500",
        "1234,567",
        "1,234e2",
        "1.2.3",
        "-$-5",
        "$ 5",
        "3 km",
        "2024-01-01",
        "nan miles",
    ]
    assert_evaluates_to(
        spark,
        "string",
        valid | dict.fromkeys(invalid),
        parsing.parse_formatted_number("x"),
    )


def test_count_fields_matches_split_fields(spark):
    lines = generate_all_strings('a,"é', 6)
    assert evaluate(spark, "string", lines, csv.count_fields("x")) == evaluate(
        spark, "string", lines, size(csv.split_fields("x"))
    )


def test_parse_int_rejects_fractions_and_32_bit_overflow(spark):
    valid = {
        "1": 1,
        "1.0": 1,
        "1e2": 100,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    assert_evaluates_to(
        spark,
        "string",
        valid | dict.fromkeys(["1.5", "2147483648", "1e999", "two"]),
        parsing.parse_int("x"),
    )


def test_parse_timestamp_rejects_invalid_values_and_time_zones(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-02-29T23:59:59.5 ": datetime(2024, 2, 29, 23, 59, 59, 500000),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
        "2024-01-01 00:00:00Z",
    ]
    assert_evaluates_to(
        spark, "string", valid | dict.fromkeys(invalid), parsing.parse_timestamp("x")
    )


@pytest.mark.parametrize("kind", ["int", "double"])
def test_cast_matches_strict_parser_on_fast_path_numbers(spark, kind):
    strings_df = literal_table(
        spark,
        {"x": "string"},
        [(text,) for text in generate_all_strings("01.-+e d;", 5)],
    )
    fast_path_df = strings_df.filter(parsing.is_fast_path_row({"x": kind}))
    cast = expr(f"string(try_cast(try_cast(x AS DOUBLE) AS {kind}))")
    assert fast_path_df.count() > 50
    assert fast_path_df.filter(
        ~cast.eqNullSafe(parsing.parse_as("x", kind).cast("string"))
    ).isEmpty()


def test_fast_path_accepts_exactly_the_dates_of_a_non_leap_year(spark):
    texts = [
        f"2023-{month:02d}-{day:02d} 00:00:00"
        for month in range(14)
        for day in range(33)
    ]
    fast_path_mask = evaluate(
        spark, "string", texts, parsing.is_fast_path_row({"x": "timestamp_ntz"})
    )
    start_ordinal = date(2023, 1, 1).toordinal()
    assert [*itertools.compress(texts, fast_path_mask)] == [
        f"{date.fromordinal(start_ordinal + day)} 00:00:00" for day in range(365)
    ]


def reference_csv_split(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_on_all_short_lines(spark):
    assert_evaluates_to(
        spark,
        "string",
        {line: reference_csv_split(line) for line in generate_all_strings('道," ', 6)},
        csv.split_fields("x"),
    )


def test_split_fields_preserves_very_long_quoted_field(spark):
    line = '1,"' + 'a,""' * 200_000 + '"'
    assert evaluate(spark, "string", [line], csv.split_fields("x")) == [
        ["1", 'a,"' * 200_000]
    ]


def test_timestamp_ntz_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 5, 120000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2023, 11, 5, 1, 30),
    ]

    def evaluate_on_timestamps(expression):
        return evaluate(spark, "timestamp_ntz", timestamps, expression)

    assert evaluate_on_timestamps(times.format_timestamp("x")) == [
        ts.isoformat() for ts in timestamps
    ]
    assert evaluate_on_timestamps(times.truncate_to_second("x")) == [
        ts.replace(microsecond=0) for ts in timestamps
    ]
    assert evaluate_on_timestamps(times.hour_start("x")) == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert evaluate_on_timestamps(
        times.calendar_parts("x", "pick")["pick_weekday"]
    ) == [ts.weekday() for ts in timestamps]
    elapsed_seconds = times.seconds_between("TIMESTAMP_NTZ '2023-07-01 00:00:00'", "x")
    assert evaluate_on_timestamps(elapsed_seconds) == [
        (ts - datetime(2023, 7, 1)).total_seconds() for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([None], 0.0),
        ([0.125, 1.0], 1.125),
        ([math.inf, 1.0], math.inf),
        ([1e307, 1e307], 2e307),
    ],
)
def test_sum_money_cancels_exactly_without_precision_loss(spark, amounts, total):
    assert evaluate(spark, "double", amounts, numbers.sum_money("x")) == [total]


def test_round_to_cents_rounds_half_away_from_zero(spark):
    cases = {
        0.125: 13,
        -0.125: -13,
        1.005: 100,
        0.004999999999999999: 0,
        math.inf: 0,
        None: 0,
    }
    assert_evaluates_to(spark, "double", cases, numbers.round_to_cents("x"))


def test_number_formatting_matches_python(spark):
    values = [0.0, -5.0, 2.675, 0.5, -0.001, 1234.5, 12345678.905, math.inf, math.nan]
    expected = ["$" + format(value, ",.2f") for value in values]
    assert evaluate(spark, "double", values, numbers.format_dollars("x")) == expected
    assert evaluate(spark, "double", [1234.5, None], numbers.format_miles("x")) == [
        "1234.50 miles",
        "nan miles",
    ]


def test_distance_band_includes_only_upper_bound(spark):
    cases = {
        0.0: None,
        -1.0: None,
        1.0: "0-1 mile",
        1.01: "1-2 miles",
        10.0: "5-10 miles",
        math.inf: "10+ miles",
        math.nan: None,
    }
    assert_evaluates_to(spark, "double", cases, labels.band_label("x"))


def test_surrogate_keys_distinguish_null_positions(spark):
    pairs_df = literal_table(
        spark, {"a": "int", "b": "int"}, itertools.product([None, 0, 1, 2], repeat=2)
    )
    surrogate_keys = (
        pairs_df.select(keys.surrogate_key("a", "b")).toArrow()[0].to_pylist()
    )
    assert len(set(surrogate_keys)) == 16
    assert all(re.fullmatch("[0-9A-F]{32}", key) for key in surrogate_keys)
