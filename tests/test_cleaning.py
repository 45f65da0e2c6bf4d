"""Test load-time cleaning against plain Python. The malformed numbers are synthetic."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import Column, SparkSession

from playmart.functions.cleaning import (
    truncate_to_bytes,
    null_if_blank,
    null_if_empty,
    parse_double,
    parse_epoch_ms,
    parse_bigint,
)
from tests.support import collect_sorted_rows, settings, create_df

NON_NUMERIC_STRINGS = [
    "abc",
    "1,000",
    "1 2",
    "0x10",
    "1d",
    "1f",
    "NaN",
    "Infinity",
    "-",
    ".",
    "1e",
    "٣",
]


def evaluate_cleaning_expr(spark: SparkSession, expr: Column, texts) -> dict:
    df = create_df(spark, "text string", ([text] for text in texts))
    return dict(collect_sorted_rows(df.select("text", expr)))


@pytest.mark.parametrize("width", [1, 2, 4, 10])
def test_truncate_to_bytes_keeps_longest_valid_utf8_prefix(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("a é€😀́\n", k=rng.randrange(9))) for _ in range(300)]
    expected = {text: text.encode()[:width].decode(errors="ignore") for text in texts}
    assert evaluate_cleaning_expr(
        spark, truncate_to_bytes("text", width), [*texts, None]
    ) == {**expected, None: None}


def test_null_if_blank_treats_only_ascii_whitespace_as_blank(spark):
    blank = ["", " ", "\t\n\v\f\r", None]
    non_blank = [" a ", " ", "　", "\x01", "\na"]
    expected = dict.fromkeys(blank) | {text: text for text in non_blank}
    assert evaluate_cleaning_expr(spark, null_if_blank("text"), expected) == expected


def test_null_if_empty_replaces_only_empty_strings(spark):
    expected = {"": None, " ": " ", "a": "a"}
    assert evaluate_cleaning_expr(spark, null_if_empty("text"), expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_bigint_returns_exact_value_or_null(spark, ansi):
    valid_cases = {
        "39": 39,
        "-0.0": 0,
        "0e99": 0,
        "007": 7,
        " +200.0\t": 200,
        "2e2": 200,
        "1500e-2": 15,
        "1.540919166796E12": 1_540_919_166_796,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808E18": -(2**63),
    }
    invalid_inputs = [
        "1.5",
        "0.1",
        "0.5",
        "9.99",
        "1e-400",
        "1." + "0" * 40 + "1",
        str(2**63),
        "1e19",
    ]
    expected = valid_cases | dict.fromkeys(
        [*invalid_inputs, *NON_NUMERIC_STRINGS, "1e99999999999", None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_cleaning_expr(spark, parse_bigint("text"), expected) == expected


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    expected = {"200.5": 200.5, "-1e-3": -0.001, ".5": 0.5, "7": 7.0}
    expected |= dict.fromkeys([*NON_NUMERIC_STRINGS, "1e999", None])
    assert evaluate_cleaning_expr(spark, parse_double("text"), expected) == expected


def test_parse_epoch_ms_returns_utc_regardless_of_session_timezone(unusual_spark):
    expected = {
        "1546128600123": datetime(2018, 12, 30, 0, 10, 0, 123_000),
        "1710037800000": datetime(2024, 3, 10, 2, 30),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "253402300800000": None,
        "9223372036854775807": None,
        "1.5": None,
    }
    assert (
        evaluate_cleaning_expr(unusual_spark, parse_epoch_ms("text"), expected)
        == expected
    )
