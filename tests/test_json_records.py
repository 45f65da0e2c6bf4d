"""Tests for validating and parsing individual JSON records. The malformed inputs are synthetic."""

from __future__ import annotations

import pytest

from playmart.model import STAGING_EVENTS
from playmart.sources.json_records import conform_to_schema, build_path_mapping
from playmart.spec import Field, Table, fields
from tests.support import LOG_PATHS, create_input_df, lines, collect_sorted_rows

READINGS = Table(
    "readings", (Field("tag", width=4), *fields(small="int", big="bigint"))
)


def loaded(spark, json_texts, columns, table=READINGS, paths=None) -> dict[str, tuple]:
    conformed = conform_to_schema(
        create_input_df(spark, "log_lines", lines(list(json_texts))),
        build_path_mapping(table, paths),
    )
    return {
        text: tuple(values)
        for text, *values in collect_sorted_rows(
            conformed.select("json_text", *columns)
        )
    }


def test_accepts_only_a_single_well_formed_object(spark):
    texts_by_verdict = {
        "accepted": ["{}", ' {\n"tag": "a"\n}\r', '{"other": [{"small": "word"}]}'],
        "blank": ["", " \t\r\n"],
        "malformed": [
            *(
                "null",
                "7",
                '"text"',
                "[]",
                "[{}]",
                '{"tag":',
                "{} x",
                "{}{}",
                "{},{}",
                "{},",
            ),
            *(
                "{'tag': 'a'}",
                "{tag: 1}",
                '{"small": 01}',
                '{"small": NaN}',
                '{"small": 1,}',
            ),
            *('{"tag": "a\nb"}', '{"other": "\\q"}', "{} // note", " ", "{}]}"),
        ],
    }
    expected = {
        text: (verdict,)
        for verdict, examples in texts_by_verdict.items()
        for text in examples
    }
    assert loaded(spark, expected, ["verdict"]) == expected


def test_rejects_injected_end_of_record_sentinel(spark):
    injected_line = '{"tag": "a"},{"playmart:end-of-record":"1"}'
    assert set(
        loaded(spark, [injected_line, injected_line + "]}"], ["verdict"]).values()
    ) == {("malformed",)}


def test_oversized_numbers_are_rejected_only_in_mapped_numeric_columns(spark):
    long_number = "9" * 1200
    expected = {
        f'{{"other": [{long_number}, -0.{long_number}e5], "tag": "{long_number}", "big": 7}}': (
            "accepted",
            "9999",
            7,
        ),
        f'{{"big": 7.{"0" * 1200}}}': ("accepted", None, 7),
        '{"big": "0e10000"}': ("accepted", None, 0),
        '{"big": "1e-999999999"}': ("bad_value", None, None),
        f'{{"big": {long_number}}}': ("bad_value", None, None),
        f'{{"other": 0{long_number}}}': ("malformed", None, None),
    }
    assert loaded(spark, expected, ["verdict", "tag", "big"]) == expected


def test_bad_columns_are_listed_in_alphabetical_order(spark):
    expected = {
        '{"small": "39", "big": 2e2}': ("accepted", None),
        '{"small": " ", "big": null}': ("accepted", None),
        '{"small": 3000000000}': ("bad_value", "small"),
        '{"small": true, "big": [1]}': ("bad_value", "big,small"),
    }
    assert loaded(spark, expected, ["verdict", "bad_columns"]) == expected


def test_unquoted_numbers_are_parsed_beyond_double_precision(spark):
    expected = {
        '{"tag": "1 2", "big": 9007199254740993.0}': ("accepted", "1 2", 2**53 + 1),
        '{"big": 2.82879384806159E17}': ("accepted", None, 282_879_384_806_159_000),
        '{"big": 1.00000000000000000001}': ("bad_value", None, None),
        '{"big": 1e-400}': ("bad_value", None, None),
    }
    assert loaded(spark, expected, ["verdict", "tag", "big"]) == expected


def test_keys_are_case_sensitive_and_decoded(spark):
    expected = {
        '{"n": 1, "N": 2, "t\\u0061g": "\\u00e9\\u00e9\\u00e9", "TAG": "x"}': (
            "éé",
            1,
            2,
        )
    }
    assert (
        loaded(spark, expected, READINGS.columns, paths=["$.tag", "$.n", "$['N']"])
        == expected
    )


def test_json_paths_extract_from_nested_objects_and_arrays(spark):
    expected = {
        '{"tags": ["a", "second"], "in": {"n": "7"}, "in.n": 8}': ("seco", 7, 8),
        '{"tags": {"1": "x"}, "in": "{\\"n\\": 7}"}': (None, None, None),
        '{"tags": ["a", " "], "in": [{"n": 7}]}': (None, None, None),
    }
    paths = ["$['tags'][1]", "$.in.n", "$['in.n']"]
    assert loaded(spark, expected, READINGS.columns, paths=paths) == expected


@pytest.mark.parametrize(
    "paths", [LOG_PATHS[1:], [*LOG_PATHS[1:], "$..a"], [*LOG_PATHS[1:], "a"]]
)
def test_rejects_invalid_json_path_list(paths):
    with pytest.raises(ValueError):
        build_path_mapping(STAGING_EVENTS, paths)
