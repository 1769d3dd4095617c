"""Tests for column functions. The malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from wildclime.functions.json_text import array_elements, object_members, parse_strict
from wildclime.functions.labels import encode_label, region_key
from wildclime.functions.layout import format_fixed_point, pad_right
from wildclime.functions.parsing import (
    local_date,
    parse_decimal,
    parse_integer,
    parse_year,
)
from wildclime.functions.text import first_item, is_named, match_key, strip
from wildclime.vocabulary import TRENDS


@pytest.fixture
def check(frame):
    def assert_outputs(function, expected, sql_type="string"):
        input_df = frame(f"value {sql_type}", [(value,) for value in expected])
        assert (
            dict(input_df.select("value", function(F.col("value"))).collect())
            == expected
        )

    return assert_outputs


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(strip, {" \t a \n b \n": "a \n b", " \n": "", "​a": "​a", None: None})


def test_strip_is_fast_on_long_internal_whitespace(check):
    text = "a" + " " * 200_000 + "b"
    check(strip, {text: text})


def test_text_helpers(check):
    check(is_named, {"a": True, " ": True, "": False, None: False})
    check(first_item, {"Global, Europe": "Global", "a,b": "a,b", ", x": ""})
    check(match_key, {"Pan-Africa Été": "pan-africaété"})


def test_parse_year_requires_four_ascii_digits(check):
    check(
        parse_year,
        {" 1990\n": 1990, "0042": 42, "1990*": None, "990": None, "１９９０": None},
    )


def test_parse_decimal_accepts_only_finite_decimal_literals(check):
    valid = {"+0.3": 0.3, "4.50e-01": 0.45, ".5": 0.5, "-2.": -2.0, " 1": 1.0}
    invalid = ["NaN", "Infinity", "1e999", "0,45", "1d", "0x10", ".", "", None]
    check(parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_64_bit_integers(check):
    check(
        parse_integer,
        {" +7 ": 7, str(-(2**63)): -(2**63), str(2**63): None, "7.0": None},
    )


def test_local_date_ignores_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "America/Lima"})
    invalid = [
        "2021-02-29T07:00",
        "02/01/2020 07:00",
        "2020-1-2",
        " 2020-01-02",
        "0000-01-01",
    ]
    check(
        local_date,
        {"2020-01-02T07:00:00+10:00": date(2020, 1, 2)} | dict.fromkeys(invalid),
    )


def test_parse_strict_requires_a_single_complete_json_value(check):
    invalid = [
        "[1",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]}",
        "['1']",
        "[NaN]",
        "[1,]",
        "{}",
        "",
        None,
    ]
    invalid += [
        '[1]],"x":[1',
        '[1]],"x":[[1]',
        '[1]]},"x":{"y":[',
        '[2]]},"members":{"x":[[1]',
    ]
    check(
        lambda text: parse_strict(text, "array<int>"),
        {" [1]\n": [1]} | dict.fromkeys(invalid),
    )


def test_json_type_mismatch_does_not_affect_sibling_values(check):
    check(
        lambda text: array_elements(text, "array<int>"),
        {"[[1], []]": [[1], []], '[[1], "[1]", 3]': [[1], None, None], "{}": None},
    )
    check(
        lambda text: object_members(text, "struct<x: int>"),
        {
            '{"b": {"x": 1}, "a": {}, "b": null}': [
                ("b", (1,)),
                ("a", (None,)),
                ("b", None),
            ],
            '{"b": {"x": "1"}, "b": {"x": 2}}': [("b", (None,)), ("b", (2,))],
            '{"a": {"x": 1, "x": 2}, "b": 3}': [("a", (2,)), ("b", (None,))],
            "[{}]": None,
        },
    )


def test_region_key_uses_first_matching_region(check):
    expected = {
        "Global": 0,
        "Europe and Africa": 1,
        "EUROPE": 2,
        "Gulf of America": 3,
        None: 0,
    }
    check(region_key, expected)


def test_unknown_labels_are_encoded_as_zero(check):
    check(
        lambda label: encode_label(label, TRENDS),
        {"Decreasing": 2, "decreasing": 0, None: 0},
    )


def test_format_fixed_point_rounds_half_away_from_zero_without_negative_zero(check):
    expected = {
        0.25: "0.3",
        -0.35: "-0.4",
        0.2499999999996: "0.3",
        -0.04: "0.0",
        None: None,
    }
    check(
        lambda value: format_fixed_point(value, 1),
        expected | {1e30: f"{10**30}.0"},
        "double",
    )


def test_pad_right_counts_code_points_and_never_truncates(check):
    check(
        lambda text: pad_right(text, 3), {"𝓠": "𝓠  ", "longer": "longer", None: "   "}
    )
