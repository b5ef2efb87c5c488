"""Edge-case tests for column expressions."""

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pointcount import functions as fn
from pointcount.runtime.session import create_literal_df
from tests.comparing import collect_rows


@pytest.fixture
def check(spark):
    """Assert that an expression over a column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression(expression, data_type: str, cases: dict) -> None:
        input_df = create_literal_df(
            spark, [(value,) for value in cases], f"x {data_type}"
        )
        # Shuffle so the optimizer cannot fold the expression and the generated code is tested.
        shuffled_df = input_df.withColumn(
            "i", F.monotonically_increasing_id()
        ).repartition(2)
        actual = sorted(collect_rows(shuffled_df.select("i", expression)))
        assert [value for _, value in actual] == list(cases.values())

    return assert_expression


def test_strip_matches_python_for_unicode_whitespace(check):
    pad_chars = [
        chr(code) for code in [*range(1, 0x100), 0x1680, 0x180E, *range(0x2000, 0x2070)]
    ]
    strings = [f"{pad} é{pad}b\t{pad}" for pad in [*pad_chars, "\u3000", "\ufeff"]] + [
        "",
        " \t",
    ]
    check(
        fn.strip("x"), "string", {text: text.strip() for text in strings} | {None: None}
    )


def test_parse_flag_accepts_booleans_and_zero_or_one(check):
    cases = {"TRUE": True, "false": False, "1": True, "0.0": False, None: None}
    check(fn.parse_flag("x"), "string", cases)
    check(fn.parse_flag("x"), "double", {1.0: True, 0.0: False, math.nan: None})


@pytest.mark.parametrize("text", ["yes", "2", " true"])
def test_parse_flag_raises_on_invalid_values(check, text):
    with pytest.raises(PySparkException, match="Not a flag"):
        check(fn.parse_flag("x"), "string", {text: None})


def test_range_checks_include_bounds_and_do_not_flag_missing_values(check):
    cases = {
        -20.0: False,
        120.0: False,
        -20.1: True,
        math.inf: True,
        math.nan: False,
        None: None,
    }
    check(fn.out_of_range("x", -20, 120), "double", cases)
    check(
        fn.within_range("x", 0, 1),
        "double",
        {0.0: 0.0, 1.0: 1.0, 1.1: None, math.nan: None},
    )


def test_right_closed_bins_include_their_upper_edge(check):
    cases = {
        10.0: None,
        10.5: 10,
        13.0: 10,
        math.nextafter(13, 14): 13,
        16.0: 13,
        16.5: None,
    }
    check(
        fn.bin_right_closed("x", [10, 13, 16])["bin_lo"],
        "double",
        cases | {math.nan: None},
    )


def test_left_closed_bins_include_their_lower_edge(check):
    cases = {-0.5: -5.0, 0.0: 0.0, 4.9: 0.0, 100.0: 100.0, 5 * 2.0**70: 5 * 2.0**70}
    check(
        fn.bin_left_closed("x", 5), "double", cases | {math.nan: None, -math.inf: None}
    )
    check(fn.bin_left_closed("x", 2, origin=0.5), "double", {0.4: -1.5, 2.5: 2.5})


def test_binning_rejects_zero_width_bins(spark):
    with pytest.raises(ValueError):
        fn.bin_right_closed("x", [3, 3])
    with pytest.raises(ValueError):
        fn.bin_left_closed("x", 0)


def test_category_position(check):
    check(
        fn.category_position("x", ["b", "a"]),
        "string",
        {"a": 2, "b": 1, "B": None, None: None},
    )
    check(
        fn.category_position("x", ["b", "a"], unlisted_last=True),
        "string",
        {"a": 2, "c": 3},
    )


def test_group_label(check):
    check(
        fn.group_label(F.lit("OAKS"), "x"),
        "string",
        {"Forest": "OAKS (F)", "": "OAKS ()"},
    )
