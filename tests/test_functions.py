"""Tests that compare column functions with hand-computed results and their Python equivalents."""

import itertools
import sys
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshape.functions import (
    academic,
    keys,
    lists,
    maps,
    missing,
    parsing,
    sequences,
    text,
)


def evaluate(spark, values, expression):
    """Load ``values`` into column ``x`` and return the result of ``expression`` for each row."""
    df = spark.createDataFrame(pa.table({"x": values}))
    return df.select(expression).toArrow().column(0).to_pylist()


CASES = {
    text.non_blank: {" a b\n": "a b", "\t\xa0": None, "": None},
    text.title_case: {
        "ac/dc": "Ac/Dc",
        "o'neil": "O'Neil",
        "jean-luc 2nd": "Jean-Luc 2Nd",
        "ÁNGEL ñu": "Ángel Ñu",
        "ΩΣ": "Ως",
    },
    keys.email_key: {" Ana@Mail.Example\xa0": "ana@mail.example", " ": None},
    keys.phone_key: {"(999) 60-1": "999601", "n/a": None, "٣": None},
    keys.name_words: {" O'Neil-Peña,  JOSÉ ": ["oneil", "pena", "jose"], "--": []},
    missing.null_if_missing: {"NA": None, "": None, "na": "na", " ": " "},
    parsing.parse_integer: {
        "+007": 7,
        "9223372036854775808": None,
        "1.0": None,
        "1\n": None,
        " 1": None,
    },
    parsing.parse_id: {
        "12.0": 12,
        "9007199254740993.00": 9007199254740993,
        "12.5": None,
        "12.": None,
    },
    parsing.parse_float: {
        "1e2": 100.0,
        "-0.5": -0.5,
        ".5": None,
        "1d": None,
        "NaN": None,
        "1e999": None,
    },
    parsing.whole_number: {
        12.0: 12,
        -3.0: -3,
        12.5: None,
        1e15: None,
        float("nan"): None,
    },
    parsing.parse_euros: {
        "12,50 €": Decimal("12.50"),
        "12,5 €": None,
        "12,50": None,
        "9" * 17 + ",00 €": None,
    },
    parsing.parse_time: {
        "2016-01-31 23:59:00": datetime(2016, 1, 31, 23, 59),
        "2016-01-31": None,
    },
    parsing.parse_day_first_time: {
        "01/02/2017 00:00:59": datetime(2017, 2, 1, 0, 0, 59),
        "31/02/2017 00:00:00": None,
        "01/02/2017 24:00:00": None,
    },
    academic.parse_intake: {
        "OCT-2016": date(2016, 10, 1),
        " ene-2017\n": date(2017, 1, 1),
        "TBD": None,
        "XXX-2016": None,
    },
    academic.season: {
        date(2016, 12, 1): "winter",
        date(2017, 3, 1): "spring",
        date(2017, 11, 1): "autumn",
    },
    academic.academic_year: {
        date(2016, 9, 1): "2016-2017",
        date(2016, 8, 31): "2015-2016",
    },
}


@pytest.mark.parametrize(
    ("function", "cases"), CASES.items(), ids=[function.__name__ for function in CASES]
)
@pytest.mark.parametrize("ansi", [True, False])
def test_column_function_returns_expected_values(
    spark, configure, ansi, function, cases
):
    configure("spark.sql.ansi.enabled", ansi)
    assert evaluate(spark, [*cases, None], function("x")) == [*cases.values(), None]


def test_null_if_missing_converts_nan_to_null(spark):
    assert evaluate(spark, [float("nan"), 1.5], missing.null_if_missing("x")) == [
        None,
        1.5,
    ]


def test_whitespace_matches_python_except_information_separators():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("abZÁñØжЖ'-/2🎓" + text.WHITE_SPACE), min_size=30, max_size=60))
def test_strip_and_title_case_match_python(spark, values):
    expression = F.array(text.strip("x"), text.title_case("x"))
    assert evaluate(spark, values, expression) == [
        [value.strip(), value.title()] for value in values
    ]


def test_slice_find_and_split_match_python(spark):
    values = ["", "a", "H🎓llo", "a.b..c|d"]
    bounds = list(itertools.product([-9, -4, -1, 0, 1, 3, 9], repeat=2))
    slices = F.array(*(text.slice_text("x", start, stop) for start, stop in bounds))
    assert evaluate(spark, values, slices) == [
        [value[start:stop] for start, stop in bounds] for value in values
    ]
    assert evaluate(spark, values, text.find_text("x", "ll")) == [
        value.find("ll") for value in values
    ]
    assert evaluate(spark, values, text.split_on("x", ".")) == [
        value.split(".") for value in values
    ]


def test_list_edits_leave_short_and_null_arrays_unchanged(spark):
    values = [["a", None, "b", "a"], ["b"], [], None]
    assert evaluate(spark, values, lists.set_at("x", 1, "z")) == [
        ["a", "z", "b", "a"],
        ["b"],
        [],
        None,
    ]
    assert evaluate(spark, values, lists.remove_at("x", 1)) == [
        ["a", "b", "a"],
        ["b"],
        [],
        None,
    ]
    assert evaluate(spark, values, lists.remove_first("x", "a")) == [
        [None, "b", "a"],
        ["b"],
        [],
        None,
    ]


def test_map_from_list_keeps_last_value_for_duplicate_keys(spark):
    entries = [
        {"k": "a", "v": 1},
        None,
        {"k": None, "v": 2},
        {"k": "b", "v": 3},
        {"k": "a", "v": None},
    ]
    expression = maps.map_from_list(
        "x", lambda entry: entry["k"], lambda entry: entry["v"]
    )
    assert evaluate(spark, [entries, [], None], expression) == [
        [("a", None), ("b", 3)],
        [],
        [],
    ]


@pytest.mark.parametrize("step", [1, 3, -2])
def test_int_range_matches_python(spark, step):
    stops = list(range(-4, 9))
    assert evaluate(spark, stops, sequences.int_range(2, F.col("x"), step)) == [
        list(range(2, n, step)) for n in stops
    ]
