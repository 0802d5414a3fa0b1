import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, transform

from tests.helpers import apply_column_function, session_settings
from tillcast.functions import dates, mappings, numbers
from tillcast.functions.csv_fields import split_fields, unquote
from tillcast.rules import CATEGORY_GROUPS, DEFAULT_RULES, RetailRules

JANUARY_2013 = date(2013, 1, 1)


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_maps(spark, function, expected, sql_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, sql_type)))
        == expected
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = {
        "02.01.2013": date(2013, 1, 2),
        "2.1.2013": date(2013, 1, 2),
        "29.2.2016": date(2016, 2, 29),
    }
    invalid = [
        "31.02.2013",
        "29.2.2100",
        "02.01.13",
        "2013-01-02",
        " 2.1.2013",
        "2.1.2013\n",
        "1.1.0000",
        "",
        None,
    ]
    assert_maps(spark, dates.parse_date, valid | dict.fromkeys(invalid))


def test_require_date_raises_on_invalid_date_but_allows_null(spark):
    assert_maps(
        spark, dates.require_date, {"2.1.2013": date(2013, 1, 2), "": None, None: None}
    )
    with pytest.raises(PySparkException, match="31.02.2013"):
        apply_column_function(spark, dates.require_date, ["31.02.2013"])


def test_date_blocks_map_to_month_ends(spark):
    expected = {
        0: date(2013, 1, 31),
        33: date(2015, 10, 31),
        37: date(2016, 2, 29),
        -1: date(2012, 12, 31),
    }
    expected |= dict.fromkeys([2**31 - 1, -(2**31), None])
    assert_maps(
        spark,
        lambda block: dates.block_to_month_end(block, JANUARY_2013),
        expected,
        "int",
    )


def test_date_blocks_map_to_calendar_months(spark):
    expected = {0: 11, 1: 12, 2: 1, -11: 12, 2**31 - 1: 6}
    assert_maps(
        spark,
        lambda block: dates.block_to_month_of_year(block, date(2020, 11, 1)),
        expected,
        "int",
    )


def test_cyclical_encode_maps_months_to_unit_circle_without_negative_zeros(spark):
    points = apply_column_function(
        spark,
        lambda month: array(*dates.cyclical_encode(month)),
        [3, 6, 9, 12, None],
        "int",
    )
    assert (
        repr(points)
        == "[[1.0, 0.0], [0.0, -1.0], [-1.0, 0.0], [0.0, 1.0], [None, None]]"
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_integer_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    valid = {
        "3": 3,
        "3.0": 3,
        "2.5": 3,
        "-2.5": -3,
        "2.4" + "9" * 60: 2,
        "007": 7,
        "-2147483648.4": -(2**31),
    }
    invalid = [
        "2147483648",
        "2147483647.5",
        "9" * 60,
        "9" * 60 + ".5",
        "+1",
        " 1",
        "1.",
        ".5",
        "1e3",
        "1\n",
        "٣",
        "",
    ]
    assert_maps(
        spark,
        lambda value: numbers.parse_integer(value, "int"),
        valid | dict.fromkeys(invalid),
    )
    assert_maps(
        spark,
        numbers.parse_integer,
        {"9007199254740993.0": 2**53 + 1, str(2**63): None},
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_double_accepts_only_plain_decimals(spark):
    invalid = ["n/a", "499,00", "NaN", "Infinity", "1e3", "1d", "9" * 400]
    assert_maps(
        spark,
        numbers.parse_double,
        {"19.99": 19.99, "-1": -1.0} | dict.fromkeys(invalid),
    )


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, numbers.finite_or_null, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_round_half_even_rounds_ties_to_even(spark):
    assert_maps(
        spark,
        numbers.round_half_even,
        {0.5: 0, 1.5: 2, 2.5: 2, -0.4: 0, -1.5: -2},
        "double",
    )


def test_category_ids_map_to_groups(spark):
    expected = {
        7: "accessories",
        8: "other",
        10: "consoles",
        78: "programs",
        79: "other",
        84: None,
        -1: None,
    }
    assert_maps(
        spark,
        lambda _: mappings.label_ids("value", CATEGORY_GROUPS),
        expected,
        "bigint",
    )


def test_label_ids_uses_last_label_on_overlap(spark):
    labels = {"odd": range(1, 6, 2), "three": [3], "nothing": []}
    assert_maps(
        spark,
        lambda _: mappings.label_ids("value", labels),
        {1: "odd", 2: None, 3: "three"},
        "bigint",
    )


def test_replacements_are_not_chained(spark):
    assert_maps(
        spark,
        lambda ids: mappings.replace_ids(ids, {1: 2, 2: 3}),
        {1: 2, 2: 3, 4: 4, None: None},
        "bigint",
    )


def test_position_in_returns_null_for_unlisted_values(spark):
    assert_maps(
        spark,
        lambda value: mappings.position_in(value, ["b", "a"]),
        {"a": 2, "b": 1, "c": None},
    )


def reference_split_fields(line):
    fields, rest = [], line + ","
    while rest:
        if not rest.startswith('"'):
            field, rest = rest.split(",", 1)
        else:
            field, rest = "", rest[1:]
            while not rest.startswith('",'):
                if not rest or (rest.startswith('"') and not rest.startswith('""')):
                    return None
                field = field + rest[0]
                rest = rest[2:] if rest.startswith('"') else rest[1:]
            rest = rest[2:]
        fields.append(field or None)
    return fields


@settings(max_examples=15)
@given(st.lists(st.text('a,"" \\\r🛒', max_size=9), min_size=100, max_size=200))
def test_split_fields_matches_reference_implementation(spark, lines):
    actual = apply_column_function(
        spark, lambda line: transform(split_fields(line), unquote), lines
    )
    assert actual == [reference_split_fields(line) for line in lines]


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '"' + 'a"",' * 200_000 + '",1'
    assert apply_column_function(
        spark, lambda value: transform(split_fields(value), unquote), [line]
    ) == [['a",' * 200_000, "1"]]


def test_rules_can_be_overridden_from_json():
    rules = RetailRules.from_json(
        '{"first_month": "2020-03", "end_month": "2021-01", "shop_merges": {"5": 4}}'
    )
    assert (rules.calendar_months, rules.shop_merges, rules.outlier_units) == (
        10,
        {5: 4},
        700,
    )
    assert DEFAULT_RULES.calendar_months == 34
    with pytest.raises(TypeError):
        RetailRules.from_json('{"outlier_unit": 5}')
