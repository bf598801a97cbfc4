from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, isfinite, nan, nextafter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundgauge.functions import numbers, ratings
from fundgauge.functions.sql import literal, matching_condition_names
from fundgauge.schemas import CONFIDENCE, MEASURE, PRICE
from tests.builders import collect_column, make_df


def evaluate_expression(spark, expression, values, data_type="double"):
    df = make_df(spark, f"n int, x {data_type}", enumerate(values))
    return collect_column(df.selectExpr("n", f"{expression} AS result"), "result", "n")


def round_twice(value, decimal_type):
    if not isfinite(value) or abs(value) > 1e12:
        return None
    result = Decimal(repr(value))
    for scale in (9, decimal_type.scale):
        result = result.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return (
        result
        if abs(result) < 10 ** (decimal_type.precision - decimal_type.scale)
        else None
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_undefined_arithmetic_returns_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    values = [4.0, 0.0, None, nan, 1e-310]
    assert evaluate_expression(spark, numbers.safe_divide("2", "x"), values) == [
        0.5,
        None,
        None,
        None,
        None,
    ]
    values = [-1.9, nan, inf, 2.0**63, -(2.0**63)]
    assert evaluate_expression(spark, numbers.truncate_to_bigint("x"), values) == [
        -1,
        None,
        None,
        None,
        -(2**63),
    ]


def test_rounds_half_away_from_zero(spark):
    values = [1.005, -1.005, 2.0049999996, 2.0049999994, 1e8, nan]
    expected = [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("2.01"),
        Decimal("2.00"),
        None,
        None,
    ]
    assert (
        evaluate_expression(spark, numbers.round_to_decimal("x", PRICE), values)
        == expected
    )


@pytest.mark.parametrize("kind", [PRICE, MEASURE, CONFIDENCE])
def test_range_check_matches_rounding_near_overflow_boundary(spark, kind):
    boundary = 10 ** (kind.precision - kind.scale) - 0.5 * 10**-kind.scale - 0.5e-9
    values = [
        nextafter(boundary, toward, steps=n) for toward in (0, inf) for n in range(9)
    ]
    values += [-value for value in values]
    expected = [round_twice(value, kind) for value in values]
    assert None in expected and any(expected)
    assert (
        evaluate_expression(spark, numbers.round_to_decimal("x", kind), values)
        == expected
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats() | st.floats(-2e4, 2e4), min_size=50, max_size=50))
def test_rounding_matches_decimal_arithmetic(spark, values):
    expected = [round_twice(value, MEASURE) for value in values]
    assert (
        evaluate_expression(spark, numbers.round_to_decimal("x", MEASURE), values)
        == expected
    )


def test_half_cents_round_up_across_price_magnitudes(spark):
    values = [
        float(f"{sign}{int(1.01**n)}.{n % 100:02}5")
        for n in range(1850)
        for sign in "+-"
    ]
    expected = [round_twice(value, PRICE) for value in values]
    assert (
        evaluate_expression(spark, numbers.round_to_decimal("x", PRICE), values)
        == expected
    )


def test_boundary_returns_map_to_class_farther_from_hold(spark):
    returns = [-0.03, -0.0299, -0.01, -0.0099, 0.0099, 0.01, 0.0299, 0.03, None]
    assert evaluate_expression(spark, ratings.classify_return("x"), returns) == [
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        None,
    ]


def test_class_names_and_numbers_round_trip(spark):
    round_trip_expr = ratings.class_number(ratings.class_name("x"))
    assert evaluate_expression(spark, round_trip_expr, range(-1, 6), "int") == [
        None,
        0,
        1,
        2,
        3,
        4,
        None,
    ]


def test_most_probable_class_breaks_ties_by_lowest_class(spark):
    tied_probabilities = [[0.4, 0.2, 0.4]]
    assert evaluate_expression(
        spark, ratings.most_probable_class("x"), tied_probabilities, "array<double>"
    ) == [0]
    custom_classes_expr = ratings.most_probable_class("x", "array(4, 1, 3)")
    assert evaluate_expression(
        spark, custom_classes_expr, tied_probabilities, "array<double>"
    ) == [3]


def test_literals_preserve_exact_values(spark):
    values = (0.1 + 0.2, -5e-324, date(2025, 6, 28), datetime(2025, 3, 9, 2, 30, 0, 1))
    assert spark.range(1).selectExpr(*map(literal, values)).first() == values


def test_matching_condition_names_are_comma_separated(spark):
    names_expr = matching_condition_names({"positive": "x > 0", "large": "x > 5"})
    expected = ["positive,large", "positive", None, None]
    assert evaluate_expression(spark, names_expr, [9.0, 1.0, -1.0, None]) == expected
