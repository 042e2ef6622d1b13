"""Tests for the shared SQL expressions, on edge cases where SQL engines and numeric types differ."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from pledgebook.dates import DateRange, month_start
from pledgebook.functions.amounts import exact_sum, total, rounded_coverage_pct
from pledgebook.functions.expressions import literal
from pledgebook.functions.text import (
    number,
    second_split_part,
    text_between,
    wall_clock,
)
from pledgebook.functions.times import hours_between


def evaluate_sql_function(spark, build_expr, inputs):
    return dict(
        zip(
            inputs,
            spark.range(1)
            .selectExpr(*(build_expr(literal(text)) for text in inputs))
            .first(),
        )
    )


def create_doubles_df(spark, values):
    return spark.sql(
        f"SELECT explode(array({', '.join(f'double({literal(str(value))})' for value in values)})) AS x"
    )


@settings(max_examples=25, deadline=None, derandomize=True)
@given(
    st.lists(
        st.decimals(-(10**5), 10**5, places=10)
        | st.decimals(-(10**10), 10**10, places=4),
        min_size=1,
    )
)
def test_exact_sum_matches_decimal_sum(spark, amounts):
    assert create_doubles_df(spark, amounts).selectExpr(exact_sum("x")).first()[
        0
    ] == sum(amounts)


def test_exact_sum_avoids_catastrophic_cancellation(spark):
    assert create_doubles_df(spark, [1e12, 1e-10, -1e12]).selectExpr(
        exact_sum("x")
    ).first()[0] == Decimal("1e-10")


@pytest.mark.parametrize(
    "amounts",
    [
        [10**15, 1],
        [5 * 10**14] * 2,
        [2**200, 3, -(2**200)],
        [-(10**17), Decimal("1e-10")],
    ],
)
def test_exact_sum_preserves_precision_for_large_finite_amounts(spark, amounts):
    assert create_doubles_df(spark, amounts).selectExpr(exact_sum("x")).first()[
        0
    ] == sum(amounts)


def test_total_raises_on_overflow(spark):
    with pytest.raises(SparkRuntimeException, match="beyond 9e17"):
        create_doubles_df(spark, [1e18, 1]).selectExpr(total("x")).collect()


def test_sums_ignore_non_finite_values(spark):
    amounts_df = create_doubles_df(spark, ["NaN", "Infinity", 1.5])
    sums_df = amounts_df.selectExpr(
        exact_sum("x"), exact_sum("x", "false"), total("x", "false")
    )
    assert tuple(sums_df.first()) == (Decimal("1.5"), None, 0)


def test_rounded_coverage_pct_rounds_half_away_from_zero(spark):
    rng = Random(1)
    pairs = [
        (Decimal(rng.randint(-200, 200)) / 10, Decimal(rng.randint(-200, 200)) / 10)
        for _ in range(500)
    ]
    pairs += [
        (Decimal(a), Decimal(b))
        for a, b in [(0, 0), (3, 0), (2, -2), ("2.9", "17.1"), ("0.4999999999", "99.5")]
    ]

    def compute_expected_pct(covered, on_demand):
        if covered == 0 or on_demand == 0:
            return 100 if covered else 0
        return (
            (100 * covered / (covered + on_demand)).quantize(1, ROUND_HALF_UP)
            if covered != -on_demand
            else None
        )

    amounts_df = spark.createDataFrame(
        pairs, "covered DECIMAL(28, 10), on_demand DECIMAL(28, 10)"
    )
    actual = [
        pct
        for (pct,) in amounts_df.selectExpr(
            rounded_coverage_pct("covered", "on_demand")
        ).collect()
    ]
    assert actual == [compute_expected_pct(*pair) for pair in pairs]


def test_number_parses_only_decimal_notation(spark):
    expected = {"1.50": 1.5, "-.5": -0.5, " 2 ": 2.0, "1e-3": 0.001}
    expected |= dict.fromkeys(["", "n/a", "NaN", "Infinity", "1d", "0x1p3", "1,000"])
    assert evaluate_sql_function(spark, number, expected) == expected


def test_wall_clock_drops_timezone_without_converting(spark):
    expected = dict.fromkeys(
        [
            "2023-10-01T00:30:00Z",
            "2023-10-01T00:30:00.000+08:00",
            "2023-10-01T00:30-0500",
            "2023-10-01 00:30:00",
        ],
        datetime(2023, 10, 1, 0, 30),
    )
    expected |= {"2024-02-29": datetime(2024, 2, 29)}
    expected |= dict.fromkeys(
        [
            "",
            "pending",
            "2024",
            "now",
            "2023-02-29T00:00:00Z",
            "2024-01-01T00:00:00Z later",
        ]
    )
    assert evaluate_sql_function(spark, wall_clock, expected) == expected


def test_substring_extraction_returns_null_if_missing_and_preserves_empty_strings(
    spark,
):
    split_cases = {"a, b,c": " b", "a,": "", "a": None, "": None}
    assert (
        evaluate_sql_function(
            spark, lambda text: second_split_part(text, ","), split_cases
        )
        == split_cases
    )
    between_cases = {"x(1)(2)": "1", "()": "", ")(": None, "(\n)": "\n"}
    assert (
        evaluate_sql_function(
            spark, lambda text: text_between(text, "(", ")"), between_cases
        )
        == between_cases
    )


def test_literal_escapes_sql_special_characters(spark):
    inputs = [
        "it's",
        "\\",
        "\\' OR true --",
        "%_",
        "two\nlines",
        "\\u0041",
        "${spark.master}",
    ]
    assert evaluate_sql_function(spark, str, inputs) == {text: text for text in inputs}


def test_hours_between_ignores_daylight_saving_time(spark):
    hours_expr = hours_between(
        "TIMESTAMP_NTZ'2023-09-30 12:00'", "TIMESTAMP_NTZ'2023-10-01 12:30'"
    )
    assert spark.range(1).selectExpr(hours_expr).first()[0] == 24.5


def test_date_ranges():
    window = DateRange.before(date(2024, 1, 31), 60)
    assert (window.start, window.hours) == (date(2023, 12, 2), 1440)
    assert [month_start(window.end, months) for months in (-1, 12)] == [
        date(2023, 12, 1),
        date(2025, 1, 1),
    ]
    with pytest.raises(ValueError):
        DateRange.before(window.end, 0)
