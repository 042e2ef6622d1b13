"""Linear trend fitting and spike detection for daily spend."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.functions.amounts import to_decimal, cast_decimals_to_double
from pledgebook.functions.expressions import literal, alias_expressions
from pledgebook.models.daily_spend import (
    to_dense_series,
    aggregate_uncovered_daily_spend,
)


def fit_linear_trends(daily_spend: DataFrame, key: str, day_count: int) -> DataFrame:
    """Fit a least-squares line to each key's daily spend. Zero-spend days are handled in closed form, not materialized."""
    mean_day = (day_count - 1) / 2
    day_sum_of_squares = day_count * (day_count**2 - 1) / 12
    moments = daily_spend.groupBy(key).agg(
        *alias_expressions(
            busy_days="count(*)",
            busy_mean="double(sum(spend)) / count(*)",
            busy_variance="IF(min(spend) = max(spend), 0, var_pop(spend))",
            mean_daily_spend=f"double(sum(spend)) / {day_count}",
            co_spread=f"double(sum(smallint(2 * day - {day_count - 1}) * spend)) / 2",
        )
    )
    spend_sum_of_squares = f"busy_days * (busy_variance + pow(busy_mean, 2) * ({day_count} - busy_days) / {day_count})"
    return moments.select(
        key,
        "mean_daily_spend",
        *alias_expressions(
            slope_per_day=f"coalesce(try_divide(co_spread, {day_sum_of_squares}D), 0)",
            intercept=f"mean_daily_spend - slope_per_day * {mean_day}D",
            r_squared=f"try_divide(slope_per_day * co_spread, {spend_sum_of_squares})",
        ),
    )


def compute_account_trends(lines: DataFrame, window: DateRange) -> DataFrame:
    """Return each account's trend in uncovered compute spend. `r_squared` is null if daily spend is constant."""
    return fit_linear_trends(
        aggregate_uncovered_daily_spend(lines, window), "account_id", window.days
    )


def detect_spend_spikes(
    lines: DataFrame,
    window: DateRange,
    history_days: int = 28,
    mad_threshold: int = 5,
    min_excess: int = 10,
) -> DataFrame:
    """Return the days in the window whose spend is far above the median of the preceding `history_days`.

    The excess over the median must be greater than each of: `mad_threshold` times the median absolute deviation (MAD),
    the median itself, and `min_excess`. Using medians prevents an earlier spike from masking a later one.
    """
    date_range = DateRange.before(window.end, window.days + history_days)

    def sorted_median_expr(value_at: Callable[[int], str]) -> str:
        return f"({value_at((history_days - 1) // 2)} + {value_at(history_days // 2)}) * 0.5"

    # Sort as doubles, which is much faster, and cast only the middle values back to decimal. Each sorted array is
    # produced by a generator (explode), so it is evaluated once and only for rows that pass the preceding filters.
    sorted_by_spend = (
        f"sort_array(slice(series, day - {history_days - 1}, {history_days}))"
    )
    sorted_by_deviation = "sort_array(transform(past, value -> struct(abs(value - middle) AS distance, value AS value)))"
    mad_expr = sorted_median_expr(
        lambda rank: f"abs({to_decimal(f'nearest[{rank}].value')} - baseline)"
    )
    return cast_decimals_to_double(
        to_dense_series(
            aggregate_uncovered_daily_spend(lines, date_range), date_range.days
        )
        .selectExpr("*", "posexplode(series) AS (day, spend)")
        .filter(f"day >= {history_days} AND spend > {min_excess:d}")
        .select(
            "account_id",
            "day",
            "spend",
            *alias_expressions(past=f"explode(array({sorted_by_spend}))"),
        )
        .select(
            "*",
            *alias_expressions(
                baseline=sorted_median_expr(lambda rank: to_decimal(f"past[{rank}]"))
            ),
        )
        .select(
            "*",
            *alias_expressions(
                middle="double(baseline)", excess=f"{to_decimal('spend')} - baseline"
            ),
        )
        .filter(f"excess > greatest(baseline, {min_excess:d})")
        .select(
            "*", *alias_expressions(nearest=f"explode(array({sorted_by_deviation}))")
        )
        .select(
            "*",
            *alias_expressions(
                usage_date=f"{literal(date_range.start)} + day", deviation=mad_expr
            ),
        )
        .filter(f"excess > {mad_threshold:d} * deviation")
        .select("account_id", "usage_date", "spend", "baseline", "deviation")
    )
