"""Forecast each account's daily uncovered compute spend.

Cloud spend is modelled as a level with occasional shifts, multiplied by weekly seasonality, plus spikes. The forecast
for a weekday is the median of three estimators, each of which handles two of those components well:

* seasonal naive (the same weekday last week) tracks level shifts and seasonality, but repeats spikes;
* the median of that weekday over three weeks is robust to spikes, but lags behind level shifts;
* the recent level times the weekday's seasonal index tracks level shifts, but assumes stable seasonality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.functions.expressions import literal, alias_expressions
from pledgebook.models.daily_spend import (
    to_dense_series,
    aggregate_uncovered_daily_spend,
)

DAYS_PER_WEEK = 7


def _median_expr(array_expr: str) -> str:
    """Return a SQL expression for the median of an array's non-null values, or 0 if there are none."""
    median = "(get(known, int((size(known) - 1) / 2)) + get(known, int(size(known) / 2))) / 2"
    return f"coalesce(transform(array(sort_array(array_compact({array_expr}))), known -> {median})[0], 0)"


def forecast_spend(
    lines: DataFrame, horizon: DateRange, history_weeks: int = 8
) -> DataFrame:
    """Forecast every day of `horizon` from the preceding `history_weeks`, for each account with spend in those weeks.

    `baseline_spend` is the mean daily spend over the history, and `actual_spend` is the observed spend for the day.
    """
    history_days = history_weeks * DAYS_PER_WEEK
    date_range = DateRange.before(horizon.end, history_days + horizon.days)

    def map_weekdays(value_expr: str) -> str:
        return f"transform(sequence(0, {DAYS_PER_WEEK - 1}), weekday -> {value_expr})"

    estimates = (
        "weeks[0][weekday]",
        _median_expr("transform(slice(weeks, 1, 3), week -> week[weekday])"),
        "level * rhythm[weekday]",
    )
    fitted_df = to_dense_series(
        aggregate_uncovered_daily_spend(lines, date_range), date_range.days
    ).select(
        "*",
        *alias_expressions(
            weeks=f"transform(sequence(1, {history_weeks}), ago -> slice(series, {history_days + 1} - ago * {DAYS_PER_WEEK}, {DAYS_PER_WEEK}))",
            totals="transform(weeks, week -> aggregate(week, 0D, (total, value) -> total + value))",
            rhythm=map_weekdays(
                _median_expr(
                    "zip_with(weeks, totals, (week, total) -> week[weekday] / nullif(total, 0))"
                )
            ),
            level=_median_expr(
                "zip_with(weeks[0], rhythm, (value, share) -> value / nullif(share, 0))"
            ),
            next_week=map_weekdays(_median_expr(f"array({', '.join(estimates)})")),
            baseline_spend=f"aggregate(totals, 0D, (total, value) -> total + value) / {history_days}",
        ),
    )
    actuals = f"IF(baseline_spend > 0, slice(series, {history_days + 1}, {horizon.days}), NULL)"
    return fitted_df.selectExpr(
        "*", f"posexplode({actuals}) AS (day, actual_spend)"
    ).selectExpr(
        "account_id",
        f"{literal(horizon.start)} + day AS usage_date",
        "actual_spend",
        "baseline_spend",
        f"next_week[day % {DAYS_PER_WEEK}] AS forecast_spend",
    )
