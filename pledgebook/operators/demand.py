"""Hourly demand represented as a step function.

A *series* is the scope that one commitment would cover, such as an account. Its *steps* are rows of `from_hour`,
`to_hour` and `demand` that cover the window without gaps, with hours counted from the window's start.

Lines are never exploded into hourly rows. Each emits a positive delta at its start and a negative delta at its end.
The deltas are aggregated per hour before the shuffle, and a running sum reconstructs the demand. The processing cost
of a line is therefore independent of its duration, and no series has more steps than the window has hours.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    all_of,
    literal,
    alias_expressions,
    over,
)
from pledgebook.functions.times import hours_between, midnight

STEP_HOURS = "(to_hour - from_hour)"

# Rates are summed in fixed point, as integer multiples of two powers of two. Doubles add those exactly, so a rate that
# ends leaves no rounding error in later hours and the result is independent of row order.
_COARSE_SCALE = f"{2**20}D"
_FINE_SCALE = f"{2**40}D"


def overlaps_window(window: DateRange) -> str:
    """Return a SQL predicate for lines whose usage interval overlaps the window for a positive duration."""
    day_filter = (
        f"start_day < {literal(window.end)} AND end_day >= {literal(window.start)}"
    )
    return all_of(
        day_filter, f"usage_end > greatest(usage_start, {midnight(window.start)})"
    )


def clip_to_window(lines: DataFrame, window: DateRange) -> DataFrame:
    """Return the lines that overlap the window, with clipped `from_hour` and `to_hour` and the unclipped `duration`."""
    window_start = midnight(window.start)
    return lines.filter(overlaps_window(window)).select(
        "*",
        *alias_expressions(
            from_hour=f"greatest({hours_between(window_start, 'usage_start')}, 0)",
            to_hour=f"least({hours_between(window_start, 'usage_end')}, {window.hours})",
            duration=hours_between("usage_start", "usage_end"),
        ),
    )


def hourly_rate_expr(amount: str) -> str:
    """Return a SQL expression for `amount` divided by the interval's duration, or 0 if it is null or not finite."""
    return f"IF(abs({amount}) < double('infinity'), ({amount}) / duration, 0)"


def build_spend_steps(
    lines: DataFrame, condition: str, keys: Sequence[str], window: DateRange
) -> DataFrame:
    """Build the steps of hourly list cost per series from the lines that match `condition`."""
    return build_demand_steps(
        clip_to_window(lines, window).filter(condition),
        keys,
        hourly_rate_expr("list_cost"),
        window.hours,
    )


def build_demand_steps(
    intervals: DataFrame,
    keys: Sequence[str],
    rate: str,
    window_hours: int,
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sum the `rate` of overlapping intervals per series. Reversals can make the demand negative.

    `intervals` has `from_hour` and `to_hour`, which may be fractional; it can be `clip_to_window` output or earlier steps.
    `extra_aggs` maps additional columns to an aggregate function, `sum` or `max`. Applying the same function to a
    series' steps gives the aggregate over its intervals, which avoids a second scan.
    """
    extra_aggs = extra_aggs or {}
    deltas = (
        intervals.selectExpr(
            *keys,
            *extra_aggs,
            "from_hour",
            "to_hour",
            f"({rate}) * {_COARSE_SCALE} AS scaled",
        )
        .selectExpr("*", "stack(2, from_hour, 1, to_hour, -1) AS (edge, sign)")
        .filter(f"edge < {window_hours}")
        .groupBy(*keys, *alias_expressions(hour="int(edge)"))
        .agg(
            *alias_expressions(
                coarse="sum(sign * rint(scaled))",
                fine=f"sum(sign * rint((scaled - rint(scaled)) * {_FINE_SCALE}))",
                not_yet="sum(sign * scaled * (edge - int(edge)))",
                **{
                    name: f"{agg_func}(IF(sign > 0, {name}, NULL))"
                    for name, agg_func in extra_aggs.items()
                },
            )
        )
    )
    ordered_window = over(keys, "hour")
    cumulative_window = over(keys, "hour", FRAME_THROUGH_CURRENT_ROW)
    levels = deltas.select(
        "*",
        *alias_expressions(
            level=f"sum(coarse) {cumulative_window} + sum(fine) {cumulative_window} / {_FINE_SCALE}",
            idle_until=f"IF(row_number() {ordered_window} = 1, hour, 0)",
            next_hour=f"lead(hour, 1, {window_hours}) {ordered_window}",
        ),
    )
    # A mid-hour delta takes full effect only in the next hour, which then starts a separate step.
    split_hour = "IF(not_yet = 0, next_hour, hour + 1)"
    steps_expr = f"""stack(3,
        0, idle_until, 0D, false,
        hour, {split_hour}, (level - not_yet) / {_COARSE_SCALE}, true,
        {split_hour}, next_hour, level / {_COARSE_SCALE}, false
    ) AS (from_hour, to_hour, demand, carries)"""
    extra_columns = (f"IF(carries, {name}, NULL) AS {name}" for name in extra_aggs)
    return (
        levels.selectExpr("*", steps_expr)
        .filter("from_hour < to_hour")
        .selectExpr(*keys, "from_hour", "to_hour", "demand", *extra_columns)
    )
