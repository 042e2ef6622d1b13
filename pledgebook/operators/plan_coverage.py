"""Savings plan coverage: the share of plan-eligible spend that was covered by a plan.

Spend is measured at list cost. Coverage views are built from the same daily aggregates per account and service.
Reversals can make a day's covered spend negative. It is then clamped to 0, so the daily aggregation must come first
and cannot be skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.functions.amounts import (
    decimal_sum,
    exact_sum,
    percent,
    round_half_up,
    total,
    rounded_coverage_pct,
    cast_decimals_to_double,
)
from pledgebook.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    all_of,
    literal,
    alias_expressions,
    over,
)
from pledgebook.functions.line_rules import HAS_PLAN, IS_PLAN_COVERED, IS_PLAN_ELIGIBLE
from pledgebook.functions.text import non_empty, wall_clock
from pledgebook.functions.times import truncate_to_day, truncate_to_month
from pledgebook.operators.accounts import filter_in_roster
from pledgebook.skew import salted_join

DAY_KEYS = ("usage_date", "account_id", "service_code")

# Expressions over the output of `aggregate_daily_eligible_spend`.
COVERED_SPEND = "greatest(plan_paid, 0)"
ON_DEMAND_SPEND = f"(coalesce(total_spend, 0) - {COVERED_SPEND})"

_SPEND_SUMS = {
    "covered_spend": decimal_sum(COVERED_SPEND),
    "on_demand_spend": decimal_sum(ON_DEMAND_SPEND),
}
_UNROUNDED_COVERAGE = {
    "covered_spend": "double(covered_spend)",
    "on_demand_spend": "double(on_demand_spend)",
    "coverage_pct": percent("covered_spend", "covered_spend + on_demand_spend"),
}


def aggregate_daily_eligible_spend(
    lines: DataFrame,
    since: date | None = None,
    extra_keys: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Sum eligible spend by usage end date, account and service. The sums are additive, so later lines can be added.

    `total_spend` is null if no line has a cost. `plan_paid` is the spend on plan-covered lines and may be negative.
    """
    date_filter = (
        "end_day IS NOT NULL" if since is None else f"end_day >= {literal(since)}"
    )
    return (
        lines.filter(all_of(date_filter, IS_PLAN_ELIGIBLE, "account_id IS NOT NULL"))
        .withColumnRenamed("end_day", "usage_date")
        .groupBy(*DAY_KEYS, *extra_keys)
        .agg(
            *alias_expressions(
                plan_paid=total("list_cost", IS_PLAN_COVERED),
                total_spend=exact_sum("list_cost"),
                **aggregates,
            )
        )
    )


def compute_daily_coverage(lines: DataFrame, window: DateRange) -> DataFrame:
    """Compute covered, total and on-demand spend per day, account and service, from `window.start` onward."""
    return aggregate_daily_eligible_spend(lines, window.start).select(
        *DAY_KEYS,
        *alias_expressions(
            covered_spend=f"double({COVERED_SPEND})",
            total_spend="double(total_spend)",
            on_demand_spend=f"double(total_spend - {COVERED_SPEND})",
        ),
    )


def compute_account_coverage(
    lines: DataFrame, roster: DataFrame, window: DateRange
) -> DataFrame:
    """Compute coverage per roster account in whole dollars and percent, including usage ending after the report date."""
    return compute_account_coverage_from_daily(
        aggregate_daily_eligible_spend(lines, window.start), roster, window
    )


def compute_account_coverage_from_daily(
    daily_spend: DataFrame, roster: DataFrame, window: DateRange
) -> DataFrame:
    """Like `compute_account_coverage`, but take the output of `aggregate_daily_eligible_spend` as input."""
    account_spend = daily_spend.groupBy("account_id").agg(
        *alias_expressions(
            covered=decimal_sum(COVERED_SPEND),
            on_demand=decimal_sum(f"total_spend - {COVERED_SPEND}"),
        )
    )
    return filter_in_roster(account_spend, roster).select(
        *alias_expressions(
            as_of=literal(window.end),
            window_start=literal(window.start),
            account_id="account_id",
            covered_spend=round_half_up("covered"),
            on_demand_spend=round_half_up("on_demand"),
            coverage_pct=rounded_coverage_pct("covered", "on_demand"),
        )
    )


def compute_monthly_coverage(daily_spend: DataFrame) -> DataFrame:
    """Compute coverage per account and month from the output of `aggregate_daily_eligible_spend`."""
    return (
        daily_spend.groupBy(
            "account_id",
            *alias_expressions(usage_month=truncate_to_month("usage_date")),
        )
        .agg(*alias_expressions(**_SPEND_SUMS))
        .select("account_id", "usage_month", *alias_expressions(**_UNROUNDED_COVERAGE))
    )


def compute_coverage_rollup(lines: DataFrame, window: DateRange) -> DataFrame:
    """Roll up coverage by payer, account and service. `grain` identifies the subtotal and grand total rows."""
    keys = ["payer_account_id", "account_id", "service_code"]
    grain_expr = (
        "get(array('service', 'account', 'payer', 'total'), bit_count(grouping_id()))"
    )
    return (
        aggregate_daily_eligible_spend(lines, window.start, ["payer_account_id"])
        .filter(non_empty("payer_account_id", "account_id"))
        .rollup(*keys)
        .agg(*alias_expressions(grain=grain_expr, **_SPEND_SUMS))
        .select("grain", *keys, *alias_expressions(**_UNROUNDED_COVERAGE))
    )


def compute_coverage_history(
    lines: DataFrame, roster: DataFrame, report_dates: DateRange, lookback_days: int
) -> DataFrame:
    """Compute each roster account's rolling coverage over every report date and the `lookback_days` before it.

    Each day emits a positive delta when it enters the rolling window and a negative one when it leaves. Coverage
    comes from the running sums of those deltas, so the work doesn't multiply with the number of report dates.
    """
    start = literal(report_dates.start)
    end = literal(report_dates.end)
    daily_spend = aggregate_daily_eligible_spend(
        lines.filter(f"end_day < {end}"), report_dates.start - timedelta(lookback_days)
    )
    boundaries_expr = f"stack(2, greatest(usage_date, {start}), 1, date_add(usage_date, {lookback_days + 1}), -1)"
    deltas = (
        daily_spend.selectExpr("*", f"{boundaries_expr} AS (changed_on, sign)")
        .filter(f"changed_on < {end}")
        .groupBy("account_id", "changed_on")
        .agg(
            *alias_expressions(
                day_count="sum(sign)",
                covered=decimal_sum(f"IF(sign > 0, {COVERED_SPEND}, -{COVERED_SPEND})"),
                on_demand=decimal_sum(
                    f"IF(sign > 0, {ON_DEMAND_SPEND}, -{ON_DEMAND_SPEND})"
                ),
            )
        )
    )
    cumulative_window = over(["account_id"], "changed_on", FRAME_THROUGH_CURRENT_ROW)
    return (
        filter_in_roster(deltas, roster)
        .select(
            "account_id",
            "changed_on",
            *alias_expressions(
                next_change=f"lead(changed_on, 1, {end}) {over(['account_id'], 'changed_on')}",
                days_in_view=f"sum(day_count) {cumulative_window}",
                covered_spend=decimal_sum("covered", cumulative_window),
                on_demand_spend=decimal_sum("on_demand", cumulative_window),
            ),
        )
        .filter("days_in_view > 0")
        .select(
            "account_id",
            "changed_on",
            "next_change",
            *alias_expressions(**_UNROUNDED_COVERAGE),
        )
        .select(
            *alias_expressions(as_of="explode(sequence(changed_on, next_change - 1))"),
            "account_id",
            *_UNROUNDED_COVERAGE,
        )
    )


def coverage_after_expiry(
    lines: DataFrame,
    roster: DataFrame,
    window: DateRange,
    horizons: Sequence[int] = (30, 90, 180),
) -> DataFrame:
    """Project each roster account's coverage `horizons` days ahead, assuming the window's usage and no renewals."""
    plan_expiries = (
        lines.filter(HAS_PLAN)
        .select("plan_arn", "plan_end_time")
        .distinct()
        .groupBy("plan_arn")
        .agg(
            *alias_expressions(
                expiry_day=f"max({truncate_to_day(wall_clock('plan_end_time'))})"
            )
        )
    )
    usage = (
        lines.filter(all_of(window.holds("start_day"), IS_PLAN_ELIGIBLE))
        .groupBy(
            "account_id",
            *alias_expressions(
                paying_plan=f"IF({IS_PLAN_COVERED} AND {HAS_PLAN}, plan_arn, NULL)"
            ),
        )
        .agg(
            *alias_expressions(
                eligible=total("list_cost"), covered=total("list_cost", IS_PLAN_COVERED)
            )
        )
        .withColumnRenamed("paying_plan", "plan_arn")
    )
    is_expiring = f"expiry_day < date_add({literal(window.end)}, horizon_days)"
    projected = (
        salted_join(usage, plan_expiries, ["plan_arn"], ["account_id"], "left")
        .select(
            "*",
            *alias_expressions(
                horizon_days=f"explode(array({', '.join(f'{days:d}' for days in horizons)}))"
            ),
        )
        .groupBy("account_id", "horizon_days")
        .agg(
            *alias_expressions(
                eligible_spend=decimal_sum("eligible"),
                covered_spend=decimal_sum("covered"),
                expiring_spend=decimal_sum(f"IF({is_expiring}, covered, 0)"),
            )
        )
        .filter("eligible_spend > 0")
        .select(
            "*",
            *alias_expressions(
                projected_coverage_pct=percent(
                    "covered_spend - expiring_spend", "eligible_spend"
                )
            ),
        )
    )
    return cast_decimals_to_double(filter_in_roster(projected, roster))
