"""Utilization and net savings metrics for savings plans and reservations."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.functions import line_rules as rules
from pledgebook.functions.amounts import (
    AMOUNT_EPSILON,
    decimal_sum,
    percent,
    total,
    cast_decimals_to_double,
)
from pledgebook.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    all_of,
    any_of,
    literal,
    alias_expressions,
    over,
)
from pledgebook.functions.text import non_empty
from pledgebook.functions.times import (
    midnight,
    truncate_to_month,
    month_sequence,
    seconds_between,
)
from pledgebook.operators.accounts import filter_in_roster
from pledgebook.operators.demand import overlaps_window

# Aggregate expression for the cost of a commitment's fee line items, with upfront payments amortized over its term.
COMMITMENT_COST = " + ".join(
    [
        total("commitment_amount", rules.IS_PLAN_FEE),
        total("unblended_cost", rules.IS_RESERVATION_FEE),
        total("amortized_upfront_fee", rules.IS_RESERVATION_FEE),
    ]
)

_RESERVATION_KEYS = ["product_code", "reservation_arn"]
# Treat prorated hours that net to zero at ten decimal places as zero purchased hours.
_HOUR_SUMS = {
    "purchased": "IF(round(sum(purchased), 10) = 0, 0, sum(purchased))",
    "used": decimal_sum("used"),
}
_HOUR_METRICS = {
    "purchased_hours": "double(purchased)",
    "used_hours": "double(used)",
    "unused_hours": "double(purchased - used)",
    "utilization_pct": percent("used", "purchased"),
}


def compute_billed_commitments(lines: DataFrame, day: date) -> DataFrame:
    """Compute each account's exact `total_commitment` on `day` from its savings plan fees."""
    fees = lines.filter(all_of(f"start_day = {literal(day)}", rules.IS_PLAN_FEE))
    return fees.groupBy("account_id").agg(
        *alias_expressions(total_commitment=total("commitment_amount"))
    )


def compute_daily_plan_utilization(
    lines: DataFrame, roster: DataFrame, window: DateRange
) -> DataFrame:
    """Compute savings plan commitment and utilization per roster account and day."""
    return _compute_plan_utilization(lines, roster, window, usage_date="start_day")


def compute_monthly_plan_utilization(
    lines: DataFrame, roster: DataFrame, window: DateRange
) -> DataFrame:
    """Compute savings plan commitment and utilization per roster account and month, clipped to the window."""
    return _compute_plan_utilization(
        lines, roster, window, usage_month=truncate_to_month("start_day")
    )


def _compute_plan_utilization(
    lines: DataFrame, roster: DataFrame, window: DateRange, **period_exprs: str
) -> DataFrame:
    totals = (
        lines.filter(all_of(window.holds("start_day"), rules.IS_PLAN_FEE))
        .groupBy("account_id", *alias_expressions(**period_exprs))
        .agg(
            *alias_expressions(
                committed=total("commitment_amount"), used=total("commitment_used")
            )
        )
    )
    return filter_in_roster(totals, roster).select(
        "account_id",
        *period_exprs,
        *alias_expressions(
            total_commitment="double(committed)",
            used_commitment="double(used)",
            unused_commitment="double(committed - used)",
            utilization_pct=percent("used", "committed"),
        ),
    )


def find_underused_streaks(
    lines: DataFrame, threshold: Decimal = Decimal("0.8"), min_days: int = 3
) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days with savings plan utilization below `threshold`."""
    underused_days = (
        lines.filter(all_of(rules.IS_PLAN_FEE, rules.HAS_PLAN, "start_day IS NOT NULL"))
        .groupBy("plan_arn", "start_day")
        .agg(
            *alias_expressions(
                committed=total("commitment_amount"), used=total("commitment_used")
            )
        )
        .filter(f"committed > 0 AND used < {threshold:f} * committed")
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = f"date_sub(start_day, row_number() {over(['plan_arn'], 'start_day')})"
    return (
        underused_days.select("*", *alias_expressions(streak=streak_key))
        .groupBy("plan_arn", "streak")
        .agg(
            *alias_expressions(
                first_day="min(start_day)",
                last_day="max(start_day)",
                day_count="count(*)",
                unused_commitment="double(sum(committed - used))",
            )
        )
        .filter(f"day_count >= {min_days:d}")
        .drop("streak")
    )


def _aggregate_reservation_months(lines: DataFrame, window: DateRange) -> DataFrame:
    """Allocate each reservation's purchased and used hours to the months of the window.

    Fee line items are prorated across months by duration. Usage line items count in full toward their start month.
    """
    is_fee = all_of(rules.IS_RESERVATION_FEE, overlaps_window(window))
    is_covered_usage = all_of(rules.IS_RESERVATION_COVERED, window.holds("start_day"))
    fee_interval_exprs = {
        column: f"IF({rules.IS_RESERVATION_FEE}, {column}, NULL)"
        for column in ("usage_start", "usage_end")
    }
    hour_totals = (
        lines.filter(
            all_of(any_of(is_fee, is_covered_usage), non_empty(*_RESERVATION_KEYS))
        )
        .groupBy(
            *_RESERVATION_KEYS,
            *alias_expressions(
                **fee_interval_exprs,
                fee_account_id=f"IF({rules.IS_RESERVATION_FEE}, account_id, NULL)",
                first_month=truncate_to_month(
                    f"greatest(start_day, {literal(window.start)})"
                ),
            ),
        )
        .agg(*alias_expressions(hours=total("usage_amount")))
    )
    clipped_end = f"least(usage_end, {midnight(window.end)})"
    last_month = f"IF(usage_end IS NULL, first_month, {truncate_to_month(f'{clipped_end} - INTERVAL 1 MICROSECOND')})"
    overlap_seconds = seconds_between(
        f"greatest(usage_start, {midnight(window.start)}, CAST(usage_month AS TIMESTAMP_NTZ))",
        f"least({clipped_end}, CAST(add_months(usage_month, 1) AS TIMESTAMP_NTZ))",
    )
    proration_factor = (
        f"{overlap_seconds} / {seconds_between('usage_start', 'usage_end')}"
    )
    monthly_rows = hour_totals.select(
        "*",
        *alias_expressions(
            usage_month=f"explode({month_sequence('first_month', last_month)})"
        ),
    )
    return monthly_rows.select(
        "*",
        *alias_expressions(
            has_fee="usage_end IS NOT NULL",
            # Prorated hours can be repeating decimals, so use a higher scale than the usual ten.
            purchased=f"IF(has_fee, CAST(double(hours) * ({proration_factor}) AS DECIMAL(33, 18)), 0)",
            used="IF(has_fee, 0, hours)",
        ),
    )


def compute_reservation_utilization(lines: DataFrame, window: DateRange) -> DataFrame:
    """Compute purchased and used hours per reservation in the window.

    Used hours include usage by any account. `account_id` is the reservation's owner.
    """
    return (
        _aggregate_reservation_months(lines, window)
        .groupBy(*_RESERVATION_KEYS)
        .agg(
            *alias_expressions(
                account_id="min(fee_account_id)",
                has_fee="bool_or(has_fee)",
                **_HOUR_SUMS,
            )
        )
        .filter("has_fee")
        .select(*_RESERVATION_KEYS, "account_id", *alias_expressions(**_HOUR_METRICS))
    )


def compute_monthly_reservation_utilization(
    lines: DataFrame, roster: DataFrame, window: DateRange
) -> DataFrame:
    """Compute purchased and used reservation hours per owning roster account, product and month."""
    keys = ["account_id", "product_code", "usage_month"]
    reservation_window = over(_RESERVATION_KEYS)
    owner_totals = (
        _aggregate_reservation_months(lines, window)
        .groupBy(*_RESERVATION_KEYS, "usage_month")
        .agg(
            *alias_expressions(
                fee_account_id="min(fee_account_id)",
                has_fee="bool_or(has_fee)",
                **_HOUR_SUMS,
            )
        )
        .select(
            "*",
            *alias_expressions(
                account_id=f"min(fee_account_id) {reservation_window}",
                is_paid=f"bool_or(has_fee) {reservation_window}",
            ),
        )
        .filter("is_paid")
        .groupBy(*keys)
        .agg(*alias_expressions(**_HOUR_SUMS))
    )
    return filter_in_roster(owner_totals, roster).select(
        *keys, *alias_expressions(**_HOUR_METRICS)
    )


def match_idle_reservations(lines: DataFrame) -> DataFrame:
    """Match a payer's idle reserved capacity to on-demand usage in the same instance family, in normalized units."""
    pool_keys = [
        "payer_account_id",
        "billing_period",
        "product_code",
        "instance_family",
    ]
    is_reserved = all_of(
        rules.HAS_RESERVATION,
        any_of(rules.IS_RESERVATION_FEE, rules.IS_RESERVATION_COVERED),
    )
    is_on_demand = all_of(rules.IS_ON_DEMAND, rules.HAS_ON_DEMAND_DESCRIPTION)
    has_pool_keys = all_of(
        "billing_period IS NOT NULL",
        non_empty("payer_account_id", "product_code", "instance_family"),
    )
    normalized_units = "usage_amount * normalization_factor"
    pool_totals = (
        lines.filter(all_of(has_pool_keys, any_of(is_reserved, is_on_demand)))
        .groupBy(*pool_keys, "reservation_arn")
        .agg(
            *alias_expressions(
                unused=f"{total(normalized_units, rules.IS_RESERVATION_FEE)} - {total(normalized_units, rules.IS_RESERVATION_COVERED)}",
                on_demand=total(normalized_units, rules.IS_ON_DEMAND),
            )
        )
        .groupBy(*pool_keys)
        .agg(
            *alias_expressions(
                idle_units="sum(greatest(unused, 0))", on_demand_units="sum(on_demand)"
            )
        )
        .select(
            "*", *alias_expressions(movable_units="least(idle_units, on_demand_units)")
        )
    )
    return cast_decimals_to_double(pool_totals).filter(
        f"movable_units > {AMOUNT_EPSILON}"
    )


def compute_net_savings(lines: DataFrame) -> DataFrame:
    """Compute each commitment's net savings against list prices per billing period, with a running total."""
    is_commitment_line = all_of(
        rules.HAS_COMMITMENT,
        any_of(rules.IS_FEE, rules.IS_COVERED),
        "billing_period IS NOT NULL",
    )
    cumulative_window = over(
        ["commitment_arn"], "billing_period", FRAME_THROUGH_CURRENT_ROW
    )
    return cast_decimals_to_double(
        lines.filter(is_commitment_line)
        .groupBy(
            *alias_expressions(commitment_arn=rules.COMMITMENT_ARN), "billing_period"
        )
        .agg(
            *alias_expressions(
                commitment_cost=COMMITMENT_COST,
                covered_list_cost=total("list_cost", rules.IS_COVERED),
            )
        )
        .select(
            "*", *alias_expressions(net_savings="covered_list_cost - commitment_cost")
        )
        .select(
            "*",
            *alias_expressions(savings_to_date=f"sum(net_savings) {cumulative_window}"),
        )
    )


def compute_effective_savings(lines: DataFrame) -> DataFrame:
    """Compute net savings as a share of commitment-eligible list cost, per payer and billing period.

    Buying more commitments raises coverage and lowers utilization. The effective savings rate captures this trade-off.
    """
    is_committable = any_of(
        rules.IS_COVERED, rules.IS_UNCOVERED_COMPUTE, rules.IS_UNRESERVED_INSTANCE
    )
    has_billing_keys = all_of(
        non_empty("payer_account_id"), "billing_period IS NOT NULL"
    )
    return cast_decimals_to_double(
        lines.filter(all_of(has_billing_keys, any_of(rules.IS_FEE, is_committable)))
        .groupBy("payer_account_id", "billing_period")
        .agg(
            *alias_expressions(
                committable_list_cost=total("list_cost", f"NOT {rules.IS_FEE}"),
                covered_list_cost=total("list_cost", rules.IS_COVERED),
                commitment_cost=COMMITMENT_COST,
            )
        )
        .select(
            "*",
            *alias_expressions(
                net_savings="covered_list_cost - commitment_cost",
                coverage_pct=percent("covered_list_cost", "committable_list_cost"),
                effective_savings_pct=percent("net_savings", "committable_list_cost"),
            ),
        )
    )
