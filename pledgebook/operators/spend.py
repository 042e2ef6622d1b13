"""Spend analysis: cost breakdowns and usage patterns that identify candidates for commitments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from pledgebook.dates import HOURS_PER_DAY, DateRange
from pledgebook.functions import line_rules as rules
from pledgebook.functions.amounts import (
    AMOUNT_EPSILON,
    decimal_sum,
    percent,
    total,
    cast_decimals_to_double,
)
from pledgebook.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    all_of,
    literal,
    alias_expressions,
    over,
)
from pledgebook.functions.text import first_word, non_empty
from pledgebook.functions.times import hours_between, truncate_to_month
from pledgebook.operators.accounts import filter_in_roster
from pledgebook.operators.recommendations import build_uncovered_compute_steps
from pledgebook.skew import salt_expr

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of approx_percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = (10, 50, 90, 99)


def aggregate_cost_by_description(lines: DataFrame) -> DataFrame:
    """Aggregate row count and unblended cost by account, billing period and description."""
    aggregations = alias_expressions(
        row_count="count(*)", unblended_cost=f"double({total('unblended_cost')})"
    )
    return lines.groupBy("account_id", "billing_period", "description").agg(
        *aggregations
    )


def compute_purchase_option_mix(lines: DataFrame) -> DataFrame:
    """Compute each account's monthly list cost by purchase option, with its current and previous month's share."""
    month_window = over(["account_id"], "billing_month", "RANGE CURRENT ROW")
    option_window = over(["account_id", "purchase_option"], "billing_month")
    is_consecutive_month = (
        f"lag(billing_month) {option_window} = add_months(billing_month, -1)"
    )
    return cast_decimals_to_double(
        lines.filter(
            all_of(
                rules.IS_USAGE, non_empty("account_id"), "billing_period IS NOT NULL"
            )
        )
        .groupBy(
            "account_id",
            *alias_expressions(
                billing_month=truncate_to_month("billing_period"),
                purchase_option=rules.PURCHASE_OPTION,
            ),
        )
        .agg(*alias_expressions(list_cost=total("list_cost")))
        .select(
            "*",
            *alias_expressions(
                share_pct=percent("list_cost", f"sum(list_cost) {month_window}")
            ),
        )
        .select(
            "*",
            *alias_expressions(
                previous_share_pct=f"IF({is_consecutive_month}, lag(share_pct) {option_window}, NULL)"
            ),
        )
    )


def compute_spot_savings(lines: DataFrame) -> DataFrame:
    """Compute spot instance savings against list prices per billing period, region and instance type."""
    has_costs = "list_cost IS NOT NULL AND unblended_cost IS NOT NULL"
    return cast_decimals_to_double(
        lines.filter(
            all_of(
                rules.IS_SPOT_INSTANCE, f"{rules.HAS_COMMITMENT} IS NOT TRUE", has_costs
            )
        )
        .groupBy(
            "billing_period",
            "region",
            *alias_expressions(instance_type=first_word("description")),
        )
        .agg(
            *alias_expressions(
                usage_hours=total("usage_amount"),
                list_cost=total("list_cost"),
                paid_cost=total("unblended_cost"),
            )
        )
        .select(
            "*",
            *alias_expressions(
                savings_pct=percent("list_cost - paid_cost", "list_cost")
            ),
        )
    )


def get_top_uncovered_resources(
    lines: DataFrame, roster: DataFrame, window: DateRange, top_n: int = 5
) -> DataFrame:
    """Return each roster account's `top_n` resources by on-demand spend eligible for a savings plan."""
    resource_spend = (
        lines.filter(
            all_of(
                window.holds("start_day"),
                rules.IS_UNCOVERED_COMPUTE,
                non_empty("resource_id"),
            )
        )
        .groupBy("account_id", "resource_id")
        .agg(
            *alias_expressions(
                spend=total("list_cost"), active_days="count(DISTINCT start_day)"
            )
        )
        .filter("spend > 0")
    )
    # One account can own most resources, so rank within salt buckets first to avoid skew.
    # Each bucket's total is then read from its top-ranked row, so it is counted only once.
    spend_order = "spend DESC, resource_id"
    salted_keys = ["account_id", salt_expr(["resource_id"])]
    candidates = resource_spend.select(
        "*",
        *alias_expressions(
            slice_rank=f"row_number() {over(salted_keys, spend_order)}",
            slice_spend=decimal_sum("spend", over(salted_keys)),
        ),
    ).filter(f"slice_rank <= {top_n:d}")
    account_spend = f"sum(IF(slice_rank = 1, slice_spend, 0)) {over(['account_id'])}"
    ranked = candidates.select(
        "account_id",
        "resource_id",
        *alias_expressions(
            spend_rank=f"row_number() {over(['account_id'], spend_order)}",
            on_demand_spend="double(spend)",
            active_days="active_days",
            share_pct=percent("spend", account_spend),
        ),
    )
    return filter_in_roster(ranked.filter(f"spend_rank <= {top_n:d}"), roster)


def find_continuous_runs(lines: DataFrame, min_hours: int = 720) -> DataFrame:
    """Find intervals of at least `min_hours` in which an instance was continuously billed on demand."""
    keys = ["account_id", "resource_id"]
    is_running_on_demand = all_of(
        rules.IS_ON_DEMAND,
        rules.HAS_ON_DEMAND_DESCRIPTION,
        "usage_amount > 0",
        "usage_end > usage_start",
    )
    # Limit skew from hot resources: pre-aggregate by start time and merge within each month
    # before the final merge, which sends all of a resource's rows to a single task.
    intervals = (
        lines.filter(all_of(is_running_on_demand, non_empty(*keys)))
        .groupBy(*keys, "usage_start")
        .agg(
            *alias_expressions(
                usage_end="max(usage_end)",
                row_count="count(*)",
                list_cost=total("list_cost"),
            )
        )
    )
    monthly_runs = _merge_intervals(
        intervals.select(
            "*", *alias_expressions(month=truncate_to_month("usage_start"))
        ),
        [*keys, "month"],
    )
    return cast_decimals_to_double(
        _merge_intervals(monthly_runs, keys)
        .filter(f"usage_end - usage_start >= INTERVAL {min_hours:d} HOURS")
        .withColumnsRenamed({"usage_start": "run_start", "usage_end": "run_end"})
    )


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, summing their row counts and list cost."""
    starts_after_gap = f"usage_start > max(usage_end) {over(keys, 'usage_start', FRAME_BEFORE_CURRENT_ROW)}"
    return (
        intervals.select("*", *alias_expressions(after_gap=starts_after_gap))
        .select(
            "*",
            *alias_expressions(
                run=f"count_if(after_gap) {over(keys, 'usage_start', FRAME_THROUGH_CURRENT_ROW)}"
            ),
        )
        .groupBy(*keys, "run")
        .agg(
            *alias_expressions(
                usage_start="min(usage_start)",
                usage_end="max(usage_end)",
                row_count="sum(row_count)",
                list_cost=decimal_sum("list_cost"),
            )
        )
        .drop("run")
    )


def compute_weekly_profile(lines: DataFrame, window: DateRange) -> DataFrame:
    """Compute the minimum, mean and maximum uncovered compute spend per payer and hour of the week."""
    payer_keys = ["payer_account_id"]
    weekday = f"int(({window.start.weekday()} + hour DIV {HOURS_PER_DAY}) % 7 + 1)"
    return (
        build_uncovered_compute_steps(lines, payer_keys, window)
        .select(
            "*",
            *alias_expressions(
                need=f"IF(demand < {AMOUNT_EPSILON}, 0, demand)",
                peak=f"max(demand) {over(payer_keys)}",
            ),
        )
        .filter(f"peak >= {AMOUNT_EPSILON}")
        .select(
            "*", *alias_expressions(hour="explode(sequence(from_hour, to_hour - 1))")
        )
        .groupBy(
            *payer_keys,
            *alias_expressions(
                day_of_week=weekday, hour_of_day=f"hour % {HOURS_PER_DAY}"
            ),
        )
        .agg(
            *alias_expressions(
                min_demand="min(need)", mean_demand="avg(need)", max_demand="max(need)"
            )
        )
    )


def estimate_active_resources(lines: DataFrame) -> DataFrame:
    """Estimate distinct active and on-demand resources per service and billing period, with rollup totals.

    Only HyperLogLog sketches are shuffled. Totals are sketch unions, so a resource counts once at each rollup level.
    """
    keys = ["service_code", "billing_period"]
    return (
        lines.filter(
            all_of(
                rules.IS_USAGE,
                non_empty("resource_id", "service_code"),
                "billing_period IS NOT NULL",
            )
        )
        .groupBy(*keys, *alias_expressions(on_demand=rules.IS_ON_DEMAND))
        .agg(*alias_expressions(sketch=f"hll_sketch_agg(resource_id, {_SKETCH_BITS})"))
        .rollup(*keys)
        .agg(
            *alias_expressions(
                resource_count="hll_sketch_estimate(hll_union_agg(sketch))",
                on_demand_resource_count="hll_sketch_estimate(hll_union_agg(IF(on_demand, sketch, NULL)))",
            )
        )
    )


def estimate_rate_percentiles(lines: DataFrame, window: DateRange) -> DataFrame:
    """Estimate hourly list cost percentiles of uncovered compute line items per service and region."""
    quantiles = ", ".join(str(percentile / 100) for percentile in _PERCENTILES)
    hourly_rate = f"list_cost / {hours_between('usage_start', 'usage_end')}"
    rate_percentiles = (
        f"approx_percentile({hourly_rate}, array({quantiles}), {_PERCENTILE_ACCURACY})"
    )
    is_eligible = all_of(
        window.holds("start_day"),
        "usage_end > usage_start",
        "list_cost > 0",
        rules.IS_UNCOVERED_COMPUTE,
    )
    return (
        lines.filter(is_eligible)
        .groupBy("service_code", "region")
        .agg(*alias_expressions(row_count="count(*)", rates=rate_percentiles))
        .selectExpr(
            "*",
            *(
                f"rates[{index}] AS p{percentile}"
                for index, percentile in enumerate(_PERCENTILES)
            ),
        )
        .drop("rates")
    )


def compute_change_drivers(lines: DataFrame, window: DateRange) -> DataFrame:
    """Decompose the change in on-demand spend between the two halves of the window, per account and product.

    A new or ended resource contributes its entire change to the new or ended effect. For continuing resources, the
    usage effect is the change in usage times the previous on-demand share, and the remainder is the coverage effect.
    Spot usage is excluded.
    """
    keys = ["account_id", "product_code"]
    comparison_by_half = {"0": "<", "1": ">="}
    midpoint = literal(window.start + timedelta(window.days // 2))
    aggregations = {
        f"{metric}{half}": total(
            "list_cost", all_of(f"start_day {comparison} {midpoint}", condition)
        )
        for half, comparison in comparison_by_half.items()
        for metric, condition in (("usage", "true"), ("spend", rules.IS_ON_DEMAND))
    }
    resource_totals = (
        lines.filter(
            all_of(
                window.holds("start_day"),
                rules.IS_USAGE,
                non_empty(*keys),
                f"{rules.IS_SPOT} IS NOT TRUE",
            )
        )
        .groupBy(*keys, *alias_expressions(resource_id="coalesce(resource_id, '')"))
        .agg(*alias_expressions(**aggregations))
    )
    previous_share, current_share = (
        f"double(spend{half}) / double(usage{half})" for half in comparison_by_half
    )
    is_continuing = "usage0 > 0 AND usage1 > 0"
    return cast_decimals_to_double(
        resource_totals.groupBy(*keys).agg(
            *alias_expressions(
                previous_spend=decimal_sum("spend0"),
                current_spend=decimal_sum("spend1"),
                new_effect=decimal_sum(
                    "IF(usage0 <= 0 AND usage1 > 0, spend1 - spend0, 0)"
                ),
                ended_effect=decimal_sum("IF(usage1 <= 0, spend1 - spend0, 0)"),
                usage_effect=f"sum(IF({is_continuing}, double(usage1 - usage0) * {previous_share}, 0))",
                coverage_effect=f"sum(IF({is_continuing}, double(usage1) * ({current_share} - {previous_share}), 0))",
            )
        )
    )
