"""Data quality checks on billing lines that explain missing or distorted values in the report."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.functions import line_rules as rules
from pledgebook.functions.amounts import decimal_sum, total, cast_decimals_to_double
from pledgebook.functions.expressions import (
    all_of,
    any_of,
    literal,
    alias_expressions,
    over,
)
from pledgebook.functions.text import non_empty
from pledgebook.functions.times import midnight
from pledgebook.operators.accounts import filter_not_in_roster
from pledgebook.operators.inventory import FIRST_BILLING_PERIOD, summarize_commitments
from pledgebook.operators.plan_coverage import (
    DAY_KEYS,
    compute_account_coverage_from_daily,
    aggregate_daily_eligible_spend,
)
from pledgebook.operators.reservation_coverage import explode_by_service
from pledgebook.operators.versions import find_duplicate_ids
from pledgebook.session import cut_lineage
from pledgebook.skew import salted_join
from pledgebook.sources.billing import require_merge_keys

# Conditions for rejecting a line, in priority order. The first match is reported.
REJECTION_REASONS = {
    "missing_account": "nullif(account_id, '') IS NULL",
    "missing_payer": "nullif(payer_account_id, '') IS NULL",
    "missing_line_type": "nullif(line_type, '') IS NULL",
    "missing_period": "billing_period IS NULL",
    "bad_interval": "(usage_end > usage_start) IS NOT TRUE",
    "missing_amount": f"{rules.IS_USAGE} AND (usage_amount IS NULL OR list_cost IS NULL)",
    "missing_commitment": f"({rules.IS_COVERED} OR {rules.IS_FEE}) AND {rules.HAS_COMMITMENT} IS NOT TRUE",
    "bad_expiry": f"{rules.IS_FEE} AND {rules.EXPIRES_AT} IS NULL",
}
# Null for a valid line.
REJECTION_REASON = (
    "CASE "
    + " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_REASONS.items()
    )
    + " END"
)


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Return counts, sums and time ranges per billing period and payer, for reconciling a load with the invoice."""
    keys = ["billing_period", "payer_account_id"]
    account_totals = lines.groupBy(*keys, "account_id").agg(
        *alias_expressions(
            row_count="count(*)",
            unblended_cost=total("unblended_cost"),
            list_cost=total("list_cost"),
            usage_start="min(usage_start)",
            usage_end="max(usage_end)",
        )
    )
    return account_totals.groupBy(*keys).agg(
        *alias_expressions(
            row_count="sum(row_count)",
            account_count="count(account_id)",
            unblended_cost="double(sum(unblended_cost))",
            list_cost="double(sum(list_cost))",
            first_usage_start="min(usage_start)",
            last_usage_end="max(usage_end)",
        )
    )


def find_usage_gaps(lines: DataFrame, window: DateRange) -> DataFrame:
    """Find the gaps between each payer's usage days, and count how many days of each gap fall in the window."""
    overlap_days = f"datediff(least(start_day, {literal(window.end)}), greatest(gap_start, {literal(window.start)}))"
    return (
        lines.filter(
            all_of(
                rules.IS_USAGE, non_empty("payer_account_id"), "start_day IS NOT NULL"
            )
        )
        .select("payer_account_id", "start_day")
        .distinct()
        .select(
            "*",
            *alias_expressions(
                gap_start=f"lag(start_day) {over(['payer_account_id'], 'start_day')} + 1"
            ),
        )
        .filter("gap_start < start_day")
        .select(
            "payer_account_id",
            *alias_expressions(
                first_missing_day="gap_start",
                last_missing_day="start_day - 1",
                day_count="bigint(datediff(start_day, gap_start))",
                days_in_window=f"bigint(greatest({overlap_days}, 0))",
            ),
        )
    )


def restatement_impact(
    lines: DataFrame, roster: DataFrame, window: DateRange
) -> DataFrame:
    """Return the roster accounts whose plan coverage would change if lines were deduplicated to their latest version.

    The report doesn't deduplicate the export, so a line that was loaded twice or restated counts more than once.
    """
    metrics = ("covered_spend", "on_demand_spend", "coverage_pct")
    count_aggs = {"row_count": "count(*)", "cost_count": "count(list_cost)"}
    daily_spend = cut_lineage(
        aggregate_daily_eligible_spend(
            require_merge_keys(lines),
            window.start,
            first_delivery="min(delivery_day)",
            **count_aggs,
        )
    )
    reported_df = compute_account_coverage_from_daily(
        daily_spend, roster, window
    ).select("account_id", *metrics)

    # A row delivered before all of the aggregated rows can't supersede any of them, so filter it out before the shuffle.
    (first_delivery,) = daily_spend.selectExpr("min(first_delivery)").first()
    recent_df = lines.filter(
        f"delivery_day >= {literal(first_delivery)}" if first_delivery else "false"
    )
    columns = (
        "account_id",
        "line_type",
        "service_code",
        "usage_type",
        "end_day",
        "list_cost",
    )
    eligible_df = recent_df.filter(
        all_of(f"end_day >= {literal(window.start)}", rules.IS_PLAN_ELIGIBLE)
    )
    duplicates_df = cut_lineage(
        eligible_df.select("line_id", "delivered_at", *columns).join(
            find_duplicate_ids(recent_df), "line_id"
        )
    )
    latest_df = duplicates_df.filter("delivered_at = last_delivered_at").dropDuplicates(
        ["line_id"]
    )

    # Subtract all versions of the duplicated lines from the daily totals, then add back the latest version.
    measures = ("plan_paid", "total_spend", *count_aggs)
    reversals_df = aggregate_daily_eligible_spend(
        duplicates_df, **count_aggs
    ).selectExpr(*DAY_KEYS, *(f"-{name} AS {name}" for name in measures))
    corrected_daily_spend = (
        reduce(
            DataFrame.unionByName,
            [
                daily_spend.drop("first_delivery"),
                reversals_df,
                aggregate_daily_eligible_spend(latest_df, **count_aggs),
            ],
        )
        .groupBy(*DAY_KEYS)
        .agg(
            *alias_expressions(
                plan_paid=decimal_sum("plan_paid"),
                total_spend=f"IF(sum(cost_count) > 0, {decimal_sum('total_spend')}, NULL)",
                row_count="sum(row_count)",
            )
        )
        .filter("row_count > 0")
    )
    corrected_df = compute_account_coverage_from_daily(
        corrected_daily_spend, roster, window
    ).select(
        "account_id",
        *alias_expressions(**{f"corrected_{name}": name for name in metrics}),
    )
    has_changed = any_of(
        *(f"{name} IS DISTINCT FROM corrected_{name}" for name in metrics)
    )
    return reported_df.join(corrected_df, "account_id", "left").filter(has_changed)


def find_description_mismatches(lines: DataFrame) -> DataFrame:
    """Find instance hours whose description contradicts their line type. Reservation coverage relies on the description."""
    described_as = f"""CASE
        WHEN {rules.HAS_RESERVED_DESCRIPTION} AND {rules.HAS_ON_DEMAND_DESCRIPTION} THEN 'both'
        WHEN {rules.HAS_RESERVED_DESCRIPTION} THEN 'reserved'
        WHEN {rules.HAS_ON_DEMAND_DESCRIPTION} THEN 'on_demand'
        ELSE 'neither' END"""
    is_instance_usage = all_of(
        any_of(rules.IS_ON_DEMAND, rules.IS_RESERVATION_COVERED),
        non_empty("instance_type"),
    )
    return cast_decimals_to_double(
        explode_by_service(lines)
        .filter(is_instance_usage)
        .select("*", *alias_expressions(described_as=described_as))
        .filter(f"described_as <> IF({rules.IS_ON_DEMAND}, 'on_demand', 'reserved')")
        .groupBy("service", "account_id", "line_type", "described_as")
        .agg(
            *alias_expressions(
                row_count="count(*)",
                usage_hours=total("usage_amount"),
                example="min(description)",
            )
        )
    )


def find_orphan_usage(lines: DataFrame) -> DataFrame:
    """Find usage billed as covered by a commitment that had expired or has no fee line in the period."""
    covered_usage = (
        lines.filter(
            all_of(rules.IS_COVERED, rules.HAS_COMMITMENT, "billing_period IS NOT NULL")
        )
        .groupBy(
            *alias_expressions(commitment_arn=rules.COMMITMENT_ARN),
            "billing_period",
            "usage_start",
        )
        .agg(*alias_expressions(row_count="count(*)", list_cost=total("list_cost")))
    )
    problem = """CASE
        WHEN usage_start >= expires_at THEN 'after_expiry'
        WHEN array_contains(fee_periods, billing_period) IS NOT TRUE THEN 'no_fee_row' END"""
    return (
        salted_join(
            covered_usage,
            summarize_commitments(lines),
            ["commitment_arn"],
            ["usage_start"],
            "left",
        )
        .select("*", *alias_expressions(problem=problem))
        .filter("problem IS NOT NULL")
        .groupBy("commitment_arn", "billing_period", "problem")
        .agg(
            *alias_expressions(
                row_count="sum(row_count)", list_cost="double(sum(list_cost))"
            )
        )
    )


def find_unlisted_accounts(
    lines: DataFrame,
    recommendations: Mapping[str, DataFrame],
    roster: DataFrame,
    since: date = FIRST_BILLING_PERIOD,
) -> DataFrame:
    """Find accounts missing from the roster that have fee lines or records in any of the `recommendations` tables."""
    fee_lines = lines.filter(
        all_of(rules.IS_FEE, f"billing_period >= {midnight(since)}")
    )
    source_dfs = [
        fee_lines.selectExpr(
            f"IF({rules.IS_PLAN_FEE}, 'sp_fee', 'ri_fee') AS source", "account_id"
        ),
        *(
            df.selectExpr(f"{literal(source)} AS source", "account_id")
            for source, df in recommendations.items()
        ),
    ]
    record_counts = (
        reduce(DataFrame.unionByName, source_dfs)
        .filter(non_empty("account_id"))
        .groupBy("source", "account_id")
        .agg(*alias_expressions(record_count="count(*)"))
    )
    return filter_not_in_roster(record_counts, roster)
