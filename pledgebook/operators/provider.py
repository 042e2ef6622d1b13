"""Queries over flattened provider responses. Retried requests produce duplicate items, of which the latest is kept."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pledgebook.dates import HOURS_PER_DAY
from pledgebook.functions.amounts import total
from pledgebook.functions.expressions import all_of, literal, alias_expressions
from pledgebook.functions.text import non_empty
from pledgebook.functions.times import truncate_to_day
from pledgebook.skew import get_last_per_key

RESPONSE_ORDER = "struct(response_id, pos)"
PLAN_METRICS = (
    "recommended_hourly_commitment",
    "estimated_savings",
    "estimated_savings_pct",
)


def get_plan_advice(details: DataFrame, plan_type: str) -> DataFrame:
    """Return the `plan_type` recommendations that have an account ID, adding `fetch_date` and the `arrival` sort key."""
    return details.filter(
        all_of(f"plan_type = {literal(plan_type)}", non_empty("account_id"))
    ).select(
        "*",
        *alias_expressions(
            fetch_date=truncate_to_day("fetched_at"), arrival=RESPONSE_ORDER
        ),
    )


def get_latest_daily_advice(advice: DataFrame) -> DataFrame:
    """Return the latest recommended commitment per account and fetch date."""
    return get_last_per_key(
        advice,
        ["account_id", "fetch_date"],
        ["recommended_hourly_commitment"],
        "arrival",
    )


def get_reservation_advice(
    details: DataFrame, service: str, all_groups: bool = False
) -> DataFrame:
    """Return recommendations from each response's first group, or all groups, adding `service` and the `arrival` sort key."""
    selected = details if all_groups else details.filter("group_pos = 0")
    return selected.select(
        "*",
        *alias_expressions(
            service=literal(service), arrival="struct(response_id, group_pos, pos)"
        ),
    )


def get_commitment_for_day(buckets: DataFrame, day: date) -> DataFrame:
    """Return each account's `total_commitment` for `day`, from its latest utilization response starting on that day."""
    first_buckets = buckets.filter(f"pos = 0 AND usage_date = {literal(day)}")
    return get_last_per_key(
        first_buckets, ["account_id"], ["total_commitment"], "response_id"
    )


def with_hourly_commitment(roster: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Add `hourly_commitment` to the roster: each account's daily total divided by 24, rounded half-even to cents."""
    hourly_expr = f"double(bround(try_cast(total_commitment AS DECIMAL(33, 18)) / {HOURS_PER_DAY}, 2))"
    return roster.join(daily_totals, "account_id", "left").select(
        *roster.columns, *alias_expressions(hourly_commitment=hourly_expr)
    )


def get_current_plans(plans: DataFrame) -> DataFrame:
    """Return the latest record for each listed plan that has an owner account."""
    owned_plans = plans.filter(non_empty("account_id"))
    return get_last_per_key(
        owned_plans,
        ["account_id", "plan_arn"],
        ["state", "hourly_commitment"],
        RESPONSE_ORDER,
    )


def aggregate_commitment_by_owner(plans: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the listed plans that each account owns, in any state, and sum their hourly commitment."""
    return (
        get_current_plans(plans)
        .groupBy("account_id")
        .agg(
            *alias_expressions(
                plan_count="count(*)",
                hourly_commitment=f"double({total('hourly_commitment')})",
            )
        )
        .join(roster, "account_id", "left")
        .select(
            "account_id",
            *alias_expressions(account_name="coalesce(account_name, '')"),
            "plan_count",
            "hourly_commitment",
        )
    )
