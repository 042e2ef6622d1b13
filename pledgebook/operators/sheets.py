"""Build the sheets of the commitment report by joining results to the account roster and sorting them for display.

Recommendations are passed in the *advice* format: rows with an `arrival` column as their sort key. They can come from
the provider or be computed from billing line items; both sources are handled the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.expressions import literal, alias_expressions, over
from pledgebook.functions.line_rules import CACHE_SERVICE, DATABASE_SERVICE
from pledgebook.functions.times import midnight
from pledgebook.operators.provider import PLAN_METRICS, with_hourly_commitment
from pledgebook.skew import get_last_per_key, salted_join

_ACCOUNT_NAME = "coalesce(account_name, '') AS account_name"


def to_advice(
    recommendations: DataFrame, as_of: date, order_by: Sequence[str]
) -> DataFrame:
    """Convert computed recommendations to the advice format.

    Sets `generated_at` to the report date and builds the ascending `arrival` sort key from `order_by`.
    """
    return recommendations.select(
        "*",
        *alias_expressions(
            generated_at=midnight(as_of), arrival=f"struct({', '.join(order_by)})"
        ),
    )


def build_compute_plan_sheet(
    roster: DataFrame,
    daily_totals: DataFrame,
    coverage: DataFrame,
    recommendations: DataFrame,
) -> DataFrame:
    """Return each account's hourly commitment, coverage and latest recommendation.

    Accounts are sorted in roster order, followed by accounts not in the roster in order of first arrival.
    """
    latest_recommendations = get_last_per_key(
        recommendations,
        ["account_id"],
        PLAN_METRICS,
        "arrival",
        first_seen="min(arrival)",
    )
    return (
        with_hourly_commitment(roster, daily_totals)
        .join(coverage, "account_id", "left")
        .join(latest_recommendations, "account_id", "full")
        .orderBy(F.asc_nulls_last("pos"), "first_seen")
        .selectExpr(
            "account_id",
            _ACCOUNT_NAME,
            "hourly_commitment",
            "covered_spend",
            "on_demand_spend",
            "coverage_pct",
            *PLAN_METRICS,
        )
    )


def build_instance_plan_sheet(
    roster: DataFrame, recommendations: DataFrame, all_regions: bool = False
) -> DataFrame:
    """Return the latest recommendation per account and instance family, and also per region if `all_regions` is set."""
    series_keys = ["instance_family", "region"] if all_regions else ["instance_family"]
    return (
        get_last_per_key(
            recommendations,
            ["account_id", *series_keys],
            PLAN_METRICS,
            "arrival",
            first_seen="min(arrival)",
        )
        .select(
            "*",
            *alias_expressions(
                account_first_seen=f"min(first_seen) {over(['account_id'])}"
            ),
        )
        .join(roster, "account_id", "left")
        .orderBy(F.asc_nulls_last("pos"), "account_first_seen", "first_seen")
        .selectExpr("account_id", _ACCOUNT_NAME, *series_keys, *PLAN_METRICS)
    )


def build_cache_reservation_sheet(
    roster: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return all cache reservation recommendations for roster accounts, in arrival order."""
    cache_recommendations = recommendations.filter(f"service = '{CACHE_SERVICE}'")
    return _build_reservation_sheet(
        roster,
        cache_recommendations,
        "instance_type AS node_type",
        "engine AS cache_engine",
    )


def build_database_reservation_sheet(
    roster: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return all database reservation recommendations for roster accounts, in arrival order."""
    database_recommendations = recommendations.filter(f"service = '{DATABASE_SERVICE}'")
    return _build_reservation_sheet(
        roster, database_recommendations, "engine AS database_engine", "instance_type"
    )


def _build_reservation_sheet(
    roster: DataFrame,
    recommendations: DataFrame,
    column_before_quantity: str,
    column_after_quantity: str,
) -> DataFrame:
    return (
        salted_join(
            recommendations,
            roster.select("account_id", "account_name"),
            ["account_id"],
            ["arrival"],
        )
        .orderBy("arrival")
        .selectExpr(
            "generated_at",
            "account_id",
            "account_name",
            "utilization_pct",
            column_before_quantity,
            "double(quantity) AS quantity",
            "normalized_units",
            column_after_quantity,
            "monthly_savings",
            "break_even_months",
        )
    )


def build_coverage_sheet(
    roster: DataFrame, coverage: DataFrame, service: str, all_regions: bool = False
) -> DataFrame:
    """Return each roster account's coverage in the region with the most on-demand hours. Null hours rank highest.

    If `all_regions` is set, return one row per account and region instead.
    """
    region_coverage = coverage.filter(f"service = {literal(service)}")
    if not all_regions:
        rank = f"row_number() {over(['account_id'], 'on_demand_hours DESC NULLS FIRST, region NULLS LAST')}"
        region_coverage = region_coverage.select(
            "*", *alias_expressions(rank=rank)
        ).filter("rank = 1")
    return (
        roster.join(region_coverage, "account_id", "left")
        .orderBy("pos", F.asc_nulls_last("region"))
        .selectExpr(
            "account_id",
            "account_name",
            "region",
            "reserved_hours",
            "on_demand_hours",
            "coverage_pct",
            "on_demand_cost",
        )
    )


def sort_inventory(inventory: DataFrame) -> DataFrame:
    sort_columns = (
        "commitment_type",
        "commitment_arn",
        "expires_at",
        "account_id",
        "billing_period",
    )
    return inventory.orderBy(*map(F.asc_nulls_last, sort_columns))


def build_purchased_sheet(
    inventory: DataFrame, purchase_option: str, latest_only: bool = False
) -> DataFrame:
    """Return the active plans or reservations per billing period.

    If `latest_only` is set, keep only the latest billing period for each commitment and account.
    """
    commitments = inventory.filter(f"purchase_option = {literal(purchase_option)}")
    if latest_only:
        rank = f"rank() {over(['commitment_arn', 'account_id'], 'billing_period DESC')}"
        commitments = commitments.select("*", *alias_expressions(rank=rank)).filter(
            "rank = 1"
        )
    return sort_inventory(commitments).selectExpr(
        "account_id",
        "account_name",
        "commitment_type",
        "commitment_arn",
        "expires_at",
        "instance_type",
        "term",
        "payment",
    )
