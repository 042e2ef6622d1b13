"""Jobs that flatten saved provider API responses and track their recommendations over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pledgebook.dates import DateRange, month_start
from pledgebook.functions.expressions import literal
from pledgebook.functions.times import truncate_to_day
from pledgebook.operators import budget, provider, provider_checks
from pledgebook.operators.merges import AdviceHistoryTable
from pledgebook.plans.defaults import WINDOW
from pledgebook.session import resolve_output_path
from pledgebook.sources import responses
from pledgebook.sources.inputs import Inputs, Source
from pledgebook.sources.offers import COMPUTE_PLAN
from pledgebook.sources.responses import (
    PLAN_LISTS,
    PLAN_RECOMMENDATIONS,
    PLAN_UTILIZATION,
    RESERVATION_RECOMMENDATIONS,
)


def load_plan_advice(
    inputs: Inputs,
    plan_type: str,
    fetch_date: date | None = None,
    amount_type: str = "DOUBLE",
) -> DataFrame:
    details = responses.parse_plan_recommendations(
        inputs.responses(PLAN_RECOMMENDATIONS, fetch_date), amount_type
    )
    return provider.get_plan_advice(details, plan_type)


def load_reservation_advice(
    inputs: Inputs, service: str, fetch_date: date, all_groups: bool = False
) -> DataFrame:
    details = responses.parse_reservation_recommendations(
        inputs.responses(RESERVATION_RECOMMENDATIONS, fetch_date), service
    )
    return provider.get_reservation_advice(details, service, all_groups)


def load_reported_commitments(inputs: Inputs, fetch_date: date) -> DataFrame:
    """Load each account's commitment for the first of the month, as reported by the provider on `fetch_date`."""
    buckets = responses.parse_plan_utilization(
        inputs.responses(PLAN_UTILIZATION, fetch_date)
    )
    return provider.get_commitment_for_day(buckets, month_start(fetch_date))


def read_sp_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Read all daily buckets from the saved savings plan utilization responses as typed rows."""
    return responses.parse_plan_utilization(
        Inputs(spark, source).responses(PLAN_UTILIZATION)
    )


def read_sp_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Read all of the provider's compute and instance savings plan recommendations as typed rows."""
    details = responses.parse_plan_recommendations(
        Inputs(spark, source).responses(PLAN_RECOMMENDATIONS)
    )
    return details.drop("payer_account_id")


def read_ri_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Read the provider's cache and database reservation recommendations from all groups and pages."""
    return responses.parse_reservation_recommendations(
        Inputs(spark, source).responses(RESERVATION_RECOMMENDATIONS)
    )


def read_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Read all entries from the saved plan lists, with each plan's owner account."""
    return responses.parse_plan_lists(Inputs(spark, source).responses(PLAN_LISTS))


def hourly_commitment(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Return each roster account's hourly commitment, as reported by the provider for the first of the month."""
    inputs = Inputs(spark, source)
    accounts = provider.with_hourly_commitment(
        inputs.roster, load_reported_commitments(inputs, window.end)
    )
    return accounts.select("account_id", "hourly_commitment")


def plan_commitment_by_account(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Aggregate plan count and hourly commitment by owner account from the report date's plan lists."""
    inputs = Inputs(spark, source)
    return provider.aggregate_commitment_by_owner(
        responses.parse_plan_lists(inputs.responses(PLAN_LISTS, window.end)),
        inputs.roster,
    )


def recommendation_history_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest fetch into the history table of each account's recommended compute commitment.

    The first run backfills the history from all earlier fetches. Later runs resume from the latest `last_seen` date.
    """
    inputs = Inputs(spark, source)
    history = AdviceHistoryTable(
        spark, resolve_output_path(spark, output_dir, "advice_history")
    )
    saved_responses = inputs.responses(PLAN_RECOMMENDATIONS)

    def load_advice(condition: str) -> DataFrame:
        return provider.get_plan_advice(
            responses.parse_plan_recommendations(saved_responses.filter(condition)),
            COMPUTE_PLAN,
        )

    fetch_date = truncate_to_day("fetched_at")
    if history.table.exists():
        watermark = history.read().selectExpr("max(last_seen)").first()[0] or date.min
    else:
        watermark = (
            saved_responses.selectExpr(f"max({fetch_date})").first()[0] or date.min
        )
        history.merge(load_advice(f"{fetch_date} < {literal(watermark)}"))
    history.merge(load_advice(f"{fetch_date} >= {literal(watermark)}"))
    return history.read()


def recommendation_follow_up(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each compute plan recommendation was followed by a plan purchase within two weeks."""
    inputs = Inputs(spark, source)
    return provider_checks.match_advice_to_purchases(
        load_plan_advice(inputs, COMPUTE_PLAN), inputs.lines
    )


def budgeted_purchase_plan(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Select each payer's recommended compute plans to purchase within a budget of half their total cost."""
    return budget.build_purchase_plan(
        load_plan_advice(Inputs(spark, source), COMPUTE_PLAN, window.end, "STRING")
    )
