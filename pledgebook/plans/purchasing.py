"""Jobs that compute savings plan and reservation purchase recommendations from billing lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pledgebook.dates import DateRange, month_start
from pledgebook.functions.line_rules import RESERVABLE_SERVICES
from pledgebook.operators import portfolio, recommendations, renewals
from pledgebook.plans.defaults import WINDOW
from pledgebook.sources.inputs import Inputs, Source
from pledgebook.sources.offers import (
    COMPUTE_PLAN,
    INSTANCE_PLAN,
    RESERVED,
    STANDARD_TERMS,
    Terms,
)


def compute_sp_recommendation(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Recommend the compute plan that maximizes each account's savings over the window."""
    inputs = Inputs(spark, source)
    return recommendations.recommend_compute_plans(
        inputs.lines, inputs.offer(COMPUTE_PLAN, terms), window
    )


def instance_sp_recommendation(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Recommend the instance plan that maximizes savings over the window, per account, family and region."""
    inputs = Inputs(spark, source)
    return recommendations.recommend_instance_plans(
        inputs.lines, inputs.offer(INSTANCE_PLAN, terms), window
    )


def ri_recommendation(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    terms: Terms = STANDARD_TERMS,
    services: Sequence[str] = RESERVABLE_SERVICES,
) -> DataFrame:
    """Recommend cache node and database instance reservations, with their break-even points."""
    inputs = Inputs(spark, source)
    return recommendations.recommend_reservations(
        inputs.lines, inputs.offer(RESERVED, terms), window, services
    )


def size_flexible_ri_recommendation(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Recommend the database capacity to reserve per instance family, regardless of instance size."""
    inputs = Inputs(spark, source)
    return recommendations.recommend_size_flexible_reservations(
        inputs.lines, inputs.offer(RESERVED, terms), window
    )


def pooled_sp_recommendation(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Compute each payer's additional savings from buying one shared compute plan instead of one per account."""
    inputs = Inputs(spark, source)
    return recommendations.recommend_pooled_plans(
        inputs.lines, inputs.offer(COMPUTE_PLAN, terms), window
    )


def sp_offer_comparison(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Compare the savings and committed spend of each account's compute plan across all offers."""
    inputs = Inputs(spark, source)
    offers = [offer for offer in inputs.offers if offer.plan_type == COMPUTE_PLAN]
    return recommendations.compare_offers(inputs.lines, offers, window)


def layered_sp_recommendation(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Recommend instance plans, then a compute plan for the remaining usage, so that their savings are additive."""
    inputs = Inputs(spark, source)
    offers = inputs.offer(INSTANCE_PLAN, terms), inputs.offer(COMPUTE_PLAN, terms)
    return recommendations.recommend_layered_plans(inputs.lines, *offers, window)


def commitment_portfolio_plan(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Jointly optimize each account's instance plans and compute plan to a provably near-minimal cost."""
    inputs = Inputs(spark, source)
    offers = inputs.offer(INSTANCE_PLAN, terms), inputs.offer(COMPUTE_PLAN, terms)
    return portfolio.optimize_portfolios(inputs.lines, *offers, window)


def sp_recommendation_backtest(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Backtest compute plans sized on the first of each of the last three months against the following 30 days."""
    inputs = Inputs(spark, source)
    decision_dates = [
        month_start(window.end, month_offset) for month_offset in (-2, -1, 0)
    ]
    return recommendations.backtest(
        inputs.lines, inputs.offer(COMPUTE_PLAN, terms), decision_dates, window.days
    )


def renewal_schedule_plan(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Build each payer's schedule of renewals, lapses and new purchases for the next twelve months."""
    inputs = Inputs(spark, source)
    schedule = renewals.build_renewal_schedule(inputs.lines, inputs.offers, window)
    return schedule.orderBy(
        "payer_account_id", "due_date", "commitment_arn", "reserved_for"
    )
