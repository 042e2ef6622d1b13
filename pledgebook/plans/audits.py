"""Data quality and reconciliation jobs that check consistency within and across inputs."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pledgebook.dates import DateRange, month_start
from pledgebook.functions.line_rules import CACHE_SERVICE, DATABASE_SERVICE
from pledgebook.operators import billing_checks, provider_checks, recommendations
from pledgebook.plans.advice import load_plan_advice, load_reservation_advice
from pledgebook.plans.defaults import FIRST_FETCH_OF_MONTH, WINDOW
from pledgebook.session import cut_lineage, resolve_output_path
from pledgebook.sinks.tables import StoredTable
from pledgebook.sources import responses
from pledgebook.sources.inputs import Inputs, Source
from pledgebook.sources.offers import COMPUTE_PLAN, RESERVED


def response_audit(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count successful, empty and failed provider responses per fetch, and quarantine the failures for retry."""
    inputs = Inputs(spark, source)
    classified_by_kind = (
        provider_checks.classify_responses(inputs.responses(kind), kind)
        for kind in responses.RESPONSE_KINDS
    )
    classified = cut_lineage(reduce(DataFrame.unionByName, classified_by_kind))
    quarantine = StoredTable(
        spark, resolve_output_path(spark, output_dir, "failed_responses")
    )
    quarantine.overwrite(classified.filter("failed").drop("failed", "item_count"))
    return provider_checks.count_responses(classified)


def unlisted_accounts(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Find accounts with commitments or reservation recommendations that are missing from the roster and thus the report."""
    inputs = Inputs(spark, source)
    advice_by_kind = {
        "cache_ri": load_reservation_advice(inputs, CACHE_SERVICE, window.end),
        "database_ri": load_reservation_advice(inputs, DATABASE_SERVICE, window.end),
    }
    return billing_checks.find_unlisted_accounts(
        inputs.lines, advice_by_kind, inputs.roster
    )


def commitment_reconciliation(
    spark: SparkSession, source: Source, fetch_date: date = FIRST_FETCH_OF_MONTH
) -> DataFrame:
    """Reconcile start-of-month commitments across billing line items, utilization responses and plan lists."""
    inputs = Inputs(spark, source)
    buckets = responses.parse_plan_utilization(
        inputs.responses(responses.PLAN_UTILIZATION, fetch_date)
    )
    plans = responses.parse_plan_lists(
        inputs.responses(responses.PLAN_LISTS, fetch_date)
    )
    return provider_checks.reconcile_commitments(
        inputs.lines, buckets, plans, month_start(fetch_date)
    )


def recommendation_comparison(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Compare the provider's compute plan recommendations with those computed from billing line items."""
    inputs = Inputs(spark, source)
    computed = recommendations.recommend_compute_plans(
        inputs.lines, inputs.offer(COMPUTE_PLAN), window
    )
    return provider_checks.compare_plan_advice(
        load_plan_advice(inputs, COMPUTE_PLAN, window.end), computed
    )


def ri_recommendation_comparison(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Compare the provider's cache and database recommendations with those computed from billing line items."""
    inputs = Inputs(spark, source)
    kind = responses.RESERVATION_RECOMMENDATIONS
    details = responses.parse_reservation_recommendations(
        responses.deduplicate_retries(inputs.responses(kind, window.end), kind)
    )
    computed = recommendations.recommend_reservations(
        inputs.lines, inputs.offer(RESERVED), window
    )
    return provider_checks.compare_reservation_advice(details, computed)


def restatement_impact(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Measure the impact of duplicate and restated billing rows on each roster account's reported plan coverage."""
    inputs = Inputs(spark, source)
    return billing_checks.restatement_impact(inputs.lines, inputs.roster, window)


def ri_description_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find hours that reservation coverage misclassifies because the description contradicts the line item type."""
    return billing_checks.find_description_mismatches(Inputs(spark, source).lines)


def orphan_covered_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Find usage marked as covered by an expired or unbilled commitment."""
    return billing_checks.find_orphan_usage(Inputs(spark, source).lines)


def billing_gap_days(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Find gaps in each payer's billing export that could be mistaken for days with no usage."""
    return billing_checks.find_usage_gaps(Inputs(spark, source).lines, window)
