"""Jobs that report the inventory, utilization and cross-account sharing of purchased commitments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pledgebook.dates import DateRange, month_start
from pledgebook.functions.line_rules import matches_services
from pledgebook.operators import inventory, provider, sharing, utilization
from pledgebook.operators.sheets import sort_inventory
from pledgebook.plans.defaults import WINDOW
from pledgebook.sources.inputs import Inputs, Source


def classify_line_items(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each billing row by purchase option, commitment and commitment terms."""
    return inventory.classify_lines(Inputs(spark, source).lines)


def commitment_inventory(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    since: date = inventory.FIRST_BILLING_PERIOD,
    purchase_option: str | None = None,
) -> DataFrame:
    """List the roster accounts' savings plans and reservations active on the report date, per billing period.

    Set `purchase_option` to SavingsPlan or Reserved to list only that commitment type.
    """
    inputs = Inputs(spark, source)
    active = inventory.get_active_commitments(
        inputs.lines, inputs.roster, window.end, since
    )
    if purchase_option:
        active = active.filter(active.purchase_option == purchase_option)
    return sort_inventory(active.selectExpr(*inventory.INVENTORY_COLUMNS))


def expiring_commitments(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Find commitments that expire in the next 90 days and the usage that will lose coverage."""
    return inventory.find_expiring_commitments(Inputs(spark, source).lines, window.end)


def billed_hourly_commitment(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Compute each roster account's hourly commitment from its savings plan fees on the first of the month."""
    inputs = Inputs(spark, source)
    day_totals = utilization.compute_billed_commitments(
        inputs.lines, month_start(window.end)
    )
    return provider.with_hourly_commitment(inputs.roster, day_totals).select(
        "account_id", "hourly_commitment"
    )


def sp_utilization_daily(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Compute daily savings plan utilization for each roster account."""
    inputs = Inputs(spark, source)
    return utilization.compute_daily_plan_utilization(
        inputs.lines, inputs.roster, window
    )


def sp_utilization_monthly(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Compute monthly savings plan utilization for each roster account."""
    inputs = Inputs(spark, source)
    return utilization.compute_monthly_plan_utilization(
        inputs.lines, inputs.roster, window
    )


def ri_utilization_monthly(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    services: Sequence[str] | None = None,
) -> DataFrame:
    """Compute purchased and used reservation hours per owner, product and month, optionally filtered by `services`."""
    inputs = Inputs(spark, source)
    return utilization.compute_monthly_reservation_utilization(
        _filter_by_services(inputs.lines, services), inputs.roster, window
    )


def ri_utilization_by_subscription(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    services: Sequence[str] | None = None,
) -> DataFrame:
    """Compute purchased and used hours per reservation, optionally filtered by `services`."""
    return utilization.compute_reservation_utilization(
        _filter_by_services(Inputs(spark, source).lines, services), window
    )


def _filter_by_services(lines: DataFrame, services: Sequence[str] | None) -> DataFrame:
    return lines.filter(matches_services(services)) if services else lines


def commitment_net_savings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each commitment's net savings per billing period, with a running total."""
    return utilization.compute_net_savings(Inputs(spark, source).lines)


def effective_savings_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the effective savings rate per payer and billing period, net of unused commitments and uncovered usage."""
    return utilization.compute_effective_savings(Inputs(spark, source).lines)


def underused_plan_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find savings plans that stayed under 80% utilization for at least three consecutive days."""
    return utilization.find_underused_streaks(Inputs(spark, source).lines)


def idle_reservation_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find idle reservations that could be modified to cover the same payer's on-demand instances."""
    return utilization.match_idle_reservations(Inputs(spark, source).lines)


def commitment_sharing(spark: SparkSession, source: Source) -> DataFrame:
    """Map commitment owner accounts to the accounts whose usage their commitments covered."""
    return sharing.map_owners_to_users(Inputs(spark, source).lines)


def commitment_chargeback(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's chargeback for used and unused commitments per billing period."""
    return sharing.compute_chargeback(Inputs(spark, source).lines)


def commitment_sharing_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of accounts connected by shared commitments, whose purchases must be planned together."""
    return sharing.find_sharing_groups(Inputs(spark, source).lines)
