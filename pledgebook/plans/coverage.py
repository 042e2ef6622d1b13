"""Jobs that measure savings plan and reservation coverage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.dates import DateRange, month_start
from pledgebook.functions.line_rules import RESERVABLE_SERVICES
from pledgebook.operators import plan_coverage, reservation_coverage
from pledgebook.plans.defaults import WINDOW
from pledgebook.session import resolve_output_path
from pledgebook.sinks.tables import StoredTable
from pledgebook.sources.inputs import Inputs, Source


def sp_coverage(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Split each roster account's compute spend into spend covered by savings plans and on-demand spend."""
    inputs = Inputs(spark, source)
    return plan_coverage.compute_account_coverage(
        inputs.lines, inputs.roster, window
    ).orderBy("account_id")


def sp_coverage_daily(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Compute daily savings plan coverage per account and service."""
    return plan_coverage.compute_daily_coverage(Inputs(spark, source).lines, window)


def sp_coverage_rollup(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Roll up savings plan coverage by payer, account and service, including a grand total."""
    return plan_coverage.compute_coverage_rollup(Inputs(spark, source).lines, window)


def sp_coverage_backfill(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Backfill savings plan coverage for each report date from `since`, or month to date by default.

    Partitions for other dates are left unchanged.
    """
    inputs = Inputs(spark, source)
    report_dates = DateRange(
        since or month_start(window.end), window.end + timedelta(1)
    )
    table = StoredTable(
        spark, resolve_output_path(spark, output_dir, "coverage_history"), "as_of"
    )
    history = plan_coverage.compute_coverage_history(
        inputs.lines, inputs.roster, report_dates, window.days
    )
    table.append(
        history,
        instead_of=[
            str(report_dates.start + timedelta(offset))
            for offset in range(report_dates.days)
        ],
    )
    return table.read().filter(report_dates.holds("as_of"))


def coverage_after_expiry(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Project each roster account's savings plan coverage 30, 90 and 180 days ahead, assuming no renewals."""
    inputs = Inputs(spark, source)
    return plan_coverage.coverage_after_expiry(inputs.lines, inputs.roster, window)


def ri_coverage(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    services: Sequence[str] = RESERVABLE_SERVICES,
) -> DataFrame:
    """Compute reserved and on-demand cache and database hours per roster account and region."""
    inputs = Inputs(spark, source)
    coverage = reservation_coverage.compute_region_coverage(
        inputs.lines, inputs.roster, window, services
    )
    return coverage.orderBy(
        "service", F.asc_nulls_last("on_demand_hours"), "account_id", "region"
    )


def ri_coverage_detail(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    services: Sequence[str] = RESERVABLE_SERVICES,
) -> DataFrame:
    """Break down reservation coverage by day, instance type, engine and deployment."""
    inputs = Inputs(spark, source)
    return reservation_coverage.compute_coverage_detail(
        inputs.lines, inputs.roster, window, services
    )


def ri_coverage_by_instance_type(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    services: Sequence[str] = RESERVABLE_SERVICES,
) -> DataFrame:
    """Compute reservation coverage per instance type and region across all roster accounts."""
    inputs = Inputs(spark, source)
    return reservation_coverage.compute_instance_type_coverage(
        inputs.lines, inputs.roster, window, services
    )
