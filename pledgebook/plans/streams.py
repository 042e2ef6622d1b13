"""Jobs that run a streaming query over all available input and return the resulting table.

Each job streams files from its input table, or from `arrivals_dir` if given. When rerun with the same
`output_dir`, it resumes from its checkpoint and processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgebook.dates import DateRange
from pledgebook.plans.defaults import WINDOW
from pledgebook.session import resolve_output_path
from pledgebook.sources.inputs import Inputs, Source
from pledgebook.sources.responses import PLAN_RECOMMENDATIONS
from pledgebook.streaming.arrivals import billing_lines_source, responses_source
from pledgebook.streaming.commitments import (
    CommitmentRegistryStream,
    LatestRecommendationStream,
    PlanLossAlertStream,
)
from pledgebook.streaming.coverage import PlanCoverageStream, ReservationCoverageStream
from pledgebook.streaming.ingest import BillingIngestStream


def stream_billing_ingest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Append incoming billing rows to a table exactly once, and return total and late row counts per delivery day."""
    job = BillingIngestStream(
        spark, resolve_output_path(spark, output_dir, "billing_ingest")
    )
    job.catch_up(billing_lines_source(Inputs(spark, source), arrivals_dir))
    return job.delivery_summary()


def stream_sp_coverage(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Incrementally update monthly savings plan coverage for roster accounts."""
    inputs = Inputs(spark, source)
    job = PlanCoverageStream(
        spark, resolve_output_path(spark, output_dir, "plan_coverage"), inputs.roster
    )
    job.catch_up(billing_lines_source(inputs, arrivals_dir))
    return job.coverage()


def stream_ri_coverage_sliding(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Update reservation coverage for roster accounts over seven-day sliding windows, excluding late rows."""
    inputs = Inputs(spark, source)
    job = ReservationCoverageStream(
        spark,
        resolve_output_path(spark, output_dir, "reservation_coverage"),
        inputs.roster,
    )
    job.catch_up(billing_lines_source(inputs, arrivals_dir))
    return job.coverage()


def stream_commitment_register(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Maintain a registry of all savings plans and reservations with their current owner and expiry."""
    job = CommitmentRegistryStream(
        spark, resolve_output_path(spark, output_dir, "commitment_register")
    )
    job.catch_up(billing_lines_source(Inputs(spark, source), arrivals_dir))
    return job.commitments(window.end)


def stream_plan_loss_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Maintain open alerts for days on which a savings plan had negative net savings."""
    job = PlanLossAlertStream(
        spark, resolve_output_path(spark, output_dir, "plan_loss_alerts")
    )
    job.catch_up(billing_lines_source(Inputs(spark, source), arrivals_dir))
    return job.open_alerts()


def stream_latest_recommendations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Maintain the provider's latest savings plan recommendation for each account and instance family."""
    job = LatestRecommendationStream(
        spark, resolve_output_path(spark, output_dir, "latest_advice")
    )
    job.catch_up(
        responses_source(Inputs(spark, source), PLAN_RECOMMENDATIONS, arrivals_dir)
    )
    return job.recommendations()
