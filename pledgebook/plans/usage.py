"""Jobs that analyze and forecast on-demand usage to inform commitment decisions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pledgebook.dates import DateRange
from pledgebook.models import clusters, forecast, survival, trend
from pledgebook.operators import spend
from pledgebook.plans.defaults import WINDOW
from pledgebook.sources.inputs import Inputs, Source


def spend_by_purchase_option(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each account's usage into plan, reserved, spot and on-demand, with month-over-month changes."""
    return spend.compute_purchase_option_mix(Inputs(spark, source).lines)


def on_demand_change_drivers(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Attribute on-demand spend changes in the window to new resources, ended resources, usage or coverage."""
    return spend.compute_change_drivers(Inputs(spark, source).lines, window)


def spot_savings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the savings from running instances on spot capacity."""
    return spend.compute_spot_savings(Inputs(spark, source).lines)


def top_uncovered_resources(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Return each roster account's five most expensive resources not covered by a savings plan."""
    inputs = Inputs(spark, source)
    return spend.get_top_uncovered_resources(inputs.lines, inputs.roster, window)


def steady_on_demand_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find instances that ran on demand for at least 30 consecutive days."""
    return spend.find_continuous_runs(Inputs(spark, source).lines)


def on_demand_weekly_profile(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Compute each payer's baseline and peak load across the 168 hours of the week."""
    return spend.compute_weekly_profile(Inputs(spark, source).lines, window)


def approx_active_resources(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate distinct counts of total and on-demand resources per service."""
    return spend.estimate_active_resources(Inputs(spark, source).lines)


def approx_on_demand_rate_percentiles(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Estimate rate percentiles per service and region, to show whether small or large lines drive uncovered spend."""
    return spend.estimate_rate_percentiles(Inputs(spark, source).lines, window)


def on_demand_trend(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Compute the trend in each account's uncovered spend."""
    return trend.compute_account_trends(Inputs(spark, source).lines, window)


def on_demand_anomalies(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Detect days on which an account's uncovered spend spiked, such as when a savings plan expires."""
    return trend.detect_spend_spikes(Inputs(spark, source).lines, window)


def on_demand_forecast(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast spend for the `horizon_days` before the report date from earlier usage, alongside the actuals."""
    return forecast.forecast_spend(
        Inputs(spark, source).lines, DateRange.before(window.end, horizon_days)
    )


def account_usage_clusters(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Group accounts into four clusters by their weekly uncovered spend profile, from steady to bursty."""
    return clusters.cluster_accounts(Inputs(spark, source).lines, window.end)


def resource_survival_model(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    horizon_days: int = 30,
) -> DataFrame:
    """Predict `horizon_days` in advance which resources will still run on the report date, alongside the actuals."""
    return survival.predict_survival(
        Inputs(spark, source).lines, window.end - timedelta(horizon_days), horizon_days
    )
