"""Streaming jobs that incrementally update plan and reservation coverage from billing rows.

Rows are aggregated for all accounts first, so only the aggregates are joined to the roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgebook.functions.amounts import (
    decimal_sum,
    percent,
    total,
    cast_decimals_to_double,
)
from pledgebook.functions.expressions import all_of, alias_expressions
from pledgebook.functions.line_rules import (
    IS_LATE,
    IS_PLAN_ELIGIBLE,
    RESERVABLE_SERVICES,
    HAS_INSTANCE_HOURS_DESCRIPTION,
    matches_services,
)
from pledgebook.operators.accounts import filter_in_roster
from pledgebook.operators.plan_coverage import (
    DAY_KEYS,
    aggregate_daily_eligible_spend,
    compute_monthly_coverage,
)
from pledgebook.operators.reservation_coverage import get_instance_hours
from pledgebook.session import run_concurrently
from pledgebook.sinks.tables import Load
from pledgebook.skew import salted_join
from pledgebook.streaming.job import (
    BUCKET_COLUMN,
    StreamJob,
    merge_sums,
    with_month_bucket,
)

_HOUR_COLUMNS = ("reserved_hours", "on_demand_hours")


class PlanCoverageStream(StreamJob):
    """Maintains monthly plan coverage per roster account, with no cutoff for late rows or reversals."""

    condition = IS_PLAN_ELIGIBLE
    columns = (
        "account_id",
        "line_type",
        "service_code",
        "usage_type",
        "end_day",
        "list_cost",
    )

    def __init__(self, spark: SparkSession, folder: str, roster_df: DataFrame) -> None:
        super().__init__(spark, folder)
        self.roster = roster_df
        self.days = self._table("daily_sums")
        self.months = self._table("monthly_coverage")

    def apply(self, batch_df: DataFrame, batch_id: Load) -> None:
        merge_sums(
            self.days,
            with_month_bucket(
                aggregate_daily_eligible_spend(batch_df), "usage_date", "account_id"
            ),
            DAY_KEYS,
            batch_id,
        )
        self.months.follow(self.days, self._monthly)

    def coverage(self) -> DataFrame:
        return self.months.read().drop(BUCKET_COLUMN)

    def _monthly(self, daily_sums_df: DataFrame) -> DataFrame:
        return with_month_bucket(
            filter_in_roster(compute_monthly_coverage(daily_sums_df), self.roster),
            "usage_month",
            "account_id",
        )


class ReservationCoverageStream(StreamJob):
    """Tracks reserved and on-demand hours in sliding windows starting each midnight. Late rows go to `late_rows`."""

    condition = all_of(
        matches_services(RESERVABLE_SERVICES),
        HAS_INSTANCE_HOURS_DESCRIPTION,
        "usage_end IS NOT NULL",
    )
    columns = (
        "line_id",
        "delivered_at",
        "account_id",
        "product_code",
        "description",
        "usage_end",
        "end_day",
        "usage_amount",
        "unblended_cost",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        roster_df: DataFrame,
        window_days: int = 7,
    ) -> None:
        super().__init__(spark, folder)
        self.roster = roster_df
        self.window_days = window_days
        self.days = self._table("daily_hours")
        self.late_rows = self._table("late_rows", partition_by=None)

    def apply(self, batch_df: DataFrame, batch_id: Load) -> None:
        run_concurrently(
            self.spark,
            lambda: self._count(batch_df, batch_id),
            lambda: self._set_aside(batch_df, batch_id),
        )

    def coverage(self) -> DataFrame:
        """Return hours and coverage per service, roster account and window. Only daily aggregates are exploded."""
        coverage_expr = percent("reserved_hours", "reserved_hours + on_demand_hours")
        return cast_decimals_to_double(
            filter_in_roster(self.days.read(), self.roster)
            .select(
                "*",
                *alias_expressions(age=f"explode(sequence(0, {self.window_days - 1}))"),
            )
            .groupBy(
                "service",
                "account_id",
                *alias_expressions(window_start="end_day - age"),
            )
            .agg(
                *alias_expressions(
                    **{name: decimal_sum(name) for name in _HOUR_COLUMNS}
                )
            )
            .select("*", *alias_expressions(coverage_pct=coverage_expr))
        )

    def _count(self, batch_df: DataFrame, batch_id: Load) -> None:
        keys = ("service", "account_id", "end_day")
        on_time_df = get_instance_hours(batch_df.filter(f"{IS_LATE} IS NOT TRUE"))
        daily_hours_df = on_time_df.groupBy(*keys).agg(
            *alias_expressions(**{name: total(name) for name in _HOUR_COLUMNS})
        )
        merge_sums(
            self.days,
            with_month_bucket(daily_hours_df, "end_day", "account_id"),
            keys,
            batch_id,
        )

    def _set_aside(self, batch_df: DataFrame, batch_id: Load) -> None:
        late_df = batch_df.filter(IS_LATE)
        accounts_df = self.roster.select("account_id")
        self.late_rows.append(
            salted_join(late_df, accounts_df, ["account_id"], ["line_id"], "left_semi"),
            batch_id,
        )
