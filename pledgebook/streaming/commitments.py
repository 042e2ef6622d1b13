"""Streaming jobs that update commitments, alerts and recommendations from fee rows and provider responses."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pledgebook.functions import line_rules as rules
from pledgebook.functions.amounts import total, cast_decimals_to_double
from pledgebook.functions.expressions import all_of, any_of, alias_expressions
from pledgebook.functions.text import non_empty, wall_clock
from pledgebook.functions.times import midnight
from pledgebook.sinks.tables import Load
from pledgebook.skew import get_last_per_key
from pledgebook.sources.responses import parse_plan_recommendations
from pledgebook.streaming.job import (
    BUCKET_COLUMN,
    StreamJob,
    merge_sums,
    with_key_bucket,
    with_month_bucket,
)


class CommitmentRegistryStream(StreamJob):
    """Maintains one row per plan or reservation, with the owner and expiry from its latest fee row."""

    condition = all_of(rules.IS_FEE, rules.HAS_COMMITMENT, "usage_start IS NOT NULL")
    columns = (
        "line_id",
        "delivered_at",
        "usage_start",
        "payer_account_id",
        "account_id",
        "line_type",
        "plan_arn",
        "plan_end_time",
        "reservation_arn",
        "reservation_end_time",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.register = self._table("register")

    def apply(self, batch_df: DataFrame, batch_id: Load) -> None:
        fees_df = batch_df.select(
            "account_id",
            "payer_account_id",
            *alias_expressions(
                commitment_arn=rules.COMMITMENT_ARN,
                purchase_option=rules.COMMITMENT_OPTION,
                end_time=rules.commitment_attribute("end_time"),
                first_seen="usage_start",
                newest_row="struct(usage_start, delivered_at, line_id)",
            ),
        )
        self.register.merge(self._newest(fees_df), self._newest, batch_id)

    def commitments(self, as_of: date) -> DataFrame:
        """Return all registered commitments with their status as of the given date."""
        status_expr = f"CASE expires_at >= {midnight(as_of)} WHEN true THEN 'active' WHEN false THEN 'expired' END"
        return self.register.read().selectExpr(
            "commitment_arn",
            "purchase_option",
            "account_id",
            "payer_account_id",
            "first_seen",
            "newest_row.usage_start AS last_seen",
            f"{wall_clock('end_time')} AS expires_at",
            f"coalesce({status_expr}, 'unknown') AS status",
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        value_columns = [
            "purchase_option",
            "account_id",
            "payer_account_id",
            "end_time",
            "newest_row",
        ]
        latest_df = get_last_per_key(
            df,
            ["commitment_arn"],
            value_columns,
            "newest_row",
            first_seen="min(first_seen)",
        )
        return with_key_bucket(latest_df, "commitment_arn")


class PlanLossAlertStream(StreamJob):
    """Maintains `alerts`: days on which a plan's cost exceeded the usage it covered by at least `min_loss`.

    A day's fee often arrives before its usage. The resulting alert is retracted once the usage arrives.
    """

    condition = all_of(
        rules.HAS_PLAN,
        any_of(rules.IS_PLAN_FEE, rules.IS_PLAN_COVERED),
        "start_day IS NOT NULL",
    )
    columns = ("plan_arn", "line_type", "start_day", "commitment_amount", "list_cost")

    def __init__(
        self, spark: SparkSession, folder: str, min_loss: Decimal = Decimal("0.01")
    ) -> None:
        super().__init__(spark, folder)
        self.min_loss = min_loss
        self.plan_days = self._table("plan_days")
        self.alerts = self._table("open_alerts")

    def apply(self, batch_df: DataFrame, batch_id: Load) -> None:
        daily_sums_df = batch_df.groupBy(
            "plan_arn", *alias_expressions(usage_date="start_day")
        ).agg(
            *alias_expressions(
                total_commitment=total("commitment_amount", rules.IS_PLAN_FEE),
                covered_list_cost=total("list_cost", rules.IS_PLAN_COVERED),
            )
        )
        merge_sums(
            self.plan_days,
            with_month_bucket(daily_sums_df, "usage_date", "plan_arn"),
            ["plan_arn", "usage_date"],
            batch_id,
        )
        self.alerts.follow(self.plan_days, self._losses)

    def open_alerts(self) -> DataFrame:
        return self.alerts.read().drop(BUCKET_COLUMN)

    def _losses(self, daily_sums_df: DataFrame) -> DataFrame:
        losses_df = daily_sums_df.select(
            "*", *alias_expressions(loss="total_commitment - covered_list_cost")
        )
        return cast_decimals_to_double(
            losses_df.filter(f"total_commitment > 0 AND loss >= {self.min_loss:f}")
        )


class LatestRecommendationStream(StreamJob):
    """Maintains the provider's latest plan recommendation per plan type, account and instance family."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.latest = self._table("latest")

    def apply(self, batch_df: DataFrame, batch_id: Load) -> None:
        recommendations_df = parse_plan_recommendations(batch_df).filter(
            non_empty("account_id")
        )
        self.latest.merge(self._newest(recommendations_df), self._newest, batch_id)

    def recommendations(self) -> DataFrame:
        return self.latest.read().drop("response_id", "pos", BUCKET_COLUMN)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        value_columns = [
            "fetched_at",
            "response_id",
            "pos",
            "recommended_hourly_commitment",
            "estimated_savings",
        ]
        keys = ["plan_type", "account_id", "instance_family"]
        latest_df = get_last_per_key(
            df, keys, value_columns, "struct(fetched_at, response_id, pos)"
        )
        return with_key_bucket(latest_df, "account_id")
