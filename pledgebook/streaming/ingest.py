"""Exactly-once ingestion of incoming billing rows into the billing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgebook.bitmaps import bitmap_join, find_duplicate_candidates
from pledgebook.functions.amounts import total
from pledgebook.functions.expressions import literal, alias_expressions
from pledgebook.functions.line_rules import IS_LATE
from pledgebook.session import cut_lineage
from pledgebook.sinks.tables import Load
from pledgebook.skew import salted_join
from pledgebook.sources.billing import (
    to_lines,
    to_storage_format,
    open_billing_table,
    require_merge_keys,
)
from pledgebook.streaming.job import StreamJob

_DEDUP_KEYS = ["line_id", "delivered_at"]


class BillingIngestStream(StreamJob):
    """Appends billing rows, deduplicating within and across batches. Restated and late rows are kept."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = open_billing_table(spark, f"{self.folder}/billing_lines.parquet")

    def apply(self, batch_df: DataFrame, batch_id: Load) -> None:
        if self.table.has_applied(batch_id):
            return
        # A batch is a fixed list of file splits, so row IDs are deterministic across scans and task retries.
        indexed_df = batch_df.selectExpr(
            "*", "monotonically_increasing_id() AS row_in_batch"
        )
        keys_df = require_merge_keys(indexed_df).select(
            *_DEDUP_KEYS, "row_in_batch", "billing_period", "delivery_day"
        )
        deduplicated_df = bitmap_join(
            indexed_df,
            self._copies(cut_lineage(keys_df)),
            ["row_in_batch"],
            "left_anti",
        )
        self.table.append(
            to_storage_format(deduplicated_df.drop("row_in_batch")), batch_id
        )

    def delivery_summary(self) -> DataFrame:
        """Return the row count, late row count and cost per delivery date and billing period."""
        return (
            to_lines(self.table.read())
            .groupBy(*alias_expressions(delivery_date="delivery_day"), "billing_period")
            .agg(
                *alias_expressions(
                    row_count="count(*)",
                    late_count=f"count_if({IS_LATE})",
                    unblended_cost=f"double({total('unblended_cost')})",
                )
            )
        )

    def _copies(self, keys_df: DataFrame) -> DataFrame:
        """Return the IDs of batch rows that duplicate an earlier row. Stored rows sort before all batch rows."""
        candidates_df = keys_df.select(*_DEDUP_KEYS, "row_in_batch")
        if self.table.exists():
            candidates_df = candidates_df.union(
                self._possible_copies(keys_df).selectExpr("*", "-1L")
            )
        candidates_df = find_duplicate_candidates(candidates_df, _DEDUP_KEYS)
        duplicate_keys_df = (
            candidates_df.groupBy(*_DEDUP_KEYS)
            .agg(*alias_expressions(sightings="count(*)", earliest="min(row_in_batch)"))
            .filter("sightings > 1")
        )
        joined_df = salted_join(
            candidates_df, duplicate_keys_df, _DEDUP_KEYS, ["row_in_batch"]
        )
        return joined_df.filter("row_in_batch > earliest").select("row_in_batch")

    def _possible_copies(self, batch_df: DataFrame) -> DataFrame:
        """Read stored keys for only the batch's billing periods and delivery days, since duplicates share both."""
        period_days = (
            batch_df.selectExpr("string(billing_period) AS period", "delivery_day")
            .distinct()
            .collect()
        )
        existing_df = to_lines(self.table.read({row.period for row in period_days}))
        day_literals = ", ".join(
            literal(day) for day in {row.delivery_day for row in period_days} if day
        )
        return existing_df.filter(
            f"delivery_day IN ({day_literals or 'NULL'})"
        ).selectExpr(*_DEDUP_KEYS)
