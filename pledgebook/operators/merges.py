"""Incremental merges into stored tables. Every merge is idempotent and rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.bitmaps import find_duplicate_candidates
from pledgebook.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    any_of,
    alias_expressions,
    over,
)
from pledgebook.functions.times import truncate_to_month
from pledgebook.operators.plan_coverage import (
    COVERED_SPEND,
    DAY_KEYS,
    aggregate_daily_eligible_spend,
)
from pledgebook.operators.provider import get_latest_daily_advice
from pledgebook.session import cut_lineage
from pledgebook.sinks.tables import StoredTable
from pledgebook.skew import get_last_per_key, salted_join
from pledgebook.sources.billing import (
    to_lines,
    to_storage_format,
    open_billing_table,
    require_merge_keys,
)
from pledgebook.sources.places import (
    MAX_BROADCAST_EDITS,
    ROW_POSITION_COLUMNS,
    join_by_row_position,
    get_file_uris,
    with_row_positions,
)

_VERSION_COLUMNS = (
    "line_id",
    "delivered_at",
    "first_delivered_at",
    *ROW_POSITION_COLUMNS,
)

# For batches of up to this many rows, broadcast the line IDs to avoid shuffling unrelated stored lines.
_MAX_BROADCAST_IDS = 500_000


class CurrentLines:
    """A billing table that holds the latest version of each line ID and its first delivery time."""

    def __init__(
        self, spark: SparkSession, path: str, max_edits: int = MAX_BROADCAST_EDITS
    ) -> None:
        self.table = open_billing_table(spark, path)
        self.max_edits = max_edits

    def read(self) -> DataFrame:
        return to_lines(self.table.read())

    def merge(self, source: DataFrame) -> None:
        """Upsert new and restated lines. Deliveries can be merged in any order.

        Deduplication uses only IDs and timestamps. Full rows are then copied directly, and only from source files
        that contribute rows or stored files that change, so replaying a batch writes nothing.
        """
        source = with_row_positions(
            require_merge_keys(source).selectExpr(
                "*", "delivered_at AS first_delivered_at"
            )
        )
        source_versions = versions = source.selectExpr(
            *_VERSION_COLUMNS, "false AS is_stored"
        )
        row_counts = dict(source_versions.groupBy("file").count().collect())
        if self.table.exists():
            # A restatement can move a line to another billing period, so all periods must be searched for its ID.
            stored_versions = with_row_positions(self.read()).selectExpr(
                *_VERSION_COLUMNS, "true AS is_stored"
            )
            if sum(row_counts.values()) <= _MAX_BROADCAST_IDS:
                source_ids = cut_lineage(source_versions.select("line_id").distinct())
                stored_versions = stored_versions.join(
                    F.broadcast(source_ids), "line_id", "left_semi"
                )
            versions = source_versions.union(stored_versions)
        edits = cut_lineage(
            self._edits(find_duplicate_candidates(versions, ["line_id"]))
        )

        stored_edit_counts = {}
        source_edit_counts = dict.fromkeys(row_counts, 0)
        file_stats = edits.groupBy("file", "is_stored").agg(
            *alias_expressions(edits="count(*)", dropped="count_if(is_dropped)")
        )
        for row in file_stats.collect():
            if row.is_stored:
                stored_edit_counts[row.file] = row.edits
            elif row.dropped < row_counts[row.file]:
                source_edit_counts[row.file] = row.edits
            else:
                del source_edit_counts[row.file]
        output_dfs = list(
            self._edited(source, edits.filter("NOT is_stored"), source_edit_counts)
        )
        replaced_files = []
        if stored_edit_counts:
            output_dfs += self._edited(
                with_row_positions(self.read()),
                edits.filter("is_stored"),
                stored_edit_counts,
            )
            replaced_files = get_file_uris(self.read(), stored_edit_counts)
        if output_dfs:
            self.table.replace_files(replaced_files, output_dfs)
        elif not self.table.exists():
            self.table.append(to_storage_format(source.drop(*ROW_POSITION_COLUMNS)))

    @staticmethod
    def _edits(versions: DataFrame) -> DataFrame:
        """Return the versions to drop and those needing an earlier `first_delivered_at`. Stored versions win ties."""
        sort_key = f"struct(delivered_at, is_stored, {', '.join(ROW_POSITION_COLUMNS)})"
        duplicates = (
            versions.groupBy("line_id")
            .agg(
                *alias_expressions(
                    versions="count(*)",
                    best=f"max({sort_key})",
                    earliest="min(first_delivered_at)",
                )
            )
            .filter("versions > 1")
        )
        return (
            salted_join(versions, duplicates, ["line_id"], ROW_POSITION_COLUMNS)
            .select("*", *alias_expressions(is_dropped=f"{sort_key} <> best"))
            .filter("is_dropped OR earliest < first_delivered_at")
            .select(*ROW_POSITION_COLUMNS, "is_stored", "is_dropped", "earliest")
        )

    def _edited(
        self, lines: DataFrame, edits: DataFrame, edit_counts: Mapping[int, int]
    ) -> Iterator[DataFrame]:
        for joined in join_by_row_position(
            lines, edits.drop("is_stored"), edit_counts, self.max_edits
        ):
            deduplicated = joined.filter("is_dropped IS NOT TRUE").withColumn(
                "first_delivered_at", F.coalesce("earliest", "first_delivered_at")
            )
            yield to_storage_format(
                deduplicated.drop(*ROW_POSITION_COLUMNS, "is_dropped", "earliest")
            )


class DailyCoverageTable:
    """Incrementally refreshed plan coverage per day, account and service, partitioned by month.

    Each group also stores its line count and the values of its metrics before their most recent change.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, partition_by="usage_month")

    def refresh(self, lines: DataFrame) -> None:
        """Recompute every group in `lines` and upsert those that changed, regardless of arrival time or order.

        `lines` must contain all lines of those groups. Stored groups that are absent from it are left unchanged.
        """
        metrics = ("row_count", "covered_spend", "total_spend")
        current = aggregate_daily_eligible_spend(
            require_merge_keys(lines), row_count="count(*)"
        ).select(
            *DAY_KEYS,
            "row_count",
            *alias_expressions(
                usage_month=truncate_to_month("usage_date"),
                covered_spend=COVERED_SPEND,
                total_spend="coalesce(total_spend, 0)",
            ),
        )
        stored = self.table.read() if self.table.exists() else current.filter("false")
        previous = stored.select(
            *DAY_KEYS, *alias_expressions(**{f"old_{name}": name for name in metrics})
        )
        changed = cut_lineage(
            current.join(previous, list(DAY_KEYS), "left")
            .filter(
                any_of(*(f"{name} IS DISTINCT FROM old_{name}" for name in metrics))
            )
            .select("*", *alias_expressions(refresh=str(self.table.edition)))
        )
        if not (self.table.exists() and changed.isEmpty()):
            value_columns = [name for name in changed.columns if name not in DAY_KEYS]
            self.table.merge(
                changed,
                lambda df: get_last_per_key(df, DAY_KEYS, value_columns, "refresh"),
            )

    def changes(self) -> DataFrame:
        """Return the groups changed since the initial load, with their values before and after the latest change."""
        metrics = (
            "old_covered_spend",
            "old_total_spend",
            "covered_spend",
            "total_spend",
        )
        return (
            self.table.read()
            .filter("refresh > 0")
            .selectExpr(
                *DAY_KEYS,
                "IF(old_total_spend IS NULL, 'inserted', 'updated') AS change_type",
                *(f"double({name}) AS {name}" for name in metrics),
            )
        )


class AdviceHistoryTable:
    """SCD Type 2 history of each account's recommended commitment, with a new version whenever the value changes.

    Each version stores the fetch dates on which it was observed, so dates can be replayed or merged out of order.
    The table is partitioned by end month, and a merge neither reads nor rewrites the months before its earliest date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, partition_by="end_month")

    def read(self) -> DataFrame:
        return self.table.read().drop("fetch_dates", "end_month")

    def merge(self, advice: DataFrame) -> None:
        """Merge recommendations for complete fetch days. A day without a parseable value leaves the history unchanged."""
        value_column = "recommended_hourly_commitment"
        daily_advice = get_latest_daily_advice(advice).filter(
            f"{value_column} IS NOT NULL"
        )
        affected_partitions = set()
        if self.table.exists():
            daily_advice = cut_lineage(daily_advice)
            (first_month,) = daily_advice.selectExpr(
                f"string({truncate_to_month('min(fetch_date)')})"
            ).first()
            if first_month is None:
                return
            affected_partitions = {
                month
                for month in self.table.partitions()
                if month is None or month >= first_month
            }
            stored = self.table.read(affected_partitions).selectExpr(
                "account_id", "explode(fetch_dates) AS fetch_date", value_column
            )
            combined = stored.selectExpr("*", "false AS is_new").unionByName(
                daily_advice.selectExpr("*", "true AS is_new")
            )
            daily_advice = get_last_per_key(
                combined, ["account_id", "fetch_date"], [value_column], "is_new"
            )
        partition_keys = ["account_id"]
        versions = (
            daily_advice.select(
                "*",
                *alias_expressions(
                    changed=f"{value_column} <> lag({value_column}) {over(partition_keys, 'fetch_date')}"
                ),
            )
            .select(
                "*",
                *alias_expressions(
                    version=f"count_if(changed) {over(partition_keys, 'fetch_date', FRAME_THROUGH_CURRENT_ROW)}"
                ),
            )
            .groupBy("account_id", "version", value_column)
            .agg(
                *alias_expressions(
                    valid_from="min(fetch_date)",
                    fetch_dates="sort_array(collect_list(fetch_date))",
                )
            )
            .selectExpr(
                "account_id",
                "valid_from",
                f"lead(valid_from) {over(partition_keys, 'valid_from')} AS valid_to",
                "array_max(fetch_dates) AS last_seen",
                value_column,
                "fetch_dates",
            )
        )
        self.table.append(
            versions.select(
                "*", *alias_expressions(end_month=truncate_to_month("valid_to"))
            ),
            instead_of=affected_partitions,
        )
