"""Base class and helpers for streaming jobs: state storage, checkpointing and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pledgebook.functions.amounts import decimal_sum
from pledgebook.functions.expressions import alias_expressions
from pledgebook.functions.times import truncate_to_month
from pledgebook.sinks.files import Folder
from pledgebook.sinks.tables import Load, StoredTable
from pledgebook.skew import salt_expr
from pledgebook.streaming.arrivals import ARRIVALS, StreamSource

# Partition column of the state tables. A batch reads and rewrites only the buckets that contain its keys.
BUCKET_COLUMN = "bucket"
NUM_KEY_BUCKETS = 16
BUCKETS_PER_MONTH = 4

_MAX_PARTS = 10**6


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in `folder` and resumes from there on restart."""

    # The job's input filter and projection. `apply` is opaque to the optimizer, so declaring them here is what
    # enables predicate pushdown and column pruning in the file scan.
    condition: str = "true"
    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: Load) -> None:
        """Update the job's tables with one batch. Must be idempotent for a given `batch_id`."""

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        source: str = ARRIVALS,
        batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or process available files and stop.

        Each input stream needs a unique `source` name, which identifies its checkpoint. Spark never splits a file
        across micro-batches, so a file N times the size of `batch_bytes` is applied in N sub-batches here.
        """
        num_parts_expr = (
            f"greatest(_metadata.file_size DIV {batch_bytes:d}, 1)"
            if batch_bytes
            else "1"
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._needed(stream_df, f"{num_parts_expr} AS parts")
            .writeStream.foreachBatch(
                lambda batch_df, epoch_id: self._apply_in_parts(
                    batch_df, source, epoch_id
                )
            )
            .option("checkpointLocation", f"{self.folder}/checkpoints/{source}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: StreamSource) -> None:
        """Process all new files, blocking until the results are committed."""
        if source.table:
            self._expect_only_appends(source.table, source.name)
        if source.stored.inputFiles():
            self.start(
                source.stream, source=source.name, batch_bytes=source.batch_bytes
            ).awaitTermination()
        else:
            self.apply(self._needed(source.stored), Load("no files yet"))

    def _apply_in_parts(self, batch_df: DataFrame, source: str, epoch_id: int) -> None:
        # Persist the part count so a replayed batch is split the same way, even if `batch_bytes` has changed.
        part_counts_dir = Folder(
            self.spark, f"{self.folder}/checkpoints/{source}/parts"
        )
        if not part_counts_dir.exists(str(epoch_id)):
            part_counts_dir.create_text(
                str(epoch_id),
                str(
                    max(
                        (row.parts for row in batch_df.select("parts").take(1)),
                        default=1,
                    )
                ),
            )
        num_parts = min(int(part_counts_dir.read_text(str(epoch_id))), _MAX_PARTS)
        df = batch_df.drop("parts")
        for part in range(num_parts):
            part_df = (
                df.filter(f"{salt_expr(df.columns, num_parts)} = {part}")
                if num_parts > 1
                else df
            )
            self.apply(part_df, Load(source, epoch_id * _MAX_PARTS + part))

    def _expect_only_appends(self, table: StoredTable, source: str) -> None:
        """Raise if source rows were replaced, since the stream would read rewritten files as new and double-count."""
        versions_dir = Folder(
            self.spark, f"{self.folder}/checkpoints/{source}/editions"
        )
        last_seen_version = max(
            (int(name) for name in versions_dir.names() if name.isdigit()), default=0
        )
        if table.has_replaced_rows_since(last_seen_version):
            raise ValueError(
                f"Rows of {table.path} were replaced after {self.folder} had read them; start a new job"
            )
        if table.edition > last_seen_version:
            versions_dir.create_text(str(table.edition), "")

    def _needed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.filter(self.condition).selectExpr(*self.columns, *extra_exprs)

    def _table(
        self, name: str, partition_by: str | None = BUCKET_COLUMN
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", partition_by)


def with_key_bucket(df: DataFrame, key_column: str) -> DataFrame:
    return df.selectExpr(
        "*", f"{salt_expr([key_column], NUM_KEY_BUCKETS)} AS {BUCKET_COLUMN}"
    )


def with_month_bucket(df: DataFrame, date_column: str, key_column: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"concat({truncate_to_month(date_column)}, '_', {salt_expr([key_column], BUCKETS_PER_MONTH)}) AS {BUCKET_COLUMN}",
    )


def merge_sums(
    table: StoredTable, sums_df: DataFrame, keys: Sequence[str], batch_id: Load
) -> None:
    """Add a batch's exact decimal sums to the stored totals, keeping one row per key."""
    sum_exprs = alias_expressions(
        **{
            name: decimal_sum(name)
            for name in sums_df.columns
            if name not in (*keys, BUCKET_COLUMN)
        }
    )
    table.merge(
        sums_df, lambda df: df.groupBy(*keys, BUCKET_COLUMN).agg(*sum_exprs), batch_id
    )
