"""Streaming sources that read input tables in place, from a single file, a directory or a stored table."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pledgebook.sinks.files import Folder, get_total_bytes
from pledgebook.sinks.tables import StoredTable
from pledgebook.sources.billing import (
    EXPORT_SCHEMA,
    open_billing_table,
    conform,
    resolve_export_schema,
)
from pledgebook.sources.inputs import Inputs
from pledgebook.sources.responses import FILE_OPTIONS, ResponseKind, to_responses

MAX_BATCH_BYTES = 32 * 2**30

# Split even a small backlog into roughly this many micro-batches, so an interruption loses only part of the work.
MIN_BATCHES = 3

ARRIVALS, HISTORY = "arrivals", "history"


@dataclass(frozen=True)
class StreamSource:
    """Batch (`stored`) and streaming (`stream`) views of the same input. Jobs checkpoint it under `name`."""

    name: str
    stored: DataFrame
    stream: DataFrame
    batch_bytes: int
    table: StoredTable | None = None

    def shaped(self, transform: Callable[[DataFrame], DataFrame]) -> StreamSource:
        return replace(
            self, stored=transform(self.stored), stream=transform(self.stream)
        )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `folder`, reading up to `batch_bytes` (but at least one file) per micro-batch."""
    return _stream_reader(spark, batch_bytes).schema(schema).parquet(folder)


def billing_lines_source(
    inputs: Inputs, arrivals_dir: str | None = None
) -> StreamSource:
    """Build a billing line source from `arrivals_dir`, falling back to `inputs`, and validate required columns."""
    spark = inputs.spark
    name = ARRIVALS if arrivals_dir else HISTORY
    path = arrivals_dir or inputs.export_path
    if path is None:
        static_df = spark.table(inputs.locations.catalog_table)
        batch_bytes = _max_bytes_per_trigger(static_df)
        source = StreamSource(
            name,
            static_df,
            _stream_reader(spark, batch_bytes).table(inputs.locations.catalog_table),
            batch_bytes,
        )
    elif (table := open_billing_table(spark, path)).exists():
        source = _table_source(name, table)
    else:
        input_files = spark.read.schema(EXPORT_SCHEMA).parquet(path).inputFiles()
        source = _file_source(
            spark,
            name,
            path,
            resolve_export_schema(spark, path) if input_files else EXPORT_SCHEMA,
        )
    return source.shaped(conform)


def responses_source(
    inputs: Inputs, kind: ResponseKind, arrivals_dir: str | None = None
) -> StreamSource:
    """Build a source for one kind of provider response from `arrivals_dir`, falling back to `inputs`."""
    if path := arrivals_dir or inputs.responses_path(kind):
        return _file_source(
            inputs.spark, ARRIVALS if arrivals_dir else HISTORY, path, kind.schema
        )
    folder = f"{inputs.locations.responses_dir}/{kind.table}"
    raw_source = _file_source(
        inputs.spark, HISTORY, folder, kind.file_schema, "text", **FILE_OPTIONS
    )
    return raw_source.shaped(lambda df: to_responses(df, kind))


def _file_source(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: object,
) -> StreamSource:
    static_df = spark.read.load(path, file_format, schema, **options)
    batch_bytes = _max_bytes_per_trigger(static_df)
    # Spark can only stream a single file if its path is a glob pattern.
    parent, separator, basename = path.rpartition("/")
    pattern = (
        path
        if Folder(spark, path).exists()
        else f"{parent}{separator}{_glob_alternation([basename])}"
    )
    return StreamSource(
        name,
        static_df,
        _stream_reader(spark, batch_bytes).load(
            pattern, file_format, schema, **options
        ),
        batch_bytes,
    )


def _table_source(name: str, table: StoredTable) -> StreamSource:
    static_df = table.read()
    batch_bytes = _max_bytes_per_trigger(static_df)
    active_dirs = [
        folder.removeprefix(f"{table.data_path}/") for folder in table.folders()
    ]
    reader = (
        _stream_reader(table.spark, batch_bytes)
        .schema(static_df.schema)
        .option("basePath", table.data_path)
    )
    return StreamSource(
        name,
        static_df,
        reader.parquet(
            f"{table.data_path}/{_glob_alternation(active_dirs or ['none'])}"
        ),
        batch_bytes,
        table,
    )


def _glob_alternation(names: list[str]) -> str:
    return (
        "{" + ",".join(re.sub(r"([][{}*?,\\])", r"\\\1", name) for name in names) + "}"
    )


def _max_bytes_per_trigger(static_df: DataFrame) -> int:
    backlog_bytes = get_total_bytes(
        static_df.sparkSession,
        static_df.inputFiles(),
        at_most=MIN_BATCHES * MAX_BATCH_BYTES,
    )
    return backlog_bytes // MIN_BATCHES or MAX_BATCH_BYTES


def _stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # With the default maxFileAge, Spark would skip files copied in with a modification time over a week old.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
