"""Helpers for running NumPy code over a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgebook.llm.arrays import split_by_size

CHUNK_BYTES = 2**19

_BATCH_BYTES = 2**22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed per-row overhead, which limits the row count in chunks of short texts.
_ROW_BYTES = 256

Columns = Mapping[str, np.ndarray | pa.Array | list]


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as nested field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_key() -> Column:
    """Return a 16-byte hash key of `doc_id` and `text`. Unlike `doc_id`, it is shared only by duplicate rows."""
    hash_input = (
        "concat(coalesce(string(doc_id), ''), ' ', coalesce(make_valid_utf8(text), ''))"
    )
    return F.expr(f"unhex(left(sha2({hash_input}, 256), 32)) AS row_key")


def pack_non_text_columns(documents_df: DataFrame) -> DataFrame:
    """Keep `text` at the top level and pack all other columns into a `row` struct to avoid name collisions."""
    return documents_df.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "text"
    )


def unpack_non_text_columns(df: DataFrame, text: Column) -> DataFrame:
    """Reverse `pack_non_text_columns`, using `text` as the text column."""
    return df.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with roughly `max_bytes` in the `text` column."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy() + _ROW_BYTES
        target_size = row_sizes.sum() // max(round(row_sizes.sum() / max_bytes), 1) + 1
        for row_slice in split_by_size(row_sizes, target_size):
            yield batch[row_slice]


def to_python_strings(texts: pa.Array) -> list[str]:
    return [text or "" for text in texts.to_pylist()]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Wrap `mapInArrow` for a function that yields mappings of column names to values convertible to `schema`.

    Several copies of each batch are held outside the executor's heap, so this lowers the session's Arrow batch size
    from Spark's 64 MB default unless it has been set explicitly.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers are reused, and Arrow's memory pool would otherwise retain memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )

    return df.mapInArrow(apply, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Wrap `applyInArrow` with the same output conversion as `map_batches`. The caller must bound each group's size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group):
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `key` and apply `func` as in `map_groups`. Either side of a group may be empty."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(left_group, right_group):
        return pa.Table.from_batches(
            [_to_record_batch(func(left_group, right_group), arrow_schema)]
        )

    return (
        left_df.groupBy(key).cogroup(right_df.groupBy(key)).applyInArrow(apply, schema)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[list[str]], Columns],
    schema: str,
    keep: Sequence[str],
    text: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per input row: the `keep` columns, then the `schema` columns `func` computes from full texts.

    Null texts are treated as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD. A computed column
    replaces a `keep` column of the same name. All other columns are dropped.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_columns = [
        name for name in keep if name.lower() not in computed_schema.names
    ]
    valid_text = F.make_valid_utf8(quoted_col(text).cast("string")).alias(text)
    input_df = df.select(
        *(quoted_col(name) for name in passthrough_columns if name != text), valid_text
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, text, max_bytes):
            yield {name: chunk[name] for name in passthrough_columns} | dict(
                func(to_python_strings(chunk[text]))
            )

    return map_batches(
        input_df,
        process_batches,
        StructType(
            [*(input_df.schema[name] for name in passthrough_columns), *computed_schema]
        ),
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), schema)
