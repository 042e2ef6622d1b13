"""Filter documents of any schema by the `row_key` values in an operator's output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.batches import row_key
from pledgebook.llm.lineage import checkpoint_and_free_shuffle
from pledgebook.skew import broadcast_if_small


def exclude_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in `keys_df`."""
    return _join_on_row_key(documents, keys_df, "left_anti").select("document.*")


def select_distinct_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose row key is in `keys_df`, deduplicated by row key."""
    return (
        _join_on_row_key(documents, keys_df, "left_semi")
        .dropDuplicates(["row_key"])
        .select("document.*")
    )


def _join_on_row_key(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on `row_key`, broadcasting a small key set to avoid a shuffle. Otherwise the documents are shuffled once."""
    distinct_keys_df = broadcast_if_small(
        checkpoint_and_free_shuffle(keys_df.select("row_key").distinct())
    )
    return documents.select(row_key(), F.struct("*").alias("document")).join(
        distinct_keys_df, "row_key", how
    )
