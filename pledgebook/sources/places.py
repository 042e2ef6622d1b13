"""Identify rows by file and row index, so that a few can be updated without shuffling the rest."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.session import new_work_folder_path

ROW_POSITION_COLUMNS = ("file", "row_in_file")

# Each edit is a row position plus a few numeric values, about 40 bytes.
MAX_BROADCAST_EDITS = 2_000_000

_FILE_HASH = "xxhash64(_metadata.file_path)"


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add `file` (file path hash) and `row_in_file` (row index). Stages `df` as Parquet if it isn't Parquet-backed."""
    try:
        return df.selectExpr(
            "*", f"{_FILE_HASH} AS file", "_metadata.row_index AS row_in_file"
        )
    except AnalysisException:
        staging_path = new_work_folder_path(df.sparkSession, "rows")
        df.write.parquet(staging_path)
        return with_row_positions(
            df.sparkSession.read.schema(df.schema).parquet(staging_path)
        )


def get_file_uris(df: DataFrame, file_hashes: Collection[int]) -> list[str]:
    """Return the URIs of the input files of `df` that match `file_hashes`."""
    return [
        uri
        for (uri,) in df.filter(_in_files_expr(_FILE_HASH, file_hashes))
        .select("_metadata.file_path")
        .distinct()
        .collect()
    ]


def join_by_row_position(
    df: DataFrame,
    edits_df: DataFrame,
    edit_counts_by_file: Mapping[int, int],
    max_edits: int = MAX_BROADCAST_EDITS,
) -> Iterator[DataFrame]:
    """Left-join the rows of the given files to `edits_df` by row position, yielding batches to compute sequentially.

    Files are grouped into batches of at most `max_edits` edits, and each batch's edits are broadcast. Only a file
    that exceeds the limit on its own falls back to a sort-merge join.
    """
    file_batches: list[list[int]] = []
    remaining_capacity = -1
    for file_hash, edit_count in sorted(edit_counts_by_file.items()):
        if edit_count > remaining_capacity:
            file_batches.append([])
            remaining_capacity = max_edits
        file_batches[-1].append(file_hash)
        remaining_capacity -= edit_count
    for file_hashes in file_batches:
        batch_edits_df = edits_df.filter(_in_files_expr("file", file_hashes))
        batch_edits_df = (
            F.broadcast(batch_edits_df)
            if edit_counts_by_file[file_hashes[0]] <= max_edits
            else batch_edits_df.hint("merge")
        )
        yield df.filter(_in_files_expr("file", file_hashes)).join(
            batch_edits_df, list(ROW_POSITION_COLUMNS), "left"
        )


def _in_files_expr(file_hash_expr: str, file_hashes: Collection[int]) -> str:
    return f"{file_hash_expr} IN ({', '.join(f'{file_hash:d}L' for file_hash in file_hashes)})"
