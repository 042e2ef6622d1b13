"""The manually maintained list of accounts to report on.

A roster has one row per account: `account_id`, `account_name` and `pos`, its position in report order. IDs are
strings and are matched exactly. Duplicate IDs keep the position of the first occurrence and the name of the last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pledgebook.functions.expressions import literal, alias_expressions
from pledgebook.functions.text import non_empty
from pledgebook.sinks.csv_files import read_csv, write_csv
from pledgebook.skew import with_row_numbers

FILE_SCHEMA = "account_id STRING, account_name STRING"
LINES_SCHEMA = f"line_no BIGINT, {FILE_SCHEMA}"


def build_roster(roster_lines_df: DataFrame) -> DataFrame:
    """Deduplicate numbered lines into a roster. `pos` is each account's first line number, so it may have gaps."""
    return (
        roster_lines_df.filter(non_empty("account_id"))
        .groupBy("account_id")
        .agg(
            *alias_expressions(
                account_name="coalesce(max_by(account_name, line_no), '')",
                pos="min(line_no)",
            )
        )
    )


def build_roster_from_ids(spark: SparkSession, account_ids: Sequence[str]) -> DataFrame:
    """Build a roster from an explicit list of account IDs."""
    ids_expr = f"CAST(array({', '.join(map(literal, account_ids))}) AS ARRAY<STRING>)"
    roster_lines_df = spark.sql(
        f"SELECT pos + 1L AS line_no, col AS account_id, '' AS account_name FROM posexplode({ids_expr})"
    )
    return build_roster(roster_lines_df)


def read_roster_csv(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a roster from a headerless CSV file, or a directory of them in file name order. `pos` is 1-based."""
    line_position_expr = (
        "struct(_metadata.file_path, monotonically_increasing_id() AS line)"
    )
    raw_df = read_csv(spark, path, FILE_SCHEMA, header=False, line_end=line_sep)
    accounts_df = build_roster(
        raw_df.select("*", *alias_expressions(line_no=line_position_expr))
    ).withColumnRenamed("pos", "first_line")
    return with_row_numbers(accounts_df, ["first_line"], "pos").select(
        "account_id", "account_name", "pos"
    )


def write_roster_csv(roster_lines_df: DataFrame, path: str) -> None:
    """Write roster lines as headerless CSV, ordered by `line_no`."""
    write_csv(
        roster_lines_df.orderBy("line_no").select("account_id", "account_name"),
        path,
        header=False,
    )
