"""Filter results against the account roster.

The roster grows with the business, so it never gets a broadcast hint. Operators aggregate before joining, which
reduces a skewed account to a few rows. If the roster is small enough to broadcast, Spark pushes the join down to
the scan automatically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def filter_in_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the rows whose account is in the roster."""
    return df.join(roster.select("account_id"), "account_id", "left_semi").selectExpr(
        *df.columns
    )


def filter_not_in_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the rows whose account is not in the roster."""
    return df.join(roster.select("account_id"), "account_id", "left_anti").selectExpr(
        *df.columns
    )
