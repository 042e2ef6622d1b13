"""Helpers for composing SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Escape $ because Spark's variable substitution replaces ${name} with a config value, even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def alias_expressions(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword argument name."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def all_of(*conditions: str) -> str:
    """Combine predicates with AND. Spark evaluates them in order, so put cheap date checks before string checks."""
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(*conditions: str) -> str:
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def over(partition_keys: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    order_by = f"ORDER BY {order}" if order else ""
    return f"OVER (PARTITION BY {', '.join(partition_keys)} {order_by} {frame})"


def literal(value: str | date) -> str:
    """Format a string, date or timestamp as a SQL literal. All caller-supplied strings must be escaped here."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"'{value.translate(_ESCAPES)}'"
