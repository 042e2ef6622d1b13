"""Sums, percentages and rounding for monetary amounts and hours.

Input amounts are doubles. A floating-point sum depends on row order, so a rounded result can differ between runs.
All sums here are exact to ten decimal places, which makes results deterministic under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

# The precision is low enough that Spark never reduces the scale when adding or subtracting two sums.
DECIMAL_TYPE = "DECIMAL(28, 10)"

# Quantities prorated over time are doubles; values up to this tolerance are treated as floating-point error.
AMOUNT_EPSILON = "1e-6"


def to_decimal(amount: str) -> str:
    """Cast a double to a decimal with scale 10, returning null if it is non-finite or overflows."""
    return f"try_cast({amount} AS {DECIMAL_TYPE})"


def exact_sum(amount: str, where: str | None = None) -> str:
    """Build an aggregate that sums doubles exactly, ignoring nulls and returning null if there are no values.

    Each amount is split into a multiple of 2^40, whole ten-thousandths and the next six decimal places. The parts are
    summed losslessly as a double and two 64-bit integers, which is over ten times faster than casting every row to
    a decimal. Non-finite values are ignored like nulls, and a total beyond 9e17 raises an error.
    """
    value = (
        f"double({amount})" if where is None else f"IF({where}, double({amount}), NULL)"
    )
    remainder = f"({value} % {2**40}D)"
    high_sum = f"sum(nanvl({value} - {remainder}, NULL))"
    mid_part = f"try_cast(rint({remainder} * 1e4) AS BIGINT)"
    low_part = f"CAST(rint(({remainder} - {mid_part} / 1e4) * 1e10) AS BIGINT)"
    checked_high_sum = f"IF(abs({high_sum}) > 9e17, raise_error('A sum of amounts is beyond 9e17'), CAST({high_sum} AS BIGINT))"
    return f"CAST({checked_high_sum} + sum({mid_part}) * 0.0001 + sum({low_part}) * 0.0000000001 AS {DECIMAL_TYPE})"


def total(amount: str, where: str | None = None) -> str:
    """Build an `exact_sum` aggregate that returns 0 if there are no values."""
    return f"coalesce({exact_sum(amount, where)}, 0)"


def decimal_sum(amount: str, window: str = "") -> str:
    """Sum amounts that are already exact, as an aggregate or, given an OVER clause, as a window function."""
    return f"CAST(sum({amount}) {window} AS {DECIMAL_TYPE})"


def percent(numerator: str, denominator: str) -> str:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if `denominator` is 0."""
    return f"(100 * double({numerator}) / nullif(double({denominator}), 0))"


def round_half_up(amount: str) -> str:
    """Round to the nearest integer, with ties rounded away from zero."""
    return f"CAST(round({amount}) AS BIGINT)"


def rounded_coverage_pct(covered: str, on_demand: str) -> str:
    """Return coverage as an integer percentage: 0 if `covered` is 0, else 100 if `on_demand` is 0, else the share."""
    # Truncating the quotient to one decimal place preserves the digit that determines the rounding.
    pct_tenths = f"(1000 * {covered}) DIV nullif({covered} + {on_demand}, 0)"
    return f"CASE WHEN {covered} = 0 THEN 0 WHEN {on_demand} = 0 THEN 100 ELSE {round_half_up(f'({pct_tenths}) * 0.1')} END"


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns of a final result to double."""
    decimal_columns = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if name in decimal_columns else name
            for name in df.columns
        )
    )
