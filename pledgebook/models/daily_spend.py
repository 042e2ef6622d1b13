"""Daily spend, the common input of the account models. A day without rows, or with a negative sum, counts as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.functions.amounts import exact_sum
from pledgebook.functions.expressions import all_of, literal, alias_expressions
from pledgebook.functions.line_rules import IS_UNCOVERED_COMPUTE
from pledgebook.functions.text import non_empty


def aggregate_daily_spend(
    lines: DataFrame, condition: str, key: str, date_range: DateRange
) -> DataFrame:
    """Sum list cost exactly into `spend` per `key` and `day`, keeping only positive totals.

    `day` is the usage start date as an offset from the start of `date_range`.
    """
    return (
        lines.filter(all_of(date_range.holds("start_day"), condition, non_empty(key)))
        .groupBy(
            key,
            *alias_expressions(day=f"datediff(start_day, {literal(date_range.start)})"),
        )
        .agg(*alias_expressions(spend=exact_sum("list_cost")))
        .filter("spend > 0")
    )


def aggregate_uncovered_daily_spend(
    lines: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return each account's daily on-demand spend that is eligible for a savings plan."""
    return aggregate_daily_spend(lines, IS_UNCOVERED_COMPUTE, "account_id", date_range)


def to_dense_series(daily_spend: DataFrame, length: int) -> DataFrame:
    """Return one row per account, with `series` holding `length` days of spend as a zero-filled array of doubles."""
    gap_zeros = (
        "array_repeat(0D, entry.day - coalesce(get(busy, index - 1).day, -1) - 1)"
    )
    trailing_zeros = f"array_repeat(0D, {length - 1} - element_at(busy, -1).day)"
    series = f"flatten(transform(busy, (entry, index) -> {gap_zeros} || array(entry.spend))) || {trailing_zeros}"
    return (
        daily_spend.groupBy("account_id")
        .agg(
            *alias_expressions(
                busy="sort_array(collect_list(struct(day, double(spend) AS spend)))"
            )
        )
        .select("account_id", *alias_expressions(series=series))
    )
