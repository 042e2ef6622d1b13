"""Skew-resistant joins, deduplication and running totals.

Most operators don't need these helpers: they first aggregate billing lines to one row per key and day. Map-side
aggregation handles hot keys as well as any others, and the number of days bounds the rows left per key. Use these
helpers where rows per key remain unbounded, such as the accounts that share one plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    any_of,
    alias_expressions,
    over,
)
from pledgebook.session import cut_lineage

# A salted join replicates the lookup side once per salt, so it uses few salts. A salted aggregation has no such cost.
JOIN_SALTS = 8
GROUP_SALTS = 1024

MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64


def salt_expr(columns: Sequence[str], num_salts: int = GROUP_SALTS) -> str:
    """Return a SQL expression for a salt in [0, `num_salts`). It is deterministic, so task retries are safe."""
    return f"int(pmod(xxhash64({', '.join(columns)}), {num_salts}))"


def get_last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str,
    **aggregates: str,
) -> DataFrame:
    """Return `columns` from each key's last row by `order`, including nulls, plus any extra `aggregates`.

    Uses an aggregation rather than a window, so hot keys are deduplicated before the shuffle.
    """
    return (
        rows.select("*", *alias_expressions(_row=f"struct({', '.join(columns)})"))
        .groupBy(*keys)
        .agg(*alias_expressions(_last=f"max_by(_row, {order})", **aggregates))
        .selectExpr(*keys, "_last.*", *aggregates)
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, otherwise: str = "merge"
) -> DataFrame:
    """Measure `rows` and add a broadcast hint if they fit in `max_bytes`, or else the shuffle join hint `otherwise`.

    Spark's size estimate is based on compressed file sizes and is far too low for an ID column. Adaptive query
    execution (AQE) uses actual sizes, but only after it has started shuffling the other side of the join.
    """
    row_bytes_expr = f"octet_length(concat_ws('', {', '.join(rows.columns)}))"
    (size_bytes,) = rows.selectExpr(
        f"coalesce(sum({row_bytes_expr} + {_ROW_OVERHEAD_BYTES}), 0)"
    ).first()
    return F.broadcast(rows) if size_bytes <= max_bytes else rows.hint(otherwise)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup_df`, which must have one row per key, salting the join key with a hash of `salt_cols`.

    Each side gets its own shuffle before the join. This lets AQE split partitions that are still skewed, or switch
    to a broadcast join if the lookup turns out to be small.
    """
    # Null keys never match and need no lookup replicas, so they can use a much larger salt range.
    has_null_key = any_of(*(f"{key} IS NULL" for key in keys))
    salted_df = rows.select(
        "*",
        *alias_expressions(
            _salt=f"IF({has_null_key}, {salt_expr(salt_cols)}, {salt_expr(salt_cols, JOIN_SALTS)})"
        ),
    )
    replicated_df = lookup_df.select(
        "*", *alias_expressions(_salt=f"explode(sequence(0, {JOIN_SALTS - 1}))")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_group_minimum(
    rows: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum `value_col` per key, without shuffling all of a key's rows to one task. Scans `rows` twice."""
    salted_df = rows.select("*", *alias_expressions(_salt=salt_expr([value_col])))
    minimums_df = (
        salted_df.groupBy(key, "_salt")
        .agg(*alias_expressions(_least=f"min({value_col})"))
        .groupBy(key)
        .agg(
            *alias_expressions(
                _salts="collect_list(_salt)", **{output_col: "min(_least)"}
            )
        )
        .selectExpr(key, "explode(_salts) AS _salt", output_col)
    )
    return salted_df.join(minimums_df, [key, "_salt"]).drop("_salt")


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_expr: str,
    amount_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `amount_expr` per key, including the current row. Scans `rows` twice.

    `block_expr` splits each key's rows into blocks and must be non-decreasing along `order`. The sum is computed
    within each block, then offset by the total of the preceding blocks.
    """
    blocks_df = rows.select(
        "*", *alias_expressions(_block=block_expr, _amount=amount_expr)
    )
    block_keys = [*keys, "_block"]
    offsets_df = (
        blocks_df.groupBy(*block_keys)
        .agg(*alias_expressions(_total="sum(_amount)"))
        .select(
            *block_keys,
            *alias_expressions(
                _offset=f"coalesce(sum(_total) {over(keys, '_block', FRAME_BEFORE_CURRENT_ROW)}, 0)"
            ),
        )
    )
    block_sum_expr = (
        f"sum(_amount) {over(block_keys, ', '.join(order), FRAME_THROUGH_CURRENT_ROW)}"
    )
    amount_type = blocks_df.schema["_amount"].dataType.simpleString()
    running_total_expr = (
        f"CAST(_offset AS {amount_type}) + CAST({block_sum_expr} AS {amount_type})"
    )
    return blocks_df.join(offsets_df, block_keys).select(
        *rows.columns, *alias_expressions(**{output_col: running_total_expr})
    )


def with_row_numbers(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in ascending `order`. Only per-partition stats are collected to the driver."""
    # Range partition bounds are sampled, so materialize the partitions before deriving anything from them.
    sorted_df = cut_lineage(
        rows.orderBy(*order).select(
            "*",
            *alias_expressions(
                _range="spark_partition_id()", _id="monotonically_increasing_id()"
            ),
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range")
        .agg(*alias_expressions(first_id="min(_id)", size="count(*)"))
        .collect()
    )
    start_numbers = accumulate((stats.size for stats in partition_stats), initial=1)
    offset_entries = ", ".join(
        f"{stats['_range']}, {start - stats.first_id}L"
        for stats, start in zip(partition_stats, start_numbers)
    )
    return sorted_df.select(
        *rows.columns,
        *alias_expressions(
            **{
                output_col: f"_id + CAST(map({offset_entries}) AS MAP<INT, BIGINT>)[_range]"
            }
        ),
    )
