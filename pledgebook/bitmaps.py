"""Semi and anti joins against a set of integers, encoded as a bitmap to keep it small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.expressions import all_of, alias_expressions
from pledgebook.session import cut_lineage

_WORD_BITS = 64
_WORDS_PER_BLOCK = 64
_BITS_PER_BLOCK = _WORD_BITS * _WORDS_PER_BLOCK

# Equivalent to a 128 MB bitmap, or about a billion rows.
MAX_BROADCAST_BLOCKS = 2**18

_KEY_HASH_BUCKETS = 2**28


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], slots: int = _KEY_HASH_BUCKETS
) -> DataFrame:
    """Return all rows with duplicate `keys`, plus a few false positives from collisions among `slots` hash buckets.

    Only hashes are shuffled, so a subsequent exact comparison has few rows to shuffle. Scans `df` twice.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    duplicate_hashes_df = (
        df.groupBy(*alias_expressions(digest=key_hash)).count().filter("count > 1")
    )
    duplicate_buckets_df = duplicate_hashes_df.select(
        *alias_expressions(_slot=f"pmod(digest, {slots:d})")
    )
    bucketed_df = df.select(
        "*", *alias_expressions(_slot=f"pmod({key_hash}, {slots:d})")
    )
    return cut_lineage(
        bitmap_join(bucketed_df, duplicate_buckets_df, ["_slot"], "left_semi").drop(
            "_slot"
        )
    )


def bitmap_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    max_blocks: int = MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Run a `left_semi` or `left_anti` join on `keys`. The last key must be a non-negative integer, e.g. a row index.

    The bitmap size depends on the range of that key, not on the row count of `right_df`. `left_df` is shuffled only
    if the bitmap exceeds `max_blocks` blocks, in which case it is partitioned by block and needs no sort.
    """
    *group_keys, index_key = keys
    block_keys = {f"_marked_{name}": name for name in group_keys} | {
        "_block": f"{index_key} DIV {_BITS_PER_BLOCK}"
    }
    word_index = f"int({index_key} DIV {_WORD_BITS} % {_WORDS_PER_BLOCK})"
    bit_index = f"int({index_key} % {_WORD_BITS})"
    bitmap_df = cut_lineage(
        right_df.groupBy(*alias_expressions(**block_keys, _word=word_index))
        .agg(*alias_expressions(_bits=f"bit_or(shiftleft(1L, {bit_index}))"))
        .groupBy(*block_keys)
        .agg(
            *alias_expressions(
                _set="map_from_entries(collect_list(struct(_word, _bits)))"
            )
        )
        .select(
            *block_keys,
            *alias_expressions(
                _words=f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), n -> coalesce(_set[n], 0))"
            ),
        )
    )
    lookup_df = (
        F.broadcast(bitmap_df)
        if bitmap_df.count() <= max_blocks
        else bitmap_df.hint("shuffle_hash")
    )
    join_condition = all_of(
        *(f"{expr} = {name}" for name, expr in block_keys.items()),
        f"getbit(_words[{word_index}], {bit_index}) = 1",
    )
    return left_df.join(lookup_df, F.expr(join_condition), how)
