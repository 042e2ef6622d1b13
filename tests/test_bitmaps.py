"""Tests that bitmap joins match regular joins and that duplicate detection has no false negatives."""

import pytest

from pledgebook.bitmaps import (
    MAX_BROADCAST_BLOCKS,
    bitmap_join,
    find_duplicate_candidates,
)
from tests.compare import collect_rows


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("max_blocks", [0, MAX_BROADCAST_BLOCKS])
def test_bitmap_join_matches_regular_join(spark, how, max_blocks):
    df = spark.range(20_000).selectExpr(
        "id % 2 - 1 AS file", "id DIV 2 + IF(id < 18000, 0, 5000000000) AS number"
    )
    keys_df = df.filter("number % 7 = -file OR number % 64 = 63")
    joined_df = bitmap_join(df, keys_df.union(keys_df), df.columns, how, max_blocks)
    assert sorted(collect_rows(joined_df)) == sorted(
        collect_rows(df.join(keys_df, df.columns, how))
    )


def test_duplicate_candidates_include_all_duplicates_despite_hash_collisions(spark):
    df = spark.range(1000).selectExpr("nullif(id % 990, 0) AS key", "id")
    duplicate_ids = {*range(10), *range(990, 1000)}
    assert {
        row.id for row in find_duplicate_candidates(df, ["key"]).collect()
    } == duplicate_ids
    assert {
        row.id for row in find_duplicate_candidates(df, ["key"], slots=50).collect()
    } > duplicate_ids
