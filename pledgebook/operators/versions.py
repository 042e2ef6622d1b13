"""Deduplication of repeated or restated line items. Duplicates are rare, so they are found by ID and handled separately."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pledgebook.bitmaps import bitmap_join, find_duplicate_candidates
from pledgebook.functions.expressions import alias_expressions
from pledgebook.session import cut_lineage
from pledgebook.skew import broadcast_if_small, salted_join
from pledgebook.sources.billing import require_merge_keys
from pledgebook.sources.places import ROW_POSITION_COLUMNS, with_row_positions


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Return `line_id` and `last_delivered_at` for each duplicated line item, with a broadcast hint if the result is small."""
    id_counts = (
        require_merge_keys(lines)
        .groupBy("line_id")
        .agg(
            *alias_expressions(
                row_count="count(*)", last_delivered_at="max(delivered_at)"
            )
        )
    )
    return broadcast_if_small(
        cut_lineage(id_counts.filter("row_count > 1").drop("row_count"))
    )


def get_latest_versions(lines: DataFrame, condition: str = "true") -> DataFrame:
    """Return the most recently delivered row for each line ID, if that row satisfies `condition`.

    Superseded rows are identified from IDs and delivery times alone, then excluded by row position during the scan.
    """
    positioned_lines = with_row_positions(lines)
    candidates = find_duplicate_candidates(
        require_merge_keys(positioned_lines).select(
            "line_id", "delivered_at", *ROW_POSITION_COLUMNS
        ),
        ["line_id"],
    )
    version_key = f"struct(delivered_at, {', '.join(ROW_POSITION_COLUMNS)})"
    latest = candidates.groupBy("line_id").agg(
        *alias_expressions(best=f"max({version_key})")
    )
    superseded = salted_join(
        candidates, latest, ["line_id"], ROW_POSITION_COLUMNS
    ).filter(f"{version_key} <> best")
    return bitmap_join(
        positioned_lines.filter(condition),
        superseded,
        ROW_POSITION_COLUMNS,
        "left_anti",
    ).select(*lines.columns)
