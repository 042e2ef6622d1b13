"""Tests that loads and merges are idempotent, rewrite only affected data, and commit atomically."""

from contextlib import ExitStack
from datetime import date
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from pledgebook import Inputs
from pledgebook.operators.merges import (
    AdviceHistoryTable,
    CurrentLines,
    DailyCoverageTable,
)
from pledgebook.plans import advice, coverage, loading
from pledgebook.sinks.tables import Load, StoredTable, _concurrent_partition_writers
from pledgebook.sources.billing import read_lines
from pledgebook.sources.offers import COMPUTE_PLAN
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import covered_line, line, plan_recommendation, plan_detail


def numbers(spark, *values, month="DATE'2024-01-01'"):
    return spark.sql(
        f"SELECT explode(array({', '.join(map(str, values))})) AS value, {month} AS month"
    )


def read_stored_values(spark, path):
    return sorted(row.value for row in StoredTable(spark, str(path)).read().collect())


def test_failed_write_preserves_previous_state(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "month")
    table.overwrite(numbers(spark, 1))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(numbers(spark, 2, 3).filter("assert_true(value = 2) IS NULL"))
    assert read_stored_values(spark, tmp_path) == [1]


def test_concurrent_writers_stay_enabled_until_last_overlapping_write_ends(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as later_write:
        with _concurrent_partition_writers(spark):
            later_write.enter_context(_concurrent_partition_writers(spark))
        assert int(spark.conf.get(config_key)) > 0
    assert spark.conf.get(config_key) == "0"


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for source, batch_number in [("a", 0), ("a", 1), ("a", 0), ("a", 1), ("b", 0)]:
        StoredTable(spark, str(tmp_path)).append(
            numbers(spark, batch_number), Load(source, batch_number)
        )
    assert read_stored_values(spark, tmp_path) == [0, 0, 1]


def test_conflicting_commit_fails_to_prevent_lost_update(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.append(numbers(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.append(numbers(spark, 2))
    assert read_stored_values(spark, tmp_path) == [1]


def test_replaced_files_are_listed_as_unused_but_not_deleted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "month")
    table.append(numbers(spark, 1, month="date(NULL)"))
    snapshot_df = table.read()
    table.append(numbers(spark, 2), instead_of=[None])

    assert read_stored_values(spark, tmp_path) == [2] and collect_rows(snapshot_df) == [
        (1, None)
    ]
    (unused_dir,) = table.unused_folders()
    assert all(unused_dir in file for file in snapshot_df.inputFiles())


def test_table_opened_by_path_can_be_compacted_per_partition(spark, tmp_path):
    writer = StoredTable(spark, str(tmp_path), "month")
    for df in (
        numbers(spark, 1),
        numbers(spark, 2),
        numbers(spark, 3, month="DATE'2024-02-01'"),
    ):
        writer.append(df)
    table = StoredTable(spark, str(tmp_path))
    table.replace_partitions(table.read(["2024-01-01"]))
    assert (
        read_stored_values(spark, tmp_path) == [1, 2, 3] and len(table.folders()) == 2
    )


def test_loaded_table_matches_export_and_works_as_report_input(
    spark, messy_dir, tmp_path
):
    for _ in range(2):
        loading.read_billing(spark, messy_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(Inputs(spark, tmp_path).lines),
        collect_rows(Inputs(spark, messy_dir).lines),
    )
    assert_matches_sql(
        coverage.sp_coverage_daily(spark, str(tmp_path)), "sp_coverage_daily", messy_dir
    )


def test_reload_overwrites_only_incoming_billing_periods(spark, data, tmp_path):
    loading.read_billing(
        spark,
        data(line("2023-10-05"), line("2023-11-05"), line(None), line(None)),
        str(tmp_path),
    )
    totals_df = loading.read_billing(
        spark, data(*[line("2023-10-06")] * 3, line(None)), str(tmp_path)
    )
    assert dict(
        collect_rows(totals_df.selectExpr("month(billing_period)", "row_count"))
    ) == {10: 3, 11: 1, None: 1}


def test_union_of_accepted_and_rejected_rows_equals_input(spark, messy_dir, tmp_path):
    loading.validate_billing_lines(spark, messy_dir, str(tmp_path))
    accepted_df = Inputs(spark, tmp_path).lines
    rejected_df = read_lines(spark, f"{tmp_path}/rejected_lines")
    assert_same_rows(
        collect_rows(accepted_df) + collect_rows(rejected_df.drop("reason")),
        collect_rows(Inputs(spark, messy_dir).lines),
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
@pytest.mark.parametrize("flagged", [0, 3, 6])
def test_overwrite_except_returns_flagged_rows_and_stores_the_rest(
    spark, tmp_path, partition_by, flagged
):
    table = StoredTable(spark, str(tmp_path), partition_by)
    flagged_df = table.overwrite_except(
        spark.range(6).selectExpr("id", "id % 2 AS part", f"id < {flagged} AS flag"),
        "flag",
    )
    rows = [(i, i % 2) for i in range(6)]
    assert (sorted(collect_rows(flagged_df)), sorted(collect_rows(table.read()))) == (
        rows[:flagged],
        rows[flagged:],
    )


def test_delivery_merge_is_order_independent(spark, data, tmp_path):
    deliveries = [
        [line("2023-10-05", line_id="x", delivered_at="2023-10-06", list_cost=1)] * 2,
        [
            line(None, line_id="x", delivered_at="2023-11-06", list_cost=2),
            line("2023-12-05", line_id="y"),
        ],
        [line("2023-11-05", line_id="x", delivered_at="2023-12-06", list_cost=None)],
    ]
    batches = [Inputs(spark, data(*delivery)).lines for delivery in deliveries]
    for i, ordered_batches in enumerate(permutations(batches)):
        current_lines = CurrentLines(spark, f"{tmp_path}/{i}")
        for batch_df in (*ordered_batches, ordered_batches[0]):
            current_lines.merge(batch_df)
        result_df = current_lines.read().selectExpr(
            "line_id", "month(first_delivered_at)", "month(billing_period)", "list_cost"
        )
        assert sorted(collect_rows(result_df)) == [("x", 10, 11, None), ("y", 2, 12, 0)]


@pytest.mark.parametrize(
    "job", [loading.billing_delivery_upsert, loading.sp_coverage_late_refresh]
)
@pytest.mark.parametrize("column", ["line_id", "delivered_at"])
def test_merge_fails_on_null_line_id_or_delivery_time(spark, data, job, column):
    with pytest.raises(SparkRuntimeException, match="Merging deliveries needs"):
        job(spark, data(line(**{column: None})))


def test_merge_rewrites_only_partitions_with_restated_lines(spark, data, tmp_path):
    current_lines = CurrentLines(spark, str(tmp_path))
    current_lines.merge(
        Inputs(
            spark,
            data(line("2023-10-05", line_id="x"), line("2023-11-05", line_id="y")),
        ).lines
    )
    dirs_before = set(current_lines.table.folders())
    restated = line("2023-11-05", line_id="y", delivered_at="2024-02-02")
    current_lines.merge(
        Inputs(spark, data(line("2023-10-06", line_id="z"), restated)).lines
    )
    (unchanged_dir,) = dirs_before & set(current_lines.table.folders())
    assert "2023-10-01" in Path(unchanged_dir).name


def test_chunked_merge_rewrites_only_files_with_restated_lines(
    spark, data, tmp_path, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 1)
    current_lines = CurrentLines(spark, str(tmp_path), max_edits=1)
    current_lines.merge(
        Inputs(spark, data(*(line(line_id=line_id) for line_id in "wxyz"))).lines
    )
    files_before = set(current_lines.read().inputFiles())
    restated = [
        line(line_id=line_id, delivered_at="2024-02-02", list_cost=5)
        for line_id in "xxxy"
    ]
    current_lines.merge(
        Inputs(spark, data(*restated))
        .lines.distinct()
        .union(Inputs(spark, data(*restated)).lines)
    )
    assert (
        len(files_before),
        len(files_before & set(current_lines.read().inputFiles())),
    ) == (4, 2)
    assert sorted(
        collect_rows(
            current_lines.read().selectExpr(
                "line_id", "day(first_delivered_at)", "list_cost"
            )
        )
    ) == [
        ("w", 1, 0),
        ("x", 1, 5),
        ("y", 1, 5),
        ("z", 1, 0),
    ]


@pytest.mark.parametrize(
    "job", [loading.billing_delivery_upsert, loading.sp_coverage_late_refresh]
)
def test_rerun_writes_no_new_files(spark, messy_dir, tmp_path, job):
    job(spark, messy_dir, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    assert_matches_sql(job(spark, messy_dir, str(tmp_path)), job.__name__, messy_dir)
    assert set(tmp_path.rglob("*")) == paths_before


def test_direct_parquet_read_fails_instead_of_returning_duplicates(
    spark, data, tmp_path
):
    for _ in range(2):
        loading.read_billing(spark, data(line(), line()), str(tmp_path))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{tmp_path}/billing_lines.parquet")
    assert (
        spark.read.parquet(
            *StoredTable(spark, f"{tmp_path}/billing_lines.parquet").folders()
        ).count()
        == 2
    )


def test_incremental_refresh_matches_rebuild_for_split_and_out_of_order_deliveries(
    spark, data, tmp_path
):
    deliveries = {
        1: "2024-01-11",
        10: "2024-01-20",
        100: "2024-01-20",
        1000: "2024-01-12",
    }
    lines = [line(list_cost=cost, delivered_at=day) for cost, day in deliveries.items()]
    results = (
        loading.sp_coverage_late_refresh(spark, data(*lines[:num_lines]), str(tmp_path))
        for num_lines in (2, 3, 4)
    )
    totals = [
        collect_rows(changes_df.select("old_total_spend", "total_spend"))
        for changes_df in results
    ]
    assert totals == [[(1, 11)], [(11, 111)], [(111, 1111)]]


def test_late_lines_are_added_to_unclamped_sum_exactly_once(spark, data, tmp_path):
    source = data(
        covered_line("2023-12-05", delivered_at="2023-12-06", list_cost=7),
        covered_line("2024-01-05", delivered_at="2024-01-06", list_cost=-4),
        covered_line("2024-01-06", delivered_at="2024-01-07", list_cost=2),
        covered_line("2024-01-05", delivered_at="2024-01-20", list_cost=10),
    )
    for _ in range(2):
        changes_df = loading.sp_coverage_late_refresh(spark, source, str(tmp_path))
        assert collect_rows(changes_df) == [
            (date(2024, 1, 5), "A", "AmazonEC2", "updated", 0, -4, 6, 6)
        ]
    stored_df = DailyCoverageTable(spark, f"{tmp_path}/daily_coverage").table.read()
    assert sorted(row.covered_spend for row in stored_df.collect()) == [2, 6, 7]


def test_history_merge_is_order_independent(spark, messy_dir, tmp_path):
    recommendations_df = advice.load_plan_advice(Inputs(spark, messy_dir), COMPUTE_PLAN)
    history = AdviceHistoryTable(spark, str(tmp_path))
    for days in ("31, 3", "20, 17", "27, 10, 24", "17"):
        history.merge(recommendations_df.filter(f"day(fetch_date) IN ({days})"))
    assert_matches_sql(history.read(), "recommendation_history_merge", messy_dir)


def test_history_merge_closes_version_when_value_changes(spark, data, tmp_path):
    values_by_day = {3: "1", 10: "1.0", 17: "n/a", 24: "2", 31: "1"}
    responses = [
        plan_recommendation(plan_detail("A", value), fetched_at=f"2024-01-{day:02d}")
        for day, value in values_by_day.items()
    ]
    for num_responses in (2, 5, 5):
        source = data(sp_recommendation_responses=responses[:num_responses])
        history_df = advice.recommendation_history_merge(spark, source, str(tmp_path))
    versions_df = history_df.selectExpr(
        "day(valid_from)",
        "day(valid_to)",
        "day(last_seen)",
        "recommended_hourly_commitment",
    )
    assert sorted(collect_rows(versions_df)) == [
        (3, 24, 10, 1),
        (24, 31, 24, 2),
        (31, None, 31, 1),
    ]


def test_history_merge_does_not_rewrite_versions_closed_in_earlier_months(
    spark, data, tmp_path
):
    values_by_day = {
        "2023-11-01": "1",
        "2023-12-06": "2",
        "2024-01-03": "3",
        "2024-01-10": "4",
    }
    responses = [
        plan_recommendation(plan_detail("A", value), fetched_at=day)
        for day, value in values_by_day.items()
    ]
    recommendations_df = advice.load_plan_advice(
        Inputs(spark, data(sp_recommendation_responses=responses)), COMPUTE_PLAN
    )
    history = AdviceHistoryTable(spark, str(tmp_path))
    history.merge(recommendations_df.filter("day(fetch_date) < 10"))
    (december_dir,) = history.table.folders({"2023-12-01"})
    history.merge(recommendations_df.filter("day(fetch_date) = 10"))
    history.merge(recommendations_df.filter("false"))
    assert (history.table.folders({"2023-12-01"}), history.table.edition) == (
        [december_dir],
        2,
    )
    versions_df = history.read().selectExpr(
        "recommended_hourly_commitment", "day(valid_from)", "day(valid_to)"
    )
    assert sorted(collect_rows(versions_df)) == [
        (1, 1, 6),
        (2, 6, 3),
        (3, 3, 10),
        (4, 10, None),
    ]
