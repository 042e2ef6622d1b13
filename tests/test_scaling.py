"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from pledgebook import Inputs
from pledgebook.cli import discover_jobs
from pledgebook.operators.merges import CurrentLines
from pledgebook.operators.recommendations import build_uncovered_compute_steps
from pledgebook.plans import commitments, coverage, loading
from pledgebook.plans.defaults import WINDOW
from pledgebook.skew import (
    JOIN_SALTS,
    broadcast_if_small,
    salted_join,
    with_group_minimum,
    with_row_numbers,
    with_running_total,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import line, roster

JOBS = discover_jobs()

# Jobs that broadcast a DataFrame, always after checking its size.
SIZE_CHECKED_BROADCAST_JOBS = {
    "amortized_cost_ledger",
    "billing_delivery_upsert",
    "commitment_runoff_schedule",
    "restatement_impact",
    "stream_billing_ingest",
}

# Jobs that join two different aggregations of the billing lines, or process duplicate lines separately.
DOUBLE_SCAN_JOBS = {
    "amortized_cost_ledger",
    "commitment_runoff_schedule",
    "commitment_sharing",
    "coverage_after_expiry",
    "orphan_covered_usage",
    "renewal_schedule_plan",
}


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that gets a DataFrame's physical plan, with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of_job(spark, plan_of, monkeypatch):
    """Return a function that runs a job and returns its physical plans.

    The plans cover the result and every intermediate checkpoint or write, including streaming micro-batches.
    """
    captured_dfs = []

    def make_spy(method, get_df):
        def spy(instance, *args, **kwargs):
            captured_dfs.append(get_df(instance))
            return method(instance, *args, **kwargs)

        return spy

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", make_spy(dataframe_cls.checkpoint, lambda df: df)
    )
    for name in ("parquet", "csv", "save"):
        monkeypatch.setattr(
            DataFrameWriter,
            name,
            make_spy(getattr(DataFrameWriter, name), lambda writer: writer._df),
        )

    def run_job(job_name, source):
        captured_dfs.append(JOBS[job_name](spark, source))
        return [plan_of(df.select("*")) for df in captured_dfs]

    return run_job


def max_shuffle_width(plan):
    """Return the maximum number of columns that any shuffle reads directly from a scan or projection."""
    shuffle_inputs = re.findall(
        r"Exchange (?:hash|range)partitioning.*\n.*?(?:Project |Scan [\w ]*)\[(.*)",
        plan,
    )
    return max((columns.count("#") for columns in shuffle_inputs), default=0)


@pytest.mark.parametrize("name", JOBS)
def test_physical_plan_has_no_scaling_bottlenecks(messy_dir, plans_of_job, name):
    plans = plans_of_job(name, messy_dir)
    assert any("MapInArrow" in plan for plan in plans) == (
        name == "commitment_portfolio_plan"
    )
    assert any("Broadcast" in plan for plan in plans) == (
        name in SIZE_CHECKED_BROADCAST_JOBS
    )
    for plan in plans:
        assert not re.search("NestedLoop|Cartesian|EvalPython", plan)
        # Only Spark's runtime Bloom filters may shuffle to a single partition, as their partial aggregates are fixed-size.
        assert [
            node
            for node in re.findall(r"SinglePartition.*\n\W*(.*)", plan)
            if "bloom_filter" not in node
        ] == []
        assert len(re.findall(f"FileScan.*{messy_dir}/billing_lines", plan)) <= (
            2 if name in DOUBLE_SCAN_JOBS else 1
        )
        assert max_shuffle_width(plan) < 30


def test_validation_writes_both_tables_from_one_scan(messy_dir, plans_of_job):
    plans = "".join(plans_of_job("validate_billing_lines", messy_dir))
    assert len(re.findall(f"FileScan.*{messy_dir}/billing_lines", plans)) == 1


@pytest.fixture
def large_lookups(monkeypatch):
    """Inflate size estimates so that every lookup is too large to broadcast."""
    monkeypatch.setattr("pledgebook.skew._ROW_OVERHEAD_BYTES", 2**30)


def test_large_ledger_shuffles_full_rows_only_for_fee_and_covered_lines(
    spark, messy_dir, plans_of_job, large_lookups
):
    job_name = "amortized_cost_ledger"
    (write_plan,) = [
        plan
        for plan in plans_of_job(job_name, messy_dir)
        if "product_product_name" in plan
    ]
    assert (
        "SortMergeJoin" not in write_plan and write_plan.count("ShuffledHashJoin") == 1
    )
    assert write_plan.index("Union") < write_plan.index("ShuffledHashJoin")
    assert_matches_sql(JOBS[job_name](spark, messy_dir), job_name, messy_dir)


@pytest.fixture
def sorting_writes(spark, monkeypatch):
    """Record, at each Parquet write, whether Spark would plan a sort for an insert into a partitioned table."""
    spark.sql(
        "CREATE TABLE IF NOT EXISTS partitioned (id BIGINT, part BIGINT) USING parquet PARTITIONED BY (part)"
    )
    original_write = DataFrameWriter.parquet
    sort_flags = []

    def spy(*args, **kwargs):
        (plan,) = spark.sql(
            "EXPLAIN INSERT INTO partitioned SELECT id, id % 2 FROM range(4)"
        ).first()
        assert "WriteFiles" in plan
        sort_flags.append("Sort [" in plan)
        return original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return sort_flags


def test_load_writes_without_sort_and_restores_session_config(
    spark, data, tmp_path, sorting_writes
):
    loading.read_billing(spark, data(line("2023-10-05"), line("2023-11-05")))
    spark.range(1).write.parquet(f"{tmp_path}/afterwards")
    assert sorting_writes == [False, True]


def test_accepted_and_rejected_rows_are_written_without_sort(
    spark, data, sorting_writes
):
    rejected_df = loading.validate_billing_lines(
        spark, data(line("2023-10-05"), line("2023-11-05", account_id=None))
    )
    assert sorting_writes == [False, False] and rejected_df.count() == 1


@pytest.mark.parametrize("max_ids", [0, 1000])
def test_merge_compares_versions_only_for_duplicate_line_ids(
    spark, data, tmp_path, monkeypatch, max_ids
):
    monkeypatch.setattr(
        "pledgebook.operators.merges._MAX_BROADCAST_IDS", max_ids, raising=False
    )
    table = CurrentLines(spark, str(tmp_path))
    version_counts = []

    def spy_edits(versions_df):
        version_counts.append(versions_df.count())
        return CurrentLines._edits(versions_df)

    monkeypatch.setattr(table, "_edits", spy_edits)
    for ids, day in [([0, *range(100)], 2), (range(99, 200), 3)]:
        table.merge(
            Inputs(
                spark,
                data(
                    *(line(line_id=str(n), delivered_at=f"2024-02-0{day}") for n in ids)
                ),
            ).lines
        )
    assert version_counts == [2, 2]
    delivery_days_df = table.read().selectExpr(
        "int(line_id)", "day(first_delivered_at)", "day(delivered_at)"
    )
    assert sorted(collect_rows(delivery_days_df)) == [
        (n, 2 if n < 100 else 3, 2 if n < 99 else 3) for n in range(200)
    ]


def test_ingest_does_not_shuffle_full_rows_regardless_of_duplicate_count(
    messy_dir, plans_of_job, large_lookups
):
    write_plans = [
        plan
        for plan in plans_of_job("stream_billing_ingest", messy_dir)
        if "LeftAnti" in plan
    ]
    assert write_plans and not any(
        "Exchange hashpartitioning" in plan for plan in write_plans
    )


def test_sp_coverage_uses_column_pruning_and_predicate_pushdown(
    spark, messy_dir, plan_of
):
    (scan,) = re.findall(
        "FileScan.*billing_lines.*", plan_of(coverage.sp_coverage(spark, messy_dir))
    )
    assert scan.partition("ReadSchema: ")[2].count(":") == 6
    assert (
        "EqualTo(product_servicecode,AWSLambda)" in scan
        and "StringContains(line_item_usage_type,Box)" in scan
    )


def test_billing_scan_prunes_period_partitions_and_pushes_down_day_filter(
    spark, data, plan_of, tmp_path
):
    source = data(line(), account_roster=roster("A"))
    loading.read_billing(spark, source, str(tmp_path))
    Inputs(spark, source).roster_lines.write.parquet(
        f"{tmp_path}/account_roster.parquet"
    )

    inventory_plan = plan_of(commitments.commitment_inventory(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2023-10-01", inventory_plan)
    assert "GreaterThanOrEqual(end_day,2023-12-02)" in plan_of(
        coverage.sp_coverage(spark, str(tmp_path))
    )


def test_skewed_account_aggregates_to_one_step_per_hour(spark, data):
    rng = Random(4)
    start_times = (
        f"2024-01-10T{rng.randrange(24):02}:{rng.randrange(60):02}:07"
        for _ in range(20_000)
    )
    lines_df = Inputs(
        spark,
        data(*(line(start, rng.uniform(1, 9), list_cost=1) for start in start_times)),
    ).lines
    demand_steps = build_uncovered_compute_steps(
        lines_df, ["account_id"], WINDOW
    ).collect()
    assert len(demand_steps) <= 24 + 9 + 2
    assert sum(
        step.demand * (step.to_hour - step.from_hour) for step in demand_steps
    ) == pytest.approx(20_000)


def test_results_are_independent_of_input_partitioning(spark, messy_dir, tmp_path):
    export_df = spark.read.parquet(f"{messy_dir}/billing_lines.parquet")
    export_df.repartition(7).write.parquet(f"{tmp_path}/billing_lines.parquet")
    original, repartitioned = (
        set(collect_rows(coverage.sp_coverage_rollup(spark, path)))
        for path in (messy_dir, str(tmp_path))
    )
    assert original == repartitioned


@pytest.fixture
def skewed(spark, configure):
    """Return 1,000 rows with sequential IDs, more than half of which have key 0."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(1000).selectExpr("id % 2 * (id % 7) AS key", "id")


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, skewed):
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS value")
    salted_df = salted_join(skewed, lookup_df, ["key"], ["id"], "left")
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(lookup_df, "key", "left"))
    )
    partition_ids = {
        pid
        for key, pid in collect_rows(
            salted_df.selectExpr("key", "spark_partition_id()")
        )
        if key == 0
    }
    assert len(partition_ids) >= JOIN_SALTS / 2


def test_aqe_can_split_skewed_partitions_of_salted_join(spark, configure, plan_of):
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "IF(id % 100 = 0, id, 0) AS key", "id"
    )
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], ["id"]).filter(
        "id + count < 200"
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("spark_threshold", ["-1", "1g"])
def test_broadcast_if_small_respects_size_limit(
    skewed, plan_of, configure, spark_threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", spark_threshold)
    for max_bytes, is_broadcast in [(1_000_000, True), (10_000, False)]:
        plan = plan_of(
            skewed.join(
                broadcast_if_small(skewed.select("id"), max_bytes).distinct(),
                "id",
                "left_anti",
            )
        )
        assert ("Broadcast" in plan) == is_broadcast


def test_skew_safe_window_functions_match_standard_results(skewed):
    numbered_df = with_row_numbers(
        with_group_minimum(skewed, "key", "id", "least"), ["key", "id"], "number"
    )
    actual = collect_rows(
        with_running_total(numbered_df, ["key"], ["id"], "id DIV 30", "id", "total")
    )
    expected, rows = [], collect_rows(skewed)
    for key in range(7):
        ids = [row_id for row_key, row_id in rows if row_key == key]
        expected += [
            (key, ids[n], ids[0], len(expected) + n + 1, total)
            for n, total in enumerate(accumulate(ids))
        ]
    assert_same_rows(actual, expected)
