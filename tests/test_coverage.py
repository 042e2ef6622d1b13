"""Tests for Savings Plan and Reserved Instance coverage, with hand-computed expected results."""

from datetime import date

import pytest

from pledgebook import DateRange
from pledgebook.plans import coverage, report
from pledgebook.sinks.tables import StoredTable
from tests.compare import assert_same_rows, collect_rows
from tests.rows import covered_line, database_line, line, plan_fee_line, roster

FARGATE = {"service_code": "AmazonECS", "usage_type": "Fargate"}


def test_sp_coverage_edge_cases(spark, data):
    source = data(
        covered_line(list_cost=20),
        line("2023-12-01T23:00", list_cost=10),
        line("2023-12-01T22:00", list_cost=99),
        line(service_code="AmazonECS", usage_type="SpotUsage-Fargate", list_cost=99),
        covered_line(
            account_id="B", service_code="AWSLambda", usage_type=None, list_cost=2.5
        ),
        covered_line(account_id="C", list_cost=-4, **FARGATE),
        line(account_id="C", list_cost=10, **FARGATE),
        covered_line("2024-01-11", account_id="C", list_cost=6, **FARGATE),
        line("2024-02-05", account_id="D", list_cost=7),
        line(account_id="F", list_cost=None),
        line(account_id="Z", list_cost=99),
        account_roster=roster(*"FEDCBAA"),
    )
    assert collect_rows(
        coverage.sp_coverage(spark, source).drop("as_of", "window_start")
    ) == [
        ("A", 20, 10, 67),
        ("B", 3, 0, 100),
        ("C", 6, 6, 50),
        ("D", 0, 7, 0),
        ("F", 0, None, 0),
    ]


def test_sp_coverage_respects_lookback_window(spark, data):
    source = data(
        covered_line("2024-03-01", list_cost=1),
        line("2024-02-01", list_cost=3),
        account_roster=roster("A"),
    )
    result_df = coverage.sp_coverage(
        spark, source, DateRange.before(date(2024, 3, 5), 7)
    )
    assert collect_rows(result_df) == [
        (date(2024, 3, 5), date(2024, 2, 27), "A", 1, 0, 100)
    ]


@pytest.fixture
def two_regions(data):
    hourly_description = "per instance hour (or partial hour)"
    return data(
        database_line(description="reserved instance applied", usage_amount=30),
        database_line(
            "2024-01-30T23:00",
            description=hourly_description,
            usage_amount=10,
            unblended_cost=4.5,
        ),
        database_line("2024-01-31T00:00", usage_amount=99, unblended_cost=99),
        database_line(
            region="east",
            description="running, reserved instance applied",
            usage_amount=5,
            unblended_cost=1,
        ),
        database_line(
            region="east", description="storage", usage_amount=99, unblended_cost=99
        ),
        account_roster=roster("B", "A"),
    )


def test_ri_coverage_classifies_by_description_and_cuts_off_at_midnight(
    spark, two_regions
):
    assert collect_rows(coverage.ri_coverage(spark, two_regions)) == [
        ("RDS", "east", "A", 5, 5, 50, 1),
        ("RDS", "north", "A", 30, 10, 75, 5),
    ]


def test_coverage_report_keeps_top_region_by_on_demand_hours_unless_all_regions(
    spark, two_regions
):
    no_usage = ("B", None, None)
    east = ("A", "east", 5)
    north = ("A", "north", 10)
    for all_regions, expected in [
        (False, [no_usage, north]),
        (True, [no_usage, east, north]),
    ]:
        report_df = report.report_database_coverage(
            spark, two_regions, all_regions=all_regions
        )
        assert (
            collect_rows(report_df.select("account_id", "region", "on_demand_hours"))
            == expected
        )


def test_ri_coverage_supports_custom_service(spark, data):
    source = data(
        database_line(product_code="O'Brien%Store"),
        database_line(),
        account_roster=roster("A"),
    )
    result_df = coverage.ri_coverage(spark, source, services=["O'Brien%"])
    assert collect_rows(result_df) == [("O'Brien%", "north", "A", 0, 1, 0, 0)]


def test_ri_coverage_detail_rolls_up_to_region_totals(spark, messy_dir):
    group_keys = ["service", "region", "account_id"]
    hour_cols = ["reserved_hours", "on_demand_hours"]
    totals_df = (
        coverage.ri_coverage_detail(spark, messy_dir)
        .groupBy(*group_keys)
        .sum(*hour_cols)
    )
    assert_same_rows(
        collect_rows(totals_df),
        collect_rows(
            coverage.ri_coverage(spark, messy_dir).select(*group_keys, *hour_cols)
        ),
    )


def test_backfill_rerun_overwrites_only_target_date(spark, data, tmp_path):
    def run_backfill(as_of, *lines, since=None):
        source = data(*lines, account_roster=roster("A"))
        coverage.sp_coverage_backfill(
            spark, source, DateRange.before(as_of, 60), str(tmp_path), since
        )

    run_backfill(date(2024, 1, 3), covered_line("2023-12-20", list_cost=1))
    run_backfill(
        date(2024, 1, 2),
        covered_line("2023-12-20", list_cost=5),
        since=date(2024, 1, 2),
    )
    run_backfill(date(2024, 1, 1))
    history_df = StoredTable(spark, f"{tmp_path}/coverage_history").read()
    assert sorted(collect_rows(history_df.select("as_of", "covered_spend"))) == [
        (date(2024, 1, 2), 5),
        (date(2024, 1, 3), 1),
    ]


def test_coverage_by_instance_type_filters_on_usage_start_and_distinguishes_null_from_empty(
    spark, data
):
    source = data(
        database_line(
            "2023-12-02", description="reserved instance applied", unblended_cost=1
        ),
        database_line("2024-01-30T23:00", 7, account_id="B", unblended_cost=1.5),
        *(database_line(start) for start in ("2023-12-01T23:00", "2024-01-31")),
        database_line(account_id="unlisted"),
        database_line(
            instance_type="",
            description="running, reserved instance applied",
            unblended_cost=-0.5,
        ),
        database_line(instance_type=None, usage_amount=None, unblended_cost=None),
        account_roster=roster("A", "B"),
    )
    assert set(collect_rows(coverage.ri_coverage_by_instance_type(spark, source))) == {
        ("RDS", "db.q5.large", "north", 1, 7, 13, 3),
        ("RDS", "", "north", 1, 1, 50, -1),
        ("RDS", None, "north", 0, None, 0, None),
    }


def test_projected_coverage_drops_when_plan_expires_before_horizon(spark, data):
    source = data(
        plan_fee_line(plan_end_time="2024-03-01T00:00:00Z", account_id="owner"),
        covered_line(list_cost=5, plan_end_time="2024-02-01T00:00:00Z"),
        covered_line(list_cost=2, plan_arn="unknown"),
        line(list_cost=3),
        line(list_cost=-1, account_id="B"),
        account_roster=roster("A", "B"),
    )
    assert sorted(collect_rows(coverage.coverage_after_expiry(spark, source))) == [
        ("A", 30, 10, 7, 0, 70),
        ("A", 90, 10, 7, 5, 20),
        ("A", 180, 10, 7, 5, 20),
    ]
