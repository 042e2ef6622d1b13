"""Test row ordering in report sheets and atomic report publishing."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from pledgebook import DateRange
from pledgebook.plans import report
from pledgebook.plans.defaults import WINDOW
from pledgebook.sinks.report import Report
from tests.compare import collect_rows
from tests.rows import (
    plan_recommendation,
    plan_detail,
    plan_fee_line,
    reservation_recommendation,
    roster,
)

SHEET_JOBS = {
    "compute-sp-recommendation": "report_compute_sp",
    "ec2_sp_recommendation": "report_instance_sp",
    "elasticache-ri-recommendation": "report_cache_ri",
    "rds-ri-recommendation": "report_database_ri",
    "ri-ec-coverage": "report_cache_coverage",
    "ri-rds-coverage": "report_database_coverage",
    "sp-purchased": "report_sp_purchased",
    "ri-purchased": "report_ri_purchased",
}


@pytest.fixture
def advised(data):
    details = [
        plan_detail("Z", "1", family="w6"),
        plan_detail("A", "2", family="w6"),
        plan_detail("Y", "3", family="q5"),
        plan_detail("A", "4", family="q5"),
        plan_detail("Z", "5", family="q5"),
        plan_detail("A", "6", family="w6", region="south"),
        plan_detail("", "7"),
    ]
    responses = [
        plan_recommendation(*details, plan_type=plan_type)
        for plan_type in ("COMPUTE_SP", "EC2_INSTANCE_SP")
    ]
    return data(
        sp_recommendation_responses=responses, account_roster=roster("B", "A", "B")
    )


def test_compute_sheet_lists_roster_then_unmatched_accounts_in_first_seen_order(
    spark, advised
):
    sheet_df = report.report_compute_sp(spark, advised)
    assert collect_rows(
        sheet_df.select("account_id", "account_name", "recommended_hourly_commitment")
    ) == [
        ("B", "Team B", None),
        ("A", "Team A", 6),
        ("Z", "", 5),
        ("Y", "", 3),
    ]


def test_instance_sheet_keeps_last_recommendation_per_family_in_first_seen_order(
    spark, advised
):
    columns = ("account_id", "instance_family", "recommended_hourly_commitment")
    unmatched_rows = [("Z", "w6", 1), ("Z", "q5", 5), ("Y", "q5", 3)]
    sheet_df = report.report_instance_sp(spark, advised)
    assert collect_rows(sheet_df.select(*columns)) == [
        ("A", "w6", 6),
        ("A", "q5", 4),
        *unmatched_rows,
    ]
    by_region_df = report.report_instance_sp(spark, advised, all_regions=True)
    assert collect_rows(by_region_df.select(*columns)) == [
        ("A", "w6", 2),
        ("A", "q5", 4),
        ("A", "w6", 6),
        *unmatched_rows,
    ]


def test_reservation_sheet_preserves_response_order(spark, data):
    a, b, c, unmatched = ({"AccountId": account} for account in "ABCZ")
    responses = [
        reservation_recommendation([b, unmatched, a], [c]),
        reservation_recommendation(),
        reservation_recommendation([b]),
    ]
    source = data(ri_recommendation_responses=responses, account_roster=roster(*"ABC"))
    for all_groups, expected in [(False, "BAB"), (True, "BACB")]:
        sheet_df = report.report_cache_ri(spark, source, all_groups=all_groups)
        assert "".join(row.account_id for row in sheet_df.collect()) == expected


def assert_manifest(manifest_df, row_counts):
    rows = collect_rows(manifest_df)
    assert [row[:5] for row in rows] == [
        (sheet_number, name, date(2023, 12, 2), date(2024, 1, 31), count)
        for sheet_number, (name, count) in enumerate(
            zip(SHEET_JOBS, row_counts, strict=True), start=1
        )
    ]
    assert all("2023-12-02" in row[5] and "2024-01-31" in row[5] for row in rows)


def test_report_from_billing_uses_commitment_from_first_day_of_month(
    spark, data, tmp_path
):
    fees = [
        plan_fee_line(datetime(2024, 1, day), commitment_amount=amount)
        for day, amount in [(1, 1), (1, 2), (2, 99)]
    ]
    source = data(*fees, account_roster=roster("A", "B"))
    manifest_df = report.publish_report_from_billing(
        spark, source, output_dir=str(tmp_path)
    )
    sheet_df = Report(spark, str(tmp_path), WINDOW).sheets()[
        "compute-sp-recommendation"
    ]
    assert collect_rows(sheet_df.select("account_id", "hourly_commitment")) == [
        ("A", 0.12),
        ("B", None),
    ]
    assert_manifest(manifest_df, [2, 0, 0, 0, 2, 2, 1, 0])


def test_empty_sheets_are_published_with_their_schema(spark, empty_dir):
    manifest_df = report.publish_commitment_report(spark, empty_dir)
    assert_manifest(manifest_df, [0] * 8)
    for row in manifest_df.collect():
        expected_df = getattr(report, SHEET_JOBS[row.sheet_name])(spark, empty_dir)
        assert spark.read.parquet(row.location).dtypes == expected_df.dtypes


def test_publish_is_atomic_and_rerun_overwrites_only_its_date_range(spark, tmp_path):
    previous_report = Report(
        spark, str(tmp_path), DateRange.before(date(2024, 1, 24), 60)
    )
    previous_report.publish({"sheet": spark.range(1)})
    current_report = Report(spark, str(tmp_path), WINDOW)
    with pytest.raises(SparkRuntimeException):
        current_report.publish(
            {
                "sheet": spark.range(2),
                "broken": spark.range(2).filter("assert_true(id = 0) IS NULL"),
            }
        )
    assert not current_report.is_ready()

    current_report.publish({"sheet": spark.range(3)})
    current_report.publish({"sheet": spark.range(4)})
    assert [
        published.sheets()["sheet"].count()
        for published in (previous_report, current_report)
    ] == [1, 4]
