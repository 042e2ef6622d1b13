"""Tests for the audit jobs, with hand-computed cases covering boundary values, nulls and ties."""

from datetime import date, datetime

from pledgebook.plans import audits
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    WINDOW_START,
    covered_line,
    database_line,
    line,
    plan_list_entry,
    plan_recommendation,
    plan_detail,
    plan_fee_line,
    plan_list,
    reservation_recommendation,
    roster,
    utilization,
)


def test_unlisted_accounts_matches_ids_exactly_and_counts_duplicates(spark, data):
    source = data(
        *[plan_fee_line("2023-10-01", account_id="7")] * 2,
        plan_fee_line("2023-09-30", account_id="early"),
        *(plan_fee_line(account_id=account) for account in ("007", "", None)),
        line(line_type="RIFee", account_id="007 "),
        line(account_id="no commitment"),
        ri_recommendation_responses=[
            reservation_recommendation(
                [{"AccountId": "7"}, {"AccountId": "007"}],
                [{"AccountId": "second group"}],
            ),
            reservation_recommendation(
                [{"AccountId": "last week"}], fetched_at="2024-01-24"
            ),
        ],
        account_roster=roster("007"),
    )
    expected = [("cache_ri", "7", 1), ("ri_fee", "007 ", 1), ("sp_fee", "7", 2)]
    assert sorted(collect_rows(audits.unlisted_accounts(spark, source))) == expected


def test_sp_recommendation_comparison_allows_10_percent_tolerance(spark, data):
    recommended = {
        "edge": "3.3",
        "high": "3.31",
        "low": "2.69",
        "unreadable": "n/a",
        "idle": "1",
        "neither": None,
    }
    usage_lines = (
        line(WINDOW_START, 1440, account_id=account, list_cost=4 * 1440)
        for account in list(recommended)[:4]
    )
    api_response = plan_recommendation(
        plan_detail("edge", "99"), *(plan_detail(*pair) for pair in recommended.items())
    )
    source = data(*usage_lines, sp_recommendation_responses=[api_response])
    assert sorted(collect_rows(audits.recommendation_comparison(spark, source))) == [
        ("edge", 3.3, 3, "agree"),
        ("high", 3.31, 3, "provider_higher"),
        ("idle", 1, None, "provider_only"),
        ("low", 2.69, 3, "provider_lower"),
        ("unreadable", None, 3, "computed_only"),
    ]


def test_ri_recommendation_comparison_sums_quantities_and_deduplicates_retries(
    spark, data
):
    def make_detail(account, quantity):
        instance = {"RDSInstanceDetails": {"InstanceType": "db.q5.large"}}
        return {
            "AccountId": account,
            "RecommendedNumberOfInstancesToPurchase": quantity,
            "InstanceDetails": instance,
        }

    service = {"service_name": "Amazon Relational Database Service"}
    api_response = reservation_recommendation(
        [make_detail("A", "1"), make_detail("B", "3")],
        [make_detail("A", "1"), make_detail("C", "")],
        **service,
    )
    usage_lines = (
        database_line(
            WINDOW_START, 1440, account_id=account, usage_amount=2880, list_cost=1
        )
        for account in "ABC"
    )
    source = data(
        *usage_lines,
        ri_recommendation_responses=[
            api_response,
            api_response,
            reservation_recommendation(**service),
        ],
    )
    assert sorted(
        collect_rows(
            audits.ri_recommendation_comparison(spark, source).drop("instance_type")
        )
    ) == [
        ("A", 2, 2, "agree"),
        ("B", 3, 2, "provider_higher"),
        ("C", None, 2, "computed_only"),
    ]


def test_commitment_reconciliation_allows_one_cent_tolerance(spark, data):
    request = {"fetched_at": "2024-01-03"}
    responses = [utilization(account, "24", "9", **request) for account in "ABC"]
    plans = [
        plan_list_entry("A", "1", "1.01"),
        plan_list_entry("B", "1", "1.011"),
        plan_list_entry("C", "1", "1"),
    ]
    source = data(
        *(
            plan_fee_line("2024-01-01", account_id=account, commitment_amount=12)
            for account in "AABBCC"
        ),
        plan_fee_line("2024-01-02", commitment_amount=99),
        sp_utilization_responses=[*responses, utilization("A", **request)],
        plan_list_responses=[
            plan_list(*plans, plan_list_entry("C", "1", "1", "retired"), **request)
        ],
    )
    assert sorted(collect_rows(audits.commitment_reconciliation(spark, source))) == [
        ("A", 1, 1, 1.01, "agree"),
        ("B", 1, 1, 1.011, "differ"),
        ("C", 1, 1, None, "incomplete"),
    ]


def test_description_audit_flags_mismatches_with_line_type(spark, data):
    source = data(
        database_line(),
        database_line(description="Running MySQL", usage_amount=2),
        database_line(description=None, usage_amount=None),
        database_line(description="storage", instance_type=""),
        database_line(
            line_type="DiscountedUsage", description="reserved instance applied"
        ),
        database_line(
            line_type="DiscountedUsage",
            description="running, reserved instance applied",
            account_id=None,
        ),
    )
    assert set(collect_rows(audits.ri_description_audit(spark, source))) == {
        ("RDS", "A", "Usage", "neither", 2, 2, "Running MySQL"),
        (
            "RDS",
            None,
            "DiscountedUsage",
            "both",
            1,
            1,
            "running, reserved instance applied",
        ),
    }


def test_covered_usage_is_orphaned_at_or_after_expiry_or_without_fee_line(spark, data):
    source = data(
        plan_fee_line(plan_end_time="2024-01-15T00:00:00-08:00", account_id="B"),
        plan_fee_line(plan_end_time="2024-01-02T00:00:00Z"),
        covered_line("2024-01-14T23:59", list_cost=1),
        covered_line("2024-01-15", list_cost=2),
        covered_line("2024-02-01", list_cost=None),
        *[covered_line("2023-12-31", list_cost=4)] * 2,
        covered_line("2023-12-31", plan_arn=""),
        covered_line(None),
    )
    assert sorted(collect_rows(audits.orphan_covered_usage(spark, source))) == [
        ("plan", datetime(2023, 12, 1), "no_fee_row", 2, 8),
        ("plan", datetime(2024, 1, 1), "after_expiry", 1, 2),
        ("plan", datetime(2024, 2, 1), "after_expiry", 1, 0),
    ]


def test_billing_gaps_are_found_between_usage_days_with_window_overlap(spark, data):
    days = ("2023-11-20", "2023-11-22", "2023-11-23", "2023-12-04", "2024-02-02")
    source = data(
        *map(line, days),
        plan_fee_line("2024-01-10"),
        line(None),
        line("2023-10-01", payer_account_id=""),
    )
    assert sorted(collect_rows(audits.billing_gap_days(spark, source))) == [
        ("P", date(2023, 11, 21), date(2023, 11, 21), 1, 0),
        ("P", date(2023, 11, 24), date(2023, 12, 3), 10, 2),
        ("P", date(2023, 12, 5), date(2024, 2, 1), 59, 57),
    ]


def test_restatement_impact_reports_only_accounts_changed_by_duplicates_or_restatements(
    spark, data
):
    source = data(
        *[covered_line(line_id="copied", list_cost=30)] * 2,
        line(list_cost=20),
        line(
            line_id="withdrawn", account_id="B", list_cost=5, delivered_at="2024-01-11"
        ),
        line(line_id="withdrawn", account_id="B", line_type="Tax"),
        line(account_id="C", list_cost=7),
        line("2023-10-01", line_id="moved", account_id="C", delivered_at="2023-10-02"),
        line(line_id="moved", account_id="C", list_cost=1),
        account_roster=roster("A", "B", "C"),
    )
    expected = [("A", 60, 20, 75, 30, 20, 60), ("B", 0, 5, 0, None, None, None)]
    assert_same_rows(collect_rows(audits.restatement_impact(spark, source)), expected)
