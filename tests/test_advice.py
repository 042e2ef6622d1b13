"""Tests for the provider's Savings Plan lists and recommendations, with hand-computed expected results."""

from datetime import date

from pledgebook.plans import advice
from tests.compare import collect_rows
from tests.rows import (
    plan_list_entry,
    plan_recommendation,
    plan_detail,
    plan_fee_line,
    plan_list,
    response,
    roster,
)


def test_read_plans_keeps_all_entries_and_skips_truncated_responses(spark, data):
    entry = plan_list_entry("007", "x", "1.5")
    malformed_entries = [
        {"savingsPlanArn": "SavingsPlans::1:savingsplan/y", "commitment": "n/a"},
        {},
    ]
    # The second response is intentionally truncated.
    responses = [
        plan_list(entry, entry, *malformed_entries),
        response(plan_list(entry)["response_json"][:-2]),
        plan_list(),
    ]
    plans_df = advice.read_plans(spark, data(plan_list_responses=responses))
    assert sorted(
        collect_rows(
            plans_df.select(
                "response_id", "pos", "account_id", "state", "hourly_commitment"
            )
        )
    ) == [
        (1, 0, "007", "active", 1.5),
        (1, 1, "007", "active", 1.5),
        (1, 2, None, None, None),
        (1, 3, None, None, None),
    ]


def test_commitment_by_account_deduplicates_plans_keeping_latest_entry(spark, data):
    responses = [
        plan_list(
            plan_list_entry("A", "x", "9"),
            plan_list_entry("A", "y", "0.2", "retired"),
            plan_list_entry("", "z", "5"),
        ),
        plan_list(
            plan_list_entry("A", "x", "8"),
            plan_list_entry("A", "x", "0.1"),
            plan_list_entry("B", "x", "n/a"),
        ),
        plan_list(plan_list_entry("A", "old", "7"), fetched_at="2024-01-30T23:59"),
    ]
    source = data(
        plan_list_responses=responses,
        account_roster=[{"account_id": "A", "account_name": "Old"}, *roster("A")],
    )
    result_df = advice.plan_commitment_by_account(spark, source)
    assert sorted(collect_rows(result_df)) == [("A", "Team A", 2, 0.3), ("B", "", 1, 0)]


def test_follow_up_matches_plans_first_billed_1_to_14_days_after_recommendation(
    spark, data
):
    start_days = {"same day": 10, "b": 11, "a": 11, "last day": 24, "too late": 25}
    fees = (
        plan_fee_line(f"2024-01-{day + offset}", plan_arn=arn)
        for arn, day in start_days.items()
        for offset in (0, 1)
    )
    details = plan_detail("A", "9"), plan_detail("A", "2"), plan_detail("B", "")
    source = data(
        *fees,
        sp_recommendation_responses=[
            plan_recommendation(*details, fetched_at="2024-01-10T06:00")
        ],
    )
    assert sorted(collect_rows(advice.recommendation_follow_up(spark, source))) == [
        ("A", date(2024, 1, 10), 2, 3, "a", date(2024, 1, 11)),
        ("B", date(2024, 1, 10), None, 0, None, None),
    ]
