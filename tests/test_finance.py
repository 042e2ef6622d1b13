"""Tests for the amortized cost ledger, billing period close and commitment run-off schedule."""

from datetime import date, datetime

import pytest

from pledgebook.plans import finance
from pledgebook.sinks.tables import StoredTable
from tests.compare import collect_rows
from tests.rows import covered_line, line, plan_fee_line


def test_ledger_allocates_used_fees_to_covered_lines_and_keeps_unused_on_fee_lines(
    spark, data, tmp_path
):
    reservation = {"reservation_arn": "r"}
    source = data(
        plan_fee_line(
            line_id="fee", commitment_amount=100, commitment_used=80, unblended_cost=50
        ),
        *[covered_line(line_id="small", list_cost=30)] * 2,
        covered_line(line_id="large", list_cost=1, delivered_at="2024-01-11"),
        covered_line(line_id="large", list_cost=90),
        line(
            line_id="negation",
            line_type="SavingsPlanNegation",
            plan_arn="plan",
            unblended_cost=-120,
        ),
        line(
            line_id="hours",
            line_type="RIFee",
            usage_amount=2,
            unblended_cost=4,
            amortized_upfront_fee=6,
            **reservation,
        ),
        line(
            line_id="overused",
            line_type="DiscountedUsage",
            usage_amount=3,
            list_cost=20,
            **reservation,
        ),
        covered_line(
            line_id="orphan", plan_arn="unbilled", list_cost=9, unblended_cost=9
        ),
        line(line_id="support", line_type="Fee", unblended_cost=7),
        line(line_id="blank", unblended_cost=None),
    )
    for _ in range(2):
        ledger_df = finance.amortized_cost_ledger(spark, source, str(tmp_path))
    expected = {
        "fee": 20,
        "small": 20,
        "large": 60,
        "negation": 0,
        "hours": 0,
        "overused": 10,
        "orphan": 0,
        "support": 7,
    }
    assert dict(
        collect_rows(ledger_df.select("line_id", "amortized_cost"))
    ) == pytest.approx(expected | {"blank": 0})
    assert ledger_df.count() == len(expected) + 1


def test_restatement_is_reversed_in_original_period_and_posted_to_new_period(
    spark, data, tmp_path
):
    source = data(
        *[
            line(
                "2023-12-05",
                line_id="moved",
                delivered_at="2024-01-03T23:59",
                unblended_cost=10,
            )
        ]
        * 2,
        line(
            "2024-01-05", line_id="moved", delivered_at="2024-01-20", unblended_cost=12
        ),
        line("2023-12-06", line_id="late", delivered_at="2024-01-04", unblended_cost=3),
        line(None, line_id="open", delivered_at="2030-01-01", unblended_cost=5),
    )
    for _ in range(2):
        totals_df = finance.billing_period_close(spark, source, str(tmp_path))
    assert set(collect_rows(totals_df)) == {
        ("P", datetime(2023, 12, 1), 10, 3, -10, 3, 2),
        ("P", datetime(2024, 1, 1), 12, 0, 0, 12, 0),
        ("P", None, 5, 0, 0, 5, 0),
    }
    journal_df = StoredTable(spark, f"{tmp_path}/period_close/journal").read()
    assert sorted(
        collect_rows(journal_df.select("line_id", "posted_at", "kind", "amount"))
    ) == [
        ("late", datetime(2024, 1, 4), "late", 3),
        ("moved", datetime(2024, 1, 20), "reversal", -10),
    ]


def test_runoff_schedule_uses_rates_from_latest_fee_line(spark, data):
    def make_fee_line(day, end_time="2024-03-01T00:00:00+02:00", **columns):
        return plan_fee_line(
            day,
            **{"plan_end_time": end_time, "commitment_amount": 72, "unblended_cost": 24}
            | columns,
        )

    source = data(
        make_fee_line("2024-01-20", unblended_cost=1),
        make_fee_line("2024-01-29"),
        make_fee_line(
            "2024-01-30",
            line_id="withdrawn",
            unblended_cost=2,
            delivered_at="2024-01-31",
        ),
        make_fee_line("2024-01-30", line_id="withdrawn", unblended_cost=None),
        make_fee_line("2024-01-31", unblended_cost=3),
        make_fee_line("2024-01-29", "2024-01-31T00:30:00Z", plan_arn="brief"),
        make_fee_line("2024-01-29", "2024-01-31T00:00:00Z", plan_arn="over"),
    )
    assert sorted(collect_rows(finance.commitment_runoff_schedule(spark, source))) == [
        ("P", date(2024, 1, 1), 2, 24.5, 49),
        ("P", date(2024, 2, 1), 1, 29 * 24, 2 * 29 * 24),
    ]
