"""Tests for commitment classification, inventory, utilization and sharing, with hand-computed expected results."""

from datetime import date, datetime
from random import Random

import pytest

from pledgebook import DateRange
from pledgebook.components import find_connected_components
from pledgebook.plans import advice, commitments, report
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    covered_line,
    database_line,
    line,
    plan_fee_line,
    roster,
    utilization,
)

RESERVATION_TERMS = {
    "reservation_term": "1yr",
    "reservation_offering": "standard",
    "reservation_payment": "Upfront",
}


def reservation_fee_line(
    start, arn, end_time="2024-06-30T00:00:00Z", hours=744, **columns
):
    defaults = {
        "line_type": "RIFee",
        "description": "fee, db.q5.large",
        "reservation_end_time": end_time,
    }
    return database_line(
        start, hours, reservation_arn=arn, **defaults | RESERVATION_TERMS | columns
    )


def test_classify_line_items(spark, data):
    plan = {
        "plan_arn": "p",
        "plan_end_time": "2024-06-30T01:00:00+08:00",
        "plan_term": "3yr",
    }
    reservation = {
        "reservation_arn": "r",
        "reservation_end_time": "2025-01-01T00:00:00Z",
        **RESERVATION_TERMS,
    }
    marketplace = {"billing_entity": "AWS Marketplace", "product_name": "Appliance"}
    cases = [
        (
            plan | reservation,
            {
                "commitment_arn": "p",
                "term": "3yr",
                "expires_at": datetime(2024, 6, 30, 1),
            },
        ),
        (
            reservation,
            {
                "purchase_option": "Reserved",
                "commitment_arn": "r",
                "offering": "standard",
            },
        ),
        (
            {"usage_type": "SpotUsage", "description": "q5.large Linux Spot"},
            {
                "purchase_option": "Spot",
                "commitment_arn": "",
                "usage_instance_type": "q5.large",
                "term": "",
            },
        ),
        (
            {
                "product_code": "AWSElementalMediaLive",
                "description": "fee per reserved HD input",
            },
            {"purchase_option": "OnDemand", "fee_instance_type": " HD input"},
        ),
        (marketplace, {"service": "Appliance"}),
        (marketplace | {"line_type": "DiscountedUsage"}, {"service": "AmazonEC2"}),
        (marketplace | {"line_type": None}, {"service": "AmazonEC2"}),
        ({"service_code": "", "product_code": "Other"}, {"service": "Other"}),
        ({"service_code": None}, {"service": None}),
    ]
    classified_rows = commitments.classify_line_items(
        spark, data(*(line(**columns) for columns, _ in cases))
    ).collect()
    for row, (_, expected) in zip(classified_rows, cases, strict=True):
        assert {name: row[name] for name in expected} == expected


@pytest.fixture
def reservations(data):
    return data(
        reservation_fee_line("2023-09-01", "r1"),
        reservation_fee_line("2023-12-01", "r1"),
        reservation_fee_line("2024-01-01", "r1"),
        reservation_fee_line("2024-01-01", "r1"),
        reservation_fee_line(
            "2024-01-01",
            "r1",
            "",
            line_type="DiscountedUsage",
            reservation_offering=None,
        ),
        reservation_fee_line(
            "2024-01-01", "r2", "2024-01-31T00:00:00Z", description="no comma"
        ),
        reservation_fee_line("2024-01-01", "r3", "2024-01-30T23:59:59-05:00"),
        reservation_fee_line("2024-01-01", "r4", ""),
        reservation_fee_line("2024-01-01", "r5", payer_account_id=None),
        account_roster=roster("A"),
    )


def test_inventory_has_one_row_per_billing_period_and_distinct_terms(
    spark, reservations
):
    inventory_df = commitments.commitment_inventory(spark, reservations)
    commitment_type = "Reserved AmazonRDS standard"
    columns = (
        "commitment_type",
        "commitment_arn",
        "month(billing_period)",
        "instance_type",
    )
    assert collect_rows(inventory_df.selectExpr(*columns)) == [
        (commitment_type, "r1", 12, " db.q5.large"),
        (commitment_type, "r1", 1, " db.q5.large"),
        (commitment_type, "r2", 1, None),
        (None, "r1", 1, " db.q5.large"),
        (None, "r5", 1, " db.q5.large"),
    ]
    assert (
        commitments.commitment_inventory(
            spark, reservations, since=date(2023, 9, 1)
        ).count()
        == 6
    )
    assert (
        commitments.commitment_inventory(
            spark, reservations, purchase_option="SavingsPlan"
        ).count()
        == 0
    )


def test_ri_purchased_report_filters_to_latest_period(spark, reservations):
    report_df = report.report_ri_purchased(spark, reservations, latest_only=True)
    assert [row.commitment_arn for row in report_df.collect()] == [
        "r1",
        "r2",
        "r1",
        "r5",
    ]


def test_sp_utilization_daily(spark, data):
    source = data(
        plan_fee_line("2024-01-01", commitment_amount=24, commitment_used=18),
        account_roster=roster("A"),
    )
    assert collect_rows(commitments.sp_utilization_daily(spark, source)) == [
        ("A", date(2024, 1, 1), 24, 18, 6, 75)
    ]


def test_hourly_commitment_rounds_half_even_and_uses_latest_response(spark, data):
    responses = [
        *(
            utilization(account, total, "999")
            for account, total in zip("ABCD", ["3", "9", "64.2", "24"])
        ),
        utilization("A"),
        utilization("D", "n/a"),
    ]
    source = data(sp_utilization_responses=responses, account_roster=roster(*"ABCDE"))
    assert dict(collect_rows(advice.hourly_commitment(spark, source))) == dict(
        A=0.12, B=0.38, C=2.68, D=None, E=None
    )


def test_ri_utilization_prorates_hours_to_window_and_counts_cross_account_usage(
    spark, data
):
    usage_line = database_line(
        line_type="DiscountedUsage",
        reservation_arn="r",
        account_id="B",
        usage_amount=540,
    )
    source = data(
        reservation_fee_line("2024-01-01", "r"),
        usage_line,
        reservation_fee_line("2024-01-01", "s", product_code="AmazonEC2"),
    )
    result_df = commitments.ri_utilization_by_subscription(
        spark, source, services=["RDS"]
    )
    assert collect_rows(result_df) == [("AmazonRDS", "r", "A", 720, 540, 180, 75)]


def test_monthly_ri_utilization_prorates_fee_hours_across_months(spark, data):
    source = data(
        reservation_fee_line("2023-10-01", "r", hours=92 * 24),
        account_roster=roster("A"),
    )
    monthly_df = commitments.ri_utilization_monthly(
        spark, source, DateRange(date(2023, 10, 1), date(2023, 12, 11))
    )
    assert dict(
        collect_rows(monthly_df.selectExpr("month(usage_month)", "purchased_hours"))
    ) == pytest.approx({10: 744, 11: 720, 12: 240})


def test_chargeback_allocates_by_usage_and_charges_idle_cost_to_owner(spark, data):
    source = data(
        plan_fee_line(commitment_amount=12),
        covered_line(account_id="B", list_cost=1),
        covered_line(account_id="C", list_cost=3),
        covered_line(account_id="D", list_cost=-2),
        plan_fee_line(plan_arn="unused", commitment_amount=5),
    )
    result_df = commitments.commitment_chargeback(spark, source).drop("billing_period")
    assert_same_rows(
        collect_rows(result_df), [("A", 0.0, 5.0), ("B", 3.0, 0.0), ("C", 9.0, 0.0)]
    )


@pytest.mark.parametrize("shape", ["ordered chain", "shuffled chain", "random graph"])
def test_connected_components_match_naive_union_find(spark, shape):
    rng, nodes = Random(3), list(range(200))
    if shape == "shuffled chain":
        rng.shuffle(nodes)
    pairs = (
        [rng.sample(nodes, 2) for _ in range(130)]
        if shape == "random graph"
        else zip(nodes, nodes[1:])
    )
    edges = sorted({(max(pair), min(pair)) for pair in pairs})

    component_by_node = {node: {node} for node in nodes}
    for node, parent in edges:
        merged = component_by_node[node] | component_by_node[parent]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_same_rows(
        collect_rows(
            find_connected_components(
                spark.createDataFrame(edges, "node INT, parent INT")
            )
        ),
        expected,
    )


def test_monthly_sp_utilization_aggregates_fees_within_window(spark, data):
    amounts = {
        "2023-12-01T23:00": (9, 9),
        "2023-12-02": (10, 10),
        "2023-12-31": (30, None),
        "2024-01-30": (0, 1),
    }
    fees = (
        plan_fee_line(day, commitment_amount=committed, commitment_used=used)
        for day, (committed, used) in amounts.items()
    )
    excluded_fees = plan_fee_line("2024-01-31", commitment_amount=9), plan_fee_line(
        account_id="B"
    )
    source = data(*fees, *excluded_fees, account_roster=roster("A", "A"))
    assert sorted(collect_rows(commitments.sp_utilization_monthly(spark, source))) == [
        ("A", date(2023, 12, 1), 40, 10, 30, 25),
        ("A", date(2024, 1, 1), 0, 1, -1, None),
    ]


def test_net_savings_accumulate_across_billing_periods(spark, data):
    source = data(
        plan_fee_line("2023-11-05", commitment_amount=10, unblended_cost=99),
        *[covered_line("2024-01-05", list_cost=7, reservation_arn="r")] * 2,
        covered_line(None, list_cost=99),
        line(
            line_type="RIFee",
            reservation_arn="r",
            unblended_cost=None,
            amortized_upfront_fee=3,
        ),
    )
    assert sorted(collect_rows(commitments.commitment_net_savings(spark, source))) == [
        ("plan", datetime(2023, 11, 1), 10, 0, -10, -10),
        ("plan", datetime(2024, 1, 1), 0, 14, 14, 4),
        ("r", datetime(2024, 1, 1), 3, 0, -3, -3),
    ]


def test_underutilization_streak_ends_at_exactly_80_percent_or_missing_day(spark, data):
    daily_usage = {
        "2023-12-30": 0.23,
        "2023-12-31": None,
        "2024-01-01": 0.1,
        "2024-01-02": 0.24,
    }
    daily_usage |= dict.fromkeys(["2024-01-03", "2024-01-04", "2024-01-06"], 0)
    source = data(
        *(
            plan_fee_line(day, commitment_amount=0.3, commitment_used=amount)
            for day, amount in daily_usage.items()
        )
    )
    expected = [("plan", date(2023, 12, 30), date(2024, 1, 1), 3, 0.57)]
    assert collect_rows(commitments.underused_plan_streaks(spark, source)) == expected


def test_overused_reservation_does_not_offset_idle_reservation(spark, data):
    source = data(
        database_line(line_type="RIFee", reservation_arn="idle", usage_amount=10),
        database_line(
            line_type="DiscountedUsage",
            reservation_arn="idle",
            usage_amount=2,
            normalization_factor=8,
        ),
        database_line(
            line_type="DiscountedUsage", reservation_arn="overused", usage_amount=50
        ),
        database_line(usage_amount=5, region="south", account_id="B"),
        database_line(usage_amount=9, normalization_factor=None),
        database_line(usage_amount=9, instance_family="other"),
    )
    expected = [("P", datetime(2024, 1, 1), "AmazonRDS", "q5", 24, 20, 20)]
    assert collect_rows(commitments.idle_reservation_matches(spark, source)) == expected


def test_commitment_sharing_uses_min_fee_account_id_as_owner(spark, data):
    source = data(
        *(
            plan_fee_line("2023-10-01", account_id=account)
            for account in ("C", "B", "B", "")
        ),
        plan_fee_line(plan_arn="second", account_id="B"),
        *(
            covered_line(plan_arn=arn, list_cost=2)
            for arn in ("plan", "plan", "second", "unowned")
        ),
        covered_line(account_id="B", list_cost=None),
        covered_line(account_id="", list_cost=9),
    )
    assert set(
        collect_rows(
            commitments.commitment_sharing(spark, source).drop("billing_period")
        )
    ) == {
        ("B", "A", True, 2, 6),
        ("B", "B", False, 1, 0),
        (None, "A", None, 1, 2),
    }


def test_effective_savings_rate_uses_all_eligible_usage_as_denominator(spark, data):
    source = data(
        covered_line(list_cost=60),
        line(list_cost=30),
        database_line(list_cost=10),
        line(list_cost=99, usage_type="SpotUsage"),
        database_line(list_cost=99, description="storage"),
        plan_fee_line(commitment_amount=45),
        plan_fee_line("2023-12-10", commitment_amount=5),
    )
    assert sorted(collect_rows(commitments.effective_savings_rate(spark, source))) == [
        ("P", datetime(2023, 12, 1), 0, 0, 5, -5, None, None),
        ("P", datetime(2024, 1, 1), 100, 60, 45, 15, 60, 15),
    ]


def test_expiring_commitments_end_within_90_days_of_report_date(spark, data):
    end_times = {
        "past": "01-30T23:59:59Z",
        "today": "01-31T00:00+09:00",
        "plan": "04-29T23:00Z",
        "far": "04-30T00:00Z",
    }
    source = data(
        *(
            plan_fee_line(plan_arn=arn, plan_end_time=f"2024-{end}", account_id="")
            for arn, end in end_times.items()
        ),
        plan_fee_line(plan_end_time="2024-02-01T00:00:00Z", account_id="B"),
        *(
            covered_line("2024-01-01", account_id=account, list_cost=1)
            for account in ("A", "A", "C", "")
        ),
        covered_line("2023-12-31T23:00", account_id="D", list_cost=9),
    )
    assert sorted(collect_rows(commitments.expiring_commitments(spark, source))) == [
        ("plan", "B", datetime(2024, 4, 29, 23), 89, 4, 2),
        ("today", None, datetime(2024, 1, 31), 0, 0, 0),
    ]
