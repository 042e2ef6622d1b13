"""Tests for usage reports, with hand-calculated cases covering boundaries, nulls and ties."""

from datetime import date, datetime

from pledgebook.plans import usage
from tests.compare import assert_same_rows, collect_rows
from tests.rows import covered_line, database_line, line, plan_fee_line, roster


def test_purchase_options_are_compared_with_previous_calendar_month(spark, data):
    source = data(
        line("2023-10-05", list_cost=5),
        line("2023-12-05", list_cost=1, usage_type=None),
        covered_line("2023-12-05", list_cost=3, reservation_arn="r"),
        line("2024-01-05", list_cost=2),
        line("2024-01-05", list_cost=-2, usage_type="SpotUsage"),
        plan_fee_line(list_cost=9),
    )
    assert sorted(
        collect_rows(usage.spend_by_purchase_option(spark, source).drop("account_id"))
    ) == [
        (date(2023, 10, 1), "OnDemand", 5, 100, None),
        (date(2023, 12, 1), "OnDemand", 1, 25, None),
        (date(2023, 12, 1), "SavingsPlan", 3, 75, None),
        (date(2024, 1, 1), "OnDemand", 2, None, 25),
        (date(2024, 1, 1), "Spot", -2, None, None),
    ]


def test_top_five_resources_break_ties_by_id_and_report_share_of_total(spark, data):
    spend_by_resource = {
        "g": 20,
        "f": 10,
        "e": 10,
        "d": 10,
        "c": 10,
        "b": 10,
        "refunded": -5,
        "": 99,
    }
    source = data(
        *(
            line(resource_id=resource_id, list_cost=spend)
            for resource_id, spend in spend_by_resource.items()
        ),
        line("2023-12-02", resource_id="g", list_cost=30),
        line("2024-01-31", resource_id="f", list_cost=99),
        covered_line(resource_id="f", list_cost=99),
        account_roster=roster("A"),
    )
    assert sorted(
        collect_rows(usage.top_uncovered_resources(spark, source).drop("account_id"))
    ) == [
        *(
            (resource_id, rank, 10, 1, 10)
            for rank, resource_id in enumerate("bcde", start=2)
        ),
        ("g", 1, 50, 2, 50),
    ]


def test_contiguous_intervals_merge_and_one_second_gap_ends_run(spark, data):
    source = data(
        database_line("2023-12-17", 360, resource_id="steady", list_cost=1),
        database_line("2023-12-20", 1, resource_id="steady", list_cost=None),
        database_line("2024-01-01", 360, resource_id="steady", list_cost=2),
        database_line("2024-01-16", 24, resource_id="steady", usage_amount=0),
        database_line("2023-12-17", 360, resource_id="paused"),
        database_line("2024-01-01T00:00:01", 719, resource_id="paused"),
    )
    expected = [("A", "steady", datetime(2023, 12, 17), datetime(2024, 1, 16), 3, 3)]
    assert collect_rows(usage.steady_on_demand_runs(spark, source)) == expected


def test_weekly_profile_includes_idle_hours_and_prorates_cost_by_hour(spark, data):
    source = data(
        line("2023-12-05T23:30", 1, list_cost=144),
        line(payer_account_id="refunded", list_cost=-1),
    )
    profile = collect_rows(usage.on_demand_weekly_profile(spark, source))
    # The window has nine Tuesdays and eight Wednesdays.
    assert len(profile) == 168
    assert sorted(row for row in profile if row[-1]) == [
        ("P", 2, 23, 0, 8, 72),
        ("P", 3, 0, 0, 9, 72),
    ]


def test_spot_savings_are_grouped_by_first_word_of_description(spark, data):
    def make_spot_line(description, list_cost=10, **overrides):
        return line(
            usage_type="SpotUsage",
            description=description,
            list_cost=list_cost,
            unblended_cost=3,
            **overrides,
        )

    source = data(
        make_spot_line("q5.large Linux"),
        make_spot_line("q5.large", usage_amount=None),
        make_spot_line("q5.large", None),
        make_spot_line("q5.large", plan_arn="plan"),
        make_spot_line(" leading space"),
        make_spot_line(None, 0),
    )
    assert set(
        collect_rows(usage.spot_savings(spark, source).drop("billing_period", "region"))
    ) == {
        ("q5.large", 1, 20, 6, 70),
        ("", 1, 10, 3, 70),
        (None, 1, 0, 3, None),
    }


def test_change_drivers_sum_to_total_spend_change(spark, data):
    previous_month_end = "2023-12-31T23:00"
    current_month_start = "2024-01-01"
    source = data(
        line(previous_month_end, resource_id="ended", list_cost=7),
        line(current_month_start, resource_id="new", list_cost=5, usage_type=None),
        line(previous_month_end, resource_id=None, list_cost=10),
        covered_line(previous_month_end, resource_id="", list_cost=10),
        line(current_month_start, resource_id="", list_cost=4),
        covered_line(current_month_start, resource_id=None, list_cost=36),
        line(
            current_month_start,
            resource_id="spot",
            list_cost=99,
            usage_type="SpotUsage",
        ),
    )
    expected = [("A", "AmazonEC2", 17.0, 9.0, 5.0, -7.0, 10.0, -16.0)]
    assert_same_rows(
        collect_rows(usage.on_demand_change_drivers(spark, source)), expected
    )
