"""Test commitment sizing, portfolios, budgets and renewals against worked examples and brute-force results."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pledgebook import DateRange, Inputs
from pledgebook.operators import budget
from pledgebook.operators.demand import build_demand_steps
from pledgebook.operators.portfolio import optimize_plan_mix
from pledgebook.operators.renewals import RenewalPolicy, build_renewal_schedule
from pledgebook.operators.sizing import find_best_commitments
from pledgebook.plans import purchasing
from pledgebook.plans.advice import load_plan_advice
from pledgebook.plans.defaults import WINDOW
from pledgebook.plans.sql import load_query
from pledgebook.sources.offers import COMPUTE_PLAN, Offer, Terms
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.rows import (
    WINDOW_START,
    covered_line,
    database_line,
    line,
    plan_recommendation,
    plan_detail,
    plan_fee_line,
    rates,
)

SPAN_SCHEMA = "series INT, from_hour DOUBLE, to_hour DOUBLE, rate DOUBLE"


def offer(discount):
    return Offer(COMPUTE_PLAN, 1, "ALL_UPFRONT", Decimal(discount))


def size_commitments(spark, spans, hours, *discounts):
    demand_df = build_demand_steps(
        spark.createDataFrame(spans, SPAN_SCHEMA), ["series"], "rate", hours
    )
    return find_best_commitments(
        demand_df, ["series"], [offer(discount) for discount in discounts], hours
    ).collect()


def test_sizing_counts_idle_hours(spark):
    spans = [
        (0, hour + 0.0, hour + 1.0, float(rate))
        for hour, rate in enumerate([2, 4, 4, 6, 6, 8, 8, 10, 12])
    ]
    (plan,) = size_commitments(spark, spans, 10, "0.3")
    metrics = (
        plan.level,
        plan.recommended_hourly_commitment,
        plan.estimated_savings,
        plan.estimated_savings_pct,
    )
    assert (*metrics, plan.monthly_savings, plan.utilization_pct) == pytest.approx(
        (4, 2.8, 6, 10, 438, 85)
    )
    assert size_commitments(spark, spans, 12, "0.3")[0].level == 2


def test_selected_commitment_level_maximizes_savings(spark):
    rng, hours, spans = Random(5), 20, []
    for series in range(300):
        for _ in range(rng.randint(1, 12)):
            start, end = sorted(
                quarter / 4 for quarter in rng.sample(range(4 * hours + 1), 2)
            )
            spans.append((series, start, end, rng.uniform(-1, 4)))
    demand = np.zeros((300, hours))
    for (series, start, end, rate), hour in product(spans, range(hours)):
        demand[series, hour] += rate * max(min(end, hour + 1) - max(start, hour), 0)

    plans = size_commitments(spark, spans, hours, "0.01", "0.25", "0.42", "0.99")
    assert len(plans) == 4 * 300
    for plan in plans:
        hourly_demand = demand[plan.series].clip(min=0)
        savings = [
            np.minimum(hourly_demand, level).sum() - hours * plan.price * level
            for level in (plan.level, 0, *hourly_demand)
        ]
        assert plan.estimated_savings == pytest.approx(savings[0]) == max(savings)


def test_large_rate_leaves_no_rounding_error_in_later_steps(spark):
    spans_df = spark.createDataFrame(
        [(0, 0.0, 2.0, 1e9 / 7), (0, 1.0, 3.0, 0.1), (0, 1.0, 4.0, 0.2)], SPAN_SCHEMA
    )
    *_, fourth_hour, last_step = sorted(
        build_demand_steps(spans_df, ["series"], "rate", 10).collect()
    )
    assert fourth_hour.demand == pytest.approx(0.2, rel=1e-15)
    assert tuple(last_step) == (0, 4, 10, 0)


def test_splitting_a_line_does_not_change_recommendation(spark, data):
    unsplit_source = data(
        line(WINDOW_START - timedelta(hours=10), 1400, list_cost=2800)
    )
    split_source = data(
        *(
            line(WINDOW_START + timedelta(hours=0.7 * n - 10), 0.7, list_cost=1.4)
            for n in range(2000)
        )
    )
    expected = collect_rows(purchasing.compute_sp_recommendation(spark, unsplit_source))
    assert expected[0][:3] == ("A", 1.5, 2 * 1390 - 1.5 * 1440)
    assert_same_rows(
        collect_rows(purchasing.compute_sp_recommendation(spark, split_source)),
        expected,
    )


@pytest.mark.parametrize(
    "job",
    [
        purchasing.compute_sp_recommendation,
        purchasing.layered_sp_recommendation,
        purchasing.sp_recommendation_backtest,
        purchasing.commitment_portfolio_plan,
        purchasing.ri_recommendation,
    ],
)
def test_no_recommendations_without_valid_discount(spark, data, job):
    lines = line(WINDOW_START, 1440, list_cost=1440), database_line(
        WINDOW_START, 1440, list_cost=1440
    )
    assert (
        job(
            spark,
            data(*lines, discount_rates=rates(COMPUTE_SP="1", EC2_INSTANCE_SP="0.3")),
        ).collect()
        == []
    )


def test_ri_recommendation_with_custom_terms(spark, data):
    usage_line = database_line(WINDOW_START, 1440, usage_amount=3600, list_cost=720)
    source = data(usage_line, discount_rates=rates(3, RESERVED="0.5"))
    (plan,) = purchasing.ri_recommendation(
        spark, source, terms=Terms(years=3)
    ).collect()
    assert plan[5:] == pytest.approx((2, 8, 100, 0.2 * 730, 18))


def cost_of(
    total_demand,
    demands,
    hours,
    instance_levels,
    compute_level,
    instance_price,
    compute_price,
):
    uncovered = (
        total_demand
        - np.minimum(demands, np.array(instance_levels)[:, None]).sum(axis=0)
        - compute_level
    )
    return hours.sum() * (
        instance_price * sum(instance_levels) + compute_price * compute_level
    ) + hours @ uncovered.clip(min=0)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    demands=arrays(float, (2, 4), elements=st.integers(0, 4), fill=st.nothing()),
    other=arrays(float, 4, elements=st.integers(-2, 3), fill=st.nothing()),
    hours=arrays(float, 4, elements=st.integers(1, 9), fill=st.nothing()),
    prices=st.tuples(st.floats(0.05, 0.95), st.floats(0.05, 0.95)),
)
def test_plan_mix_cost_is_within_one_percent_of_grid_search(
    demands, other, hours, prices
):
    total_demand = (demands.sum(axis=0) + other).clip(min=0)
    mix = optimize_plan_mix(total_demand, demands, hours, *prices)
    assert mix.cost == pytest.approx(
        cost_of(
            total_demand,
            demands,
            hours,
            mix.instance_levels,
            mix.compute_level,
            *prices,
        )
    )
    grid = product(product(range(5), repeat=2), range(12))
    assert mix.cost <= 1.01 * min(
        cost_of(total_demand, demands, hours, *candidate, *prices) for candidate in grid
    )


def test_portfolio_beats_layering_when_usage_shifts_between_families(spark, data):
    # Each of the four families is idle in a different quarter of the window, so total demand is constant.
    lines = (
        line(
            WINDOW_START + timedelta(15 * quarter),
            360,
            instance_family=f"f{family}",
            list_cost=360,
        )
        for family, quarter in product(range(4), repeat=2)
        if family != quarter
    )
    source = data(*lines)
    (portfolio,) = purchasing.commitment_portfolio_plan(spark, source).collect()
    (layered,) = purchasing.layered_sp_recommendation(spark, source).collect()
    assert portfolio.total_cost == pytest.approx(0.75 * 3 * 1440)
    assert portfolio.on_demand_cost - layered.total_savings == pytest.approx(
        0.65 * 4 * 1440
    )


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_portfolio_cost_is_accurate_and_does_not_exceed_layered_cost(
    spark, request, configure, folder
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    source = request.getfixturevalue(folder)
    hourly_demand_sql = f"""
        SELECT account_id, if(service_code = 'AmazonEC2', instance_family, NULL), region,
            date_diff('hour', TIMESTAMP '2023-12-02', hour), sum(cost)
        FROM ({load_query("line_hours")}) WHERE in_window AND is_uncovered AND account_id <> '' GROUP BY ALL"""
    demand = {}
    for account, family, region, hour, cost in (
        connect_duckdb(source).sql(hourly_demand_sql).fetchall()
    ):
        demand.setdefault(account, {}).setdefault((family, region), np.zeros(1440))[
            hour
        ] = cost
    totals = {
        account: sum(series.values()).clip(min=0) for account, series in demand.items()
    }
    prices = 0.65, Inputs(spark, source).offer(COMPUTE_PLAN).price
    instance_layer = purchasing.instance_sp_recommendation(spark, source).collect()
    compute_layer = {
        row[0]: row[3]
        for row in purchasing.layered_sp_recommendation(spark, source).collect()
    }

    def cost(account, instance_plans, compute_commitment):
        demands = (
            np.array([demand[account][plan[:2]] for plan in instance_plans])
            .reshape(-1, 1440)
            .clip(min=0)
        )
        levels = [plan[2] / prices[0] for plan in instance_plans]
        return cost_of(
            totals[account],
            demands,
            np.ones(1440),
            levels,
            compute_commitment / prices[1],
            *prices,
        )

    portfolios = purchasing.commitment_portfolio_plan(spark, source).collect()
    assert sorted(row.account_id for row in portfolios) == sorted(
        key for key in totals if totals[key].sum() > 1e-6
    )
    for (
        account,
        on_demand_cost,
        compute_commitment,
        instance_plans,
        total_cost,
    ) in portfolios:
        assert instance_plans == sorted(instance_plans)
        assert on_demand_cost == pytest.approx(totals[account].sum())
        assert total_cost == pytest.approx(
            cost(account, instance_plans, compute_commitment)
        )
        layered_plans = [
            plan[1:4] for plan in instance_layer if plan.account_id == account
        ]
        assert (
            total_cost
            <= cost(account, layered_plans, compute_layer.get(account, 0)) + 1e-6
        )


@pytest.mark.parametrize("max_folded", [budget.MAX_FOLDED_CANDIDATES, 10, 0])
def test_budget_plan_matches_sequential_greedy_allocation(spark, data, max_folded):
    rng = Random(11)
    candidates_by_payer = {
        f"payer{size}": [
            (
                f"{i:03d}",
                str(rng.choice([1, 3, rng.randint(1, 900)]) / 10),
                str(rng.randint(1, 9) / 10),
            )
            for i in range(size)
        ]
        for size in (1, 2, 3, 8, 40, 150)
    }
    candidates_by_payer["exact fit"] = [
        ("x", "0.1", "9"),
        ("y", "0.2", "8"),
        ("z", "0.3", "1"),
    ]
    candidates_by_payer["close ratios"] = [
        ("x", "99999.9998", "99999.9997"),
        ("y", "99999.9999", "99999.9998"),
    ]

    expected = []
    for payer, candidates in candidates_by_payer.items():
        remaining_budget = (
            sum(Fraction(hourly) * 8760 for _, hourly, _ in candidates) / 2
        )
        ranked = sorted(
            candidates,
            key=lambda candidate: (
                -Fraction(candidate[2]) / Fraction(candidate[1]),
                candidate[0],
            ),
        )
        for rank, (account, hourly, savings) in enumerate(ranked, start=1):
            price = Fraction(hourly) * 8760
            is_purchased = price <= remaining_budget
            remaining_budget -= is_purchased * price
            expected.append(
                (
                    payer,
                    account,
                    rank,
                    float(price),
                    float(savings),
                    is_purchased,
                    float(remaining_budget),
                )
            )

    responses = [
        plan_recommendation(
            *(plan_detail(*candidate) for candidate in candidates),
            payer_account_id=payer,
        )
        for payer, candidates in candidates_by_payer.items()
    ]
    recommendations_df = load_plan_advice(
        Inputs(spark, data(sp_recommendation_responses=responses)), COMPUTE_PLAN
    )
    assert sorted(
        collect_rows(
            budget.build_purchase_plan(recommendations_df, max_folded=max_folded)
        )
    ) == sorted(expected)


@pytest.mark.parametrize("max_folded", [budget.MAX_FOLDED_CANDIDATES, 0])
def test_budget_plan_preserves_precision_for_extreme_values(spark, data, max_folded):
    candidates_by_payer = {
        "tiny": [("a", "0.00000000004", "1"), ("b", "0.00000000004", "2")],
        "close": [
            ("a", "1", "1"),
            ("b", "1", "1.00000000004"),
            ("c", "1", "1.000000000000000001"),
        ],
        "huge": [("a", "1e9", "1"), ("b", "1", "1")],
    }
    responses = [
        plan_recommendation(
            *(plan_detail(*candidate) for candidate in candidates),
            payer_account_id=payer,
        )
        for payer, candidates in candidates_by_payer.items()
    ]
    recommendations_df = load_plan_advice(
        Inputs(spark, data(sp_recommendation_responses=responses)),
        COMPUTE_PLAN,
        None,
        "STRING",
    )
    assert sorted(
        collect_rows(
            budget.build_purchase_plan(recommendations_df, max_folded=max_folded).drop(
                "estimated_savings"
            )
        )
    ) == [
        ("close", "a", 3, 8760, False, 4380),
        ("close", "b", 1, 8760, True, 4380),
        ("close", "c", 2, 8760, False, 4380),
        ("huge", "a", 2, 8760e9, False, 4380e9 - 4380),
        ("huge", "b", 1, 8760, True, 4380e9 - 4380),
        ("tiny", "a", 2, 3.504e-7, False, 0),
        ("tiny", "b", 1, 3.504e-7, True, 0),
    ]


def collect_decisions(spark, source):
    schedule_df = purchasing.renewal_schedule_plan(spark, source)
    return collect_rows(
        schedule_df.selectExpr(
            "string(due_date)", "action", "plan_type", "quantity", "hourly_commitment"
        )
    )


@pytest.mark.parametrize("end_time", ["2027-01-20T00:00:00Z", "unreadable"])
def test_no_purchase_for_usage_now_covered_by_a_plan(spark, data, end_time):
    fee = plan_fee_line("2024-01-21", plan_end_time=end_time)
    source = data(
        line(WINDOW_START, 1200, list_cost=1200),
        covered_line("2024-01-21", 240, list_cost=240),
        fee,
    )
    assert collect_decisions(spark, source) == []


def test_usage_from_expired_plan_triggers_purchase(spark, data):
    fee = plan_fee_line("2023-12-10", plan_end_time="2024-01-01T00:00:00Z")
    source = data(
        covered_line(WINDOW_START, 720, list_cost=720),
        line("2024-01-01", 720, list_cost=720),
        fee,
    )
    assert_same_rows(
        collect_decisions(spark, source),
        [("2024-01-31", "buy", "COMPUTE_SP", None, 0.75)],
    )


def test_plan_lapses_when_another_has_enough_unused_commitment(spark, data):
    source = data(
        plan_fee_line(plan_arn="ending", plan_end_time="2024-03-15T00:00:00Z"),
        plan_fee_line(
            plan_arn="roomy",
            plan_end_time="2027-01-01T00:00:00Z",
            commitment_amount=36,
            commitment_used=1080,
        ),
        *(
            covered_line(WINDOW_START, 1440, plan_arn=arn, list_cost=1440)
            for arn in ("ending", "roomy")
        ),
    )
    assert collect_decisions(spark, source) == [
        ("2024-03-15", "lapse", "COMPUTE_SP", None, 0)
    ]


def test_usage_from_lapsing_reservation_counts_toward_compute_plan_demand(spark, data):
    reservation = {
        "reservation_arn": "r",
        "reservation_end_time": "2024-03-15T00:00:00Z",
        "instance_type": "q5.large",
    }
    usage_line = line(
        WINDOW_START, 1440, line_type="DiscountedUsage", list_cost=2880, **reservation
    )
    source = data(
        usage_line,
        line(line_type="RIFee", **reservation),
        discount_rates=rates(COMPUTE_SP="0.25", RESERVED="0.1"),
    )
    assert_same_rows(
        collect_decisions(spark, source),
        [
            ("2024-03-15", "lapse", "RESERVED", 0, 0.0),
            ("2024-03-15", "buy", "COMPUTE_SP", None, 1.5),
        ],
    )


def test_reservations_use_integer_quantities_and_their_own_trend(spark, data):
    days = [WINDOW_START + timedelta(day) for day in range(60)]
    reservation = {
        "reservation_arn": "r",
        "reservation_end_time": "2024-03-15T00:00:00Z",
    }
    source = data(
        *(line(start, 24, list_cost=24 - 0.3 * day) for day, start in enumerate(days)),
        database_line(
            WINDOW_START, 1440, usage_amount=1440 * 1.6, list_cost=1440 * 1.6
        ),
        database_line(
            WINDOW_START,
            1440,
            line_type="DiscountedUsage",
            usage_amount=2880,
            list_cost=2880,
            **reservation,
        ),
        database_line(line_type="RIFee", usage_amount=2, **reservation),
    )
    assert_same_rows(
        collect_decisions(spark, source),
        [
            ("2024-01-31", "buy", "RESERVED", 1, 0.7),
            ("2024-03-15", "renew", "RESERVED", 2, 1.4),
        ],
    )


def test_renewals_are_sized_from_each_commitments_covered_usage(spark, data):
    source = data(
        plan_fee_line(plan_arn="busy", plan_end_time="2024-03-15T00:00:00Z"),
        covered_line(WINDOW_START, 1440, plan_arn="busy", list_cost=2880),
        plan_fee_line(
            plan_arn="young",
            plan_end_time="2025-01-20T00:00:00Z",
            plan_offering="EC2InstanceSavingsPlans",
        ),
        line(WINDOW_START, 1200, list_cost=1200),
        covered_line("2024-01-21", 240, plan_arn="young", list_cost=240),
        plan_fee_line(plan_arn="abandoned", plan_end_time="2024-02-10T00:00:00Z"),
        covered_line(WINDOW_START, 24, plan_arn="abandoned", list_cost=24),
        plan_fee_line(plan_arn="unused", plan_end_time="2024-01-31T00:00:00Z"),
        plan_fee_line(plan_arn="distant", plan_end_time="2025-01-31T00:00:00Z"),
        plan_fee_line(plan_arn="expired", plan_end_time="2024-01-30T00:00:00Z"),
        plan_fee_line(plan_arn="unreadable", plan_end_time="pending"),
    )
    schedule_df = purchasing.renewal_schedule_plan(spark, source)
    columns = (
        "due_date",
        "commitment_arn",
        "action",
        "hourly_commitment",
        "upfront_payment",
    )
    assert_same_rows(
        collect_rows(schedule_df.select(*columns, "expected_monthly_savings")),
        [
            (date(2024, 1, 31), "unused", "lapse", 0.0, 0.0, 0.0),
            (date(2024, 2, 10), "abandoned", "lapse", 0.0, 0.0, 0.0),
            (
                date(2024, 3, 15),
                "busy",
                "renew",
                1.5,
                1.5 * 8760,
                (2 - 1.5 * 1.04) * 730,
            ),
            (
                date(2025, 1, 20),
                "young",
                "renew",
                0.65,
                0.65 * 8760,
                (1 - 0.65 * 1.04) * 730,
            ),
        ],
    )


def test_new_purchases_follow_demand_trend(spark, data):
    slopes = {"steady": 0, "growing": 0.05, "shrinking": -0.16}
    lines = (
        line(
            WINDOW_START + timedelta(day),
            24,
            payer_account_id=payer,
            list_cost=24 + slope * day,
        )
        for (payer, slope), day in product(slopes.items(), range(60))
    )
    source = data(
        *lines,
        discount_rates=[
            *rates(COMPUTE_SP="0.25"),
            *rates(3, "NO_UPFRONT", COMPUTE_SP="0.4"),
        ],
    )
    schedule = purchasing.renewal_schedule_plan(spark, source).collect()
    steady, growing, shrinking = (
        [row for row in schedule if row.payer_account_id == payer] for payer in slopes
    )

    assert [
        (row.term_years, row.hourly_commitment, row.upfront_payment) for row in steady
    ] == [(3, 0.6, 0)]
    assert [row.due_date.month for row in growing] == [1, 4, 7, 10]
    assert (
        growing[0].demand_factor
        == 1
        > growing[1].demand_factor
        > growing[2].demand_factor
    )
    assert [row.term_years for row in shrinking] == [1] and shrinking[
        0
    ].demand_factor < 0.2


def test_reservation_demand_is_pooled_across_accounts(spark, data):
    lines = (
        database_line(
            WINDOW_START + timedelta(30 * n), 720, account_id="AB"[n], list_cost=720
        )
        for n in (0, 1)
    )
    source = data(
        *lines, discount_rates=rates(1, "NO_UPFRONT", RESERVED="0.3", COMPUTE_SP="0.9")
    )
    inputs = Inputs(spark, source)
    (row,) = build_renewal_schedule(
        inputs.lines, inputs.offers, WINDOW, RenewalPolicy(trend_fade=0)
    ).collect()
    assert (row.action, row.plan_type, row.reserved_for) == (
        "buy",
        "RESERVED",
        "AmazonRDS north db.q5.large MySQL",
    )
    assert (row.hourly_commitment, row.expected_monthly_savings) == pytest.approx(
        (0.7, 0.3 * 730)
    )


def test_scheduled_plans_realize_most_expected_savings_in_held_out_month(
    spark, large_sample_dir
):
    schedule_df = purchasing.renewal_schedule_plan(
        spark, large_sample_dir, DateRange.before(date(2024, 1, 1), 60)
    )
    conn = connect_duckdb(large_sample_dir)
    initial_purchase_filter = (
        "action = 'buy' AND plan_type = 'COMPUTE_SP' AND due_date = '2024-01-01'"
    )
    conn.register("bought", schedule_df.filter(initial_purchase_filter).toArrow())
    ((realized_savings, expected_savings),) = conn.sql(f"""
        WITH january AS (
            SELECT payer_account_id, hour, greatest(sum(cost), 0) AS demand FROM ({load_query("line_hours")})
            WHERE is_uncovered AND hour >= '2024-01-01' AND hour < '2024-01-31' GROUP BY ALL
        ), replaced AS (
            SELECT payer_account_id, sum(least(demand, hourly_commitment / (1 - discount))) AS list_cost
            FROM bought JOIN discount_rates USING (plan_type, term_years, payment_option)
            JOIN january USING (payer_account_id) GROUP BY ALL
        )
        SELECT sum(list_cost) - 720 * sum(hourly_commitment), sum(expected_monthly_savings) * 720 / 730
        FROM bought LEFT JOIN replaced USING (payer_account_id)""").fetchall()
    assert realized_savings >= 0.75 * expected_savings > 0


def test_every_commitment_due_within_a_year_gets_one_decision(spark, messy_dir):
    expiring_sql = f"""
        SELECT commitment_arn, max(expires_at)::DATE AS due FROM ({load_query("lines")})
        WHERE is_fee AND payer_account_id <> '' GROUP BY ALL HAVING due BETWEEN '2024-01-31' AND '2025-01-30'"""
    schedule = purchasing.renewal_schedule_plan(spark, messy_dir).collect()
    decisions = [
        (row.commitment_arn, row.due_date) for row in schedule if row.action != "buy"
    ]
    assert_same_rows(decisions, connect_duckdb(messy_dir).sql(expiring_sql).fetchall())
    for row in schedule:
        assert (
            (row.hourly_commitment > 0)
            == (row.expected_monthly_savings > 0)
            == (row.action != "lapse")
        )


def test_normalized_units_are_pooled_across_sizes_in_a_family(spark, data):
    source = data(
        database_line(WINDOW_START, 720, usage_amount=720 * 2.2),
        database_line(
            "2024-01-01", 720, instance_type="db.q5.2xlarge", normalization_factor=16
        ),
        database_line(WINDOW_START, 1440, database_engine=""),
        database_line(
            WINDOW_START, 1008, instance_family="idle for exactly the discount"
        ),
    )
    expected = [("A", "north", "q5", "MySQL", 8, 100.0, 100 * 8 / 12)]
    assert_same_rows(
        collect_rows(purchasing.size_flexible_ri_recommendation(spark, source)),
        expected,
    )


def test_accounts_with_non_overlapping_usage_justify_a_plan_only_when_pooled(
    spark, data
):
    source = data(
        line(WINDOW_START, 720, list_cost=720),
        line("2024-01-01", 720, account_id="B", list_cost=720),
        line(WINDOW_START, 1440, account_id="C", list_cost=2880),
        line(WINDOW_START, 1440, account_id="", list_cost=9999),
        line(payer_account_id="brief", list_cost=9),
    )
    assert_same_rows(
        collect_rows(purchasing.pooled_sp_recommendation(spark, source)),
        [("P", 2.25, 1080.0, 1.5, 720.0)],
    )


def test_higher_discount_justifies_lower_utilization(spark, data):
    offers = [
        *rates(COMPUTE_SP="0.25"),
        *rates(3, COMPUTE_SP="0.5"),
        *rates(3, "NO_UPFRONT", COMPUTE_SP="1"),
    ]
    source = data(line(WINDOW_START, 1080, list_cost=2160), discount_rates=offers)
    expected = [("A", 3, "ALL_UPFRONT", 1.0, 3 * 8760.0, 0.5 * 730, 75.0)]
    assert_same_rows(
        collect_rows(purchasing.sp_offer_comparison(spark, source)), expected
    )
