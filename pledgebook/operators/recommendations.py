"""Savings plan and reservation purchase recommendations, computed from billing line items.

Demand includes only on-demand line items, so usage covered by existing commitments is excluded. Each function takes
the offer to size the purchase for, and returns no rows if there is no offer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.dates import HOURS_PER_DAY, HOURS_PER_YEAR, DateRange
from pledgebook.functions import line_rules as rules
from pledgebook.functions.amounts import AMOUNT_EPSILON, percent
from pledgebook.functions.expressions import all_of, literal, alias_expressions
from pledgebook.functions.text import non_empty
from pledgebook.operators.demand import (
    STEP_HOURS,
    clip_to_window,
    hourly_rate_expr,
    build_spend_steps,
    build_demand_steps,
)
from pledgebook.operators.reservation_coverage import explode_by_service
from pledgebook.operators.sizing import (
    WHOLE_UNIT_DEMAND,
    IS_WORTH_BUYING,
    find_best_commitments,
    with_best_level,
)
from pledgebook.sources.offers import Offer

INSTANCE_SERIES_KEYS = ("account_id", "instance_family", "region")

_PLAN_METRICS = (
    "recommended_hourly_commitment",
    "estimated_savings",
    "estimated_savings_pct",
    "monthly_savings",
    "utilization_pct",
)


def _to_offer_list(offer: Offer | None) -> list[Offer]:
    return [offer] if offer else []


def _price_literal(offer: Offer | None) -> str:
    return f"{offer.price if offer else 1.0!r}D"


def build_uncovered_compute_steps(
    lines: DataFrame, keys: Sequence[str], window: DateRange
) -> DataFrame:
    """Return the hourly on-demand spend eligible for a compute plan, for each series with non-empty keys."""
    return build_spend_steps(
        lines, all_of(rules.IS_UNCOVERED_COMPUTE, non_empty(*keys)), keys, window
    )


def build_instance_and_other_steps(lines: DataFrame, window: DateRange) -> DataFrame:
    """Return uncovered compute spend per account, instance family and region.

    Spend that is not eligible for an instance plan is grouped under a null family and region.
    """
    is_instance_plan_eligible = all_of(
        rules.IS_EC2_INSTANCE, non_empty("instance_family", "region")
    )
    series_columns = {
        name: F.expr(f"IF({is_instance_plan_eligible}, {name}, NULL)")
        for name in ("instance_family", "region")
    }
    is_uncovered = all_of(rules.IS_UNCOVERED_COMPUTE, non_empty("account_id"))
    return build_spend_steps(
        lines.withColumns(series_columns), is_uncovered, INSTANCE_SERIES_KEYS, window
    )


def _recommend_account_plans(
    lines: DataFrame, offers: Sequence[Offer], window: DateRange
) -> DataFrame:
    demand = build_uncovered_compute_steps(lines, ["account_id"], window)
    return find_best_commitments(demand, ["account_id"], offers, window.hours).filter(
        IS_WORTH_BUYING
    )


def recommend_compute_plans(
    lines: DataFrame, offer: Offer | None, window: DateRange
) -> DataFrame:
    """Return the compute plan that would have maximized each account's savings over the window."""
    return _recommend_account_plans(lines, _to_offer_list(offer), window).selectExpr(
        "account_id", *_PLAN_METRICS
    )


def recommend_instance_plans(
    lines: DataFrame, offer: Offer | None, window: DateRange
) -> DataFrame:
    """Return the optimal instance plan per account, instance family and region.

    These plans are an alternative to those from `recommend_compute_plans`; the two are not additive.
    """
    is_on_demand_ec2 = all_of(
        rules.IS_ON_DEMAND, rules.IS_EC2_INSTANCE, non_empty(*INSTANCE_SERIES_KEYS)
    )
    demand = build_spend_steps(lines, is_on_demand_ec2, INSTANCE_SERIES_KEYS, window)
    plans = find_best_commitments(
        demand, INSTANCE_SERIES_KEYS, _to_offer_list(offer), window.hours
    )
    return plans.filter(IS_WORTH_BUYING).selectExpr(
        *INSTANCE_SERIES_KEYS, *_PLAN_METRICS
    )


def compare_offers(
    lines: DataFrame, offers: Sequence[Offer], window: DateRange
) -> DataFrame:
    """Return the optimal compute plan per account and offer, with its total obligation over the term."""
    return _recommend_account_plans(lines, offers, window).selectExpr(
        "account_id",
        "term_years",
        "payment_option",
        "recommended_hourly_commitment",
        f"recommended_hourly_commitment * {HOURS_PER_YEAR} * term_years AS total_obligation",
        "monthly_savings",
        "utilization_pct",
    )


def recommend_pooled_plans(
    lines: DataFrame, offer: Offer | None, window: DateRange
) -> DataFrame:
    """Compare a single compute plan pooled across each payer's accounts with the sum of per-account plans."""
    keys = ["payer_account_id", "member"]
    is_uncovered = all_of(
        rules.IS_UNCOVERED_COMPUTE, non_empty("payer_account_id", "account_id")
    )
    # Emit each line item twice: once for its own account and once for the pool, which has a null `member`.
    spans = (
        clip_to_window(lines, window)
        .filter(is_uncovered)
        .select("*", *alias_expressions(member="explode(array(account_id, NULL))"))
    )
    demand = build_demand_steps(
        spans, keys, hourly_rate_expr("list_cost"), window.hours
    )
    return (
        find_best_commitments(demand, keys, _to_offer_list(offer), window.hours)
        .groupBy("payer_account_id")
        .agg(
            *alias_expressions(
                level="sum(IF(member IS NULL, level, 0))",
                pooled_commitment="sum(IF(member IS NULL, recommended_hourly_commitment, 0))",
                pooled_savings="sum(IF(member IS NULL, estimated_savings, 0))",
                separate_commitment="sum(IF(member IS NULL, 0, recommended_hourly_commitment))",
                separate_savings="sum(IF(member IS NULL, 0, estimated_savings))",
            )
        )
        .filter(IS_WORTH_BUYING)
        .drop("level")
    )


def recommend_layered_plans(
    lines: DataFrame,
    instance_offer: Offer | None,
    compute_offer: Offer | None,
    window: DateRange,
) -> DataFrame:
    """Per account, apply all plans from `recommend_instance_plans`, then size a compute plan for the residual demand."""
    purchased_level = f"IF(instance_family IS NOT NULL AND {IS_WORTH_BUYING}, level, 0)"
    instance_layer = with_best_level(
        build_instance_and_other_steps(lines, window),
        INSTANCE_SERIES_KEYS,
        instance_offer,
        window.hours,
    ).select(
        "*",
        *alias_expressions(
            paid=f"least(need, {purchased_level})",
            hourly_fee=f"{_price_literal(instance_offer)} * {purchased_level}",
            instance_commitment="IF(from_hour = 0, hourly_fee, 0)",
            instance_savings=f"(paid - hourly_fee) * {STEP_HOURS}",
        ),
    )
    instance_metrics = ["instance_commitment", "instance_savings"]
    residual_demand = build_demand_steps(
        instance_layer,
        ["account_id"],
        "demand - paid",
        window.hours,
        dict.fromkeys(instance_metrics, "sum"),
    )
    aggregates = {name: f"sum({name})" for name in instance_metrics}
    return (
        find_best_commitments(
            residual_demand,
            ["account_id"],
            _to_offer_list(compute_offer),
            window.hours,
            **aggregates,
        )
        .filter(f"instance_commitment > 0 OR {IS_WORTH_BUYING}")
        .selectExpr(
            "account_id",
            *instance_metrics,
            "recommended_hourly_commitment AS compute_commitment",
            "estimated_savings AS compute_savings",
            "instance_savings + estimated_savings AS total_savings",
        )
    )


def backtest(
    lines: DataFrame,
    offer: Offer | None,
    decision_dates: Sequence[date],
    lookback_days: int = 60,
    outcome_days: int = 30,
) -> DataFrame:
    """Size a compute plan on the lookback period before each decision date and measure its savings from that date.

    `expected_savings` is the lookback period's savings, scaled to the length of the outcome period.
    """
    backtest_window = DateRange(
        min(decision_dates) - timedelta(lookback_days),
        max(decision_dates) + timedelta(outcome_days),
    )
    lookback_hours = lookback_days * HOURS_PER_DAY
    outcome_hours = outcome_days * HOURS_PER_DAY
    keys = ["account_id", "decision_date"]
    decision_steps = (
        build_uncovered_compute_steps(lines, ["account_id"], backtest_window)
        .select(
            "*",
            *alias_expressions(
                decision_date=f"explode(array({', '.join(map(literal, sorted(set(decision_dates))))}))"
            ),
        )
        .select(
            "*",
            *alias_expressions(
                decided=f"datediff(decision_date, {literal(backtest_window.start)}) * {HOURS_PER_DAY}",
                hours_before=f"greatest(least(to_hour, decided) - greatest(from_hour, decided - {lookback_hours}), 0)",
                hours_after=f"greatest(least(to_hour, decided + {outcome_hours}) - greatest(from_hour, decided), 0)",
            ),
        )
        .filter("hours_before + hours_after > 0")
    )
    hourly_savings = f"(least(need, level) - {_price_literal(offer)} * level)"
    return (
        with_best_level(
            decision_steps, keys, offer, lookback_hours, weight="hours_before"
        )
        .filter(IS_WORTH_BUYING)
        .groupBy(*keys)
        .agg(
            *alias_expressions(
                recommended_hourly_commitment=f"{_price_literal(offer)} * max(level)",
                expected_savings=f"sum({hourly_savings} * hours_before) * {outcome_hours} / {lookback_hours}",
                realized_savings=f"sum({hourly_savings} * hours_after)",
            )
        )
    )


def _get_on_demand_instances(
    lines: DataFrame, services: Sequence[str], window: DateRange
) -> DataFrame:
    return explode_by_service(clip_to_window(lines, window), services).filter(
        all_of(rules.IS_ON_DEMAND, rules.HAS_ON_DEMAND_DESCRIPTION)
    )


def recommend_reservations(
    lines: DataFrame,
    offer: Offer | None,
    window: DateRange,
    services: Sequence[str] = rules.RESERVABLE_SERVICES,
) -> DataFrame:
    """Return the number of instances to reserve per type, priced at the series' average hourly rate in the window."""
    keys = ["service", "account_id", "region", "instance_type", "engine"]
    engine = f"IF(service = '{rules.CACHE_SERVICE}', cache_engine, database_engine)"
    spans = (
        _get_on_demand_instances(lines, services, window)
        .select(
            "*",
            *alias_expressions(
                engine=engine,
                window_cost=f"{hourly_rate_expr('list_cost')} * {STEP_HOURS}",
            ),
        )
        .filter(non_empty(*keys))
    )
    extra_aggregates = {"window_cost": "sum", "normalization_factor": "max"}
    reservations = find_best_commitments(
        build_demand_steps(
            spans,
            keys,
            hourly_rate_expr("usage_amount"),
            window.hours,
            extra_aggregates,
        ),
        keys,
        _to_offer_list(offer),
        window.hours,
        WHOLE_UNIT_DEMAND,
        window_cost="sum(window_cost)",
        window_amount=f"sum(demand * {STEP_HOURS})",
        normalization_factor="max(normalization_factor)",
    )
    return reservations.filter(
        f"{IS_WORTH_BUYING} AND window_amount > {AMOUNT_EPSILON}"
    ).selectExpr(
        *keys,
        "bigint(level) AS quantity",
        "level * normalization_factor AS normalized_units",
        "utilization_pct",
        "monthly_savings * window_cost / window_amount AS monthly_savings",
        "12 * term_years * price * 100 / utilization_pct AS break_even_months",
    )


def recommend_size_flexible_reservations(
    lines: DataFrame, offer: Offer | None, window: DateRange
) -> DataFrame:
    """Return the normalized units to reserve per database instance family, so one purchase covers all its sizes."""
    keys = ["account_id", "region", "instance_family", "database_engine"]
    database_usage = _get_on_demand_instances(
        lines, [rules.DATABASE_SERVICE], window
    ).filter(non_empty(*keys))
    demand = build_demand_steps(
        database_usage,
        keys,
        hourly_rate_expr("usage_amount * normalization_factor"),
        window.hours,
    )
    return (
        find_best_commitments(
            demand, keys, _to_offer_list(offer), window.hours, WHOLE_UNIT_DEMAND
        )
        .filter(IS_WORTH_BUYING)
        .selectExpr(
            *keys,
            "bigint(level) AS normalized_units",
            "utilization_pct",
            f"{percent('covered', 'total_demand')} AS coverage_pct",
        )
    )
