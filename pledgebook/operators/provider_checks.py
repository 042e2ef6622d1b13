"""Data quality checks on provider responses, and reconciliation against billing data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pledgebook.dates import HOURS_PER_DAY
from pledgebook.functions import line_rules as rules
from pledgebook.functions.amounts import AMOUNT_EPSILON, to_decimal, exact_sum, total
from pledgebook.functions.expressions import all_of, literal, alias_expressions
from pledgebook.functions.text import non_empty
from pledgebook.functions.times import truncate_to_day
from pledgebook.operators.provider import (
    get_commitment_for_day,
    get_current_plans,
    get_latest_daily_advice,
)
from pledgebook.skew import get_last_per_key
from pledgebook.sources.responses import ResponseKind, with_parsed_body


def classify_responses(responses: DataFrame, kind: ResponseKind) -> DataFrame:
    """Derive each response's `status` and `item_count`. Failed responses keep their `request` and raw JSON for retries."""
    status_expr = f"""CASE
        WHEN response_json IS NULL THEN 'missing'
        WHEN body IS NULL THEN 'malformed'
        WHEN body.Error IS NOT NULL THEN 'error'
        WHEN {kind.item_count} > 0 THEN 'ok'
        ELSE 'empty' END"""
    return with_parsed_body(responses, kind).select(
        "response_id",
        "fetched_at",
        *alias_expressions(
            source=literal(kind.table),
            fetch_date=truncate_to_day("fetched_at"),
            status=status_expr,
            failed="status IN ('malformed', 'error')",
            item_count=f"IF(status = 'ok', {kind.item_count}, 0)",
            request=f"IF(failed, to_json(struct({', '.join(kind.request_columns)})), NULL)",
            response_json="IF(failed, response_json, NULL)",
        ),
    )


def count_responses(classified_responses: DataFrame) -> DataFrame:
    """Count responses and their items per source, fetch date and status."""
    count_exprs = alias_expressions(
        response_count="count(*)", item_count="sum(item_count)"
    )
    return classified_responses.groupBy("source", "fetch_date", "status").agg(
        *count_exprs
    )


def reconcile_commitments(
    lines: DataFrame, buckets: DataFrame, plans: DataFrame, day: date
) -> DataFrame:
    """Reconcile each account's billed, reported and listed hourly commitment on `day`, with a one-cent tolerance."""
    # Compare exact daily amounts, since dividing by 24 can produce a non-terminating decimal.
    billed = (
        lines.filter(
            all_of(
                f"start_day = {literal(day)}",
                rules.IS_PLAN_FEE,
                non_empty("account_id"),
            )
        )
        .groupBy("account_id")
        .agg(*alias_expressions(billed=exact_sum("commitment_amount")))
    )
    reported = get_commitment_for_day(
        buckets.filter(non_empty("account_id")), day
    ).select("account_id", *alias_expressions(reported=to_decimal("total_commitment")))
    listed = (
        get_current_plans(plans)
        .filter("state = 'active'")
        .groupBy("account_id")
        .agg(
            *alias_expressions(
                listed=f"{exact_sum('hourly_commitment')} * {HOURS_PER_DAY}"
            )
        )
    )
    status_expr = f"""CASE
        WHEN billed IS NULL OR reported IS NULL OR listed IS NULL THEN 'incomplete'
        WHEN greatest(billed, reported, listed) - least(billed, reported, listed) <= 0.01 * {HOURS_PER_DAY} THEN 'agree'
        ELSE 'differ' END"""
    hourly_exprs = {
        name: f"double({name}) / {HOURS_PER_DAY}"
        for name in ("billed", "reported", "listed")
    }
    return (
        billed.join(reported, "account_id", "full")
        .join(listed, "account_id", "full")
        .filter("coalesce(billed, reported, listed) IS NOT NULL")
        .select("account_id", *alias_expressions(**hourly_exprs, status=status_expr))
    )


def _comparison_status_expr(
    provider_column: str, computed_column: str, tolerance: float
) -> str:
    return f"""CASE
        WHEN {computed_column} IS NULL THEN 'provider_only'
        WHEN {provider_column} IS NULL THEN 'computed_only'
        WHEN abs({provider_column} - {computed_column}) <= {tolerance!r}D * {computed_column} + {AMOUNT_EPSILON} THEN 'agree'
        WHEN {provider_column} > {computed_column} THEN 'provider_higher'
        ELSE 'provider_lower' END"""


def compare_plan_advice(
    advice: DataFrame, computed: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare each account's latest provider recommendation with the computed one. `tolerance` is relative to the latter."""
    commitment_column = "recommended_hourly_commitment"
    provider_commitments = get_last_per_key(
        advice,
        ["account_id"],
        [f"{commitment_column} AS provider_commitment"],
        "arrival",
    )
    return (
        provider_commitments.filter("provider_commitment IS NOT NULL")
        .join(
            computed.selectExpr(
                "account_id", f"{commitment_column} AS computed_commitment"
            ),
            "account_id",
            "full",
        )
        .select(
            "*",
            *alias_expressions(
                verdict=_comparison_status_expr(
                    "provider_commitment", "computed_commitment", tolerance
                )
            ),
        )
    )


def compare_reservation_advice(
    details: DataFrame, computed: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare provider and computed quantities per account and instance type, summed over all regions and engines."""
    keys = ["account_id", "instance_type"]
    provider_quantities = (
        details.filter(all_of(non_empty(*keys), "quantity IS NOT NULL"))
        .groupBy(*keys)
        .agg(*alias_expressions(provider_quantity=f"double({total('quantity')})"))
    )
    computed_quantities = computed.groupBy(*keys).agg(
        *alias_expressions(computed_quantity="double(sum(quantity))")
    )
    status_expr = _comparison_status_expr(
        "provider_quantity", "computed_quantity", tolerance
    )
    return provider_quantities.join(computed_quantities, keys, "full").select(
        "*", *alias_expressions(verdict=status_expr)
    )


def match_advice_to_purchases(
    advice: DataFrame, lines: DataFrame, within_days: int = 14
) -> DataFrame:
    """Match each account's daily recommendation to the plans whose first fee falls in the next `within_days`."""
    daily_purchases = (
        lines.filter(
            all_of(
                rules.IS_PLAN_FEE,
                rules.HAS_PLAN,
                non_empty("account_id"),
                "start_day IS NOT NULL",
            )
        )
        .groupBy("account_id", "plan_arn")
        .agg(*alias_expressions(purchase_date="min(start_day)"))
        .groupBy("account_id", "purchase_date")
        .agg(*alias_expressions(plans="count(*)", plan_arn="min(plan_arn)"))
    )
    subsequent_purchases = (
        daily_purchases.selectExpr(
            "*", f"explode(sequence(1, {within_days:d})) AS delay"
        )
        .groupBy("account_id", *alias_expressions(fetch_date="purchase_date - delay"))
        .agg(
            *alias_expressions(
                plans_bought="sum(plans)",
                first_plan_arn="min_by(plan_arn, purchase_date)",
                first_purchase_date="min(purchase_date)",
            )
        )
    )
    return (
        get_latest_daily_advice(advice)
        .join(subsequent_purchases, ["account_id", "fetch_date"], "left")
        .fillna(0, ["plans_bought"])
    )
