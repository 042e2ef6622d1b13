"""Greedy allocation of each payer's budget to recommended plans.

Candidates are ranked by savings per dollar (`turn_no`). Each is bought if it fits the remaining budget; otherwise it is
skipped and later ones are still considered. Amounts are exact decimals, so a candidate that fits to the cent is bought.

Each decision depends on the previous one. A payer with few candidates is therefore processed in a single fold, and a
payer with too many for one task is processed in distributed iterations. Both strategies produce the same plan.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame

from pledgebook.dates import HOURS_PER_YEAR
from pledgebook.functions.expressions import all_of, alias_expressions
from pledgebook.session import cut_lineage
from pledgebook.skew import (
    get_last_per_key,
    salted_join,
    with_row_numbers,
    with_running_total,
)

MAX_FOLDED_CANDIDATES = 2000

# Precision is low enough that Spark never reduces the scale when computing a price, difference or budget share.
_AMOUNT_TYPE = "DECIMAL(30, 18)"
_MONEY_TYPE = "DECIMAL(36, 18)"

_PAYER_KEYS = ["payer_account_id"]
_TURN_BLOCK = "turn_no DIV 100000"
_PLAN_COLUMNS = (
    "payer_account_id",
    "account_id",
    "bigint(turn_no) AS turn_no",
    "double(price) AS upfront_price",
    "estimated_savings",
    "bought",
    "double(budget_left) AS budget_left",
)


def build_purchase_plan(
    recommendations: DataFrame,
    budget_share: Decimal = Decimal("0.5"),
    max_folded: int = MAX_FOLDED_CANDIDATES,
) -> DataFrame:
    """Return one row per candidate with its rank and purchase decision.

    A payer's budget is `budget_share` of the total price of its candidates.
    """
    candidates = cut_lineage(_select_candidates(recommendations))
    budget_expr = (
        f"CAST(CAST(sum(price) AS {_MONEY_TYPE}) * {budget_share:.6f} AS {_MONEY_TYPE})"
    )
    budgets = candidates.groupBy(*_PAYER_KEYS).agg(
        *alias_expressions(budget=budget_expr, candidate_count="count(*)")
    )
    small_payers = budgets.filter(f"candidate_count <= {max_folded:d}")
    large_payers = budgets.filter(f"candidate_count > {max_folded:d}")
    plan = _allocate_with_fold(
        salted_join(candidates, small_payers, _PAYER_KEYS, ["account_id"])
    )
    if large_payers.isEmpty():
        return plan
    return plan.unionByName(
        _allocate_iteratively(
            salted_join(candidates, large_payers, _PAYER_KEYS, ["account_id"])
        )
    )


def _select_candidates(recommendations: DataFrame) -> DataFrame:
    """Return the latest recommendation per payer and account, if its commitment and savings are both positive.

    Adds `price` and a `priority` sort key that puts the best candidate first in ascending order.
    """
    amount_columns = {
        "hourly": "recommended_hourly_commitment",
        "savings": "estimated_savings",
    }
    return (
        get_last_per_key(
            recommendations,
            [*_PAYER_KEYS, "account_id"],
            list(amount_columns.values()),
            "arrival",
        )
        .filter(
            all_of(*(f"double({column}) > 0" for column in amount_columns.values()))
        )
        .select(
            "*",
            *alias_expressions(
                **{
                    alias: _to_positive_decimal(column)
                    for alias, column in amount_columns.items()
                }
            ),
        )
        .select(
            *_PAYER_KEYS,
            "account_id",
            *alias_expressions(
                priority=_descending_ratio_key("savings", "hourly"),
                price=f"CAST(hourly * {HOURS_PER_YEAR} AS {_MONEY_TYPE})",
                estimated_savings="double(estimated_savings)",
            ),
        )
    )


def _to_positive_decimal(amount: str) -> str:
    """Cast a positive amount to 18 decimal places without rounding to zero. A trillion or more fails the query."""
    overflow_error = (
        f"raise_error(concat('An advised amount is too large to budget: ', {amount}))"
    )
    return f"CAST(greatest(coalesce(try_cast({amount} AS {_AMOUNT_TYPE}), {overflow_error}), 1e-18BD) AS {_AMOUNT_TYPE})"


def _descending_ratio_key(dividend: str, divisor: str) -> str:
    """Return an exact sort key: the negated quotient, computed by long division to 63 decimal places.

    That is enough to distinguish any two different ratios of amounts. As doubles, equal ratios such as 0.3/0.1 and 3/1
    would differ, and unequal ones could tie.
    """
    shifted_remainder = "CAST(step.rest * 9999999BD AS DECIMAL(37, 18)) + step.rest"
    fractional_digits = f"""aggregate(
        sequence(1, 9),
        struct(CAST({dividend} % {divisor} AS {_AMOUNT_TYPE}) AS rest, CAST(array() AS ARRAY<BIGINT>) AS digits),
        (step, _) -> struct(
            CAST(({shifted_remainder}) % {divisor} AS {_AMOUNT_TYPE}) AS rest,
            array_append(step.digits, -(({shifted_remainder}) DIV {divisor})) AS digits),
        step -> step.digits)"""
    return f"struct(-({dividend} - {dividend} % {divisor}) / {divisor} AS whole, {fractional_digits} AS decimals)"


def _allocate_with_fold(candidates: DataFrame) -> DataFrame:
    remaining_budget = "element_at(balances, -1)"
    balances = f"""aggregate(turns, array(budget), (balances, turn) ->
        array_append(balances, IF(turn.price <= {remaining_budget}, CAST({remaining_budget} - turn.price AS {_MONEY_TYPE}), {remaining_budget})))"""
    return (
        candidates.groupBy(*_PAYER_KEYS, "budget")
        .agg(
            *alias_expressions(
                turns="sort_array(collect_list(struct(priority, account_id, price, estimated_savings)))"
            )
        )
        .select("*", *alias_expressions(balances=balances))
        .selectExpr(*_PAYER_KEYS, "balances", "posexplode(turns) AS (pos, turn)")
        .selectExpr(
            *_PAYER_KEYS,
            "turn.*",
            "pos + 1 AS turn_no",
            "balances[pos + 1] < balances[pos] AS bought",
            "balances[pos + 1] AS budget_left",
        )
        .selectExpr(*_PLAN_COLUMNS)
    )


def _allocate_iteratively(candidates: DataFrame) -> DataFrame:
    numbered_df = with_row_numbers(
        candidates, [*_PAYER_KEYS, "priority", "account_id"], "number"
    )
    payer_offsets = numbered_df.groupBy(*_PAYER_KEYS).agg(
        *alias_expressions(first_number="min(number)")
    )
    rank_exprs = alias_expressions(turn_no="number - first_number + 1")
    ranked_df = cut_lineage(
        salted_join(numbered_df, payer_offsets, _PAYER_KEYS, ["number"]).select(
            "*", *rank_exprs
        )
    )
    pending_df = ranked_df.selectExpr(*_PAYER_KEYS, "turn_no", "price", "budget")
    purchase_dfs = []
    while not pending_df.isEmpty():
        purchased_df, pending_df = _allocate_half_budget(pending_df)
        purchase_dfs.append(purchased_df)
    decisions_df = cut_lineage(
        ranked_df.join(
            reduce(DataFrame.union, purchase_dfs), [*_PAYER_KEYS, "turn_no"], "left"
        ).fillna(False, ["bought"])
    )
    return (
        with_running_total(
            decisions_df,
            _PAYER_KEYS,
            ["turn_no"],
            _TURN_BLOCK,
            "IF(bought, price, 0)",
            "spent",
        )
        .select("*", *alias_expressions(budget_left="budget - spent"))
        .selectExpr(*_PLAN_COLUMNS)
    )


def _allocate_half_budget(pending_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Process each payer's candidates until under half its budget remains. Return the purchased and pending ones.

    A candidate is `cheap` if its price is at most half the budget. Until a cheap one doesn't fit or an expensive one
    does, exactly the cheap ones are bought, so a running total decides them all at once. Either event leaves less than
    half the budget, so the iteration count is logarithmic in the budget and independent of the number of candidates.
    """
    flagged_df = pending_df.select("*", *alias_expressions(cheap="2 * price <= budget"))
    evaluated_df = cut_lineage(
        with_running_total(
            flagged_df,
            _PAYER_KEYS,
            ["turn_no"],
            _TURN_BLOCK,
            "IF(cheap, price, 0)",
            "spent",
        ).select(
            "*",
            *alias_expressions(
                available="budget - spent + IF(cheap, price, 0)",
                fits="price <= available",
                remaining=f"CAST(available - IF(fits, price, 0) AS {_MONEY_TYPE})",
            ),
        )
    )
    cutoffs = (
        evaluated_df.filter("cheap <> fits")
        .groupBy(*_PAYER_KEYS)
        .agg(
            *alias_expressions(
                last_turn="min(turn_no)", next_budget="min_by(remaining, turn_no)"
            )
        )
    )
    joined_df = salted_join(evaluated_df, cutoffs, _PAYER_KEYS, ["turn_no"], "left")
    purchased_df = joined_df.filter(
        "fits AND (turn_no > last_turn) IS NOT TRUE"
    ).selectExpr(*_PAYER_KEYS, "turn_no", "true AS bought")
    next_pending_df = joined_df.filter("turn_no > last_turn AND price <= next_budget")
    return purchased_df, cut_lineage(
        next_pending_df.selectExpr(
            *_PAYER_KEYS, "turn_no", "price", "next_budget AS budget"
        )
    )
