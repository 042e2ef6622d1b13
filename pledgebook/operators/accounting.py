"""Accounting views of the bill: line-level amortization, monthly close and commitment runoff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pledgebook.functions import line_rules as rules
from pledgebook.functions.amounts import decimal_sum, total, cast_decimals_to_double
from pledgebook.functions.expressions import (
    all_of,
    any_of,
    literal,
    alias_expressions,
    over,
)
from pledgebook.functions.text import non_empty
from pledgebook.functions.times import (
    hours_between,
    midnight,
    truncate_to_month,
    month_sequence,
)
from pledgebook.operators.utilization import COMMITMENT_COST
from pledgebook.operators.versions import get_latest_versions
from pledgebook.session import cut_lineage
from pledgebook.skew import (
    JOIN_SALTS,
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    get_last_per_key,
    salted_join,
)
from pledgebook.sources.billing import require_merge_keys

# Provider line types that only transfer a commitment's cost, so their amortized cost is zero.
_IS_TRANSFER = "(line_type IN ('SavingsPlanNegation', 'SavingsPlanUpfrontFee', 'Fee'))"

_COMMITMENT_PERIOD_KEYS = ["commitment_arn", "period"]
_PERIOD = "coalesce(string(billing_period), '')"
_LEDGER_KEYS = ["payer_account_id", "billing_period"]


def amortize_lines(lines: DataFrame) -> DataFrame:
    """Return the latest version of each line with its `commitment_arn` and `amortized_cost`.

    The used share of a commitment's fees in a period is allocated to the lines it covered, in proportion to their list
    cost, and the unused share stays on the fee lines. Raises ValueError if the result doesn't reconcile with the fees.
    """
    latest_df = get_latest_versions(lines).select(
        "*", *alias_expressions(commitment_arn=rules.COMMITMENT_ARN, period=_PERIOD)
    )
    needs_allocation = all_of(
        rules.HAS_COMMITMENT, any_of(rules.IS_FEE, rules.IS_COVERED)
    )
    used_shares = cut_lineage(_compute_used_shares(latest_df.filter(needs_allocation)))
    reservation_fee = "coalesce(unblended_cost, 0) + coalesce(amortized_upfront_fee, 0)"
    fee = f"IF({rules.IS_PLAN_FEE}, commitment_amount, {reservation_fee})"
    allocated_cost = f"""CASE
        WHEN {rules.IS_FEE} THEN {fee} * (1 - used_share)
        WHEN used_share = 0 THEN 0
        ELSE fees * used_share * list_cost / covered END"""
    lookup_df = broadcast_if_small(
        used_shares, MAX_BROADCAST_BYTES // JOIN_SALTS, otherwise="shuffle_hash"
    )
    allocated_df = salted_join(
        latest_df.filter(needs_allocation),
        lookup_df,
        _COMMITMENT_PERIOD_KEYS,
        ["line_id"],
        "left",
    ).select("*", *alias_expressions(amortized_cost=f"coalesce({allocated_cost}, 0)"))
    _validate_amortized_totals(allocated_df)

    # The remaining lines need no allocation, so they bypass the join, which may shuffle full rows.
    direct_cost = f"IF(commitment_arn IS NOT NULL AND {_IS_TRANSFER}, 0, coalesce(unblended_cost, 0))"
    direct_df = latest_df.filter(f"{needs_allocation} IS NOT TRUE").select(
        "*", *alias_expressions(amortized_cost=direct_cost)
    )
    columns = [*lines.columns, "commitment_arn", "amortized_cost"]
    return allocated_df.select(*columns).union(direct_df.select(*columns))


def _compute_used_shares(lines: DataFrame) -> DataFrame:
    """Return the `fees`, `covered` list cost and `used_share` per commitment and period."""

    def sum_by_commitment_type(plan_column: str, reservation_condition: str) -> str:
        sum_exprs = total(plan_column, rules.IS_PLAN_FEE), total(
            "usage_amount", reservation_condition
        )
        return f"IF(bool_or({rules.IS_PLAN_FEE}), {sum_exprs[0]}, {sum_exprs[1]})"

    totals = lines.groupBy(*_COMMITMENT_PERIOD_KEYS).agg(
        *alias_expressions(
            fees=COMMITMENT_COST,
            covered=total("list_cost", rules.IS_COVERED),
            used=sum_by_commitment_type(
                "commitment_used", rules.IS_RESERVATION_COVERED
            ),
            bought=sum_by_commitment_type(
                "commitment_amount", rules.IS_RESERVATION_FEE
            ),
        )
    )
    used_share = (
        "IF(bought > 0 AND covered > 0, least(greatest(used / bought, 0), 1), 0)"
    )
    return cast_decimals_to_double(totals).select(
        *_COMMITMENT_PERIOD_KEYS,
        "fees",
        "covered",
        *alias_expressions(used_share=used_share),
    )


def _validate_amortized_totals(allocated_df: DataFrame) -> None:
    totals = allocated_df.groupBy(*_COMMITMENT_PERIOD_KEYS, "fees").agg(
        *alias_expressions(
            booked="sum(amortized_cost)", turnover="sum(abs(amortized_cost))"
        )
    )
    if unbalanced := totals.filter("abs(booked - fees) > 1e-6 * (1 + turnover)").take(
        1
    ):
        raise ValueError(
            f"Amortized costs don't add up to the commitment's fees: {unbalanced[0].asDict()}"
        )


def build_journal_entries(lines: DataFrame, closing_day: int = 4) -> DataFrame:
    """Build journal entries per payer and billing period. A period closes at 00:00 on `closing_day` of the next month.

    Each delivery posts its line's cost and reverses that of the line's previous delivery. Postings before the close are
    aggregated into one row of `kind` "closed". Each later posting gets its own row with `line_id` and `posted_at`. Its
    kind is "late" for the line's first delivery, and otherwise "restatement" or the matching "reversal".
    """
    deliveries = (
        require_merge_keys(lines)
        .select("line_id", "delivered_at", *_LEDGER_KEYS, "unblended_cost")
        .distinct()
    )
    previous_delivery = f"lag(struct({', '.join(_LEDGER_KEYS)}, unblended_cost)) {over(['line_id'], 'delivered_at')}"
    posting_and_reversal = f"""stack(2,
        IF(previous IS NULL, 'late', 'restatement'), {", ".join(_LEDGER_KEYS)}, unblended_cost,
        IF(previous IS NULL, NULL, 'reversal'), previous.payer_account_id, previous.billing_period,
            -previous.unblended_cost
    ) AS (entry, {", ".join(_LEDGER_KEYS)}, cost)"""
    close_time = f"CAST(add_months({truncate_to_month('billing_period')}, 1) + {closing_day - 1:d} AS TIMESTAMP_NTZ)"
    branches_by_column = {
        "kind": "entry, 'closed'",
        "line_id": "line_id, NULL",
        "posted_at": "delivered_at, NULL",
    }
    return (
        deliveries.select("*", *alias_expressions(previous=previous_delivery))
        .selectExpr("line_id", "delivered_at", posting_and_reversal)
        .filter("entry IS NOT NULL")
        .groupBy(
            *_LEDGER_KEYS,
            *alias_expressions(
                **{
                    name: f"IF(delivered_at >= {close_time}, {branches})"
                    for name, branches in branches_by_column.items()
                }
            ),
        )
        .agg(*alias_expressions(amount=total("cost")))
    )


def compute_period_totals(journal_entries: DataFrame) -> DataFrame:
    """Return the cost at close, post-close adjustments and final cost per payer and billing period."""

    def sum_amount_where(condition: str) -> str:
        return decimal_sum(f"IF({condition}, amount, 0)")

    return cast_decimals_to_double(
        journal_entries.groupBy(*_LEDGER_KEYS).agg(
            *alias_expressions(
                closed_cost=sum_amount_where("kind = 'closed'"),
                late_cost=sum_amount_where("kind = 'late'"),
                restated_cost=sum_amount_where("kind IN ('restatement', 'reversal')"),
                final_cost=decimal_sum("amount"),
                adjusted_lines="count(DISTINCT line_id)",
            )
        )
    )


def project_commitment_runoff(lines: DataFrame, as_of: date) -> DataFrame:
    """Project each payer's monthly commitment cost from `as_of` until expiry, at each commitment's latest fee rates."""
    prepaid = f"IF({rules.IS_PLAN_FEE}, commitment_amount - unblended_cost, amortized_upfront_fee)"
    is_valid_fee = all_of(
        f"start_day < {literal(as_of)}",
        rules.IS_FEE,
        rules.HAS_COMMITMENT,
        non_empty("payer_account_id"),
        f"usage_start < usage_end AND unblended_cost IS NOT NULL AND {prepaid} IS NOT NULL",
        f"{rules.EXPIRES_AT} IS NOT NULL",
    )
    duration = hours_between("usage_start", "usage_end")
    commitment_attributes = {
        "expires_at": rules.EXPIRES_AT,
        "recurring": f"unblended_cost / {duration}",
        "prepaid": f"{prepaid} / {duration}",
    }
    fee_lines = get_latest_versions(lines, is_valid_fee).select(
        "*",
        *alias_expressions(
            commitment_arn=rules.COMMITMENT_ARN, **commitment_attributes
        ),
    )
    commitments = get_last_per_key(
        fee_lines,
        ["commitment_arn"],
        ["payer_account_id", *commitment_attributes],
        "struct(usage_start, line_id)",
    )

    months = month_sequence(
        truncate_to_month(literal(as_of)), truncate_to_month("expires_at")
    )
    month_start, month_end = (
        f"CAST(add_months(schedule_month, {offset}) AS TIMESTAMP_NTZ)"
        for offset in (0, 1)
    )
    hours = hours_between(
        f"greatest({month_start}, {midnight(as_of)})", f"least({month_end}, expires_at)"
    )
    return (
        commitments.filter(f"expires_at > {midnight(as_of)}")
        .select("*", *alias_expressions(schedule_month=f"explode({months})"))
        .select("*", *alias_expressions(hours=hours))
        .filter("hours > 0")
        .groupBy("payer_account_id", "schedule_month")
        .agg(
            *alias_expressions(
                commitment_count="count(*)",
                recurring_cost="sum(recurring * hours)",
                prepaid_cost="sum(prepaid * hours)",
            )
        )
    )
