"""Inventory of savings plans and reservations, with their terms and expiry dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.functions import line_rules as rules
from pledgebook.functions.amounts import total
from pledgebook.functions.expressions import (
    all_of,
    any_of,
    literal,
    alias_expressions,
    over,
)
from pledgebook.functions.text import non_empty, wall_clock
from pledgebook.functions.times import truncate_to_day, midnight
from pledgebook.skew import salted_join

# Earlier billing periods are excluded from the inventory by default.
FIRST_BILLING_PERIOD = date(2023, 10, 1)

INVENTORY_COLUMNS = (
    "purchase_option",
    "commitment_type",
    "commitment_arn",
    "billing_period",
    "payer_account_id",
    "account_id",
    "instance_type",
    "expires_at",
    "term",
    "offering",
    "payment",
)

_TERM_EXPRS = {
    name: rules.commitment_attribute(name, otherwise="''")
    for name in ("term", "offering", "payment")
}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Label every line with its purchase option, commitment, expiry, instance types, service and terms."""
    return lines.select(
        "line_id",
        "delivered_at",
        *alias_expressions(
            purchase_option=rules.PURCHASE_OPTION,
            commitment_arn=rules.commitment_attribute("arn", otherwise="''"),
            expires_at=rules.EXPIRES_AT,
            fee_instance_type=rules.FEE_INSTANCE_TYPE,
            usage_instance_type=rules.USAGE_INSTANCE_TYPE,
            service=rules.SERVICE,
            **_TERM_EXPRS,
        ),
    )


def get_active_commitments(
    lines: DataFrame,
    roster: DataFrame,
    as_of: date,
    since: date = FIRST_BILLING_PERIOD,
    options_apart: bool = False,
) -> DataFrame:
    """Return the unexpired commitments of roster accounts per billing period from `since`, with account names.

    Commitments are identified from fee lines. Terms can come from any of the owner's lines for the same commitment
    and period, and each distinct combination of terms produces a row. With `options_apart`, terms are also
    partitioned by purchase option, so a plan and a reservation with the same ARN don't share them.
    """
    keys = ["commitment_arn", "billing_period", "account_id", "payer_account_id"]
    fee_exprs = {
        "end_time": rules.commitment_attribute("end_time"),
        "instance_type": rules.FEE_INSTANCE_TYPE,
        "service": rules.SERVICE,
    }
    distinct_attributes = (
        lines.filter(
            all_of(rules.HAS_COMMITMENT, f"billing_period >= {midnight(since)}")
        )
        .select(
            "billing_period",
            "account_id",
            "payer_account_id",
            *alias_expressions(
                commitment_arn=rules.COMMITMENT_ARN,
                purchase_option=rules.COMMITMENT_OPTION,
                **_TERM_EXPRS,
            ),
            *alias_expressions(
                **{
                    name: f"IF({rules.IS_FEE}, {expr}, NULL)"
                    for name, expr in fee_exprs.items()
                }
            ),
        )
        .distinct()
    )
    # The provider sells only a few combinations of terms, so collect_set stays small and avoids a second scan.
    commitment_window = over([*keys, "purchase_option"] if options_apart else keys)
    terms_expr = f"collect_set(IF(payer_account_id IS NULL, NULL, struct({', '.join(_TERM_EXPRS)}))) {commitment_window}"
    service_expr = (
        f"IF(purchase_option = '{rules.RESERVATION}', concat(service, ' '), '')"
    )
    inventory = (
        distinct_attributes.select(
            *keys,
            "purchase_option",
            *fee_exprs,
            *alias_expressions(stated_terms=terms_expr),
        )
        .select("*", *alias_expressions(expires_at=wall_clock("end_time")))
        .filter(f"expires_at >= {midnight(as_of)}")
        .selectExpr("*", "inline_outer(stated_terms)")
        .select(
            "*",
            *alias_expressions(
                commitment_type=f"concat(purchase_option, ' ', {service_expr}, offering)"
            ),
        )
        .selectExpr(*INVENTORY_COLUMNS)
        .distinct()
    )
    return salted_join(
        inventory,
        roster.select("account_id", "account_name"),
        ["account_id"],
        ["commitment_arn"],
    )


def summarize_commitments(lines: DataFrame) -> DataFrame:
    """Aggregate fee lines into one row per commitment.

    `owner_account_id` is the minimum non-empty account ID, `expires_at` is the latest parseable end time, and
    `fee_periods` is the set of billing periods with a fee line.
    """
    return (
        lines.filter(all_of(rules.IS_FEE, rules.HAS_COMMITMENT))
        .select(
            "account_id",
            "billing_period",
            *alias_expressions(
                commitment_arn=rules.COMMITMENT_ARN,
                end_time=rules.commitment_attribute("end_time"),
            ),
        )
        .distinct()
        .groupBy("commitment_arn")
        .agg(
            *alias_expressions(
                owner_account_id="min(nullif(account_id, ''))",
                expires_at=f"max({wall_clock('end_time')})",
                fee_periods="collect_set(billing_period)",
            )
        )
    )


def find_expiring_commitments(
    lines: DataFrame, as_of: date, within_days: int = 90, usage_days: int = 30
) -> DataFrame:
    """Return commitments that expire within `within_days`, with the usage they covered in the last `usage_days`."""
    is_recent_usage = all_of(
        rules.IS_COVERED, DateRange.before(as_of, usage_days).holds("start_day")
    )
    per_account = (
        lines.filter(
            all_of(rules.HAS_COMMITMENT, any_of(rules.IS_FEE, is_recent_usage))
        )
        .groupBy(*alias_expressions(commitment_arn=rules.COMMITMENT_ARN), "account_id")
        .agg(
            *alias_expressions(
                pays=f"bool_or({rules.IS_FEE})",
                uses=f"bool_or({rules.IS_COVERED})",
                expiry=f"max(IF({rules.IS_FEE}, {rules.EXPIRES_AT}, NULL))",
                covered=total("list_cost", rules.IS_COVERED),
            )
        )
    )
    return (
        per_account.groupBy("commitment_arn")
        .agg(
            *alias_expressions(
                owner_account_id=f"min(IF(pays AND {non_empty('account_id')}, account_id, NULL))",
                expires_at="max(expiry)",
                days_left=f"datediff({truncate_to_day('max(expiry)')}, {literal(as_of)})",
                covered_list_cost="double(sum(covered))",
                user_count=f"count_if(uses AND {non_empty('account_id')})",
            )
        )
        .filter(f"days_left >= 0 AND days_left < {within_days:d}")
    )
