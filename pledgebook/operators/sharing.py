"""Cross-account commitment sharing: owner-to-user mapping, chargeback and groups of connected accounts.

A single plan can cover a large share of all accounts, which skews the join keys. Every step that joins
commitment-level values back to accounts is therefore salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pledgebook.components import find_connected_components
from pledgebook.functions import line_rules as rules
from pledgebook.functions.amounts import total
from pledgebook.functions.expressions import all_of, any_of, alias_expressions
from pledgebook.functions.text import non_empty
from pledgebook.operators.inventory import summarize_commitments
from pledgebook.operators.utilization import COMMITMENT_COST
from pledgebook.session import cut_lineage
from pledgebook.skew import salted_join, with_group_minimum

_USAGE_KEYS = ("commitment_arn", "billing_period", "account_id")


def _filter_commitment_lines(lines: DataFrame) -> DataFrame:
    """Return the line items that have both an account and a commitment, with `commitment_arn` added."""
    commitment_lines = lines.filter(
        all_of(rules.HAS_COMMITMENT, non_empty("account_id"))
    )
    return commitment_lines.select(
        "*", *alias_expressions(commitment_arn=rules.COMMITMENT_ARN)
    )


def map_owners_to_users(lines: DataFrame) -> DataFrame:
    """Aggregate covered usage by billing period, commitment owner and consuming account.

    The owner is null if no fee line item identifies one.
    """
    covered_usage = (
        _filter_commitment_lines(
            lines.filter(all_of(rules.IS_COVERED, "billing_period IS NOT NULL"))
        )
        .groupBy(*_USAGE_KEYS)
        .agg(*alias_expressions(covered=total("list_cost")))
    )
    owners = summarize_commitments(lines).select("commitment_arn", "owner_account_id")
    return (
        salted_join(covered_usage, owners, ["commitment_arn"], ["account_id"], "left")
        .groupBy(
            "billing_period",
            "owner_account_id",
            *alias_expressions(
                user_account_id="account_id", is_shared="owner_account_id <> account_id"
            ),
        )
        .agg(
            *alias_expressions(
                commitment_count="count(*)", covered_list_cost="double(sum(covered))"
            )
        )
    )


def compute_chargeback(lines: DataFrame) -> DataFrame:
    """Allocate each commitment's cost per billing period to the consuming accounts, in proportion to list cost.

    If a commitment has no usage in a period, its cost is charged to the owner as `idle_cost`.
    """
    commitment_keys = ["commitment_arn", "billing_period"]
    account_totals = cut_lineage(
        _filter_commitment_lines(
            lines.filter(
                all_of(
                    any_of(rules.IS_FEE, rules.IS_COVERED), "billing_period IS NOT NULL"
                )
            )
        )
        .groupBy(*_USAGE_KEYS)
        .agg(
            *alias_expressions(
                pays=f"bool_or({rules.IS_FEE})",
                fees=COMMITMENT_COST,
                used=f"greatest({total('list_cost', rules.IS_COVERED)}, 0)",
            )
        )
    )
    commitment_totals = (
        account_totals.groupBy(*commitment_keys)
        .agg(
            *alias_expressions(
                owner="min(IF(pays, account_id, NULL))",
                cost="double(sum(fees))",
                all_used="double(sum(used))",
            )
        )
        .filter("owner IS NOT NULL")
    )
    return (
        salted_join(account_totals, commitment_totals, commitment_keys, ["account_id"])
        .filter("used > 0 OR (all_used = 0 AND account_id = owner)")
        .groupBy("billing_period", "account_id")
        .agg(
            *alias_expressions(
                allocated_cost="sum(IF(used > 0, cost * (double(used) / all_used), 0))",
                idle_cost="sum(IF(used > 0, 0, cost))",
            )
        )
    )


def find_sharing_groups(lines: DataFrame) -> DataFrame:
    """Find connected components of accounts linked by shared commitments. `group_id` is the minimum account ID."""
    memberships = cut_lineage(
        _filter_commitment_lines(lines)
        .select("commitment_arn", "account_id")
        .distinct()
    )
    # Linking each account to the commitment's minimum account ID yields the same components as linking all pairs.
    edges = cut_lineage(
        with_group_minimum(memberships, "commitment_arn", "account_id", "hub")
        .groupBy("account_id", "hub")
        .agg(*alias_expressions(commitments="count(*)"))
    )
    components = find_connected_components(
        edges.filter("account_id <> hub").selectExpr(
            "account_id AS node", "hub AS parent"
        )
    )
    accounts = cut_lineage(
        edges.groupBy("account_id")
        .agg(
            *alias_expressions(commitments="sum(IF(account_id = hub, commitments, 0))")
        )
        .join(components.withColumnRenamed("node", "account_id"), "account_id", "left")
        .selectExpr(
            "account_id", "coalesce(parent, account_id) AS group_id", "commitments"
        )
    )
    group_counts = accounts.groupBy("group_id").agg(
        *alias_expressions(
            account_count="count(*)", commitment_count="sum(commitments)"
        )
    )
    return salted_join(accounts, group_counts, ["group_id"], ["account_id"]).selectExpr(
        "account_id", "group_id", "account_count", "commitment_count"
    )
