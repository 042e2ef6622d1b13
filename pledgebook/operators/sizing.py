"""Compute the optimal commitment level from a series' hourly demand.

With discount d, committing to level x for H hours costs H(1-d)x and covers min(u, x) of each hour's demand u.
Raising x increases savings as long as the extra capacity is used in more than a fraction 1-d of the hours, so the
smallest optimal level is the ceil(dH)-th smallest hourly demand, including idle hours. This is the critical fractile
of Arrow, Harris and Marschak, "Optimal Inventory Policy", Econometrica, 1951.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pledgebook.dates import HOURS_PER_MONTH
from pledgebook.functions.amounts import AMOUNT_EPSILON, percent
from pledgebook.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    literal,
    alias_expressions,
    over,
)
from pledgebook.operators.demand import STEP_HOURS
from pledgebook.sources.offers import Offer

# Expressions that measure a step's raw demand as spend, or as whole instances or normalized units.
SPEND_DEMAND = "greatest(demand, 0)"
WHOLE_UNIT_DEMAND = f"double(floor(greatest(demand, 0) + {AMOUNT_EPSILON}))"

IS_WORTH_BUYING = f"(level > {AMOUNT_EPSILON})"

_OFFER_TYPE = (
    "STRUCT<plan_type STRING, term_years INT, payment_option STRING, price DOUBLE>"
)


def _offers_array_expr(offers: Sequence[Offer]) -> str:
    structs = (
        f"struct({literal(offer.plan_type)}, {offer.term_years}, {literal(offer.payment_option)}, {offer.price!r}D)"
        for offer in offers
    )
    return f"CAST(array({', '.join(structs)}) AS ARRAY<{_OFFER_TYPE}>)"


def find_best_commitments(
    steps: DataFrame,
    keys: Sequence[str],
    offers: Sequence[Offer],
    hours: int,
    demand_expr: str = SPEND_DEMAND,
    **aggregates: str,
) -> DataFrame:
    """Return one row per series and offer, with the offer's terms and any extra `aggregates` over the series' steps.

    `level` is the optimal commitment level, `covered` is the demand it covers and `total_demand` is the series' total
    demand. These columns and the savings use the same unit as the demand. Each series is sorted once for all offers.
    """
    ranked_steps = steps.select(
        "*", *alias_expressions(need=demand_expr, span=STEP_HOURS)
    ).select(
        "*",
        *alias_expressions(
            reached=f"sum(span) {over(keys, 'need', FRAME_THROUGH_CURRENT_ROW)}"
        ),
    )
    best_ranks = f"CAST(array({', '.join(str(offer.best_rank(hours)) for offer in offers)}) AS ARRAY<INT>)"
    # Hours ranked at or below `best_rank` are fully covered; the remaining hours are covered up to `level`.
    return (
        ranked_steps.selectExpr(
            "*", f"posexplode({best_ranks}) AS (offer_no, best_rank)"
        )
        .groupBy(*keys, "offer_no", "best_rank")
        .agg(
            *alias_expressions(
                level="min(IF(reached >= best_rank, need, NULL))",
                quiet_demand="sum(need * greatest(span - greatest(reached - best_rank, 0), 0))",
                total_demand="sum(need * span)",
                **aggregates,
            )
        )
        .selectExpr("*", f"get({_offers_array_expr(offers)}, offer_no) AS offer")
        .selectExpr("*", "offer.*")
        .select(
            "*",
            *alias_expressions(
                covered=f"quiet_demand + level * ({hours} - best_rank)",
                recommended_hourly_commitment="price * level",
                estimated_savings=f"covered - {hours} * recommended_hourly_commitment",
                estimated_savings_pct=percent("estimated_savings", "total_demand"),
                monthly_savings=f"estimated_savings * {HOURS_PER_MONTH} / {hours}",
                utilization_pct=percent("covered", f"{hours} * level"),
            ),
        )
    )


def with_best_level(
    steps: DataFrame,
    keys: Sequence[str],
    offer: Offer | None,
    hours: int,
    weight: str = STEP_HOURS,
) -> DataFrame:
    """Add each step's non-negative demand as `need` and its series' optimal `level`, which is 0 if there is no offer.

    `weight` is a SQL expression for the number of a step's hours that fall within the `hours` used for sizing.
    """
    ranked_steps = steps.select(
        "*",
        *alias_expressions(
            need=SPEND_DEMAND,
            reached=f"sum({weight}) {over(keys, 'demand', FRAME_THROUGH_CURRENT_ROW)}",
        ),
    )
    level = (
        f"min(IF(reached >= {offer.best_rank(hours)}, need, NULL)) {over(keys)}"
        if offer
        else "0D"
    )
    return ranked_steps.select("*", *alias_expressions(level=level)).drop("reached")
