"""Renewal schedule per payer: which commitments to renew, let lapse or buy over the planning horizon.

A *pool* is the demand served by one kind of purchase: a payer's compute spend, or its instances of one reservable
type. It includes both covered and uncovered usage. The forecast assumes that demand keeps the hourly profile observed
in the window, scaled by the pool's trend, which is damped each month.

On each date, a pool's target is the optimal commitment level for the minimum forecast demand over the term of a
purchase made on that date. Any shortfall between the target and the active commitments is purchased, starting with
renewals of the commitments that expire on that date. As a result, a shrinking pool lets commitments lapse, and a
growing pool is topped up each quarter. Offers are ranked by monthly savings net of interest on the upfront payment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame

from pledgebook.dates import HOURS_PER_DAY, HOURS_PER_MONTH, HOURS_PER_YEAR, DateRange
from pledgebook.functions import line_rules as rules
from pledgebook.functions.amounts import AMOUNT_EPSILON, total
from pledgebook.functions.expressions import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    all_of,
    any_of,
    literal,
    alias_expressions,
    over,
)
from pledgebook.functions.text import non_empty, wall_clock
from pledgebook.functions.times import truncate_to_day, hours_between
from pledgebook.operators.demand import (
    STEP_HOURS,
    clip_to_window,
    hourly_rate_expr,
    build_demand_steps,
)
from pledgebook.operators.sizing import (
    SPEND_DEMAND,
    WHOLE_UNIT_DEMAND,
    find_best_commitments,
)
from pledgebook.session import cut_lineage
from pledgebook.skew import get_last_per_key, salt_expr, salted_join, with_running_total
from pledgebook.sources.offers import COMPUTE_PLAN, INSTANCE_PLAN, RESERVED, Offer

# Fraction of a commitment that is paid upfront under each of the provider's payment options.
UPFRONT_SHARES = {
    "ALL_UPFRONT": Decimal(1),
    "PARTIAL_UPFRONT": Decimal("0.5"),
    "NO_UPFRONT": Decimal(0),
}

# The compute pool has the key '' and is measured in dollars of list cost per hour. Other pools are measured in instances.
_POOL_KEYS = ["payer_account_id", "pool"]
_IS_COMPUTE = "(pool = '')"
_POOL_PLAN_TYPE = f"IF({_IS_COMPUTE}, '{COMPUTE_PLAN}', '{RESERVED}')"
_POOL_DEMAND = f"IF({_IS_COMPUTE}, {SPEND_DEMAND}, {WHOLE_UNIT_DEMAND})"
_PURCHASE_KEYS = [*_POOL_KEYS, "due_date"]
_TERM_COLUMNS = ("term_years", "payment_option", "level", "unit_price", "utilization")


@dataclass(frozen=True)
class RenewalPolicy:
    """Planning assumptions for the renewal schedule.

    A commitment with an unknown expiry is treated as active if it covered usage in the window's last `recent_days`.
    """

    horizon_months: int = 12
    top_up_months: int = 3
    yearly_interest: Decimal = Decimal("0.08")
    trend_fade: float = 0.8
    recent_days: int = 7


def build_renewal_schedule(
    lines: DataFrame,
    offers: Sequence[Offer],
    window: DateRange,
    policy: RenewalPolicy = RenewalPolicy(),
) -> DataFrame:
    """Return one row per decision from the report date on: `renew` or `lapse` per expiry, and `buy` for new purchases.

    A new purchase is either a compute plan or a reservation. Reservations are for an integer `quantity` of the
    instances identified by `reserved_for`. `demand_factor` is the purchased amount as a fraction of the pool's optimal
    level in the window.
    """
    adjusted_offers = [
        offer
        for offer in (_with_interest(offer, policy) for offer in offers)
        if offer.discount > 0
    ]
    usage = _get_pooled_usage(lines, window)
    demand = cut_lineage(
        build_demand_steps(
            usage, _POOL_KEYS, "units_per_hour", window.hours, {"window_cost": "sum"}
        )
    )
    commitments = cut_lineage(_get_active_commitments(lines, usage, window, policy))
    purchases = _schedule_purchases(
        _select_best_offers(demand, adjusted_offers, window, policy),
        commitments,
        window,
        policy,
    )
    purchases = cut_lineage(_with_utilization(purchases, demand, window))
    expiring_commitments = commitments.filter(
        f"due_date < {_horizon_end_expr(window, policy)}"
    )
    renewals = cut_lineage(
        _allocate_renewals(expiring_commitments, purchases, adjusted_offers)
    )

    renewed_units = renewals.groupBy(*_PURCHASE_KEYS).agg(
        *alias_expressions(renewed="sum(units)")
    )
    new_purchases = purchases.join(renewed_units, _PURCHASE_KEYS, "left").select(
        *_PURCHASE_KEYS,
        *_TERM_COLUMNS,
        "price",
        *alias_expressions(
            action="'buy'",
            plan_type=_POOL_PLAN_TYPE,
            reserved_for="nullif(pool, '')",
            units="amount - coalesce(renewed, 0)",
            quantity=f"IF({_IS_COMPUTE}, NULL, bigint(round(units)))",
        ),
    )
    return _price_decisions(
        renewals.unionByName(
            new_purchases.filter(f"units > {AMOUNT_EPSILON}"), allowMissingColumns=True
        ),
        policy,
    )


def _price_decisions(decisions: DataFrame, policy: RenewalPolicy) -> DataFrame:
    upfront_share_cases = " ".join(
        f"WHEN {literal(option)} THEN {share}D"
        for option, share in UPFRONT_SHARES.items()
    )
    purchase_terms = {
        name: f"IF(action = 'lapse', NULL, {name})"
        for name in ("term_years", "payment_option")
    }
    return decisions.select(
        "payer_account_id",
        "due_date",
        "action",
        "commitment_arn",
        "plan_type",
        "reserved_for",
        "quantity",
        *alias_expressions(
            **purchase_terms,
            demand_factor="coalesce(units / level, 0)",
            upfront_share=f"CASE payment_option {upfront_share_cases} ELSE 0 END",
            markup=f"1 + upfront_share * {policy.yearly_interest:f}D * term_years / 2",
            hourly_commitment="coalesce(units * unit_price * price / markup, 0)",
            upfront_payment=f"coalesce(upfront_share * hourly_commitment * {HOURS_PER_YEAR} * term_years, 0)",
            expected_monthly_savings=f"coalesce(units * unit_price * (utilization - price) * {HOURS_PER_MONTH}, 0)",
        ),
    ).drop("upfront_share", "markup")


def _with_interest(offer: Offer, policy: RenewalPolicy) -> Offer:
    """Return the offer with interest added to its price. The upfront payment is tied up for half the term on average."""
    markup = (
        1
        + UPFRONT_SHARES.get(offer.payment_option, 0)
        * policy.yearly_interest
        * offer.term_years
        / 2
    )
    return replace(offer, discount=1 - (1 - offer.discount) * markup)


def _horizon_end_expr(window: DateRange, policy: RenewalPolicy) -> str:
    return f"add_months({literal(window.end)}, {policy.horizon_months:d})"


def _get_pooled_usage(lines: DataFrame, window: DateRange) -> DataFrame:
    """Return the usage in the window that is covered by or eligible for a commitment, with its pool.

    Reserved EC2 instances belong to the compute pool, because a savings plan could cover them.
    """
    is_compute = any_of(
        rules.IS_PLAN_ELIGIBLE,
        all_of(rules.IS_RESERVATION_COVERED, rules.IS_EC2_INSTANCE),
    )
    is_instance = any_of(rules.IS_UNRESERVED_INSTANCE, rules.IS_RESERVATION_COVERED)
    is_pooled = any_of(
        is_compute, all_of(is_instance, non_empty("region", "instance_type"))
    )
    engine = "coalesce(nullif(database_engine, ''), nullif(cache_engine, ''))"
    return (
        clip_to_window(lines, window)
        .filter(all_of(is_pooled, non_empty("payer_account_id")))
        .select(
            "*",
            *alias_expressions(
                instance=f"concat_ws(' ', product_code, region, instance_type, {engine})",
                pool=f"IF({is_compute}, '', instance)",
                units_per_hour=f"IF({_IS_COMPUTE}, {hourly_rate_expr('list_cost')}, {hourly_rate_expr('usage_amount')})",
                window_cost=f"{hourly_rate_expr('list_cost')} * {STEP_HOURS}",
            ),
        )
    )


def _get_commitment_terms(lines: DataFrame, window: DateRange) -> DataFrame:
    """Return each commitment's latest payer and hourly `size`, most common type, expiry and spend `used` in the window."""
    plan_type = f"""CASE
        WHEN {rules.HAS_PLAN} IS NOT TRUE THEN '{RESERVED}'
        WHEN contains(plan_offering, 'EC2Instance') THEN '{INSTANCE_PLAN}'
        ELSE '{COMPUTE_PLAN}' END"""
    committed_amount = f"IF({rules.IS_PLAN_FEE}, commitment_amount, usage_amount)"
    hourly_size = f"IF({committed_amount} > 0 AND usage_end > usage_start, {committed_amount} / {hours_between('usage_start', 'usage_end')}, NULL)"
    used_spend = total("commitment_used", window.holds("start_day"))
    keys = alias_expressions(
        commitment_arn=rules.COMMITMENT_ARN,
        plan_type=plan_type,
        end_time=rules.commitment_attribute("end_time"),
    )
    return (
        lines.filter(
            all_of(rules.IS_FEE, rules.HAS_COMMITMENT, non_empty("payer_account_id"))
        )
        .groupBy("payer_account_id", *keys, *alias_expressions(size=hourly_size))
        .agg(
            *alias_expressions(
                rows="count(*)", last_day="max(start_day)", used=used_spend
            )
        )
        .groupBy("commitment_arn")
        .agg(
            *alias_expressions(
                owner="max_by(payer_account_id, struct(last_day, payer_account_id))",
                plan_type="max_by(plan_type, struct(rows, plan_type))",
                due_date=truncate_to_day(f"max({wall_clock('end_time')})"),
                size="max_by(size, struct(size IS NOT NULL, last_day, size))",
                used="double(sum(used))",
            )
        )
    )


def _get_active_commitments(
    lines: DataFrame, usage: DataFrame, window: DateRange, policy: RenewalPolicy
) -> DataFrame:
    """Return the commitments active on the report date, with their primary pool and their `capacity` in that pool.

    The unused part of a compute plan can cover any compute usage, at the plan's observed rate. That does not apply to
    instance plans or EC2 reservations, so only their utilized part counts. `instance_units` is the capacity that one
    instance consumes.
    """
    usage_aggregates = {
        "cost": total("window_cost"),
        "hours": total(f"{hourly_rate_expr('usage_amount')} * {STEP_HOURS}"),
    }
    usage_by_instance = (
        usage.filter(all_of(rules.IS_COVERED, rules.HAS_COMMITMENT))
        .groupBy(
            *alias_expressions(commitment_arn=rules.COMMITMENT_ARN),
            *_POOL_KEYS,
            "instance",
        )
        .agg(
            *alias_expressions(
                **usage_aggregates, since="min(from_hour)", until="max(to_hour)"
            )
        )
    )
    usage_by_commitment = get_last_per_key(
        usage_by_instance,
        ["commitment_arn"],
        [*_POOL_KEYS, "instance"],
        "struct(cost, hours, payer_account_id, pool, instance)",
        **{name: f"greatest(double(sum({name})), 0)" for name in usage_aggregates},
        span="max(until) - min(since)",
        until="max(until)",
    )
    is_recent = f"until > {window.hours - policy.recent_days * HOURS_PER_DAY}"
    capacity = f"""CASE
        WHEN NOT {_IS_COMPUTE} THEN round(coalesce(size, hours / span))
        WHEN plan_type = '{RESERVED}' THEN round(least(size, hours / span)) * instance_units
        WHEN plan_type = '{COMPUTE_PLAN}' THEN greatest(size, size * try_divide(cost, used), cost / span)
        ELSE cost / span END"""
    return (
        _get_commitment_terms(lines, window)
        .join(
            usage_by_commitment.withColumnsRenamed(
                {"payer_account_id": "user", "pool": "served"}
            ),
            "commitment_arn",
            "full",
        )
        .filter(f"coalesce(due_date >= {literal(window.end)}, {is_recent})")
        .select(
            "commitment_arn",
            "plan_type",
            "due_date",
            *alias_expressions(
                payer_account_id="coalesce(user, owner)",
                pool="coalesce(served, '')",
                reserved_for=f"IF(plan_type = '{RESERVED}', instance, NULL)",
                instance_units=f"IF({_IS_COMPUTE}, nullif(try_divide(cost, hours), 0), 1)",
                capacity=f"coalesce({capacity}, 0)",
            ),
        )
    )


def _slope_expr(start_hour: float, end_hour: float) -> str:
    """Build an aggregate expression for the least-squares hourly slope of the steps' `need` between two hours."""
    start, end = (
        f"least(greatest({bound}, {start_hour!r}D), {end_hour!r}D)"
        for bound in ("from_hour", "to_hour")
    )
    moment = f"sum(need * ({end} - {start}) * ({end} + {start} - {start_hour + end_hour!r}D) / 2)"
    return f"{moment} / {(end_hour - start_hour) ** 3 / 12!r}D"


def _min_forecast_expr(start_month: str, policy: RenewalPolicy) -> str:
    """Build an expression for the minimum forecast demand over a term, relative to the demand in the window.

    The term begins `start_month` months after the report date.
    """
    damping = f"{policy.trend_fade!r}D"
    term_bounds = (start_month, f"{start_month} + 12 * term_years")
    endpoint_forecasts = (
        f"1 + growth * {damping} * (1 - pow({damping}, {months})) / (1 - {damping})"
        for months in term_bounds
    )
    return f"greatest(least({', '.join(endpoint_forecasts)}), 0)"


def _select_best_offers(
    demand: DataFrame, offers: Sequence[Offer], window: DateRange, policy: RenewalPolicy
) -> DataFrame:
    """Return each pool's highest-saving offer, if any, with the optimal `level` and the pool's monthly `growth`.

    Growth uses the flatter of the slopes in the two halves of the window, and is zero unless their signs agree. This
    prevents a one-off level shift from being extrapolated as a trend.
    """
    midpoint = window.hours / 2
    aggregates = {
        "early": _slope_expr(0.0, midpoint),
        "late": _slope_expr(midpoint, 2 * midpoint),
        "unit_price": f"IF({_IS_COMPUTE}, 1, try_divide(sum(window_cost), sum(demand * {STEP_HOURS})))",
    }
    slope = "IF(early * late > 0, sign(early) * least(abs(early), abs(late)), 0)"
    forecast_savings = f"{_min_forecast_expr('0', policy)} * monthly_savings"
    return (
        find_best_commitments(
            demand, _POOL_KEYS, offers, window.hours, _POOL_DEMAND, **aggregates
        )
        .filter(
            f"level > {AMOUNT_EPSILON} AND unit_price > 0 AND plan_type = {_POOL_PLAN_TYPE}"
        )
        .select(
            "*",
            *alias_expressions(
                growth=f"round({slope} * {HOURS_PER_MONTH * window.hours} / total_demand, 9)"
            ),
        )
        .select(
            "*",
            *alias_expressions(
                choice=f"row_number() {over(_POOL_KEYS, f'{forecast_savings} DESC, term_years, payment_option')}"
            ),
        )
        .filter("choice = 1")
        .select(
            *_POOL_KEYS,
            "term_years",
            "payment_option",
            "price",
            "level",
            "growth",
            "unit_price",
        )
    )


def _schedule_purchases(
    pools: DataFrame, commitments: DataFrame, window: DateRange, policy: RenewalPolicy
) -> DataFrame:
    """Return the `amount` of capacity that each pool must buy on each `due_date` to reach its `target`.

    Expiries are pre-aggregated by day, so a pool has at most one row per date regardless of its number of commitments.
    """
    as_of = literal(window.end)
    horizon_end = _horizon_end_expr(window, policy)
    top_up_months = f"{policy.top_up_months:d}"
    top_up_dates = f"explode(transform(sequence(0, {policy.horizon_months - 1:d}, {top_up_months}), n -> add_months({as_of}, n)))"
    purchase_dates = (
        commitments.selectExpr(
            *_POOL_KEYS, f"least(due_date, {horizon_end}) AS due_date", "capacity"
        )
        .union(pools.selectExpr(*_POOL_KEYS, top_up_dates, "0D"))
        .groupBy(*_PURCHASE_KEYS)
        .agg(*alias_expressions(expiring="sum(capacity)"))
    )
    last_top_up_month = (
        f"floor(months_between(due_date, {as_of}) / {top_up_months}) * {top_up_months}"
    )
    active_capacity = f"sum(expiring) {over(_POOL_KEYS)} - sum(expiring) {over(_POOL_KEYS, 'due_date', FRAME_THROUGH_CURRENT_ROW)}"
    previously_purchased = f"greatest(max(lacking) {over(_POOL_KEYS, 'due_date', FRAME_BEFORE_CURRENT_ROW)}, 0)"
    return (
        purchase_dates.join(pools, _POOL_KEYS)
        .select(
            "*",
            *alias_expressions(
                factor=_min_forecast_expr(last_top_up_month, policy),
                in_force=active_capacity,
            ),
        )
        .select(
            "*",
            *alias_expressions(
                target=f"IF({_IS_COMPUTE}, level * factor, floor(level * factor + {AMOUNT_EPSILON}))",
                lacking="target - in_force",
            ),
        )
        .select("*", *alias_expressions(amount=f"lacking - {previously_purchased}"))
        .filter(f"amount > {AMOUNT_EPSILON} AND due_date < {horizon_end}")
    )


def _with_utilization(
    purchases: DataFrame, demand: DataFrame, window: DateRange
) -> DataFrame:
    """Add each purchase's forecast `utilization`, applying demand first to the capacity already active on its date."""
    used_capacity = (
        f"greatest(least(factor * {_POOL_DEMAND}, target) - (target - amount), 0)"
    )
    return (
        purchases.join(demand, _POOL_KEYS)
        .groupBy(
            *_PURCHASE_KEYS,
            "term_years",
            "payment_option",
            "level",
            "unit_price",
            "price",
            "amount",
        )
        .agg(
            *alias_expressions(
                utilization=f"sum({used_capacity} * {STEP_HOURS} / amount) / {window.hours}"
            )
        )
    )


def _allocate_renewals(
    expiring_commitments: DataFrame, purchases: DataFrame, offers: Sequence[Offer]
) -> DataFrame:
    """Allocate each date's purchase to the commitments expiring on that date, capped at each one's current capacity.

    A commitment renews with its own plan type, using the term and payment option of its pool's offer. If that
    combination is more expensive or unavailable, the commitment lapses and its share becomes a new purchase.
    """
    price_cases = " ".join(
        f"WHEN {literal(f'{offer.plan_type} {offer.term_years} {offer.payment_option}')} THEN {offer.price!r}D"
        for offer in offers
    )
    renewal_price = f"CASE concat_ws(' ', plan_type, term_years, payment_option) WHEN '' THEN double(NULL) {price_cases} END"
    candidates = salted_join(
        expiring_commitments, purchases, _PURCHASE_KEYS, ["commitment_arn"], "left"
    ).select(
        "*",
        *alias_expressions(
            own_price=renewal_price, claim="IF(own_price <= price, capacity, 0)"
        ),
    )
    allocation = "greatest(least(coalesce(amount, 0) - (claimed - claim), claim), 0)"
    return with_running_total(
        cut_lineage(candidates),
        _PURCHASE_KEYS,
        ["commitment_arn"],
        salt_expr(["commitment_arn"]),
        "claim",
        "claimed",
    ).select(
        *_PURCHASE_KEYS,
        *_TERM_COLUMNS,
        "commitment_arn",
        "plan_type",
        "reserved_for",
        *alias_expressions(
            price="own_price",
            quantity=f"IF(plan_type = '{RESERVED}', coalesce(floor({allocation} / instance_units + {AMOUNT_EPSILON}), 0), NULL)",
            units=f"coalesce(IF(quantity IS NULL AND {allocation} > {AMOUNT_EPSILON}, {allocation}, quantity * instance_units), 0)",
            action="IF(units > 0, 'renew', 'lapse')",
        ),
    )
