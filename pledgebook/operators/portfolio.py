"""Joint optimization of instance plans and a compute plan to minimize each account's cost.

Greedily buying instance plans first can overcommit: when load shifts between families, a compute plan still covers
it and instance plans don't. Optimizing all commitment levels together is a small convex problem per account.

Spark first aggregates the lines into demand steps, so a task receives at most one row per hour for each instance
family and region that the account uses. The input size is bounded by the provider's catalogue, regardless of how
many lines the account has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pledgebook.dates import DateRange
from pledgebook.functions.amounts import AMOUNT_EPSILON
from pledgebook.operators.recommendations import (
    INSTANCE_SERIES_KEYS,
    build_instance_and_other_steps,
)
from pledgebook.sources.offers import Offer

# Relative optimality gaps. The solver relaxes TARGET_GAP to ACCEPTED_GAP after MAX_STALLED_ITERATIONS iterations.
TARGET_GAP = 0.001
ACCEPTED_GAP = 0.01
MAX_STALLED_ITERATIONS = 2000

_PLANS_PER_BATCH = 1000
_RESULT_SCHEMA = pa.schema(
    {
        "account_id": pa.string(),
        "on_demand_cost": pa.float64(),
        "compute_commitment": pa.float64(),
        "instance_plans": pa.list_(
            pa.struct(
                {
                    "instance_family": pa.string(),
                    "region": pa.string(),
                    "hourly_commitment": pa.float64(),
                }
            )
        ),
        "total_cost": pa.float64(),
    }
)

# This is the only module that runs on executors. Pickle it by value so they don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PlanMix(NamedTuple):
    cost: float
    instance_levels: np.ndarray
    compute_level: float


def optimize_portfolios(
    lines: DataFrame,
    instance_offer: Offer | None,
    compute_offer: Offer | None,
    window: DateRange,
) -> DataFrame:
    """Return one row per account with on-demand spend, listing the plans to buy and the window's cost with them."""
    schema = from_arrow_schema(_RESULT_SCHEMA)
    if instance_offer is None or compute_offer is None:
        return lines.sparkSession.createDataFrame([], schema)
    optimize_partition = partial(
        _optimize_accounts,
        instance_price=instance_offer.price,
        compute_price=compute_offer.price,
    )
    return (
        build_instance_and_other_steps(lines, window)
        .repartition("account_id")
        .sortWithinPartitions(*INSTANCE_SERIES_KEYS, "from_hour")
        .mapInArrow(optimize_partition, schema)
        .where(f"on_demand_cost > {AMOUNT_EPSILON}")
    )


def _optimize_accounts(
    batches: Iterable[pa.RecordBatch], **prices: float
) -> Iterator[pa.RecordBatch]:
    """Optimize one account at a time from sorted batches. Most accounts are tiny, so they share Arrow batches."""
    chunks = (chunk for batch in batches for chunk in _split_by_account(batch))
    account_tables = (
        pa.Table.from_batches(group)
        for _, group in groupby(chunks, lambda chunk: chunk["account_id"][0])
    )
    portfolios = (_optimize_account(steps, **prices) for steps in account_tables)
    while rows := list(islice(portfolios, _PLANS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)


def _split_by_account(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    run_ends = pc.run_end_encode(batch["account_id"]).run_ends.to_pylist()
    return (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _optimize_account(
    steps: pa.Table, instance_price: float, compute_price: float
) -> dict:
    # Build a demand matrix with one row per series and one column per interval in which all series are constant.
    starts = steps["from_hour"].to_numpy()
    ends = steps["to_hour"].to_numpy()
    breakpoints = np.union1d(starts, ends)
    intervals_per_step = breakpoints.searchsorted(ends) - breakpoints.searchsorted(
        starts
    )
    demands = (
        steps["demand"]
        .to_numpy()
        .repeat(intervals_per_step)
        .reshape(-1, len(breakpoints) - 1)
    )
    hours = np.diff(breakpoints).astype(float)
    total_demand = demands.sum(axis=0).clip(min=0)

    # Demand that is ineligible for instance plans has a null family, so it sorts first.
    families = steps["instance_family"]
    regions = steps["region"]
    series_keys = (
        (families[row].as_py(), regions[row].as_py())
        for row in np.flatnonzero(starts == 0)
    )
    eligible_keys = [key for key in series_keys if key[0] is not None]
    mix = optimize_plan_mix(
        total_demand,
        demands[len(demands) - len(eligible_keys) :].clip(min=0),
        hours,
        instance_price,
        compute_price,
    )
    return {
        "account_id": steps["account_id"][0].as_py(),
        "on_demand_cost": hours @ total_demand,
        "compute_commitment": compute_price * mix.compute_level,
        "instance_plans": [
            (*key, instance_price * level)
            for key, level in zip(eligible_keys, mix.instance_levels)
            if level
        ],
        "total_cost": mix.cost,
    }


def optimize_plan_mix(
    total_demand: np.ndarray,
    demands: np.ndarray,
    hours: np.ndarray,
    instance_price: float,
    compute_price: float,
) -> PlanMix:
    """Optimize an instance plan level per row of `demands` and a compute plan level for the rest of `total_demand`.

    Column j represents an interval of `hours[j]` hours.

    With the optimal compute plan, the cost of the residual demand equals its list price in its peak hours and zero
    in the others. Charging any other set of equally many hours can only underestimate that cost, and for a fixed
    set each optimal instance level is a quantile. Every set of hours therefore gives a lower bound, and every set
    of levels an upper bound. The solver alternates best responses to the running averages of the two (Brown's
    fictitious play) until the bounds converge.
    """
    instance_fee = instance_price * hours.sum()
    compute_fee = compute_price * hours.sum()
    demand_order = np.argsort(-demands, axis=1)
    sorted_demands = np.pad(
        np.take_along_axis(demands, demand_order, axis=1), ((0, 0), (0, 1))
    )

    def find_optimal_levels(charged_hours: np.ndarray) -> np.ndarray:
        break_even_indices = (
            charged_hours[demand_order].cumsum(axis=1) <= instance_fee
        ).sum(axis=1)
        return sorted_demands[np.arange(len(demands)), break_even_indices]

    def compute_residual_demand(levels: np.ndarray) -> np.ndarray:
        return total_demand - np.minimum(demands, levels[:, None]).sum(axis=0)

    def evaluate_levels(levels: np.ndarray) -> tuple[PlanMix, np.ndarray]:
        residual = compute_residual_demand(levels)
        order = np.argsort(-residual)
        preceding_hours = hours[order].cumsum() - hours[order]
        charged_hours = np.zeros_like(hours)
        charged_hours[order] = (compute_fee - preceding_hours).clip(0, hours[order]) * (
            residual[order] > 0
        )
        compute_level = max(residual[order][preceding_hours <= compute_fee][-1], 0.0)
        return (
            PlanMix(
                instance_fee * levels.sum() + charged_hours @ residual,
                levels,
                compute_level,
            ),
            charged_hours,
        )

    avg_levels = find_optimal_levels(hours)
    avg_charged_hours = np.zeros_like(hours)
    best_mix = evaluate_levels(np.zeros(len(demands)))[0]
    lower_bound = 0.0
    iteration = 0
    while best_mix.cost > lower_bound * (
        1 + (TARGET_GAP if iteration < MAX_STALLED_ITERATIONS else ACCEPTED_GAP)
    ):
        iteration += 1
        step_size = 2 / (iteration + 1)
        avg_mix, peak_hours = evaluate_levels(avg_levels)
        avg_charged_hours += step_size * (peak_hours - avg_charged_hours)
        best_response = find_optimal_levels(avg_charged_hours)
        avg_levels = avg_levels + step_size * (best_response - avg_levels)
        lower_bound = max(
            lower_bound,
            instance_fee * best_response.sum()
            + avg_charged_hours @ compute_residual_demand(best_response),
        )
        best_mix = min(
            best_mix,
            evaluate_levels(best_response)[0],
            avg_mix,
            key=lambda mix: mix.cost,
        )
    return best_mix
