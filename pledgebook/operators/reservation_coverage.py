"""Reservation coverage: reserved versus on-demand instance hours for cache and database services.

Line items are classified by description, regardless of line type. A description can match both classes, and
`on_demand_cost` is the total cost of all classified line items, including reserved ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.functions.amounts import (
    decimal_sum,
    exact_sum,
    round_half_up,
    rounded_coverage_pct,
)
from pledgebook.functions.expressions import all_of, literal, alias_expressions
from pledgebook.functions.line_rules import (
    RESERVABLE_SERVICES,
    HAS_INSTANCE_HOURS_DESCRIPTION,
    HAS_ON_DEMAND_DESCRIPTION,
    HAS_RESERVED_DESCRIPTION,
    matches_services,
)
from pledgebook.functions.times import midnight, truncate_to_month
from pledgebook.operators.accounts import filter_in_roster

_MEASURES = ("reserved_hours", "on_demand_hours", "on_demand_cost")
_ROUNDED_COVERAGE = {
    "reserved_hours": "double(reserved_hours)",
    "on_demand_hours": "double(on_demand_hours)",
    "coverage_pct": rounded_coverage_pct("reserved_hours", "on_demand_hours"),
    "on_demand_cost": round_half_up("on_demand_cost"),
}


def explode_by_service(
    lines: DataFrame, services: Sequence[str] = RESERVABLE_SERVICES
) -> DataFrame:
    """Return one row per line item and `service` whose name appears in its product code, using a single scan."""
    return (
        lines.filter(matches_services(services))
        .select(
            "*",
            *alias_expressions(
                service=f"explode(array({', '.join(map(literal, services))}))"
            ),
        )
        .filter("contains(product_code, service)")
    )


def get_instance_hours(
    lines: DataFrame, services: Sequence[str] = RESERVABLE_SERVICES
) -> DataFrame:
    """Return the services' classified line items with their reserved hours, on-demand hours and cost."""
    classified_lines = explode_by_service(lines, services).filter(
        HAS_INSTANCE_HOURS_DESCRIPTION
    )
    return classified_lines.select(
        "*",
        *alias_expressions(
            reserved_hours=f"IF({HAS_RESERVED_DESCRIPTION}, usage_amount, 0)",
            on_demand_hours=f"IF({HAS_ON_DEMAND_DESCRIPTION}, usage_amount, 0)",
            on_demand_cost="unblended_cost",
        ),
    )


def _ends_in_window(window: DateRange) -> str:
    """Build a predicate for usage that ends between 00:00 on `window.start` and 00:00 on `window.end`, inclusive."""
    end_day_in_range = (
        f"end_day BETWEEN {literal(window.start)} AND {literal(window.end)}"
    )
    return all_of(end_day_in_range, f"usage_end <= {midnight(window.end)}")


def _aggregate_hours(
    instance_hours: DataFrame, roster: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return filter_in_roster(
        instance_hours.groupBy(*keys).agg(
            *alias_expressions(**{name: exact_sum(name) for name in _MEASURES})
        ),
        roster,
    )


def compute_region_coverage(
    lines: DataFrame,
    roster: DataFrame,
    window: DateRange,
    services: Sequence[str] = RESERVABLE_SERVICES,
) -> DataFrame:
    """Return hours, coverage and cost per service, region and roster account."""
    keys = ["service", "region", "account_id"]
    instance_hours = get_instance_hours(lines.filter(_ends_in_window(window)), services)
    return _aggregate_hours(instance_hours, roster, keys).select(
        *keys, *alias_expressions(**_ROUNDED_COVERAGE)
    )


def compute_coverage_detail(
    lines: DataFrame,
    roster: DataFrame,
    window: DateRange,
    services: Sequence[str] = RESERVABLE_SERVICES,
) -> DataFrame:
    """Return the unrounded measures behind `compute_region_coverage` by day, instance type, engine and deployment."""
    keys = [
        "region",
        "account_id",
        "instance_type",
        "database_engine",
        "usage_type",
        "deployment_option",
    ]
    instance_hours = get_instance_hours(
        lines.filter(_ends_in_window(window)), services
    ).select("*", *alias_expressions(month=truncate_to_month("start_day")))
    return _aggregate_hours(
        instance_hours, roster, ["service", "month", "end_day", *keys]
    ).select(
        "service",
        *alias_expressions(
            billing_month="date_format(month, 'MMMM yyyy')", usage_date="end_day"
        ),
        *keys,
        *alias_expressions(**{name: f"double({name})" for name in _MEASURES}),
    )


def compute_instance_type_coverage(
    lines: DataFrame,
    roster: DataFrame,
    window: DateRange,
    services: Sequence[str] = RESERVABLE_SERVICES,
) -> DataFrame:
    """Return coverage per service, instance type and region across roster accounts, for usage starting in the window."""
    keys = ["service", "instance_type", "region"]
    instance_hours = get_instance_hours(
        lines.filter(window.holds("start_day")), services
    )
    return (
        _aggregate_hours(instance_hours, roster, [*keys, "account_id"])
        .groupBy(*keys)
        .agg(*alias_expressions(**{name: decimal_sum(name) for name in _MEASURES}))
        .select(*keys, *alias_expressions(**_ROUNDED_COVERAGE))
    )
