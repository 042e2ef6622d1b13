"""Available commitment offers. They parameterize the sizing jobs, so they are collected to the driver."""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from pledgebook.functions.expressions import alias_expressions

# The provider's plan types.
COMPUTE_PLAN = "COMPUTE_SP"
INSTANCE_PLAN = "EC2_INSTANCE_SP"
RESERVED = "RESERVED"

RATES_SCHEMA = "rate_id BIGINT, plan_type STRING, term_years INT, payment_option STRING, discount DECIMAL(5, 4)"

# A price list has only a few plan types, terms and payment options. Exceeding this limit indicates the wrong table.
MAX_OFFERS = 1000


@dataclass(frozen=True)
class Terms:
    """The term length and payment option of a commitment."""

    years: int = 1
    payment_option: str = "ALL_UPFRONT"


STANDARD_TERMS = Terms()


@dataclass(frozen=True)
class Offer:
    plan_type: str
    term_years: int
    payment_option: str
    discount: Decimal

    @property
    def price(self) -> float:
        """The discounted price per dollar of list cost."""
        return float(1 - self.discount)

    def best_rank(self, num_hours: int) -> int:
        """Return the rank of the optimal commitment level among hourly demand values sorted in ascending order."""
        return math.ceil(self.discount * num_hours)


def get_valid_offers(rates_df: DataFrame) -> list[Offer]:
    """Deduplicate rates by highest `rate_id` and return the offers with a discount strictly between 0 and 1."""
    keys = ["plan_type", "term_years", "payment_option"]
    rows = (
        rates_df.groupBy(*keys)
        .agg(*alias_expressions(discount="max_by(discount, rate_id)"))
        .filter("discount > 0 AND discount < 1")
        .orderBy(*keys)
        .take(MAX_OFFERS + 1)
    )
    if len(rows) > MAX_OFFERS:
        raise ValueError(
            f"The discount rates hold more than {MAX_OFFERS} distinct offers"
        )
    return [Offer(*row) for row in rows]
