"""Classification rules for billing line items: line type, associated commitment and commitment eligibility.

The expressions use the column names of `pledgebook.sources.billing`. All string comparisons are case-sensitive, and
null values never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pledgebook.functions.expressions import any_of, literal
from pledgebook.functions.text import first_word, second_split_part, wall_clock

# Line item types defined by the provider.
IS_ON_DEMAND = "(line_type = 'Usage')"
IS_PLAN_COVERED = "(line_type = 'SavingsPlanCoveredUsage')"
IS_RESERVATION_COVERED = "(line_type = 'DiscountedUsage')"
IS_PLAN_FEE = "(line_type = 'SavingsPlanRecurringFee')"
IS_RESERVATION_FEE = "(line_type = 'RIFee')"

IS_COVERED = f"({IS_PLAN_COVERED} OR {IS_RESERVATION_COVERED})"
IS_USAGE = f"({IS_ON_DEMAND} OR {IS_COVERED})"
IS_FEE = f"({IS_PLAN_FEE} OR {IS_RESERVATION_FEE})"

# Provider service codes and usage types that determine Savings Plan eligibility.
IS_SPOT = "contains(usage_type, 'Spot')"
IS_EC2_INSTANCE = (
    f"(service_code = 'AmazonEC2' AND contains(usage_type, 'Box') AND NOT {IS_SPOT})"
)
IS_FARGATE = f"(service_code = 'AmazonECS' AND contains(usage_type, 'Fargate') AND NOT {IS_SPOT})"
IS_LAMBDA = "(service_code = 'AWSLambda')"

IS_PLAN_ELIGIBLE = f"(({IS_ON_DEMAND} OR {IS_PLAN_COVERED}) AND ({IS_EC2_INSTANCE} OR {IS_FARGATE} OR {IS_LAMBDA}))"
IS_UNCOVERED_COMPUTE = f"({IS_ON_DEMAND} AND {IS_PLAN_ELIGIBLE})"
IS_SPOT_INSTANCE = f"({IS_ON_DEMAND} AND product_code = 'AmazonEC2' AND {IS_SPOT})"

# Services that support reservations, matched as substrings of the product code.
CACHE_SERVICE = "AmazonElastiCache"
DATABASE_SERVICE = "RDS"
RESERVABLE_SERVICES = (CACHE_SERVICE, DATABASE_SERVICE)

# Phrases the provider uses to describe instance hours. A description can match both reserved and on-demand phrases.
HAS_RESERVED_DESCRIPTION = "contains(description, 'reserved instance applied')"
HAS_ON_DEMAND_DESCRIPTION = "(contains(description, 'instance hour (or partial hour)') OR contains(description, 'running'))"
HAS_INSTANCE_HOURS_DESCRIPTION = (
    f"({HAS_RESERVED_DESCRIPTION} OR {HAS_ON_DEMAND_DESCRIPTION})"
)

# Purchase options for line items associated with a commitment.
PLAN = "SavingsPlan"
RESERVATION = "Reserved"

HAS_PLAN = "(plan_arn <> '')"
HAS_RESERVATION = "(reservation_arn <> '')"
HAS_COMMITMENT = f"({HAS_PLAN} OR {HAS_RESERVATION})"


def matches_services(services: Sequence[str]) -> str:
    """Return a predicate that checks whether the product code contains any of the given service names."""
    return any_of(
        *(f"contains(product_code, {literal(service)})" for service in services)
    )


def commitment_attribute(attribute: str, otherwise: str = "NULL") -> str:
    """Select the `arn`, `end_time`, `term`, `offering` or `payment` of the line item's plan, else its reservation."""
    return (
        f"CASE WHEN {HAS_PLAN} THEN plan_{attribute} "
        f"WHEN {HAS_RESERVATION} THEN reservation_{attribute} ELSE {otherwise} END"
    )


IS_UNRESERVED_INSTANCE = f"({IS_ON_DEMAND} AND {matches_services(RESERVABLE_SERVICES)} AND {HAS_ON_DEMAND_DESCRIPTION})"

COMMITMENT_ARN = commitment_attribute("arn")
EXPIRES_AT = wall_clock(commitment_attribute("end_time"))

COMMITMENT_OPTION = f"CASE WHEN {HAS_PLAN} THEN '{PLAN}' WHEN {HAS_RESERVATION} THEN '{RESERVATION}' END"
PURCHASE_OPTION = f"coalesce({COMMITMENT_OPTION}, IF({IS_SPOT}, 'Spot', 'OnDemand'))"

# For reservation fees and Spot Instances, the instance type is only available in the description.
FEE_INSTANCE_TYPE = f"""CASE
    WHEN product_code = 'AWSElementalMediaLive' THEN {second_split_part("description", "reserved")}
    WHEN {HAS_PLAN} THEN instance_type
    ELSE {second_split_part("description", ",")} END"""
USAGE_INSTANCE_TYPE = (
    f"IF({IS_SPOT_INSTANCE}, {first_word('description')}, instance_type)"
)

SERVICE = """CASE
    WHEN billing_entity = 'AWS Marketplace' AND NOT contains(line_type, 'Discount') THEN product_name
    WHEN service_code = '' THEN product_code
    ELSE service_code END"""

# The provider normally delivers a line item within three days of its usage end time.
IS_LATE = "(delivered_at - usage_end > INTERVAL 72 HOURS)"
