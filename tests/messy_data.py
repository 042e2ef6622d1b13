"""Generate synthetic input tables with far more data quality issues than production data.

Values are drawn from small pools, so key collisions are frequent. Any column may be null or empty, intervals may be
unaligned or end before they start, plans and reservations share ARNs, line items are restated into other billing
periods, JSON is truncated, and the data is skewed so that one account holds a third of the rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from pledgebook.sources.billing import EXPORT_COLUMNS
from tests import rows

ACCOUNTS = [
    "007",
    "7",
    " 007",
    "A",
    "a",
    "Ä",
    "B",
    "C",
    "D",
    "E",
    "F",
    "unlisted",
    "🚀",
]
FAMILIES = ["q5", "w6"]
REGIONS = ["north", "south"]
FETCH_DAYS = [datetime(2023, 12, 20, 6) + timedelta(weeks=week) for week in range(7)]
NUMBERS = [
    "0",
    "0.1",
    "0.3",
    "0.25",
    "1",
    "1.00",
    "3",
    "9",
    "64.2",
    "2.5e-1",
    "-2",
    "",
    "n/a",
    None,
]

_BOUNDARIES = [
    "2023-10-01",
    "2023-11-01",
    "2023-12-01",
    "2023-12-02",
    "2024-01-01",
    "2024-01-15",
    "2024-01-31",
]
_END_TIMES = [
    "2023-12-20T00:00:00Z",
    "2024-01-30T23:59:59-05:00",
    "2024-01-31T00:00:00.000Z",
    "2024-02-29T23:59:59+08:00",
    "2024-03-01T00:00:00Z",
    "2024-04-30T00:00:00Z",
    "2024-07-01T12:00:00Z",
    "2026-01-01T00:00:00Z",
]
_DESCRIPTIONS = [
    "MySQL, db.q5.large reserved instance applied",
    "0.1 USD per instance hour (or partial hour)",
    "running Redis",
    "running, reserved instance applied, twice",
    "Reserved Instance Applied",
    "q5.large spare capacity",
    " leading space",
    'terms "as is" \\ and\r\nmore\rlines\n',
    "fee per reserved HD input",
]
_PRODUCTS = [
    ("AmazonEC2", "BoxUsage:q5"),
    ("AmazonEC2", "BoxUsage:w6"),
    ("AmazonEC2", "SpotUsage:q5"),
    ("AmazonEC2", "boxusage"),
    ("AmazonECS", "Fargate-vCPU"),
    ("AmazonECS", "SpotUsage-Fargate"),
    ("AWSLambda", "Spot-GB-Second"),
    ("AmazonRDS", "InstanceUsage"),
    ("AmazonElastiCache", "NodeUsage"),
    ("AmazonElastiCacheForRDS", "NodeUsage"),
    ("AWSElementalMediaLive", "Channel"),
]
_LINE_TYPES = [
    "Usage",
    "SavingsPlanCoveredUsage",
    "DiscountedUsage",
    "SavingsPlanRecurringFee",
    "RIFee",
    "Tax",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    lines = (
        [_random_line(rng) for _ in range(3000)]
        + _steady_usage_lines(rng)
        + _daily_plan_lines(rng)
    )
    account_names = ["Sales", "", None, ' say "hi", \\ twice ', "two\nlines", "測試"]
    roster_ids = [
        *(account for account in ACCOUNTS if account != "unlisted"),
        "idle",
        "",
        None,
        None,
        "007",
        "A",
    ]
    rng.shuffle(roster_ids)
    return {
        "billing_lines": _simulate_delivery(rng, lines),
        "account_roster": [
            {
                "line_no": 3 * i,
                "account_id": account,
                "account_name": rng.choice(account_names),
            }
            for i, account in reversed(list(enumerate(roster_ids)))
        ],
        "discount_rates": [
            *rows.rates(COMPUTE_SP="0.2325", EC2_INSTANCE_SP="0.35", RESERVED="0.30"),
            *rows.rates(
                3, COMPUTE_SP="0.455", EC2_INSTANCE_SP="0.555", RESERVED="0.505"
            ),
            *rows.rates(1, "NO_UPFRONT", COMPUTE_SP="0"),
            *rows.rates(3, "NO_UPFRONT", COMPUTE_SP="0.9999"),
        ],
        "sp_utilization_responses": [
            _simulate_fetch(rng, _random_utilization(rng)) for _ in range(250)
        ],
        "sp_recommendation_responses": [
            _simulate_fetch(rng, _random_plan_recommendation(rng)) for _ in range(120)
        ],
        "ri_recommendation_responses": [
            _simulate_fetch(rng, _random_reservation_recommendation(rng))
            for _ in range(80)
        ],
        "plan_list_responses": [
            _simulate_fetch(rng, _random_plan_list(rng)) for _ in range(60)
        ],
    }


def _random_account(rng: Random) -> str:
    return ACCOUNTS[0] if rng.random() < 1 / 3 else rng.choice(ACCOUNTS)


def _random_line(rng: Random) -> dict:
    choice = rng.choice
    hours = choice([1, 1, 24, 24, 0.25, 1.5, 0, -1, 100.1, 744, 3000])
    random_time = datetime(2023, 9, 1) + timedelta(seconds=rng.randrange(156 * 86400))
    start = choice(
        [
            random_time,
            random_time.replace(minute=0, second=0),
            rows.to_datetime(choice(_BOUNDARIES)),
        ]
    )
    start -= timedelta(hours=choice([0, 0, hours]))
    account, (product, usage_type), line_type = (
        _random_account(rng),
        choice(_PRODUCTS),
        choice(["Usage", *_LINE_TYPES]),
    )

    def random_amount() -> float:
        return choice(
            [
                0,
                0.5,
                2.5,
                -4,
                round(rng.uniform(-5, 60), 8),
                round(rng.uniform(0, 9), 2),
            ]
        )

    def random_commitment_fields(prefix: str, expects_arn: bool) -> dict:
        # Adjacent accounts share some commitments, which links them into several connected components.
        commitment_id = (
            3 * ACCOUNTS.index(account)
            + ACCOUNTS.index(account) // 5
            + rng.randrange(4)
        )
        end_time = _END_TIMES[
            max(commitment_id % len(_END_TIMES) - choice([0, 0, 1]), 0)
        ]
        return {
            f"{prefix}_arn": (
                f"arn-{commitment_id}"
                if rng.random() < (0.9 if expects_arn else 0.1)
                else ""
            ),
            f"{prefix}_end_time": choice(
                [end_time] * 4 + ["pending", "2024-02-30T00:00:00Z"]
            ),
            f"{prefix}_term": choice(["1yr", "3yr"]),
            f"{prefix}_offering": choice(["standard", "EC2InstanceSavingsPlans"]),
            f"{prefix}_payment": "All Upfront",
        }

    return rows.line(
        start,
        hours,
        payer_account_id=choice(["P", "P", "Q", "rare" if rng.random() < 0.1 else "Q"]),
        billing_entity=choice(["AWS", "AWS", "AWS Marketplace"]),
        account_id=account,
        line_type=line_type,
        product_code=product,
        service_code=product,
        product_name="Some product",
        usage_type=usage_type,
        resource_id=f"r{rng.randrange(40)}",
        description=choice(_DESCRIPTIONS),
        region=choice(REGIONS),
        instance_type=choice(["q5.large", "w6.large"]),
        instance_family=choice(FAMILIES),
        database_engine="MySQL",
        cache_engine="Redis",
        deployment_option="Single-AZ",
        normalization_factor=choice([0.5, 4, 8]),
        usage_amount=random_amount(),
        unblended_cost=random_amount(),
        list_cost=random_amount(),
        commitment_amount=random_amount(),
        commitment_used=random_amount(),
        amortized_upfront_fee=random_amount(),
        **random_commitment_fields("plan", line_type.startswith("SavingsPlan")),
        **random_commitment_fields(
            "reservation", line_type in ("DiscountedUsage", "RIFee")
        ),
    )


def _steady_usage_lines(rng: Random) -> list[dict]:
    """Generate months of contiguous usage lines per resource, so there is enough steady usage to justify a commitment."""
    lines = []
    for i in range(60):
        overrides = {
            "line_type": "Usage",
            "description": "running",
            "resource_id": f"steady{i}",
        }
        base_line = _random_line(rng) | overrides
        start = datetime(2023, 9, 1) + timedelta(rng.randrange(100))
        hours = rng.choice([24, 49.5, 168])
        while start < datetime(2024, 2, 2):
            instance_count = rng.choice([1, 1, 2, 2.5])
            end = start + timedelta(hours=hours)
            interval = {
                "usage_start": start,
                "usage_end": end,
                "billing_period": datetime(start.year, start.month, 1),
            }
            lines.append(
                base_line
                | interval
                | {
                    "usage_amount": instance_count * hours,
                    "list_cost": instance_count * hours / 4,
                }
            )
            start = end
    return lines


def _daily_plan_lines(rng: Random) -> list[dict]:
    """Generate daily fee lines for plans with staggered start dates and utilization below, at or above 80%."""
    return [
        rows.plan_fee_line(
            datetime(2023, 12, 18) + timedelta(day),
            account_id=account,
            plan_arn=f"daily-{account}",
            commitment_amount=2.4,
            commitment_used=rng.choice([1, 1, 1, 1.92, 2.4]),
        )
        for i, account in enumerate(ACCOUNTS)
        for day in range(2 * i, 45)
    ]


def _simulate_delivery(rng: Random, lines: list[dict]) -> list[dict]:
    """Add line IDs and delivery timestamps, then inject null or empty fields, duplicates and restatements."""
    deliveries = []
    for i, line in enumerate(lines):
        delivered_at = line["usage_end"] + timedelta(
            hours=rng.choice([-5, 8, 8, 72, 73, 800])
        )
        row = dict(line)
        for column in EXPORT_COLUMNS:
            if rng.random() < 0.015:
                row[column.short_name] = (
                    rng.choice([None, ""]) if column.type == "STRING" else None
                )
        row |= {"line_id": f"line{i}", "delivered_at": delivered_at}
        deliveries += [row] * rng.choice([1] * 20 + [2, 3])
        if rng.random() < 0.05:
            restated_at = delivered_at + timedelta(rng.choice([1, 40, 90]))
            deliveries.append(
                _random_line(rng)
                | {"line_id": row["line_id"], "delivered_at": restated_at}
            )
    rng.shuffle(deliveries)
    return deliveries


def _simulate_fetch(rng: Random, response: dict) -> dict:
    payload = response["response_json"]
    invalid_payloads = [
        None,
        "",
        "{}",
        "[]",
        '{"Error": {"Code": "Throttled"}}',
        payload[:-1],
        payload[: len(payload) // 2],
        payload + "}",
    ]
    fetch_day = rng.choice([*FETCH_DAYS, FETCH_DAYS[2], FETCH_DAYS[-1], FETCH_DAYS[-1]])
    return response | {
        "fetched_at": fetch_day + timedelta(hours=rng.choice([-6, 0, 0, 17.99])),
        "response_json": (
            rng.choice(invalid_payloads)
            if rng.random() < 0.2
            else payload.replace(", ", ",\n ")
        ),
    }


def _random_account_or_invalid(rng: Random) -> str | None:
    return rng.choice([_random_account(rng)] * 6 + ["", None, "stranger"])


def _random_utilization(rng: Random) -> dict:
    totals = rng.choices([*NUMBERS, "2.4", "2.4", "2.64"], k=rng.randrange(3))
    start_date = rng.choice([date(2024, 1, 1), date(2023, 12, 31)])
    return rows.utilization(rng.choice(ACCOUNTS), *totals, start_date=start_date)


def _random_plan_recommendation(rng: Random) -> dict:
    details = (
        rows.plan_detail(
            _random_account_or_invalid(rng),
            *rng.choices(NUMBERS, k=2),
            rng.choice([*FAMILIES, "", None]),
        )
        for _ in range(rng.randrange(8))
    )
    plan_type = rng.choice(["COMPUTE_SP", "COMPUTE_SP", "EC2_INSTANCE_SP"])
    return rows.plan_recommendation(
        *details, plan_type=plan_type, payer_account_id=rng.choice("PQR")
    )


def _random_reservation_recommendation(rng: Random) -> dict:
    cache_details = {
        "ElastiCacheInstanceDetails": {
            "NodeType": "cache.q5.large",
            "ProductDescription": "redis",
        }
    }
    rds_details = {
        "RDSInstanceDetails": {"InstanceType": "db.q5.large", "DatabaseEngine": "MySQL"}
    }

    def random_detail() -> dict:
        return {
            "AccountId": _random_account_or_invalid(rng),
            "AverageUtilization": rng.choice(NUMBERS),
            "RecommendedNumberOfInstancesToPurchase": rng.choice(NUMBERS),
            "RecommendedNormalizedUnitsToPurchase": rng.choice(NUMBERS),
            "EstimatedMonthlySavingsAmount": rng.choice(NUMBERS),
            rng.choice(
                ["EstimatedBreakEvenInMonths", "estimatedbreakeveninmonths"]
            ): "7.5",
            "InstanceDetails": rng.choice(
                [cache_details, rds_details, cache_details | rds_details, {}, None]
            ),
        }

    return rows.reservation_recommendation(
        *(
            [random_detail() for _ in range(rng.randrange(4))]
            for _ in range(rng.randrange(4))
        ),
        generated=rng.choice(["2023-10-01T00:30:00+08:00", "2024-01-30T18:00:00Z", ""]),
        service_name=rng.choice(
            ["Amazon ElastiCache", "Amazon Relational Database Service"]
        ),
    )


def _random_plan_list(rng: Random) -> dict:
    def random_plan() -> dict:
        arn = f"arn:cloud:savingsplans::{rng.choice([*ACCOUNTS, ''])}:savingsplan/{rng.randrange(2)}"
        return {
            "savingsPlanArn": rng.choice([arn] * 6 + [None, "savingsplan/1"]),
            "commitment": rng.choice([*NUMBERS, *["0.1"] * 9]),
            "state": rng.choice(["active", "active", "retired"]),
        }

    return rows.response(
        {"savingsPlans": [random_plan() for _ in range(rng.randrange(7))]}
    )
