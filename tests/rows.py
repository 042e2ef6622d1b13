"""Builders for small input tables. All accounts, resources and prices in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pledgebook.sources.billing import EXPORT_COLUMNS, EXPORT_NAMES

REPORT_TIME = datetime(2024, 1, 31, 6)
WINDOW_START = datetime(2023, 12, 2)

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_ARROW_TYPES = {"STRING": _TEXT, "DOUBLE": pa.float64(), "TIMESTAMP_NTZ": _TIME}


def _response_schema(**request: pa.DataType) -> pa.Schema:
    return pa.schema(
        {
            "response_id": pa.int64(),
            **request,
            "fetched_at": _TIME,
            "response_json": _TEXT,
        }
    )


SCHEMAS = {
    "billing_lines": pa.schema(
        {column.name: _ARROW_TYPES[column.type] for column in EXPORT_COLUMNS}
    ),
    "account_roster": pa.schema(
        {"line_no": pa.int64(), "account_id": _TEXT, "account_name": _TEXT}
    ),
    "discount_rates": pa.schema(
        {
            "rate_id": pa.int64(),
            "plan_type": _TEXT,
            "term_years": pa.int32(),
            "payment_option": _TEXT,
            "discount": pa.decimal128(5, 4),
        }
    ),
    "sp_utilization_responses": _response_schema(
        account_id=_TEXT, start_date=pa.date32(), end_date=pa.date32()
    ),
    "sp_recommendation_responses": _response_schema(
        payer_account_id=_TEXT, plan_type=_TEXT, page_no=pa.int32()
    ),
    "ri_recommendation_responses": _response_schema(
        payer_account_id=_TEXT, service_name=_TEXT, page_no=pa.int32()
    ),
    "plan_list_responses": _response_schema(payer_account_id=_TEXT, page_no=pa.int32()),
}


def to_datetime(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table. The first (ID) column defaults to the 1-based row number."""
    schema = SCHEMAS[table_name]
    if table_name == "billing_lines":
        rows = (
            {EXPORT_NAMES[column]: value for column, value in row.items()}
            for row in rows
        )
    id_type = str if schema.types[0] == _TEXT else int
    return pa.Table.from_pylist(
        [{schema.names[0]: id_type(n), **row} for n, row in enumerate(rows, start=1)],
        schema,
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except discount_rates, which has defaults."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables.setdefault(
        "discount_rates",
        rates(COMPUTE_SP="0.25", EC2_INSTANCE_SP="0.35", RESERVED="0.30"),
    )
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def line(
    start: str | datetime | None = "2024-01-10", hours: float = 1, **columns: object
) -> dict:
    """Build a billing line using short column names. Defaults to one hour of on-demand EC2 usage in account A."""
    start = to_datetime(start)
    row = {
        "delivered_at": "2024-02-01",
        "billing_period": start and datetime(start.year, start.month, 1),
        "usage_start": start,
        "usage_end": start and start + timedelta(hours=hours),
        "payer_account_id": "P",
        "account_id": "A",
        "billing_entity": "AWS",
        "line_type": "Usage",
        "product_code": "AmazonEC2",
        "service_code": "AmazonEC2",
        "usage_type": "BoxUsage",
        "region": "north",
        "usage_amount": hours,
        "unblended_cost": 0,
        "list_cost": 0,
    } | columns
    return row | {
        name: to_datetime(row[name])
        for name in ("delivered_at", "billing_period", "usage_end")
    }


def covered_line(
    start: str | datetime | None = "2024-01-10", hours: float = 1, **columns: object
) -> dict:
    return line(
        start,
        hours,
        **{"line_type": "SavingsPlanCoveredUsage", "plan_arn": "plan"} | columns,
    )


def plan_fee_line(
    start: str | datetime | None = "2024-01-10", **columns: object
) -> dict:
    defaults = {
        "line_type": "SavingsPlanRecurringFee",
        "plan_arn": "plan",
        "plan_end_time": "2024-06-30T23:59:59.000Z",
    }
    return line(start, 24, **defaults | columns)


def database_line(
    start: str | datetime | None = "2024-01-10", hours: float = 1, **columns: object
) -> dict:
    defaults = {
        "product_code": "AmazonRDS",
        "service_code": "AmazonRDS",
        "usage_type": "InstanceUsage",
        "description": "running MySQL",
        "instance_type": "db.q5.large",
        "instance_family": "q5",
        "database_engine": "MySQL",
        "normalization_factor": 4,
    }
    return line(start, hours, **defaults | columns)


def roster(*account_ids: str) -> list[dict]:
    return [
        {"account_id": account_id, "account_name": f"Team {account_id}"}
        for account_id in account_ids
    ]


def rates(
    term_years: int = 1, payment_option: str = "ALL_UPFRONT", **discounts: str
) -> list[dict]:
    terms = {"term_years": term_years, "payment_option": payment_option}
    return [
        {"plan_type": name, **terms, "discount": Decimal(discount)}
        for name, discount in discounts.items()
    ]


def response(
    body: dict | str | None, fetched_at: str | datetime = REPORT_TIME, **request: object
) -> dict:
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {
        "payer_account_id": "P",
        "page_no": 1,
        "fetched_at": to_datetime(fetched_at),
        "response_json": payload,
        **request,
    }


def plan_detail(
    account_id: str | None,
    hourly_commitment: str | None,
    savings: str | None = "1",
    family: str | None = None,
    region: str = "north",
) -> dict:
    return {
        "AccountId": account_id,
        "HourlyCommitmentToPurchase": hourly_commitment,
        "EstimatedSavingsAmount": savings,
        "EstimatedSavingsPercentage": "20",
        "SavingsPlansDetails": {"InstanceFamily": family, "Region": region},
    }


def plan_recommendation(
    *details: dict, plan_type: str = "COMPUTE_SP", **request: object
) -> dict:
    body = {
        "SavingsPlansPurchaseRecommendation": {
            "SavingsPlansPurchaseRecommendationDetails": details
        }
    }
    return response(body, plan_type=plan_type, **request)


def reservation_recommendation(
    *groups: Sequence[dict], generated: str = "2024-01-30T18:00:00Z", **request: object
) -> dict:
    recommendations = [{"RecommendationDetails": details} for details in groups]
    body = {
        "Metadata": {"GenerationTimestamp": generated},
        "Recommendations": recommendations,
    }
    return response(body, **{"service_name": "Amazon ElastiCache"} | request)


def utilization(
    account_id: str,
    *totals: str | None,
    start_date: date = date(2024, 1, 1),
    **request: object,
) -> dict:
    buckets = [
        {"Utilization": {"TotalCommitment": total, "UsedCommitment": "1"}}
        for total in totals
    ]
    date_range = {"start_date": start_date, "end_date": start_date + timedelta(1)}
    return response(
        {"SavingsPlansUtilizationsByTime": buckets},
        account_id=account_id,
        **date_range,
        **request,
    )


def plan_list_entry(
    owner_account_id: str, plan_id: str, hourly_commitment: str, state: str = "active"
) -> dict:
    arn = f"arn:cloud:savingsplans::{owner_account_id}:savingsplan/{plan_id}"
    return {"savingsPlanArn": arn, "commitment": hourly_commitment, "state": state}


def plan_list(*entries: dict, **request: object) -> dict:
    return response({"savingsPlans": entries}, **request)
