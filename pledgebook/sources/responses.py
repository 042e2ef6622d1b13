"""Parse saved responses from the provider's cost API into flat, typed rows.

A response table has one row per request, with the response body as a JSON string. A body that isn't exactly one
complete JSON object yields no rows, so a truncated response can't be mistaken for a shorter valid one. Numeric
values arrive as strings.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pledgebook.functions.expressions import literal, alias_expressions
from pledgebook.functions.line_rules import CACHE_SERVICE, DATABASE_SERVICE
from pledgebook.functions.text import number, text_between, wall_clock
from pledgebook.functions.times import truncate_to_day
from pledgebook.skew import get_last_per_key

FILE_OPTIONS = {"wholetext": True, "pathGlobFilter": "*.json"}


@dataclass(frozen=True)
class ResponseKind:
    """Describes a response table: its request schema, the JSON fields to parse and its item count expression."""

    table: str
    request_schema: str
    body_fields: str
    item_count: str

    @property
    def file_schema(self) -> str:
        return f"response_json STRING, {self.request_schema}, fetched_at TIMESTAMP_NTZ"

    @property
    def schema(self) -> str:
        return f"response_id BIGINT, {self.request_schema}, fetched_at TIMESTAMP_NTZ, response_json STRING"

    @property
    def request_columns(self) -> list[str]:
        return [column.split()[0] for column in self.request_schema.split(",")]


_BUCKETS_PATH = "body.SavingsPlansUtilizationsByTime"
_PLAN_DETAILS_PATH = (
    "body.SavingsPlansPurchaseRecommendation.SavingsPlansPurchaseRecommendationDetails"
)
_GROUPS_PATH = "body.Recommendations"
_PLANS_PATH = "body.savingsPlans"

PLAN_UTILIZATION = ResponseKind(
    table="sp_utilization_responses",
    request_schema="account_id STRING, start_date DATE, end_date DATE",
    body_fields="""SavingsPlansUtilizationsByTime ARRAY<STRUCT<
        Utilization STRUCT<TotalCommitment STRING, UsedCommitment STRING>>>""",
    item_count=f"array_size({_BUCKETS_PATH})",
)
PLAN_RECOMMENDATIONS = ResponseKind(
    table="sp_recommendation_responses",
    request_schema="payer_account_id STRING, plan_type STRING, page_no INT",
    body_fields="""SavingsPlansPurchaseRecommendation STRUCT<SavingsPlansPurchaseRecommendationDetails ARRAY<STRUCT<
        AccountId STRING,
        HourlyCommitmentToPurchase STRING,
        EstimatedSavingsAmount STRING,
        EstimatedSavingsPercentage STRING,
        SavingsPlansDetails STRUCT<InstanceFamily STRING, Region STRING>>>>""",
    item_count=f"array_size({_PLAN_DETAILS_PATH})",
)
RESERVATION_RECOMMENDATIONS = ResponseKind(
    table="ri_recommendation_responses",
    request_schema="payer_account_id STRING, service_name STRING, page_no INT",
    body_fields="""Metadata STRUCT<GenerationTimestamp STRING>,
    Recommendations ARRAY<STRUCT<RecommendationDetails ARRAY<STRUCT<
        AccountId STRING,
        AverageUtilization STRING,
        RecommendedNumberOfInstancesToPurchase STRING,
        RecommendedNormalizedUnitsToPurchase STRING,
        EstimatedMonthlySavingsAmount STRING,
        EstimatedBreakEvenInMonths STRING,
        InstanceDetails STRUCT<
            ElastiCacheInstanceDetails STRUCT<NodeType STRING, ProductDescription STRING>,
            RDSInstanceDetails STRUCT<InstanceType STRING, DatabaseEngine STRING>>>>>>""",
    item_count=f"aggregate({_GROUPS_PATH}, 0, (n, item) -> n + coalesce(array_size(item.RecommendationDetails), 0))",
)
PLAN_LISTS = ResponseKind(
    table="plan_list_responses",
    request_schema="payer_account_id STRING, page_no INT",
    body_fields="savingsPlans ARRAY<STRUCT<savingsPlanArn STRING, commitment STRING, state STRING>>",
    item_count=f"array_size({_PLANS_PATH})",
)
RESPONSE_KINDS = (
    PLAN_UTILIZATION,
    PLAN_RECOMMENDATIONS,
    RESERVATION_RECOMMENDATIONS,
    PLAN_LISTS,
)

FILE_OPTIONS = {"wholetext": True, "pathGlobFilter": "*.json"}


@dataclass(frozen=True)
class _ServiceFields:
    request_name: str
    instance_type: str
    engine: str


# Maps each reservable service to its name in API requests and the paths of its instance fields in the response.
_SERVICES = {
    CACHE_SERVICE: _ServiceFields(
        "Amazon ElastiCache",
        "item.InstanceDetails.ElastiCacheInstanceDetails.NodeType",
        "item.InstanceDetails.ElastiCacheInstanceDetails.ProductDescription",
    ),
    DATABASE_SERVICE: _ServiceFields(
        "Amazon Relational Database Service",
        "item.InstanceDetails.RDSInstanceDetails.InstanceType",
        "item.InstanceDetails.RDSInstanceDetails.DatabaseEngine",
    ),
}


def read_response_files(
    spark: SparkSession, path: str, kind: ResponseKind
) -> DataFrame:
    """Read raw JSON responses, one per file, as a response table.

    Files are named `<response_id>.json` and stored in Hive-style `<column>=<value>` directories, partitioned by
    `fetched_at` and each request column.
    """
    return to_responses(
        spark.read.schema(kind.file_schema).text(path, **FILE_OPTIONS), kind
    )


def to_responses(files_df: DataFrame, kind: ResponseKind) -> DataFrame:
    """Convert files read as text, with `FILE_OPTIONS` and `kind.file_schema`, to the response table schema."""
    return files_df.selectExpr(
        "bigint(substring_index(_metadata.file_name, '.', 1)) AS response_id",
        *kind.request_columns,
        "fetched_at",
        "response_json",
    )


def filter_by_fetch_date(responses_df: DataFrame, fetch_date: date) -> DataFrame:
    return responses_df.filter(
        f"{truncate_to_day('fetched_at')} = {literal(fetch_date)}"
    )


def with_parsed_body(responses_df: DataFrame, kind: ResponseKind) -> DataFrame:
    """Add `body`: the parsed `response_json`, or null unless it is exactly one complete JSON object."""
    # Spark's JSON parser ignores anything after the first value. Wrap the text in an envelope so that the parser
    # only reaches the trailing `closed` field if the entire text is well-formed.
    envelope_expr = f"""from_json(
        concat('{{"bodies":[', response_json, '],"closed":true}}'),
        'bodies ARRAY<STRUCT<{kind.body_fields}, Error STRING>>, closed BOOLEAN',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    # Use a generator (`inline`) so the JSON is parsed only once, however many downstream filters reference it.
    parsed_df = responses_df.selectExpr("*", f"inline(array({envelope_expr}))")
    return parsed_df.select(
        *responses_df.columns,
        *alias_expressions(
            body="IF(closed AND array_size(bodies) = 1, bodies[0], NULL)"
        ),
    )


def deduplicate_retries(responses_df: DataFrame, kind: ResponseKind) -> DataFrame:
    """Return the latest non-empty response per request. Call this before summing items, as retries duplicate them."""
    non_empty_df = with_parsed_body(responses_df, kind).filter(f"{kind.item_count} > 0")
    return get_last_per_key(
        non_empty_df,
        kind.request_columns,
        ["response_id", "fetched_at", "response_json"],
        "response_id",
    )


def _explode_items(
    responses_df: DataFrame, kind: ResponseKind, array_path: str
) -> DataFrame:
    return with_parsed_body(responses_df, kind).selectExpr(
        "*", f"posexplode({array_path}) AS (pos, item)"
    )


def parse_plan_utilization(responses_df: DataFrame) -> DataFrame:
    """Flatten utilization responses to one row per daily bucket."""
    return _explode_items(responses_df, PLAN_UTILIZATION, _BUCKETS_PATH).select(
        "response_id",
        "pos",
        "account_id",
        "fetched_at",
        *alias_expressions(
            usage_date="date_add(start_date, pos)",
            total_commitment=number("item.Utilization.TotalCommitment"),
            used_commitment=number("item.Utilization.UsedCommitment"),
        ),
    )


def parse_plan_recommendations(
    responses_df: DataFrame, amount_type: str = "DOUBLE"
) -> DataFrame:
    """Return one row per recommended compute or instance plan. An `amount_type` of STRING preserves full precision."""
    return _explode_items(
        responses_df, PLAN_RECOMMENDATIONS, _PLAN_DETAILS_PATH
    ).select(
        "response_id",
        "pos",
        "payer_account_id",
        "plan_type",
        "fetched_at",
        *alias_expressions(
            account_id="item.AccountId",
            instance_family="item.SavingsPlansDetails.InstanceFamily",
            region="item.SavingsPlansDetails.Region",
            recommended_hourly_commitment=number(
                "item.HourlyCommitmentToPurchase", amount_type
            ),
            estimated_savings=number("item.EstimatedSavingsAmount", amount_type),
            estimated_savings_pct=number("item.EstimatedSavingsPercentage"),
        ),
    )


def parse_reservation_recommendations(
    responses_df: DataFrame, service: str | None = None
) -> DataFrame:
    """Return one row per recommended reservation in each recommendation group, optionally filtered by `service`."""
    service_fields = list(_SERVICES.values())
    if service is not None:
        service_fields = [_SERVICES[service]]
        responses_df = responses_df.filter(
            f"service_name = {literal(_SERVICES[service].request_name)}"
        )
    groups_df = with_parsed_body(responses_df, RESERVATION_RECOMMENDATIONS).selectExpr(
        "response_id",
        "service_name",
        f"{wall_clock('body.Metadata.GenerationTimestamp')} AS generated_at",
        f"posexplode({_GROUPS_PATH}) AS (group_pos, recommendation)",
    )
    return groups_df.selectExpr(
        "*", "posexplode(recommendation.RecommendationDetails) AS (pos, item)"
    ).select(
        "response_id",
        "group_pos",
        "pos",
        "service_name",
        "generated_at",
        *alias_expressions(
            account_id="item.AccountId",
            instance_type=f"coalesce({', '.join(fields.instance_type for fields in service_fields)})",
            engine=f"coalesce({', '.join(fields.engine for fields in service_fields)})",
            utilization_pct=number("item.AverageUtilization"),
            quantity=number("item.RecommendedNumberOfInstancesToPurchase"),
            normalized_units=number("item.RecommendedNormalizedUnitsToPurchase"),
            monthly_savings=number("item.EstimatedMonthlySavingsAmount"),
            break_even_months=number("item.EstimatedBreakEvenInMonths"),
        ),
    )


def parse_plan_lists(responses_df: DataFrame) -> DataFrame:
    """Flatten plan list responses to one row per entry, extracting the owning account ID from the plan ARN."""
    return _explode_items(responses_df, PLAN_LISTS, _PLANS_PATH).select(
        "response_id",
        "pos",
        "payer_account_id",
        "fetched_at",
        *alias_expressions(
            plan_arn="item.savingsPlanArn",
            account_id=text_between(
                "item.savingsPlanArn", "savingsplans::", ":savingsplan/"
            ),
            state="item.state",
            hourly_commitment=number("item.commitment"),
        ),
    )
