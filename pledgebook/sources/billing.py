"""Schema, readers and writers for the provider's billing export and the billing table loaded from it.

Stored files keep the provider's column names. In memory the rows are called *lines* and use short column names.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pledgebook.functions.times import truncate_to_day
from pledgebook.sinks.tables import StoredTable


class ExportColumn(NamedTuple):
    name: str
    short_name: str
    type: str
    required: bool = False


# The provider omits a column from the export until a product or commitment in use requires it.
EXPORT_COLUMNS = (
    ExportColumn("identity_line_item_id", "line_id", "STRING"),
    ExportColumn("delivered_at", "delivered_at", "TIMESTAMP_NTZ"),
    ExportColumn(
        "bill_billing_period_start_date",
        "billing_period",
        "TIMESTAMP_NTZ",
        required=True,
    ),
    ExportColumn(
        "line_item_usage_start_date", "usage_start", "TIMESTAMP_NTZ", required=True
    ),
    ExportColumn(
        "line_item_usage_end_date", "usage_end", "TIMESTAMP_NTZ", required=True
    ),
    ExportColumn("bill_payer_account_id", "payer_account_id", "STRING", required=True),
    ExportColumn("bill_billing_entity", "billing_entity", "STRING", required=True),
    ExportColumn("line_item_usage_account_id", "account_id", "STRING", required=True),
    ExportColumn("line_item_line_item_type", "line_type", "STRING", required=True),
    ExportColumn("line_item_product_code", "product_code", "STRING", required=True),
    ExportColumn("line_item_usage_type", "usage_type", "STRING", required=True),
    ExportColumn("line_item_resource_id", "resource_id", "STRING"),
    ExportColumn(
        "line_item_line_item_description", "description", "STRING", required=True
    ),
    ExportColumn("product_servicecode", "service_code", "STRING", required=True),
    ExportColumn("product_product_name", "product_name", "STRING"),
    ExportColumn("product_region", "region", "STRING"),
    ExportColumn("product_instance_type", "instance_type", "STRING"),
    ExportColumn("product_database_engine", "database_engine", "STRING"),
    ExportColumn("product_deployment_option", "deployment_option", "STRING"),
    ExportColumn("pricing_lease_contract_length", "reservation_term", "STRING"),
    ExportColumn("pricing_offering_class", "reservation_offering", "STRING"),
    ExportColumn("pricing_purchase_option", "reservation_payment", "STRING"),
    ExportColumn("reservation_reservation_a_r_n", "reservation_arn", "STRING"),
    ExportColumn("reservation_end_time", "reservation_end_time", "STRING"),
    ExportColumn("savings_plan_savings_plan_a_r_n", "plan_arn", "STRING"),
    ExportColumn("savings_plan_end_time", "plan_end_time", "STRING"),
    ExportColumn("savings_plan_purchase_term", "plan_term", "STRING"),
    ExportColumn("savings_plan_offering_type", "plan_offering", "STRING"),
    ExportColumn("savings_plan_payment_option", "plan_payment", "STRING"),
    ExportColumn("instance_family", "instance_family", "STRING"),
    ExportColumn("cache_engine", "cache_engine", "STRING"),
    ExportColumn("normalization_factor", "normalization_factor", "DOUBLE"),
    ExportColumn("line_item_usage_amount", "usage_amount", "DOUBLE", required=True),
    ExportColumn("line_item_unblended_cost", "unblended_cost", "DOUBLE", required=True),
    ExportColumn("pricing_public_on_demand_cost", "list_cost", "DOUBLE", required=True),
    ExportColumn("commitment_amount", "commitment_amount", "DOUBLE"),
    ExportColumn("commitment_used", "commitment_used", "DOUBLE"),
    ExportColumn("amortized_upfront_fee", "amortized_upfront_fee", "DOUBLE"),
)
EXPORT_SCHEMA = ", ".join(f"{column.name} {column.type}" for column in EXPORT_COLUMNS)
SHORT_NAMES = {column.name: column.short_name for column in EXPORT_COLUMNS}
EXPORT_NAMES = {column.short_name: column.name for column in EXPORT_COLUMNS}

# Spark pushes Parquet filters down for DATE but not for TIMESTAMP_NTZ. The billing table stores these date columns
# and jobs filter on them, so a 60-day window skips row groups instead of scanning years of history.
DAY_COLUMNS = {
    "start_day": "usage_start",
    "end_day": "usage_end",
    "delivery_day": "delivered_at",
}


def to_lines(export: DataFrame) -> DataFrame:
    """Rename export columns to their short names and derive any missing day columns."""
    aliases = {name: SHORT_NAMES.get(name, name) for name in export.columns}
    day_aliases = {
        truncate_to_day(EXPORT_NAMES[timestamp_col]): day_col
        for day_col, timestamp_col in DAY_COLUMNS.items()
        if day_col not in aliases and EXPORT_NAMES[timestamp_col] in aliases
    }
    return export.selectExpr(
        *(f"{expr} AS {name}" for expr, name in (aliases | day_aliases).items())
    )


def to_storage_format(lines_df: DataFrame) -> DataFrame:
    """Rename columns back to their export names for storage in the billing table. Day columns keep their names."""
    return lines_df.toDF(*(EXPORT_NAMES.get(name, name) for name in lines_df.columns))


def require_merge_keys(lines_df: DataFrame) -> DataFrame:
    """Add a runtime check that `line_id` and `delivered_at` are non-null, as a merge would silently lose such rows."""
    message = "Merging deliveries needs identity_line_item_id and delivered_at on every billing row"
    return lines_df.filter(
        f"assert_true(line_id IS NOT NULL AND delivered_at IS NOT NULL, '{message}') IS NULL"
    )


def open_billing_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the billing table at `path`, partitioned by billing period."""
    return StoredTable(spark, path, partition_by=EXPORT_NAMES["billing_period"])


def overwrite_periods(lines_df: DataFrame, table: StoredTable) -> None:
    """Write `lines_df`, overwriting only the billing period partitions it contains."""
    table.replace_partitions(to_storage_format(lines_df))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read billing lines from a billing table or a raw Parquet export.

    Export column names are matched case-insensitively. Missing optional columns become typed nulls, and a missing
    required column raises an error. Timezone-aware timestamps are read as their UTC wall-clock time.
    """
    table = open_billing_table(spark, path)
    if table.exists():
        return to_lines(table.read())
    return conform(spark.read.schema(resolve_export_schema(spark, path)).parquet(path))


def resolve_export_schema(spark: SparkSession, path: str) -> str:
    """Return the export schema with the column name casing used at `path`. Raises if a required column is missing."""
    source_names = _resolve_column_names(spark.read.parquet(path).columns)
    return ", ".join(
        f"{source_names.get(column.name, column.name)} {column.type}"
        for column in EXPORT_COLUMNS
    )


def conform(export: DataFrame) -> DataFrame:
    """Conform an export DataFrame, such as a catalog table, to the billing lines schema. Extra columns are dropped."""
    source_names = _resolve_column_names(export.columns)
    source_types = {name.lower(): type_name for name, type_name in export.dtypes}

    def build_column_expr(column: ExportColumn) -> str:
        cast_expr = f"CAST({source_names.get(column.name, 'NULL')} AS {column.type})"
        is_tz_aware = (
            column.type == "TIMESTAMP_NTZ"
            and source_types.get(column.name) == "timestamp"
        )
        return f"convert_timezone('UTC', {cast_expr})" if is_tz_aware else cast_expr

    exprs = {column.short_name: build_column_expr(column) for column in EXPORT_COLUMNS}
    exprs |= {
        day_col: truncate_to_day(exprs[timestamp_col])
        for day_col, timestamp_col in DAY_COLUMNS.items()
    }
    return export.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))


def _resolve_column_names(names: Iterable[str]) -> dict[str, str]:
    source_names = {name.lower(): name for name in names}
    missing = [
        column.name
        for column in EXPORT_COLUMNS
        if column.required and column.name not in source_names
    ]
    if missing:
        raise ValueError(
            f"The billing export lacks required columns: {', '.join(missing)}"
        )
    return source_names
