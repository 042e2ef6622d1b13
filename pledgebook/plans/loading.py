"""Jobs that ingest data, incrementally update stored tables, and export results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from pledgebook.functions.expressions import all_of, literal
from pledgebook.operators import billing_checks, spend
from pledgebook.operators.merges import CurrentLines, DailyCoverageTable
from pledgebook.plans.defaults import LOAD_CUTOFFS
from pledgebook.session import new_work_folder_path, resolve_output_path
from pledgebook.sinks.csv_files import LINE_END, read_csv, write_csv
from pledgebook.sources.billing import (
    to_lines,
    to_storage_format,
    open_billing_table,
    overwrite_periods,
)
from pledgebook.sources.inputs import Inputs, Source
from pledgebook.sources.roster import read_roster_csv, write_roster_csv


def read_billing(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the export into the billing table, overwriting only the periods it contains, and return control totals.

    The table has the same name as the input, so `output_dir` can be used as the data folder for any other job.
    """
    table = open_billing_table(
        spark, resolve_output_path(spark, output_dir, "billing_lines.parquet")
    )
    overwrite_periods(Inputs(spark, source).lines, table)
    return billing_checks.compute_control_totals(to_lines(table.read()))


def validate_billing_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write valid billing rows, quarantine those that would distort the report, and return the rejected rows."""
    folder = output_dir or new_work_folder_path(spark, "validated")
    valid_table = open_billing_table(spark, f"{folder}/billing_lines.parquet")
    quarantine_table = open_billing_table(spark, f"{folder}/rejected_lines")
    reason_expr = billing_checks.REJECTION_REASON
    flagged_lines = Inputs(spark, source).lines.selectExpr(
        "*", f"{reason_expr} IS NOT NULL AS is_rejected"
    )
    rejected_lines = to_lines(
        valid_table.overwrite_except(to_storage_format(flagged_lines), "is_rejected")
    )
    quarantine_table.overwrite(
        to_storage_format(rejected_lines.selectExpr("*", f"{reason_expr} AS reason"))
    )
    return to_lines(quarantine_table.read()).select(
        "line_id", "delivered_at", "account_id", "reason"
    )


def read_roster(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the roster lines as a headerless, hand-editable CSV and read it back with one row per account."""
    path = new_work_folder_path(spark, "roster", output_dir)
    write_roster_csv(Inputs(spark, source).roster_lines, path)
    return read_roster_csv(spark, path, LINE_END)


def result_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export cost by account, billing period and description to CSV, and return the rows read back."""
    path = new_work_folder_path(spark, "cost-by-description", output_dir)
    costs = spend.aggregate_cost_by_description(Inputs(spark, source).lines)
    write_csv(costs, path)
    return read_csv(spark, path, costs.schema)


def billing_delivery_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert deliveries in batches into a table that holds only the latest version of each billing line."""
    table = CurrentLines(
        spark, resolve_output_path(spark, output_dir, "billing_lines.parquet")
    )
    lines = Inputs(spark, source).lines
    for since, until in pairwise([None, *cutoffs, None]):
        table.merge(_filter_by_delivery_day(lines, since, until))
    return table.read().selectExpr(
        "line_id",
        "first_delivered_at",
        "delivered_at",
        "billing_period",
        "account_id",
        "usage_amount",
        "unblended_cost",
        "list_cost",
    )


def sp_coverage_late_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    since: date = LOAD_CUTOFFS[-1],
) -> DataFrame:
    """Refresh the daily coverage table from the export and return the groups changed by late-arriving rows.

    The first run initializes the table from deliveries before `since`, then applies the remaining deliveries.
    """
    coverage = DailyCoverageTable(
        spark, resolve_output_path(spark, output_dir, "daily_coverage")
    )
    lines = Inputs(spark, source).lines
    if not coverage.table.exists():
        coverage.refresh(_filter_by_delivery_day(lines, None, since))
    coverage.refresh(lines)
    return coverage.changes()


def _filter_by_delivery_day(
    lines: DataFrame, since: date | None, until: date | None
) -> DataFrame:
    return lines.filter(
        all_of(
            f"delivery_day >= {literal(since)}" if since else "true",
            (
                f"delivery_day < {literal(until)} OR delivery_day IS NULL"
                if until
                else "true"
            ),
        )
    )
