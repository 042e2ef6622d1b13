"""Finance reporting jobs: amortized cost ledger, billing period close and commitment runoff schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgebook.dates import DateRange
from pledgebook.functions.amounts import cast_decimals_to_double
from pledgebook.operators import accounting
from pledgebook.plans.defaults import WINDOW
from pledgebook.session import cut_lineage, resolve_output_path
from pledgebook.sinks.tables import StoredTable
from pledgebook.sources.billing import to_lines, to_storage_format, open_billing_table
from pledgebook.sources.inputs import Inputs, Source


def amortized_cost_ledger(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write every current line item with all its columns, allocating used commitment fees to the usage they covered."""
    ledger = open_billing_table(
        spark, resolve_output_path(spark, output_dir, "amortized_ledger")
    )
    ledger.overwrite(
        to_storage_format(accounting.amortize_lines(Inputs(spark, source).lines))
    )
    return to_lines(ledger.read()).selectExpr(
        "line_id",
        "billing_period",
        "account_id",
        "commitment_arn",
        "coalesce(unblended_cost, 0) AS billed_cost",
        "amortized_cost",
    )


def billing_period_close(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    closing_day: int = 4,
) -> DataFrame:
    """Close each payer's billing periods using data delivered by the cutoff, and write late-arriving changes to a journal."""
    output_path = resolve_output_path(spark, output_dir, "period_close")
    journal_entries = cut_lineage(
        accounting.build_journal_entries(Inputs(spark, source).lines, closing_day)
    )
    StoredTable(spark, f"{output_path}/journal").overwrite(
        cast_decimals_to_double(journal_entries.filter("kind <> 'closed'"))
    )
    totals_table = StoredTable(spark, f"{output_path}/totals")
    totals_table.overwrite(accounting.compute_period_totals(journal_entries))
    return totals_table.read()


def commitment_runoff_schedule(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Project each payer's remaining commitment cost per month, split into future charges and prepaid amounts."""
    return accounting.project_commitment_runoff(Inputs(spark, source).lines, window.end)
