"""Jobs that build the commitment report's eight sheets individually or publish them together."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pledgebook.dates import DateRange, month_start
from pledgebook.functions.line_rules import (
    CACHE_SERVICE,
    DATABASE_SERVICE,
    PLAN,
    RESERVABLE_SERVICES,
    RESERVATION,
)
from pledgebook.operators import recommendations, sheets
from pledgebook.operators.inventory import get_active_commitments
from pledgebook.operators.plan_coverage import compute_account_coverage
from pledgebook.operators.reservation_coverage import compute_region_coverage
from pledgebook.operators.utilization import compute_billed_commitments
from pledgebook.plans.advice import (
    load_reported_commitments,
    load_plan_advice,
    load_reservation_advice,
)
from pledgebook.plans.defaults import WINDOW
from pledgebook.session import cut_lineage, new_work_folder_path, run_concurrently
from pledgebook.sinks.report import Report
from pledgebook.sources.inputs import Inputs, Source
from pledgebook.sources.offers import (
    COMPUTE_PLAN,
    INSTANCE_PLAN,
    RESERVED,
    STANDARD_TERMS,
    Terms,
)


class _AdviceInputs(NamedTuple):
    """Inputs to the first four sheets besides coverage and the roster, either provider-supplied or computed."""

    day_totals: DataFrame
    compute_plans: DataFrame
    instance_plans: DataFrame
    reservations: DataFrame


def publish_commitment_report(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish all eight sheets as one dated report from saved provider recommendations, and return the manifest."""
    inputs, as_of = Inputs(spark, source), window.end
    cache_advice, database_advice = (
        load_reservation_advice(inputs, service, as_of)
        for service in RESERVABLE_SERVICES
    )
    advice = _AdviceInputs(
        day_totals=load_reported_commitments(inputs, as_of),
        compute_plans=load_plan_advice(inputs, COMPUTE_PLAN, as_of),
        instance_plans=load_plan_advice(inputs, INSTANCE_PLAN, as_of),
        reservations=cache_advice.unionByName(database_advice),
    )
    return _publish_report(inputs, advice, window, output_dir, file_format)


def publish_csv_report(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all eight sheets as spreadsheet-compatible CSV files, and return the manifest."""
    return publish_commitment_report(
        spark, source, window, output_dir, file_format="csv"
    )


def publish_report_from_billing(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    output_dir: str | None = None,
    file_format: str = "parquet",
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Publish all eight sheets with commitments and recommendations computed from billing, and return the manifest."""
    inputs, as_of = Inputs(spark, source), window.end
    compute_plans = recommendations.recommend_compute_plans(
        inputs.lines, inputs.offer(COMPUTE_PLAN, terms), window
    )
    instance_plans = recommendations.recommend_instance_plans(
        inputs.lines, inputs.offer(INSTANCE_PLAN, terms), window
    )
    reservations = recommendations.recommend_reservations(
        inputs.lines, inputs.offer(RESERVED, terms), window
    )
    advice = _AdviceInputs(
        day_totals=compute_billed_commitments(inputs.lines, month_start(as_of)),
        compute_plans=sheets.to_advice(compute_plans, as_of, ["account_id"]),
        # The sheet keeps the last recommendation per family, so the region with the highest savings must sort last.
        instance_plans=sheets.to_advice(
            instance_plans, as_of, ["account_id", "estimated_savings", "region"]
        ),
        reservations=sheets.to_advice(
            reservations, as_of, ["account_id", "region", "instance_type", "engine"]
        ),
    )
    return _publish_report(inputs, advice, window, output_dir, file_format)


def _publish_report(
    inputs: Inputs,
    advice: _AdviceInputs,
    window: DateRange,
    output_dir: str | None,
    file_format: str,
) -> DataFrame:
    report = Report(
        inputs.spark,
        output_dir or new_work_folder_path(inputs.spark, "reports"),
        window,
        file_format,
    )
    # Checkpoint the expensive summaries concurrently so each is computed once. The sheets only join and sort them.
    summaries = (
        inputs.roster,
        compute_account_coverage(inputs.lines, inputs.roster, window),
        compute_region_coverage(inputs.lines, inputs.roster, window),
        get_active_commitments(
            inputs.lines, inputs.roster, window.end, options_apart=True
        ),
        *advice,
    )
    (
        roster,
        account_coverage,
        region_coverage,
        inventory,
        day_totals,
        compute_plans,
        instance_plans,
        reservations,
    ) = run_concurrently(
        inputs.spark, *(partial(cut_lineage, summary) for summary in summaries)
    )
    return report.publish(
        {
            "compute-sp-recommendation": sheets.build_compute_plan_sheet(
                roster, day_totals, account_coverage, compute_plans
            ),
            "ec2_sp_recommendation": sheets.build_instance_plan_sheet(
                roster, instance_plans
            ),
            "elasticache-ri-recommendation": sheets.build_cache_reservation_sheet(
                roster, reservations
            ),
            "rds-ri-recommendation": sheets.build_database_reservation_sheet(
                roster, reservations
            ),
            "ri-ec-coverage": sheets.build_coverage_sheet(
                roster, region_coverage, CACHE_SERVICE
            ),
            "ri-rds-coverage": sheets.build_coverage_sheet(
                roster, region_coverage, DATABASE_SERVICE
            ),
            "sp-purchased": sheets.build_purchased_sheet(inventory, PLAN),
            "ri-purchased": sheets.build_purchased_sheet(inventory, RESERVATION),
        }
    )


def report_compute_sp(
    spark: SparkSession, source: Source, window: DateRange = WINDOW
) -> DataFrame:
    """Build sheet 1: existing commitments, coverage and the recommended compute plan for each account."""
    inputs = Inputs(spark, source)
    return sheets.build_compute_plan_sheet(
        inputs.roster,
        load_reported_commitments(inputs, window.end),
        compute_account_coverage(inputs.lines, inputs.roster, window),
        load_plan_advice(inputs, COMPUTE_PLAN, window.end),
    )


def report_instance_sp(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    all_regions: bool = False,
) -> DataFrame:
    """Build sheet 2: the recommended instance plan for each account and instance family."""
    inputs = Inputs(spark, source)
    return sheets.build_instance_plan_sheet(
        inputs.roster, load_plan_advice(inputs, INSTANCE_PLAN, window.end), all_regions
    )


def report_cache_ri(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    all_groups: bool = False,
) -> DataFrame:
    """Build sheet 3: recommended cache node reservations for roster accounts."""
    inputs = Inputs(spark, source)
    advice = load_reservation_advice(inputs, CACHE_SERVICE, window.end, all_groups)
    return sheets.build_cache_reservation_sheet(inputs.roster, advice)


def report_database_ri(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    all_groups: bool = False,
) -> DataFrame:
    """Build sheet 4: recommended database instance reservations for roster accounts."""
    inputs = Inputs(spark, source)
    advice = load_reservation_advice(inputs, DATABASE_SERVICE, window.end, all_groups)
    return sheets.build_database_reservation_sheet(inputs.roster, advice)


def report_cache_coverage(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    all_regions: bool = False,
) -> DataFrame:
    """Build sheet 5: each roster account's cache reservation coverage in its top region by on-demand usage."""
    return _build_coverage_sheet(
        Inputs(spark, source), CACHE_SERVICE, window, all_regions
    )


def report_database_coverage(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    all_regions: bool = False,
) -> DataFrame:
    """Build sheet 6: each roster account's database reservation coverage in its top region by on-demand usage."""
    return _build_coverage_sheet(
        Inputs(spark, source), DATABASE_SERVICE, window, all_regions
    )


def _build_coverage_sheet(
    inputs: Inputs, service: str, window: DateRange, all_regions: bool
) -> DataFrame:
    coverage = compute_region_coverage(inputs.lines, inputs.roster, window, [service])
    return sheets.build_coverage_sheet(inputs.roster, coverage, service, all_regions)


def report_sp_purchased(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    latest_only: bool = False,
) -> DataFrame:
    """Build sheet 7: the active savings plans of roster accounts as of the report date."""
    return _build_purchased_sheet(Inputs(spark, source), PLAN, window, latest_only)


def report_ri_purchased(
    spark: SparkSession,
    source: Source,
    window: DateRange = WINDOW,
    latest_only: bool = False,
) -> DataFrame:
    """Build sheet 8: the active reservations of roster accounts as of the report date."""
    return _build_purchased_sheet(
        Inputs(spark, source), RESERVATION, window, latest_only
    )


def _build_purchased_sheet(
    inputs: Inputs, purchase_option: str, window: DateRange, latest_only: bool
) -> DataFrame:
    inventory = get_active_commitments(
        inputs.lines, inputs.roster, window.end, options_apart=True
    )
    return sheets.build_purchased_sheet(inventory, purchase_option, latest_only)
