"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import json
import os
import time
from datetime import date, datetime
from itertools import chain, count
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pledgebook import Inputs, Locations
from pledgebook.plans import loading, streams
from pledgebook.sinks.files import CommitLog
from pledgebook.sinks.tables import Load, StoredTable
from pledgebook.sources.billing import EXPORT_SCHEMA, to_lines
from pledgebook.streaming.arrivals import read_parquet_stream
from pledgebook.streaming.commitments import PlanLossAlertStream
from tests.compare import assert_matches_sql, collect_rows
from tests.rows import (
    REPORT_TIME,
    to_arrow_table,
    covered_line,
    database_line,
    line,
    plan_recommendation,
    plan_detail,
    plan_fee_line,
    response,
    roster,
)

STREAM_JOBS = [name for name in vars(streams) if name.startswith("stream_")]


@pytest.fixture
def deliver(spark, data, tmp_path):
    """Return a helper that writes billing lines to a new input file, runs a streaming job and returns its result."""
    source = data(account_roster=roster("A"))
    arrivals_dir = tmp_path / "arrivals"
    file_counter = count()
    arrivals_dir.mkdir()

    def write_and_run(job, *lines):
        pq.write_table(
            to_arrow_table("billing_lines", lines),
            arrivals_dir / f"{next(file_counter)}.parquet",
        )
        return job(
            spark, source, output_dir=str(tmp_path), arrivals_dir=str(arrivals_dir)
        )

    return write_and_run


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_processes_rows_exactly_once_when_restarted_after_every_commit(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    original_add = CommitLog.add

    def commit_then_fail(*args):
        original_add(*args)
        raise OSError("stopped for the test")

    monkeypatch.setattr(CommitLog, "add", commit_then_fail)
    for num_restarts in count():
        try:
            result_df = getattr(streams, name)(
                spark, messy_dir, output_dir=str(tmp_path)
            )
            break
        except (OSError, StreamingQueryException) as error:
            assert "stopped for the test" in str(error) and num_restarts < 10
    assert num_restarts >= 3
    assert_matches_sql(result_df, name, messy_dir)


@pytest.mark.parametrize(
    ("name", "table", "partition_by"),
    [
        ("stream_billing_ingest", "billing_lines", None),
        ("stream_plan_loss_alerts", "billing_lines", "bill_billing_period_start_date"),
        ("stream_latest_recommendations", "sp_recommendation_responses", "plan_type"),
    ],
)
def test_streams_multi_file_table_in_place(
    spark, messy_dir, tmp_path, name, table, partition_by
):
    df = spark.read.parquet(f"{messy_dir}/{table}.parquet")
    df.repartition(5).write.parquet(
        f"{tmp_path}/{table}.parquet", partitionBy=partition_by
    )
    assert_matches_sql(
        getattr(streams, name)(spark, str(tmp_path), f"{tmp_path}/out"), name, messy_dir
    )
    batches = files_by_batch(tmp_path / "out")
    assert len(batches) >= 3
    assert sorted(chain(*batches)) == sorted(
        tmp_path.glob(f"{table}.parquet/**/*.parquet")
    )


def files_by_batch(output_dir):
    logs = (
        log.read_text().splitlines()[1:]
        for log in output_dir.glob("*/checkpoints/history/sources/0/[0-9]*")
    )
    return [
        [Path(unquote(urlsplit(json.loads(entry)["path"]).path)) for entry in log]
        for log in logs
    ]


def test_streams_stored_table_in_place_and_fails_after_overwrite(
    spark, messy_dir, tmp_path
):
    for _ in range(2):
        loading.read_billing(spark, messy_dir, str(tmp_path))
    alerts_df = streams.stream_plan_loss_alerts(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(alerts_df, "stream_plan_loss_alerts", messy_dir)
    assert all(
        "billing_lines.parquet" in file.parts
        for file in chain(*files_by_batch(tmp_path / "out"))
    )

    loading.read_billing(spark, messy_dir, str(tmp_path))
    with pytest.raises(ValueError, match="were replaced"):
        streams.stream_plan_loss_alerts(spark, str(tmp_path), f"{tmp_path}/out")


def test_streams_catalog_table_and_raw_responses(spark, data, tmp_path):
    export_df = spark.read.parquet(
        f"{data(plan_fee_line(commitment_amount=2))}/billing_lines.parquet"
    )
    export_df.write.saveAsTable("streamed_bill")
    partition_dir = (
        tmp_path
        / "sp_recommendation_responses/fetched_at=2024-01-31/payer_account_id=P/plan_type=X/page_no=1"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "7.json").write_text(
        plan_recommendation(plan_detail("A", "3"))["response_json"]
    )
    source = Locations(
        str(tmp_path), catalog_table="streamed_bill", responses_dir=str(tmp_path)
    )
    assert [
        row.loss for row in streams.stream_plan_loss_alerts(spark, source).collect()
    ] == [2]
    latest_df = streams.stream_latest_recommendations(spark, source)
    assert collect_rows(latest_df) == [("X", "A", None, datetime(2024, 1, 31), 3, 1)]


def test_processes_each_file_once_as_initially_empty_directory_grows(spark, tmp_path):
    export_dir = tmp_path / "billing_lines.parquet"
    source = Locations(str(tmp_path), accounts=["A"])
    export_dir.mkdir()
    totals = []
    for i in range(5):
        monthly_rows = streams.stream_sp_coverage(
            spark, source, f"{tmp_path}/out"
        ).collect()
        totals.append(sum(row.on_demand_spend for row in monthly_rows))
        pq.write_table(
            to_arrow_table("billing_lines", [line(list_cost=10)]),
            export_dir / f"{i}.parquet",
        )
    assert totals == [0, 10, 20, 30, 40]


@pytest.mark.parametrize("files", [1, 2, 3])
@pytest.mark.parametrize("as_arrivals", [False, True])
def test_missing_required_column_raises_with_column_name(
    spark, tmp_path, files, as_arrivals
):
    export_dir = tmp_path / "billing_lines.parquet"
    export_dir.mkdir()
    for i in range(files):
        arrow_table = to_arrow_table("billing_lines", [line()]).drop_columns(
            "pricing_public_on_demand_cost"
        )
        pq.write_table(arrow_table, export_dir / f"{i}.parquet")
    with pytest.raises(ValueError, match="pricing_public_on_demand_cost"):
        streams.stream_plan_loss_alerts(
            spark, str(tmp_path), arrivals_dir=str(export_dir) if as_arrivals else None
        )


def test_micro_batch_reads_only_affected_bucket_regardless_of_batch_count(
    spark, data, tmp_path, monkeypatch
):
    job = PlanLossAlertStream(spark, str(tmp_path))
    plan_fees_df = Inputs(
        spark,
        data(
            *(
                plan_fee_line(plan_arn=f"plan{n}", commitment_amount=1)
                for n in range(200)
            )
        ),
    ).lines
    job.apply(plan_fees_df, Load("test"))
    original_read, row_counts = job.plan_days.read, []

    def counting_read(partitions=None):
        row_counts.append(original_read(partitions).count())
        return original_read(partitions)

    monkeypatch.setattr(job.plan_days, "read", counting_read)
    for batch_number in range(1, 7):
        job.apply(plan_fees_df.filter("plan_arn = 'plan0'"), Load("test", batch_number))
    assert len(set(row_counts)) == 1 and row_counts[0] < 80
    assert job.open_alerts().filter("plan_arn = 'plan0'").first().loss == 7


def test_commitment_register_keeps_latest_fee_row_regardless_of_arrival_order(deliver):
    latest_fee = plan_fee_line(
        "2024-01-12", account_id=None, plan_end_time="2024-01-31T00:00:00+09:00"
    )
    just_expired = {"plan_arn": "tied", "plan_end_time": "2024-01-30T23:59:59Z"}
    tied_fees = [
        plan_fee_line(line_id=name, account_id=name, **just_expired) for name in "ba"
    ]
    reservation = line(
        line_type="RIFee", plan_arn="", reservation_arn="r", reservation_end_time="soon"
    )
    deliver(
        streams.stream_commitment_register,
        latest_fee,
        tied_fees[0],
        reservation,
        plan_fee_line(None, plan_arn="undated"),
    )
    register_df = deliver(
        streams.stream_commitment_register,
        plan_fee_line("2024-01-02", delivered_at="2024-03-01"),
        tied_fees[1],
    )
    default_start = datetime(2024, 1, 10)
    assert sorted(collect_rows(register_df)) == [
        (
            "plan",
            "SavingsPlan",
            None,
            "P",
            *(datetime(2024, 1, day) for day in (2, 12, 31)),
            "active",
        ),
        ("r", "Reserved", "A", "P", default_start, default_start, None, "unknown"),
        (
            "tied",
            "SavingsPlan",
            "b",
            "P",
            default_start,
            default_start,
            datetime(2024, 1, 30, 23, 59, 59),
            "expired",
        ),
    ]


def test_recommendation_upsert_replaces_entire_row_and_keeps_unmatched_keys(
    spark, data
):
    responses = [
        plan_recommendation(
            plan_detail("A", "1"), plan_detail("A", "n/a", "2"), plan_detail("", "9")
        ),
        plan_recommendation(
            plan_detail("A", "7"),
            plan_detail("A", "5", family="q5"),
            fetched_at="2024-01-24",
        ),
        response('{"SavingsPlansPurchaseRecommendation": {', plan_type="COMPUTE_SP"),
    ]
    assert set(
        collect_rows(
            streams.stream_latest_recommendations(
                spark, data(sp_recommendation_responses=responses)
            )
        )
    ) == {
        ("COMPUTE_SP", "A", None, REPORT_TIME, None, 2),
        ("COMPUTE_SP", "A", "q5", datetime(2024, 1, 24), 5, 1),
    }


def test_ingest_deduplicates_across_batches_but_keeps_restatements(deliver):
    original = line(line_id="x", delivered_at="2024-01-13T01:00")
    deliver(streams.stream_billing_ingest, original, original)
    summary_df = deliver(
        streams.stream_billing_ingest,
        original,
        line(line_id="x", delivered_at="2024-01-13T01:00:01"),
    )
    assert collect_rows(summary_df.select("row_count", "late_count")) == [(2, 1)]


def test_reversal_offsets_usage_in_later_batch(deliver):
    assert collect_rows(
        deliver(streams.stream_sp_coverage, covered_line(list_cost=-4))
    ) == [("A", date(2024, 1, 1), 0, -4, 0)]
    assert collect_rows(
        deliver(streams.stream_sp_coverage, covered_line(list_cost=10))
    ) == [("A", date(2024, 1, 1), 6, 0, 100)]


def test_alert_clears_on_usage_and_reopens_on_reversal(deliver):
    def deliver_and_get_losses(*lines):
        return [
            row.loss
            for row in deliver(streams.stream_plan_loss_alerts, *lines).collect()
        ]

    assert deliver_and_get_losses(plan_fee_line(commitment_amount=0.3)) == [0.3]
    assert deliver_and_get_losses(covered_line(list_cost=0.295)) == []
    assert deliver_and_get_losses(covered_line(list_cost=-0.005)) == [0.01]


def test_late_rows_are_quarantined(spark, deliver, tmp_path):
    on_time_line = database_line(line_id="in time", delivered_at="2024-01-13T01:00")
    late_line = database_line(line_id="late", delivered_at="2024-01-13T01:01")
    windows_df = deliver(
        streams.stream_ri_coverage_sliding,
        on_time_line,
        late_line,
        late_line | {"account_id": "unlisted"},
    )
    assert sorted(
        collect_rows(windows_df.selectExpr("day(window_start)", "on_demand_hours"))
    ) == [(n, 1) for n in range(4, 11)]
    late_df = StoredTable(spark, f"{tmp_path}/reservation_coverage/late_rows").read()
    assert collect_rows(late_df.select("line_id", "account_id")) == [("late", "A")]


def test_running_query_processes_new_files_regardless_of_modification_time(
    spark, tmp_path
):
    arrivals_dir = tmp_path / "arrivals"
    arrivals_dir.mkdir()
    job = PlanLossAlertStream(spark, f"{tmp_path}/alerts")
    query = job.start(
        to_lines(read_parquet_stream(spark, str(arrivals_dir), EXPORT_SCHEMA)),
        every="100 milliseconds",
    )
    try:
        for file_number, modified_at in enumerate(
            [datetime(2024, 1, 31), datetime(2023, 1, 31)], start=1
        ):
            staged_file = tmp_path / f"{file_number}.parquet"
            pq.write_table(
                to_arrow_table("billing_lines", [plan_fee_line(commitment_amount=1)]),
                staged_file,
            )
            os.utime(staged_file, (modified_at.timestamp(), modified_at.timestamp()))
            (arrivals_dir / staged_file.name).hardlink_to(staged_file)
            deadline = time.monotonic() + 60
            while (
                sum(progress.numInputRows > 0 for progress in query.recentProgress)
                < file_number
            ):
                assert time.monotonic() < deadline
                query.processAllAvailable()
            assert [row.loss for row in job.open_alerts().collect()] == [file_number]
    finally:
        query.stop()


def test_new_files_add_to_backfilled_totals(spark, data, deliver, tmp_path):
    streams.stream_sp_coverage(
        spark,
        data(covered_line(list_cost=3), account_roster=roster("A")),
        str(tmp_path),
    )
    assert collect_rows(deliver(streams.stream_sp_coverage, line(list_cost=1))) == [
        ("A", date(2024, 1, 1), 3, 1, 75)
    ]
