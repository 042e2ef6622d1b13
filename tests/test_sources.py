"""Tests for reading billing exports, rosters and raw responses, and for CSV round trips."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pledgebook import Inputs, Locations
from pledgebook.plans import advice, audits, coverage, loading
from pledgebook.session import new_work_folder_path
from pledgebook.sinks.csv_files import read_csv, write_csv
from pledgebook.sinks.tables import StoredTable
from pledgebook.sources.billing import EXPORT_COLUMNS, read_lines
from pledgebook.sources.roster import LINES_SCHEMA, read_roster_csv, write_roster_csv
from tests.compare import collect_rows
from tests.rows import (
    to_arrow_table,
    covered_line,
    line,
    plan_recommendation,
    plan_detail,
    rates,
    response,
    roster,
    utilization,
)

REQUIRED_COLUMNS = [column.name for column in EXPORT_COLUMNS if column.required]


def test_normalizes_column_case_time_zone_and_missing_optional_columns(spark, tmp_path):
    export = to_arrow_table(
        "billing_lines", [line("2023-10-01", account_id="007")]
    ).select(REQUIRED_COLUMNS)
    fields = [
        (
            name.upper(),
            pa.timestamp("us", UTC) if "_date" in name else export[name].type,
        )
        for name in REQUIRED_COLUMNS
    ]
    export = (
        export.rename_columns([name for name, _ in fields])
        .cast(pa.schema(fields))
        .append_column("extra", [[1]])
    )
    pq.write_table(export, tmp_path / "export.parquet")

    lines_df = read_lines(spark, str(tmp_path))
    (row,) = lines_df.collect()
    assert (row.account_id, row.usage_start, row.start_day) == (
        "007",
        datetime(2023, 10, 1),
        date(2023, 10, 1),
    )
    assert (
        row.plan_arn is None and dict(lines_df.dtypes)["commitment_amount"] == "double"
    )
    assert "extra" not in lines_df.columns


def test_missing_required_column_raises_with_column_name(spark, tmp_path):
    pq.write_table(
        to_arrow_table("billing_lines", []).drop_columns("line_item_usage_type"),
        tmp_path / "export.parquet",
    )
    with pytest.raises(ValueError, match="line_item_usage_type"):
        read_lines(spark, str(tmp_path))


def test_reads_billing_from_catalog_table_and_roster_from_csv(spark, data, tmp_path):
    input_dir = data(
        covered_line("2023-12-01T23:00", list_cost=3),
        line(list_cost=1),
        line(account_id="B"),
    )
    export_df = spark.read.parquet(f"{input_dir}/billing_lines.parquet")
    utc_end_expr = (
        "timestamp(concat(line_item_usage_end_date, 'Z')) AS Line_Item_Usage_End_Date"
    )
    export_df.selectExpr(
        "* EXCEPT (line_item_usage_end_date)", utc_end_expr
    ).createOrReplaceTempView("billing_export")
    (tmp_path / "roster.csv").write_text("A,Sales\n")

    source = Locations(
        str(tmp_path),
        catalog_table="billing_export",
        roster_csv=str(tmp_path / "roster.csv"),
    )
    assert collect_rows(coverage.sp_coverage(spark, source))[0][2:] == ("A", 3, 1, 75)


def test_parses_manually_edited_roster_csv(spark, tmp_path):
    text = '\ufeff007,Old name\r\n\r\n,No id\r\nB\r\n C ," Two, ""quoted"" ",note\r\n#7,測試\r\n007,New name'
    (tmp_path / "roster.csv").write_bytes(text.encode())
    assert sorted(
        collect_rows(read_roster_csv(spark, str(tmp_path / "roster.csv"))),
        key=lambda row: row[2],
    ) == [
        ("007", "New name", 1),
        ("B", "", 2),
        (" C ", ' Two, "quoted" ', 3),
        ("#7", "測試", 4),
    ]


def test_preserves_roster_order_across_part_files(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines = [(i, str(i * 37 % 101), f"name\n{i}") for i in range(300)]
    write_roster_csv(
        spark.createDataFrame(lines[::-1], LINES_SCHEMA), f"{tmp_path}/roster"
    )
    names_by_account = {account: name for _, account, name in lines}

    assert len(list(tmp_path.glob("roster/part-*"))) > 1
    expected = [
        (*account, pos) for pos, account in enumerate(names_by_account.items(), start=1)
    ]
    assert sorted(collect_rows(read_roster_csv(spark, f"{tmp_path}/roster"))) == sorted(
        expected
    )


def test_preserves_line_breaks_in_first_roster_name(spark, data):
    lines = [
        {"account_id": "A", "account_name": "one\r\ntwo\rthree"},
        {"account_id": " ", "account_name": None},
    ]
    roster_df = loading.read_roster(spark, data(account_roster=lines))
    assert collect_rows(roster_df) == [("A", "one\r\ntwo\rthree", 1), (" ", "", 2)]


EDGE_CASE_TEXT = st.none() | st.text('a ,"\\\n\r\t#\x00é🚀\ufeff', max_size=6)


@settings(max_examples=20, deadline=None, derandomize=True)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=30, max_size=60))
@example([])
@example(
    [("", None), (None, ""), ("\\N", "null"), ('""', "\r\n"), ("007", "long " * 20_000)]
)
def test_csv_round_trip(spark, texts):
    timestamp = datetime(2023, 10, 1, 0, 30, 0, 123456)
    rows = [
        (first, number, timestamp if first else None, number / 7, last)
        for number, (first, last) in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows,
        "first STRING, number BIGINT, time TIMESTAMP_NTZ, cost DOUBLE, last STRING",
    )
    path = new_work_folder_path(spark, "csv")
    write_csv(df, path)
    assert (
        sorted(collect_rows(read_csv(spark, path, df.schema)), key=lambda row: row[1])
        == rows
    )


def test_response_must_be_single_complete_json_object(spark, data, tmp_path):
    valid_json = plan_recommendation(plan_detail("A", "1"), plan_detail("B", "2"))[
        "response_json"
    ]
    # Invalid payloads are intentional test inputs.
    payloads_by_status = {
        "ok": [valid_json, f"\n {valid_json} \n"],
        "missing": [None],
        "empty": [
            "{}",
            '{"Error": null}',
            valid_json.lower(),
            '{"SavingsPlansPurchaseRecommendation": 5}',
        ],
        "error": ['{"Error": {"Code": "Throttled"}}'],
        "malformed": [
            "",
            "null",
            "5",
            f"[{valid_json}]",
            valid_json + "}",
            valid_json + valid_json,
            f"{valid_json},{valid_json}",
            "{'a': 1}",
        ]
        + [valid_json[:length] for length in range(1, len(valid_json))],
    }
    responses = [
        response(payload, plan_type="COMPUTE_SP")
        for group in payloads_by_status.values()
        for payload in group
    ]
    source = data(sp_recommendation_responses=responses)

    assert [
        row.account_id
        for row in advice.read_sp_recommendations(spark, source).collect()
    ] == ["A", "B"] * 2
    counts_df = audits.response_audit(spark, source, str(tmp_path)).select(
        "status", "response_count"
    )
    assert dict(collect_rows(counts_df)) == {
        status: len(group) for status, group in payloads_by_status.items()
    }
    quarantined = StoredTable(spark, f"{tmp_path}/failed_responses").read().collect()
    assert sorted(row.response_json for row in quarantined) == sorted(
        payloads_by_status["error"] + payloads_by_status["malformed"]
    )
    assert {row.request for row in quarantined} == {
        '{"payer_account_id":"P","plan_type":"COMPUTE_SP","page_no":1}'
    }


def test_reads_responses_from_partitioned_json_files(spark, data, tmp_path):
    for i, (fetched_at, total) in enumerate(
        [("2024-01-31", "24"), ("2024-01-31", "48"), ("2024-02-07", "72")], 9
    ):
        partition_path = f"fetched_at={fetched_at}/account_id=007/start_date=2024-01-01/end_date=2024-01-02"
        file = tmp_path / "sp_utilization_responses" / partition_path / f"{i}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(utilization("007", total)["response_json"].replace(" ", "\n"))
    source = Locations(data(account_roster=roster("007")), responses_dir=str(tmp_path))
    assert collect_rows(advice.hourly_commitment(spark, source)) == [("007", 2)]


def test_duplicate_discount_rates_keep_last_value(spark, data):
    source = data(discount_rates=[*rates(COMPUTE_SP="0.2"), *rates(COMPUTE_SP="0.3")])
    assert [offer.discount for offer in Inputs(spark, source).offers] == [
        Decimal("0.3")
    ]
