"""Tests for the CLI and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pledgebook.cli import discover_jobs, main
from pledgebook.session import cut_lineage, new_work_folder_path, get_shared_folder
from tests.rows import WINDOW_START, covered_line, database_line, line, roster


def test_job_applies_options_and_writes_csv(spark, data, tmp_path):
    source = data(
        covered_line(list_cost=3),
        line(list_cost=1),
        line("2024-01-01", list_cost=9),
        account_roster=roster("A"),
    )
    window_args = ["--as-of", "2024-01-12", "--lookback-days", "7"]
    main(
        [
            "sp_coverage",
            "--data-dir",
            source,
            *window_args,
            "--to-csv",
            f"{tmp_path}/result",
        ]
    )
    (csv_path,) = tmp_path.glob("result/*.csv")
    assert csv_path.read_text().splitlines() == [
        "as_of,window_start,account_id,covered_spend,on_demand_spend,coverage_pct",
        "2024-01-12,2024-01-05,A,3,1,75",
    ]


def test_accounts_option_works_without_roster(spark, data, tmp_path):
    source = data(
        *(line(account_id=account, list_cost=1) for account in ("007", "7", "it's"))
    )
    options = [
        "--as-of",
        "2024-01-31",
        "--accounts",
        "it's",
        "007",
        "007",
        "--to-parquet",
        f"{tmp_path}/result",
    ]
    main(["sp_coverage", "--data-dir", source, *options])
    assert sorted(
        row.account_id for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ) == ["007", "it's"]


def test_services_option_filters_ri_recommendations(spark, data, tmp_path):
    steady_usage = database_line(WINDOW_START, 1440, list_cost=1440)
    source = data(
        steady_usage,
        steady_usage | {"product_code": "AmazonElastiCache", "cache_engine": "redis"},
    )
    options = [
        "--as-of",
        "2024-01-31",
        "--services",
        "RDS",
        "--to-parquet",
        f"{tmp_path}/result",
    ]
    main(["ri_recommendation", "--data-dir", source, *options])
    assert [
        row.service for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ] == ["RDS"]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_work_folders_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_count = len(list(Path(checkpoint_dir).glob("*/rdd-*")))
    cut_lineage(spark.range(3))
    assert len(list(Path(checkpoint_dir).glob("*/rdd-*"))) == initial_count + 1
    assert new_work_folder_path(spark, "test").startswith(checkpoint_dir)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
