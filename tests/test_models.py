"""Test approximations and models against exact results and held-out usage."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest

from pledgebook import DateRange, Inputs
from pledgebook.models.clusters import refine_centroids
from pledgebook.models.forecast import forecast_spend
from pledgebook.models.survival import predict_survival, build_snapshots
from pledgebook.plans import usage
from pledgebook.plans.sql import load_query
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.rows import WINDOW_START, line

LINES = f"({load_query('lines')})"
DAYS = f"({load_query('daily_uncovered')})"


@pytest.fixture(params=["messy_dir", "large_sample_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def query_duckdb(source, query):
    return connect_duckdb(source).sql(query).fetchall()


def test_resource_counts_are_within_five_percent(spark, source):
    counts_sql = f"""
        SELECT service_code, billing_period, count(DISTINCT resource_id),
            count(DISTINCT resource_id) FILTER (line_type = 'Usage')
        FROM {LINES} WHERE is_usage AND resource_id <> '' AND service_code <> '' AND billing_period IS NOT NULL
        GROUP BY ROLLUP (service_code, billing_period)"""
    expected = {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2)
        for row in query_duckdb(source, counts_sql)
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(usage.approx_active_resources(spark, source))
    } == expected


def test_resource_counts_stay_accurate_at_high_cardinality(spark, data):
    lines = [
        line(resource_id=str(i), line_type="DiscountedUsage") for i in range(60_000)
    ]
    estimates = [
        row[2:]
        for row in collect_rows(usage.approx_active_resources(spark, data(*lines)))
    ]
    assert estimates == [pytest.approx((60_000, 0), rel=0.05)] * 3


def test_rate_percentile_rank_error_is_within_half_a_percent(spark, source):
    rates_sql = f"""
        SELECT service_code, region, list_sort(list(list_cost::DOUBLE / (epoch(usage_end - usage_start) / 3600)))
        FROM {LINES} WHERE is_uncovered AND starts_in_window AND list_cost > 0 AND usage_end > usage_start
        GROUP BY ALL"""
    expected = {row[:2]: row[2] for row in query_duckdb(source, rates_sql)}
    for service, region, count, *estimates in collect_rows(
        usage.approx_on_demand_rate_percentiles(spark, source)
    ):
        sorted_rates = expected.pop((service, region))
        assert count == len(sorted_rates) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            lower_bound = sorted_rates[
                max(math.floor((quantile - 0.005) * count), 1) - 1
            ]
            upper_bound = sorted_rates[
                min(math.ceil((quantile + 0.005) * count) + 1, count) - 1
            ]
            assert lower_bound * (1 - 1e-12) <= estimate <= upper_bound * (1 + 1e-12)
    assert not expected


def test_constant_spend_has_zero_slope_and_null_r_squared(spark, data):
    lines = (
        line(WINDOW_START + timedelta(day), list_cost=cost)
        for day in range(60)
        for cost in (0.1, 0.2)
    )
    assert collect_rows(usage.on_demand_trend(spark, data(*lines))) == [
        ("A", 0.3, 0, 0.3, None)
    ]


def test_anomaly_threshold_is_exclusive(spark, data):
    lines = []
    for account, last_day_cost in [("reaches", 250_000.6), ("exceeds", 250_000.6001)]:
        costs = [70_000, 130_000.2] * 14 + [last_day_cost]
        lines += [
            line(
                WINDOW_START + timedelta(n - 28), account_id=account, list_cost=costs[n]
            )
            for n in range(29)
        ]
    anomalies_df = usage.on_demand_anomalies(spark, data(*lines))
    assert collect_rows(anomalies_df) == [
        ("exceeds", date(2023, 12, 2), 250_000.6001, 100_000.1, 30_000.1)
    ]


def test_forecast_includes_exact_actuals_and_baseline(spark, source):
    daily_spend_sql = f"""
        SELECT account_id, usage_date, spend::DOUBLE,
            avg(spend::DOUBLE) FILTER (day BETWEEN -10 AND 45) OVER (PARTITION BY account_id) AS baseline
        FROM {DAYS} QUALIFY day >= 46 AND baseline > 0"""
    forecasts = collect_rows(usage.on_demand_forecast(spark, source))
    assert_same_rows(
        [row[:4] for row in forecasts], query_duckdb(source, daily_spend_sql)
    )
    assert all(0 <= row[4] < math.inf for row in forecasts)


def test_forecast_beats_mean_baseline_on_held_out_days(spark, large_sample_dir):
    error_exprs = (
        f"sum(abs({estimate}_spend - actual_spend))"
        for estimate in ("forecast", "baseline")
    )
    model_error, baseline_error = (
        usage.on_demand_forecast(spark, large_sample_dir)
        .selectExpr(*error_exprs)
        .first()
    )
    assert model_error <= 0.7 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark, data):
    days = [datetime(2024, 1, 17) - timedelta(n) for n in range(1, 57)]
    lines = [line(day, list_cost=10) for day in days if day.weekday() < 5] + [
        line(days[0], list_cost=500)
    ]
    for row in usage.on_demand_forecast(spark, data(*lines)).collect():
        assert row.forecast_spend == pytest.approx(
            10 if row.usage_date.weekday() < 5 else 0
        )


def test_forecast_does_not_leak_future_usage(spark, messy_dir):
    lines_df = Inputs(spark, messy_dir).lines
    horizon = DateRange.starting(date(2024, 1, 17), 14)
    with_future, without_future = (
        collect_rows(forecast_spend(input_df, horizon).drop("actual_spend"))
        for input_df in (lines_df, lines_df.filter("start_day < DATE'2024-01-17'"))
    )
    assert_same_rows(with_future, without_future)


def assert_converged(accounts, cluster_count):
    profiles_by_cluster = defaultdict(list)
    for row in accounts:
        profiles_by_cluster[row.cluster_id, tuple(row.centre)].append(row.profile)
    assert sorted(cluster_id for cluster_id, _ in profiles_by_cluster) == list(
        range(cluster_count)
    )
    for (_, centroid), profiles in profiles_by_cluster.items():
        assert math.dist(centroid, np.mean(profiles, axis=0)) <= 0.01
        for profile, (_, other_centroid) in product(profiles, profiles_by_cluster):
            assert (
                math.dist(profile, centroid)
                <= math.dist(profile, other_centroid) + 1e-9
            )


def test_clusters_converge_on_exact_profiles(spark, source):
    share_exprs = ", ".join(
        f"sum(spend) FILTER (isodow(usage_date) = {n}) / sum(spend)"
        for n in range(1, 8)
    )
    profiles_sql = f"SELECT account_id, {share_exprs} FROM {DAYS} WHERE day >= 4 GROUP BY ALL HAVING sum(spend) > 0"
    accounts = usage.account_usage_clusters(spark, source).collect()
    assert_same_rows(
        [(row.account_id, *row.profile) for row in accounts],
        query_duckdb(source, profiles_sql),
    )
    assert_converged(accounts, 4)


@pytest.mark.parametrize("shapes", [1, 3, 5])
def test_cluster_count_matches_distinct_profiles_up_to_four(spark, data, shapes):
    lines = [
        line(day, account_id=f"{shape}-{scale}", list_cost=share * scale)
        for shape in range(shapes)
        for scale in range(1, 200 if shape == 0 else 2)
        for day, share in [("2024-01-08", 0.1), ("2024-01-09", 0.2 + shape / 1000)]
    ]
    assert_converged(
        usage.account_usage_clusters(spark, data(*lines)).collect(), min(shapes, 4)
    )


def test_refine_centroids_reseeds_empty_clusters(spark):
    unit_vectors = np.eye(7)[:4].tolist()
    profiles_df = spark.createDataFrame(
        [(vector,) for vector in unit_vectors * 3], "profile ARRAY<DOUBLE>"
    )
    assert sorted(
        refine_centroids(profiles_df, [unit_vectors[0], unit_vectors[0], [9.0] * 7], 4)
    ) == sorted(unit_vectors)


def active_resources_sql(day):
    return f"""SELECT DISTINCT resource_id FROM {LINES} WHERE is_usage AND resource_id <> '' AND usage_amount > 0
        AND usage_start >= DATE '{day}' - 7 AND usage_start < DATE '{day}'"""


def test_survival_model_scores_every_active_resource(spark, source):
    predictions = collect_rows(usage.resource_survival_model(spark, source))
    labels_sql = f"SELECT resource_id, resource_id IN ({active_resources_sql('2024-01-31')}) FROM ({active_resources_sql('2024-01-01')})"
    assert_same_rows([row[:2] for row in predictions], query_duckdb(source, labels_sql))
    assert all(0 <= row[2] <= 1 for row in predictions)


def test_survival_model_beats_base_rate_on_held_out_resources(spark, large_sample_dir):
    base_rate_sql = f"SELECT avg((resource_id IN ({active_resources_sql('2023-12-31')}))::INT) FROM ({active_resources_sql('2023-12-01')})"
    ((base_rate,),) = query_duckdb(large_sample_dir, base_rate_sql)
    error_exprs = (
        f"avg(pow(int(survived) - {estimate}, 2))"
        for estimate in ("survival_probability", base_rate)
    )
    model_error, baseline_error = (
        usage.resource_survival_model(spark, large_sample_dir)
        .selectExpr(*error_exprs)
        .first()
    )
    assert model_error <= 0.8 * baseline_error


def test_survival_model_does_not_leak_future_usage(spark, data):
    rng, lines = Random(2), []
    for i in range(300):
        launched_at, is_spot = (
            datetime(2023, 10, 1) + timedelta(rng.randrange(92)),
            i % 2 == 0,
        )
        usage_type = "Spot" if is_spot else "Box"
        resource = {"resource_id": f"{usage_type}{i}", "usage_type": usage_type}
        lines += [
            line(launched_at + timedelta(day), **resource)
            for day in range(20 if is_spot else 130)
        ]
    lines = Inputs(spark, data(*lines)).lines
    with_future, without_future = (
        dict(
            collect_rows(predict_survival(input_df, date(2024, 1, 1)).drop("survived"))
        )
        for input_df in (lines, lines.filter("start_day < DATE'2024-01-01'"))
    )
    assert with_future == pytest.approx(without_future)
    assert all(
        (probability > 0.5) == resource.startswith("Box")
        for resource, probability in without_future.items()
    )


def test_survival_features_use_full_usage_history(spark, data):
    scoring_day = datetime(2024, 1, 1)
    lines = (
        line(scoring_day - timedelta(days), resource_id=str(age))
        for age in (56, 90, 400)
        for days in (age, 1)
    )
    snapshots = build_snapshots(
        Inputs(spark, data(*lines)).lines, [scoring_day.date()], 30
    ).collect()
    assert {row.resource_id: round(np.exp(row.features[0])) for row in snapshots} == {
        "56": 56,
        "90": 90,
        "400": 400,
    }


def test_survival_model_uses_smoothed_rate_for_single_class_training_data(spark, data):
    lines = (line(day, resource_id="r") for day in ("2023-11-30", "2023-12-30"))
    assert collect_rows(usage.resource_survival_model(spark, data(*lines))) == [
        ("r", False, 2 / 3)
    ]
