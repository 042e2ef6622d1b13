"""Cluster accounts by the weekday profile of their uncovered compute spend. Flat profiles suit a commitment."""

from __future__ import annotations

import math
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from pledgebook.dates import DateRange
from pledgebook.functions.expressions import alias_expressions
from pledgebook.models.daily_spend import aggregate_uncovered_daily_spend
from pledgebook.session import cut_lineage, run_concurrently

WEEKDAYS = range(7)

# Maximum distance between a final centroid and the mean of its members.
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 200

# Dividing two values of this type in Spark gives a result with 14 decimal places.
_SHARE_DECIMAL_TYPE = "DECIMAL(24, 10)"

Centroid = list[float]


def build_weekday_profiles(lines: DataFrame, date_range: DateRange) -> DataFrame:
    """Return each account's `profile`: its share of spend per weekday, starting with Monday."""
    weekday = f"(day + {date_range.start.weekday()}) % 7"
    # Decimal division gives accounts with proportional spend exactly the same profile.
    weekday_sums = [
        f"CAST(sum(IF({weekday} = {i}, spend, 0)) AS {_SHARE_DECIMAL_TYPE})"
        for i in WEEKDAYS
    ]
    shares = (
        f"double({weekday_sum} / CAST(sum(spend) AS {_SHARE_DECIMAL_TYPE}))"
        for weekday_sum in weekday_sums
    )
    return (
        aggregate_uncovered_daily_spend(lines, date_range)
        .groupBy("account_id")
        .agg(*alias_expressions(profile=f"array({', '.join(shares)})"))
    )


def cluster_accounts(
    lines: DataFrame,
    as_of: date,
    weeks: int = 8,
    num_clusters: int = 4,
    num_runs: int = 3,
) -> DataFrame:
    """Return each account's profile, k-means `cluster_id` and centroid (`centre`). Cluster 0 is the flattest.

    A single run often converges to a poor local optimum, so the lowest-cost model of `num_runs` runs is kept.
    """
    profiles = cut_lineage(
        build_weekday_profiles(lines, DateRange.before(as_of, 7 * weeks))
    )
    if profiles.isEmpty():
        centroids = [[0.0 for _ in WEEKDAYS]]
    else:
        features_df = profiles.select(
            array_to_vector(profiles.profile).alias("features")
        )
        fit_tasks = (
            partial(
                KMeans(k=num_clusters, seed=seed, tol=CONVERGENCE_TOLERANCE / 2).fit,
                features_df,
            )
            for seed in range(num_runs)
        )
        best_model = min(
            run_concurrently(lines.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = refine_centroids(
            profiles,
            [centroid.tolist() for centroid in best_model.clusterCenters()],
            num_clusters,
        )
    return _assign_clusters(profiles, centroids).drop("distance")


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    squared_distances = ", ".join(
        " + ".join(f"pow(profile[{i}] - {centroid[i]!r}D, 2)" for i in WEEKDAYS)
        for centroid in centroids
    )
    centroid_literals = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in centroid)})"
        for centroid in centroids
    )
    return profiles.select(
        "*",
        *alias_expressions(
            distances=f"array({squared_distances})",
            distance="array_min(distances)",
            cluster_id="int(array_position(distances, distance) - 1)",
            centre=f"array({centroid_literals})[cluster_id]",
        ),
    ).drop("distances")


def refine_centroids(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Run k-means iterations from the given centroids until they converge.

    MLlib's fit may stop early or leave a cluster empty. One iteration is normally enough to confirm convergence.
    """
    mean_expr = f"array({', '.join(f'avg(profile[{i}])' for i in WEEKDAYS)})"
    agg_exprs = alias_expressions(
        mean=mean_expr,
        lowest="min(profile)",
        highest="max(profile)",
        scatter="sum(distance)",
    )
    for _ in range(MAX_ITERATIONS):
        centroids = sorted(
            centroids, key=lambda centroid: (math.hypot(*centroid), centroid)
        )
        cluster_stats = (
            _assign_clusters(profiles, centroids)
            .groupBy("cluster_id")
            .agg(*agg_exprs)
            .collect()
        )
        splittable = [
            cluster for cluster in cluster_stats if cluster.lowest != cluster.highest
        ]
        if len(cluster_stats) < num_clusters and splittable:
            to_split = max(splittable, key=lambda cluster: cluster.scatter)
            centroids = [
                to_split.lowest,
                to_split.highest,
                *(cluster.mean for cluster in cluster_stats if cluster is not to_split),
            ]
            continue
        max_shift = max(
            math.dist(cluster.mean, centroids[cluster.cluster_id])
            for cluster in cluster_stats
        )
        if max_shift <= CONVERGENCE_TOLERANCE and len(cluster_stats) == len(centroids):
            return centroids
        centroids = [cluster.mean for cluster in cluster_stats]
    raise RuntimeError(f"The clusters have not settled after {MAX_ITERATIONS} passes")
