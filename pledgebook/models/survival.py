"""Predict which running resources will still be running in a month, and so are safe to commit to.

A resource is *alive* on a date if it had usage in the preceding week. A logistic regression is trained on the
resources that were alive one horizon earlier, whose labels are known by the scoring date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from pledgebook.functions import line_rules as rules
from pledgebook.functions.expressions import all_of, literal, alias_expressions
from pledgebook.functions.text import non_empty
from pledgebook.session import cut_lineage

ALIVE_DAYS = 7

# Number of days tracked in the daily activity bitmask. Age and usage type features use the full history.
RECENT_DAYS = 56

# Evaluated on a snapshot, where bit n of `active` is set if the resource ran n + 1 days before the snapshot date.
# Snapshots fall on different weekdays, so an idle day counts only if the resource ran on that weekday a week earlier.
_MISSED_DAYS = "bit_count(shiftright(active, 7) & (shiftleft(1L, idle_days) - 1))"
FEATURES = {
    "log_age": "ln(age_days)",
    "has_stopped": f"{_MISSED_DAYS} > 0",
    "missed_days": _MISSED_DAYS,
    "new_and_idle": "idle_days > 0 AND age_days < 7 + idle_days",
    "share_of_days_active": f"round(bit_count(active) / least(age_days, {RECENT_DAYS}), 1)",
    "is_committed": "is_committed",
    "is_spot": "is_spot",
}


def build_snapshots(
    lines: DataFrame, snapshot_dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Return the resources alive on each date, with `features` from prior usage and a `survived` label for the horizon."""
    before_horizon = (
        f"start_day < {literal(max(snapshot_dates) + timedelta(horizon_days))}"
    )
    has_usage = all_of(rules.IS_USAGE, non_empty("resource_id"), "usage_amount > 0")
    before_snapshot = "days_ago >= 1"
    return (
        lines.filter(all_of(before_horizon, has_usage))
        .select(
            "*",
            *alias_expressions(
                snapshot=f"explode(array({', '.join(map(literal, snapshot_dates))}))"
            ),
        )
        .select("*", *alias_expressions(days_ago="datediff(snapshot, start_day)"))
        .groupBy("snapshot", "resource_id")
        .agg(
            *alias_expressions(
                active=f"bit_or(IF(days_ago BETWEEN 1 AND {RECENT_DAYS}, shiftleft(1L, days_ago - 1), 0))",
                idle_days=f"min(IF({before_snapshot}, days_ago - 1, NULL))",
                age_days=f"max(IF({before_snapshot}, days_ago, NULL))",
                is_committed=f"bool_or({before_snapshot} AND {rules.IS_COVERED})",
                is_spot=f"bool_or(({before_snapshot} AND {rules.IS_SPOT}) IS TRUE)",
                survived=f"bool_or(days_ago + {horizon_days:d} BETWEEN 1 AND {ALIVE_DAYS})",
            )
        )
        .filter(f"idle_days < {ALIVE_DAYS}")
        .select(
            "snapshot",
            "resource_id",
            "survived",
            *alias_expressions(
                features=f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
            ),
        )
    )


def predict_survival(
    lines: DataFrame, scoring_date: date, horizon_days: int = 30
) -> DataFrame:
    """Predict the probability that each resource alive on `scoring_date` is alive `horizon_days` later.

    `survived` is the observed outcome on that later date. The prediction uses only usage before `scoring_date`.
    """
    training_date = scoring_date - timedelta(horizon_days + 1)
    snapshots = cut_lineage(
        build_snapshots(lines, [training_date, scoring_date], horizon_days)
    )
    probability_expr = _fit_survival_model(
        snapshots.filter(f"snapshot = {literal(training_date)}")
    )
    scoring_df = snapshots.filter(f"snapshot = {literal(scoring_date)}")
    return scoring_df.select(
        "resource_id",
        "survived",
        *alias_expressions(survival_probability=probability_expr),
    )


def _fit_survival_model(training_df: DataFrame) -> str:
    """Fit the model and return its predicted probability as a SQL expression over `features`."""
    # The features have low cardinality, so train on weighted distinct rows instead of one row per resource.
    weighted_df = cut_lineage(
        training_df.groupBy(
            "features", *alias_expressions(label="double(survived)")
        ).agg(*alias_expressions(weight="count(*)"))
    )
    survivor_count, resource_count = weighted_df.selectExpr(
        "coalesce(sum(label * weight), 0)", "coalesce(sum(weight), 0)"
    ).first()
    if survivor_count in (0, resource_count):
        return f"{(survivor_count + 1) / (resource_count + 2)!r}D"
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(weighted_df.features))
    )
    terms = (
        f"{coefficient!r}D * features[{index}]"
        for index, coefficient in enumerate(model.coefficients.toArray().tolist())
    )
    return f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"
