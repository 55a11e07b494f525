"""Predict churn: which recently active users will have no events in the next 30 days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import case_by_value, literal, aliased_columns
from tallyhouse.functions.times import micros_to_utc_date
from tallyhouse.operators.behavior import MILESTONES
from tallyhouse.operators.events import USER_ID_COLUMN, filter_known_users
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.settings import DateRange

# Length of both the recent-activity window before the cutoff and the churn window after it.
HORIZON_DAYS = 30

# Features are rounded to bound the number of distinct feature vectors, regardless of history length.
_FEATURES = {
    "idle": "round(log1p(days_idle), 1)",
    "known": "round(log1p(days_known), 1)",
    "active": "round(log1p(days_active), 1)",
    # Days since last activity, relative to the user's average gap between active days.
    "overdue": "round(log1p(days_idle * days_active / (days_known - days_idle + 1)), 1)",
    "activated": f"double(milestone = {len(MILESTONES)})",
}


def build_user_features(events: DataFrame, cutoff: date) -> DataFrame:
    """Build features from all events up to ``cutoff``, plus the churn label, for each recently active user."""
    date_range = DateRange(end=cutoff + timedelta(days=HORIZON_DAYS))
    milestone = case_by_value(
        "event_name",
        {name: literal(rank) for rank, name in enumerate(MILESTONES, 1)},
        "0",
    )
    return (
        filter_known_users(events)
        .filter(date_range.covers_micros("event_timestamp"))
        .select(
            "*",
            *aliased_columns(
                ago=f"datediff({literal(cutoff)}, {micros_to_utc_date('event_timestamp')})"
            ),
        )
        .groupBy(USER_ID_COLUMN)
        .agg(
            *aliased_columns(
                days_idle="min(IF(ago >= 0, ago, NULL))",
                days_known="max(ago)",
                days_active="size(collect_set(IF(ago >= 0, ago, NULL)))",
                milestone=f"max(IF(ago >= 0, {milestone}, 0))",
                churned="min(ago) >= 0",
            )
        )
        .filter(f"days_idle < {HORIZON_DAYS}")
        .select("*", *aliased_columns(**_FEATURES))
    )


def train_churn_model(events: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit and save a logistic regression model using only data up to ``cutoff``.

    Features are computed one horizon earlier, so all labels are known by ``cutoff``. Users with identical
    features and label become one weighted example, which bounds the training set size regardless of user
    count. Training on a single sorted partition makes the fit bit-for-bit reproducible.
    """
    user_features = build_user_features(events, cutoff - timedelta(days=HORIZON_DAYS))
    observed_df = user_features.groupBy(
        *_FEATURES, *aliased_columns(label="double(churned)")
    ).agg(*aliased_columns(weight="double(count(*))"))
    # A pseudo-count of 0.5 per class keeps the fit well-defined when the data has only one class or is empty.
    prior_df = create_literal_df(
        events.sparkSession,
        dict(observed_df.dtypes),
        [(*[0] * len(_FEATURES), y, 0.5) for y in (0, 1)],
    )
    train_df = (
        observed_df.union(prior_df)
        .repartition(1)
        .sortWithinPartitions(*observed_df.columns)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.005, tol=1e-4, family="binomial"
    )
    estimator.fit(_with_feature_vector(train_df)).save(model_path)


def score_churn(events: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Predict ``churn_probability`` for each recently active user with the saved model.

    ``churned`` means no event has been seen since ``cutoff``; it is only final once a full horizon has passed.
    """
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(build_user_features(events, cutoff))
    )
    churn_probability = vector_to_array("probability")[1].alias("churn_probability")
    return predictions.select(USER_ID_COLUMN, "days_idle", "churned", churn_probability)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    )
