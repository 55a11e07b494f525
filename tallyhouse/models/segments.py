"""Segment users by their app feature usage with k-means.

Each user is initially assigned to their most used feature. This makes the result deterministic, keeps
segments comparable across runs, and can only improve on that baseline assignment. MLlib's ``KMeans``
does not accept initial centroids, so each iteration is implemented here as one aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import case_by_value, literal, aliased_columns, is_in
from tallyhouse.operators.events import USER_ID_COLUMN, filter_known_users
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.session import checkpoint_df, staged
from tallyhouse.warehouse.spec import TableSpec, required, field_types

FEATURES = (
    "peak_flow_card",
    "symptoms_card",
    "sleep_card",
    "treatment_sheet",
    "progress",
)
# K-means has converged once at most this fraction of users would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.005

SEGMENT_MEANS = TableSpec(
    "segment_means",
    key=("segment",),
    fields=(*required("int", "segment"), *required("double", *FEATURES)),
)

Centroids = Mapping[int, Sequence[float]]


def compute_feature_shares(events: DataFrame) -> DataFrame:
    """Return each user's ``feature_events`` count and each feature's share of those events."""
    share_exprs = {
        name: f"count_if(event_name = {literal(name)}) / count(*)" for name in FEATURES
    }
    feature_events = filter_known_users(events).filter(is_in("event_name", FEATURES))
    return feature_events.groupBy(USER_ID_COLUMN).agg(
        *aliased_columns(feature_events="count(*)", **share_exprs)
    )


def fit_segments(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each user's ``segment`` and squared ``distance`` to its mean, and a table of the segment means."""
    user_shares = checkpoint_df(compute_feature_shares(events))
    with staged(
        events.sparkSession,
        user_shares.groupBy(*FEATURES).agg(*aliased_columns(users="count(*)")),
    ) as weighted_points:
        centroids, means = _fit_kmeans(weighted_points)

    distances = {
        segment: _squared_distance(mean)
        for segment, mean in (means or centroids).items()
    }
    user_segments = user_shares.select(
        "*", *aliased_columns(segment=_nearest_centroid(centroids))
    ).select(
        USER_ID_COLUMN,
        "feature_events",
        "segment",
        *aliased_columns(distance=case_by_value("segment", distances)),
    )
    mean_rows = [(segment, *mean) for segment, mean in means.items()]
    return user_segments, create_literal_df(
        events.sparkSession, field_types(SEGMENT_MEANS.fields), mean_rows
    )


def _fit_kmeans(weighted_points: DataFrame) -> tuple[Centroids, Centroids]:
    """Run k-means and return the centroids used for assignment and the means of the resulting segments."""
    centroids = {
        segment: [float(name == feature) for name in FEATURES]
        for segment, feature in enumerate(FEATURES)
    }
    means, _ = _update_centroids(weighted_points, centroids, centroids)
    while means:
        next_means, reassigned_fraction = _update_centroids(
            weighted_points, centroids, means
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        centroids, means = means, next_means
    return centroids, means


def _update_centroids(
    weighted_points: DataFrame, prev_centroids: Centroids, centroids: Centroids
) -> tuple[Centroids, float]:
    """Assign users to ``centroids`` and return the segment means and the fraction of users reassigned."""
    agg_exprs = aliased_columns(
        **{name: f"sum({name} * users) / sum(users)" for name in FEATURES},
        size="sum(users)",
        moved="sum(IF(segment = before, 0, users))",
    )
    assignments = weighted_points.select(
        "*",
        *aliased_columns(
            segment=_nearest_centroid(centroids),
            before=_nearest_centroid(prev_centroids),
        ),
    )
    segment_stats = assignments.groupBy("segment").agg(*agg_exprs).collect()
    reassigned_fraction = sum(row.moved for row in segment_stats) / max(
        sum(row.size for row in segment_stats), 1
    )
    return {
        row.segment: [row[name] for name in FEATURES] for row in segment_stats
    }, reassigned_fraction


def _nearest_centroid(centroids: Centroids) -> str:
    """Build a SQL expression for the segment with the nearest centroid, breaking ties by lowest segment id.

    The point's squared norm is the same for every centroid and is omitted, which keeps ties exact.
    """

    def build_distance_expr(centroid: Sequence[float]) -> str:
        dot_product = " + ".join(
            f"{name} * {literal(share)}" for name, share in zip(FEATURES, centroid)
        )
        return f"{literal(sum(share**2 for share in centroid))} - 2 * ({dot_product})"

    candidates = ", ".join(
        f"struct({build_distance_expr(centroid)} AS far, {segment} AS segment)"
        for segment, centroid in centroids.items()
    )
    return f"array_min(array({candidates})).segment"


def _squared_distance(mean: Sequence[float]) -> str:
    return " + ".join(
        f"pow({name} - {literal(share)}, 2)" for name, share in zip(FEATURES, mean)
    )
