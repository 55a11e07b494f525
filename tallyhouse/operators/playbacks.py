"""Video metrics computed from individual playbacks.

Playbacks are deduplicated by ``view_id``, which distributes a popular video evenly across partitions. Each
metric is then partially aggregated within each task before the shuffle by video.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import ratio, rounded_ratio
from tallyhouse.functions.sql import literal, aliased_columns, explode_rows
from tallyhouse.functions.times import to_utc_date
from tallyhouse.settings import DateRange

# Retention curve checkpoints and the condition a playback must meet to count toward each.
CHECKPOINTS = {
    "start": "seconds_watched >= 0",
    "30s": "seconds_watched >= 30",
    "60s": "seconds_watched >= 60",
    "end": "video_seconds > 0 AND seconds_watched >= video_seconds",
}
# Inclusive lower bound of each audience age band.
AGE_BANDS = (18, 25, 35, 45, 55, 65)
PERCENTILES = (50, 90, 99)

_HAS_WATCH_TIME = "seconds_watched >= 0"


def _once(playbacks: DataFrame, *columns: str) -> DataFrame:
    return playbacks.select("view_id", *columns).distinct()


def video_window_totals(playbacks: DataFrame, days: DateRange) -> DataFrame:
    """Aggregate each video's views, reactions, watch time and average percentage watched over ``days``."""
    columns = ("video_id", "seconds_watched", "video_seconds", "liked", "commented")
    valid_seconds = f"IF({_HAS_WATCH_TIME}, seconds_watched, NULL)"
    totals = aliased_columns(
        views="count(*)",
        likes="count_if(liked)",
        comments="count_if(commented)",
        watch_time_min=rounded_ratio(f"coalesce(sum({valid_seconds}), 0)", "60", 18, 1),
        avg_view_duration=f"avg({valid_seconds})",
        avg_view_pct=f"avg(IF(video_seconds > 0, 100D * {valid_seconds} / video_seconds, NULL))",
    )
    return (
        _once(playbacks.filter(days.covers_time("viewed_at")), *columns)
        .groupBy("video_id")
        .agg(*totals)
    )


def audience_retention(
    playbacks: DataFrame, checkpoints: Mapping[str, str] = CHECKPOINTS
) -> DataFrame:
    """Count each video's playbacks that reached each checkpoint, excluding those without a valid watch time."""
    count_exprs = {
        f"retained_{i}": f"count_if({condition})"
        for i, condition in enumerate(checkpoints.values())
    }
    rows = (
        {
            "checkpoint": literal(checkpoint),
            "views": "views",
            "retained": retained,
            "retained_pct": ratio(f"100 * {retained}", "views"),
        }
        for checkpoint, retained in zip(checkpoints, count_exprs)
    )
    valid_playbacks = _once(
        playbacks.filter(_HAS_WATCH_TIME),
        "video_id",
        "seconds_watched",
        "video_seconds",
    )
    return (
        valid_playbacks.groupBy("video_id")
        .agg(*aliased_columns(views="count(*)", **count_exprs))
        .select("video_id", explode_rows(rows))
    )


def audience_age_bands(
    playbacks: DataFrame, edges: Sequence[int] = AGE_BANDS
) -> DataFrame:
    """Return the playback count and share per age band, excluding viewers below the first band."""
    bands = {
        f"{low}-{high - 1}": f"BETWEEN {low} AND {high - 1}"
        for low, high in zip(edges, edges[1:])
    }
    bands[f"{edges[-1]}+"] = f">= {edges[-1]}"
    count_exprs = {
        f"views_{i}": f"count_if(viewer_age {condition})"
        for i, condition in enumerate(bands.values())
    }
    rows = (
        {
            "age_band": literal(band),
            "views": views,
            "share_pct": ratio(f"100 * {views}", "total"),
        }
        for band, views in zip(bands, count_exprs)
    )
    eligible_playbacks = _once(
        playbacks.filter(f"viewer_age >= {edges[0]}"), "viewer_age"
    )
    return eligible_playbacks.agg(
        *aliased_columns(total="count(*)", **count_exprs)
    ).select(explode_rows(rows))


def watch_time_quantiles(
    playbacks: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of seconds watched per video, with a relative rank error of at most ``1 / accuracy``."""
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    percentiles_expr = (
        f"percentile_approx(seconds_watched, array({fractions}), {accuracy})"
    )
    return (
        _once(playbacks.filter(_HAS_WATCH_TIME), "video_id", "seconds_watched")
        .groupBy("video_id")
        .agg(*aliased_columns(views="count(*)", found=percentiles_expr))
        .selectExpr(
            "video_id",
            "views",
            *(f"found[{i}] AS p{p}_seconds" for i, p in enumerate(percentiles)),
        )
    )


def daily_video_installs(playbacks: DataFrame) -> DataFrame:
    """Count the playbacks that led to an install, per UTC day."""
    installs = _once(playbacks.filter("led_to_install"), "viewed_at")
    return installs.groupBy(*aliased_columns(date=to_utc_date("viewed_at"))).agg(
        *aliased_columns(video_installs="count(*)")
    )
