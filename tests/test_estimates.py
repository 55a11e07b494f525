"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.operators import sketches
from tallyhouse.queries import events, events_sql, users, users_sql, video
from tests.builders import write_inputs
from tests.hostile import FuzzInputGenerator
from tests.support import connect_duckdb, rows


@pytest.fixture(scope="module", params=["sample", "hostile"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    input_dir = tmp_path_factory.mktemp("estimates")
    generator = FuzzInputGenerator(3)
    write_inputs(
        input_dir,
        {
            "app_events": generator.app_events(),
            "video_playbacks": generator.video_playbacks(),
        },
    )
    return str(input_dir)


def close_to(exact):
    return pytest.approx(exact, rel=0.03)


def test_event_users(spark, data_dir):
    exact = sorted(
        connect_duckdb(data_dir)
        .sql(events_sql.event_counts("shard_kind = 'final'"))
        .fetchall()
    )
    assert rows(events.approx_event_users(spark, data_dir)) == [
        (*row[:3], close_to(row[3])) for row in exact
    ]


def test_rolling_users(spark, data_dir):
    exact = sorted(
        connect_duckdb(data_dir).sql(users_sql.ROLLING_ACTIVE_USERS).fetchall()
    )
    estimated = rows(users.approx_rolling_active_users(spark, data_dir))
    assert estimated == [(date, *map(close_to, counts)) for date, *counts in exact]


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    events_df = spark.range(1_000_000).selectExpr(
        "string(id) AS user_pseudo_id", "id AS event_timestamp"
    )
    daily_sketches_df = sketches.daily_user_sketches(events_df)
    assert len(daily_sketches_df.first().sketch) < 17_000
    assert sketches.approx_rolling_users(
        daily_sketches_df
    ).first().users_30d == close_to(1_000_000)


def test_heavy_users(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT user_pseudo_id, count(*) AS sent, sum(sent) OVER () AS total FROM app_events
        WHERE shard_kind = 'final' AND user_pseudo_id IS NOT NULL GROUP BY 1 QUALIFY sent > 0.002 * total
    """)
    assert (
        rows(events.approx_heavy_users(spark, data_dir))
        == sorted(exact.fetchall())
        != []
    )


def test_detects_heavy_user_just_above_threshold(spark):
    events_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "IF(id % 490 = 0, 'heavy', string(id)) AS user_pseudo_id"
    )
    assert rows(sketches.heavy_users(events_df)) == [("heavy", 409, 200_000)]


def test_watch_time_quantiles(spark, data_dir):
    watch_times = connect_duckdb(data_dir).sql("""
        SELECT video_id, list(seconds_watched ORDER BY seconds_watched)
        FROM (SELECT DISTINCT * FROM video_playbacks) WHERE seconds_watched >= 0 GROUP BY 1 ORDER BY 1
    """)
    estimated = rows(video.approx_watch_time_quantiles(spark, data_dir))
    for (expected_id, values), (video_id, views, *quantiles) in zip(
        watch_times.fetchall(), estimated, strict=True
    ):
        assert (video_id, views) == (expected_id, len(values)) and quantiles == sorted(
            quantiles
        )
        for percentile, value in zip((50, 90, 99), quantiles):
            assert value in values
            assert bisect_right(values, value) >= (percentile - 1) * views // 100
            assert bisect_left(values, value) + 1 <= math.ceil(
                (percentile + 1) * views / 100
            )
