"""Tests for video reports and studio exports."""

from decimal import Decimal

from tallyhouse import Run
from tallyhouse.operators import video
from tallyhouse.plans import loads
from tallyhouse.warehouse.catalog import STUDIO_VIDEO_STATS, quarantine_of
from tests.builders import day, snippet, make_studio_file, make_video_report
from tests.support import rows

IMPRESSIONS_HEADER = "day videoThumbnailImpressions videoThumbnailImpressionsClickRate"
NEXT_WINDOW = {"until": "04-21", "fetched": "04-22 02:00"}


def test_impressions_join_on_report_window_of_latest_channel_row(land):
    reports = [
        make_video_report(
            "channel",
            "views day subscribersLost",
            "5 2025-04-19 2",
            "6 2025-04-20 n/a",
            "7 soon 0",
        ),
        make_video_report(
            "impressions",
            IMPRESSIONS_HEADER,
            "2025-04-19 100 0.01105",
            "2025-04-20 200 0.5",
        ),
        make_video_report("channel", "day views", "2025-04-20 8", **NEXT_WINDOW),
        make_video_report(
            "impressions", "videoThumbnailImpressions", "999", **NEXT_WINDOW
        ),
    ]
    daily_df = video.channel_with_impressions(
        land(video_reports=reports).read("video_reports")
    )
    assert rows(daily_df, "date", "views", "subscribers", "impressions", "ctr") == [
        (day("04-19"), 5, -2, 100, Decimal("1.11")),
        (day("04-20"), 8, 0, 0, 0),
    ]


def test_video_dropped_from_top_k_keeps_last_ranked_view_count(land):
    landing = land(
        video_reports=[
            make_video_report("top_videos", "video views", "a 1", "b 5", "c 5", "a 9"),
            make_video_report(
                "top_videos",
                "video views",
                "a 20",
                "undescribed 15",
                "b 10",
                **NEXT_WINDOW,
            ),
        ],
        video_snippets=[
            snippet("a", "old"),
            snippet("a", "new"),
            snippet("b", None),
            snippet("c", "tied out"),
        ],
    )
    catalog_df = video.video_catalog(
        landing.read("video_reports"), landing.read("video_snippets"), k=2
    )
    assert rows(catalog_df, "video_id", "views", "title") == [
        ("a", 20, "new"),
        ("b", 5, ""),
    ]


def test_snapshot_titles_use_latest_ranking_for_report_window(land):
    landing = land(
        video_reports=[
            make_video_report("video_window", "video views", "a 3", "b 2", "c 1"),
            make_video_report("top_videos", "video views", "a 3", "b 2"),
            make_video_report("top_videos", "video views", "a 3", "b 4"),
        ],
        video_snippets=[snippet(video_id, video_id.upper()) for video_id in "abc"],
    )
    input_dfs = landing.read("video_reports"), landing.read("video_snippets")
    snapshots_df = video.video_window_snapshot(*input_dfs, k=2, titled=1)
    assert rows(snapshots_df, "video_id", "date", "title") == [
        ("a", day("04-20"), ""),
        ("b", day("04-20"), "B"),
    ]


def test_table_exports_preserve_nulls_and_quarantine_overflows(land, warehouse):
    header = "Content,Views,Impressions click-through rate (%)\n"
    uploads = [
        make_studio_file(
            "Table data.csv", f"{header},12.9,1.005\nTotal,7,\na,1,1\nb,2,2\n"
        ),
        make_studio_file(
            "Table data.csv", f'{header}a,"1,234",\nb,3,10000\n', fetched="04-22 02:00"
        ),
    ]
    loads.studio_video_stats(land(studio_files=uploads), warehouse, Run())
    assert rows(
        warehouse[STUDIO_VIDEO_STATS].read(), "video_id", "views", "impressions_ctr_pct"
    ) == [
        ("Total", 7, None),
        ("_TOTAL_", 12, Decimal("1.01")),
        ("a", None, None),
        ("b", 2, 2),
    ]
    quarantined_rows = rows(
        warehouse[quarantine_of(STUDIO_VIDEO_STATS)].read(), "reason", "payload"
    )
    assert quarantined_rows == [("overflow", "b,3,10000")]
