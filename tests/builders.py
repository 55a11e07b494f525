"""Test data builders for input rows. Each builder provides defaults for the fields a test does not specify."""

from __future__ import annotations

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import SCHEMAS

_ids = itertools.count(1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def write_inputs(folder: Path, inputs: dict[str, list[dict]]) -> None:
    """Add one Parquet file per input to a landing folder."""
    for name, records in inputs.items():
        table = pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / f"{name}.parquet" / f"part-{next(_ids)}.parquet")


def day(text: str) -> date:
    """Parse a month and day such as ``"03-09"`` as a date in 2025."""
    return date.fromisoformat(f"2025-{text}")


def utc_timestamp(text: str) -> datetime:
    """Parse a string such as ``"03-09 14:30"`` as a UTC timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=UTC)


def naive_timestamp(text: str) -> datetime:
    """Return a timezone-naive :func:`utc_timestamp`, as it appears in query results."""
    return utc_timestamp(text).replace(tzinfo=None)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def make_event(
    user,
    name="app_open",
    at="04-20 10:00",
    kind="final",
    city="Elm",
    properties=(),
    **overrides,
):
    event_time = utc_timestamp(at) if isinstance(at, str) else at
    return {
        "user_pseudo_id": user,
        "event_date": f"{event_time:%Y%m%d}",
        "event_timestamp": to_epoch_micros(event_time),
        "event_name": name,
        "geo": {"city": city, "region": "North", "country": "Arden"},
        "user_properties": [
            {"key": key, "value": {"string_value": value}} for key, value in properties
        ],
        "shard_kind": kind,
        "shard_date": event_time.date(),
        "landed_at": event_time + timedelta(hours=1),
    } | overrides


def response(body, fetched="04-21 02:00", status=200, **overrides):
    """Build an API response row. The body is serialized as JSON unless it is a string or ``None``."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": next(_ids),
        "fetched_at": utc_timestamp(fetched),
        "http_status": status,
        "page_no": 1,
        "body": text,
    } | overrides


def make_ad_page(network, body, parent="p1", requested="04-20", **overrides):
    """Build an ad API response row. A list of records is wrapped in the network's response envelope."""
    if isinstance(body, list):
        envelopes = {
            "apple": {"data": {"reportingDataResponse": {"row": body}}},
            "google": {"results": body},
        }
        body = envelopes.get(network, {"data": body})
    return response(
        body,
        network=network,
        parent_id=parent,
        request_date=day(requested),
        **overrides,
    )


def keyword(text, impressions=0, taps=0, spend="0", cpt="0", installs=0):
    amounts = {"localSpend": {"amount": spend}, "avgCPT": {"amount": cpt}}
    counts = {"impressions": impressions, "taps": taps, "installs": installs}
    return {"metadata": {"keywordText": text}, "total": counts | amounts}


def segment(*lines, name="App Downloads", processed="04-21", instance=1, position=1):
    """Build an app store report segment, replacing each ``|`` in ``lines`` with a tab."""
    return {
        "segment_id": next(_ids),
        "report_name": name,
        "report_position": position,
        "processing_date": day(processed),
        "instance_no": instance,
        "body": "\n".join(lines).replace("|", "\t"),
    }


def make_store_segments(report_date, impressions, page_views, downloads):
    """Build the downloads and engagement segments for one date, processed the following day."""
    processed = f"{day(report_date) + timedelta(days=1):%m-%d}"
    return [
        segment("Date|Counts", f"{day(report_date)}|{downloads}", processed=processed),
        segment(
            "Impressions|Page Views",
            f"{impressions}|{page_views}",
            name="App Engagement",
            processed=processed,
        ),
    ]


def make_journey_record(
    user, fetched="04-20 02:00", flags=4, logs=0, meeps=0, **timing
):
    setup_steps = (
        "profile_about_you",
        "profile_symptoms",
        "profile_root_causes",
        "profile_medication",
    )
    return {
        "record_id": next(_ids),
        "user_id": user,
        "fetched_at": utc_timestamp(fetched),
        "timing": timing,
        "profile_setup": {
            name: index < flags for index, name in enumerate(setup_steps)
        },
        "health_determinants": {"hd_food": logs},
        "mdric": {"mdric_meeps": meeps},
    }


def make_video_report(
    kind, header, *cells, channel="c1", until="04-20", fetched="04-21 02:00"
):
    """Build a video report from a space-delimited header and rows."""
    return {
        "response_id": next(_ids),
        "channel_id": channel,
        "report_kind": kind,
        "window_start": day(until) - timedelta(days=29),
        "window_end": day(until),
        "fetched_at": utc_timestamp(fetched),
        "column_headers": [{"name": name} for name in header.split()],
        "report_rows": [row.split() for row in cells],
    }


def snippet(video, title, fetched="04-21 02:00"):
    return {
        "record_id": next(_ids),
        "video_id": video,
        "fetched_at": utc_timestamp(fetched),
        "snippet": {"title": title},
    }


def make_playback(video="v1", at="04-20 10:00", seconds=None, length=None, **overrides):
    durations = {"seconds_watched": seconds, "video_seconds": length}
    return (
        {"view_id": next(_ids), "video_id": video, "viewed_at": utc_timestamp(at)}
        | durations
        | overrides
    )


def make_studio_file(name, body, channel="c1", fetched="04-21 02:00"):
    metadata = {
        "file_id": next(_ids),
        "channel_id": channel,
        "fetched_at": utc_timestamp(fetched),
    }
    return metadata | {"file_name": name, "body": body}


def post(
    platform, post_id, created="2025-04-19T10:00:00+0000", run="04-20", **overrides
):
    metadata = {
        "record_id": next(_ids),
        "account_id": "a1",
        "run_date": day(run),
        "fetched_at": utc_timestamp(run),
    }
    return (
        metadata
        | {"platform": platform, "post_id": post_id, "created_time": created}
        | overrides
    )


def make_insight(kind, object_id, entries, run="04-20", **overrides):
    return response(
        {"data": entries},
        object_kind=kind,
        object_id=object_id,
        run_date=day(run),
        **overrides,
    )
