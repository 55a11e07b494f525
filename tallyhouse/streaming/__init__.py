"""Structured Streaming jobs that keep ``live_*`` tables current as files land."""

from tallyhouse.streaming import ads, events, journey, store

STREAMS = {
    stream.spec.name: stream
    for stream in (
        events.event_counts,
        events.user_behavior,
        journey.user_journey,
        ads.daily_metrics,
        store.store_daily,
    )
}
