"""Generate a small fuzzed dataset for every input, heavily weighted towards edge cases.

All data, including the corrupted text, is synthetic. Keys have low cardinality, so duplicates, ties and
restatements are common. Events are skewed: one device sends a third of them.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import timedelta

from tallyhouse.operators import short_video, social, store, studio
from tallyhouse.operators.behavior import EVENT_COUNTERS
from tests import builders
from tests.builders import day, utc_timestamp

EDGE_CASE_NUMBERS = [
    "",
    " ",
    "n/a",
    "1,234",
    "12d",
    "NaN",
    "--",
    "\u0663",
    " 7\t",
    "+4",
    "-2.9",
    "3.",
    ".5",
    "2.675",
]
EDGE_CASE_NUMBERS += [
    "1e3",
    "25E-1",
    "99999999.995",
    "1234567890123",
    "9223372036854775808",
    "1e30",
]
EDGE_CASE_DATES = [
    "",
    "2025-02-30",
    "2025-4-1",
    "20250401",
    " 2025-04-01",
    "2025-04-01T00:00",
    "0000-01-01",
    "soon",
]
NAMES = [
    "tea",
    "Tea",
    "tea ",
    "",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f33f",
    "\uff5e",
    'a "b", c',
    "it's\na\\b",
]
DAYS = ["01-31", "02-20", "03-01", "04-28", "04-29", "04-30"]
FETCH_TIMES = ["02-21 02:00", "03-15 02:00", "05-01 02:00", "05-01 02:00:01"]
TIMES = [
    None,
    "",
    "(never)",
    "2025",
    "10:30",
    "2025-02-30",
    "2025-02-30T10:00:00Z",
    "2025-01-05 (26d ago)",
]
TIMES += [
    "2025-01-05 or so",
    "2025-01-05T25:61:00Z",
    "\t2025-04-23T02:00:00Z ",
    "2025-04-23 02:00:00.0000019",
]
TIMES += [
    "2025-03-09T02:30",
    "2025-04-30T23:00-07:30 (1d ago)",
    "2025-02-14T08:00:59+23:00",
    "2026-01-01T00:00Z",
]


class FuzzInputGenerator(random.Random):
    """Random test data generator. Each input is generated by the method of the same name."""

    def mostly(self, default, *alternatives):
        return self.choice(alternatives) if self.random() < 0.2 else default

    def some(self, max_count, factory):
        return [factory() for _ in range(self.randint(0, max_count))]

    def with_copies(self, records):
        return records + self.sample(records, len(records) // 10)

    def number_text(self, edge_case_rate=0.1):
        return (
            self.choice(EDGE_CASE_NUMBERS)
            if self.random() < edge_case_rate
            else str(self.randint(0, 12))
        )

    def json_number(self):
        return self.mostly(
            self.randint(0, 40),
            None,
            1.005,
            2.9,
            True,
            [1],
            *[self.number_text(0.7)] * 6,
        )

    def json_object(self, **fields):
        """Return a random subset of the fields, or occasionally an empty or non-object value."""
        sampled_fields = {
            name: value for name, value in fields.items() if self.random() < 0.92
        }
        return (
            sampled_fields
            if self.random() < 0.93
            else self.choice([None, "", 7, [sampled_fields], {}])
        )

    def numbers(self, *names):
        return {name: self.json_number() for name in names}

    def response(self, payload, **context):
        text = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        body = self.mostly(
            text,
            None,
            "",
            text[:-1],
            f"{text} x",
            f"{text}]",
            f" {text}\n",
            "null",
            f"[{text}]",
        )
        return builders.response(
            body, self.choice(FETCH_TIMES), self.mostly(200, 200, 500), **context
        )

    def app_events(self):
        event_names = [
            *EVENT_COUNTERS.values(),
            "session_start",
            "app_open",
            "Login",
            "zoom",
            "",
        ]

        def generate_event():
            user_id = self.choice(
                ["busy", f"u{self.randint(0, 25)}", f"u{self.randint(0, 80)}"]
            )
            sent_at = utc_timestamp("05-02") - timedelta(
                days=int(self.expovariate(0.04)), minutes=20 * self.randint(0, 5)
            )
            properties = self.some(
                3, lambda: (self.mostly("plan", None, ""), self.choice([None, *NAMES]))
            )
            event = builders.make_event(
                self.mostly(user_id, user_id, None, "", "QA-DEVICE-01"),
                self.choice(event_names),
                sent_at,
                self.choice(["final", "intraday"]),
                properties=properties,
                shard_date=sent_at.date() + timedelta(days=self.mostly(0, -1, 3, 40)),
                landed_at=utc_timestamp(
                    f"{sent_at:%m-%d} 02:00".replace("02-29", "02-28")
                )
                + timedelta(
                    days=self.mostly(1, 29, 30, 31), seconds=self.choice([-1, 0])
                ),
            )
            geo = {
                "city": self.mostly(self.choice(NAMES), None, "Rackfield", "rackfield"),
                "region": self.choice([None, "North"]),
                "country": self.mostly("Arden", None, "Testmark", ""),
            }
            return event | {
                "event_date": self.mostly(
                    event["event_date"], "20250230", "2025-04-01", "202504011", ""
                ),
                "geo": self.mostly(geo, geo, None),
                "user_properties": self.mostly(
                    event["user_properties"], None, [None], [{"key": "plan"}]
                ),
            }

        return self.with_copies([generate_event() for _ in range(3000)])

    def journey_records(self):
        def generate_log_counts(*keys):
            return {
                key: self.mostly(self.randint(0, 4), None)
                for key in keys
                if self.random() < 0.7
            }

        def generate_record():
            timestamps = {
                name: self.choice(TIMES)
                for name in ("signed_up", "first_log", "last_log", "last_meep")
            }
            record = builders.make_journey_record(
                self.mostly(f"u{self.randint(0, 60)}", None, "", "U1", "busy", "busy"),
                self.choice(FETCH_TIMES),
                flags=self.mostly(4, 0, 1, 3),
                meeps=self.choice([None, 0, 2]),
                **timestamps,
            )
            nested_fields = {
                "timing": record["timing"],
                "profile_setup": record["profile_setup"],
                "treatments": {"inhalers": self.choice([None, 1, 2])},
                "health_determinants": generate_log_counts(
                    "hd_food", "hd_sleep", "hd_other", "hi_vitals"
                ),
                "health_indicators": generate_log_counts(
                    "hi_vitals", "hi_surveys", "HI_VITALS"
                ),
                "session": {
                    "last_login_at": self.choice(TIMES),
                    "has_session": self.choice([None, True, False]),
                    "city": self.choice([None, *NAMES]),
                    "app_version": self.choice([None, "1", "2"]),
                },
            }
            return record | {
                name: self.mostly(value, value, None)
                for name, value in nested_fields.items()
            }

        return self.with_copies([generate_record() for _ in range(300)])

    def store_segments(self):
        def generate_cell(column):
            match column:
                case "report_date":
                    return self.mostly(f"2025-{self.choice(DAYS)}", *EDGE_CASE_DATES)
                case "download_type":
                    return self.choice(
                        [
                            *store.FIRST_TIME_TYPES,
                            "Redownload",
                            "first-time download",
                            " 1 ",
                            "",
                        ]
                    )
                case "app_id":
                    return self.mostly("70042", "", " 70042", "070042", '"70042"')
            return self.number_text(0.06)

        def generate_segment():
            columns = self.some(12, lambda: self.choice(list(store.HEADER_ALIASES)))
            columns += self.mostly(["report_date"], [])
            self.shuffle(columns)
            header = [
                self.mostly("{}", " {} ").format(self.choice(store.HEADER_ALIASES[c]))
                for c in columns
            ]
            lines = [
                header,
                *self.some(
                    5,
                    lambda: [*map(generate_cell, columns), "extra"][
                        : self.randint(0, 30)
                    ],
                ),
            ]
            lines.insert(self.randint(0, len(lines)), self.choice([[], [" ", ""]]))
            report_name = self.choice(
                [
                    "App Downloads",
                    "APP DOWNLOADS 2",
                    "app engagement",
                    "App Store Discovery",
                ]
            )
            segment = builders.segment(
                name=self.mostly(
                    report_name, "App Crashes", "App Downloads and App Engagement"
                ),
                processed=f"04-{self.randint(10, 25)}",
                instance=self.mostly(1, 2),
                position=self.randint(1, 3),
            )
            body = self.choice(["\n", "\r\n"]).join(
                map("\t".join, lines)
            ) + self.choice(["", "\n"])
            return segment | {"body": self.mostly(body, body, None, "")}

        return [generate_segment() for _ in range(250)]

    def ad_parents(self):
        id_pairs = [("p1", None), ("p1", "p4"), ("p2", ""), ("", "p3"), (None, None)]
        return [
            {"network": n, "id": i, "account_id": a}
            for n in ("apple", "reddit")
            for i, a in id_pairs
        ]

    def ad_pages(self):
        def generate_amount():
            return self.json_object(amount=self.json_number())

        def generate_record(network, date):
            name = self.choice([*NAMES, 12])
            report_date = self.mostly(date, "2025-04-01", *EDGE_CASE_DATES)
            if network == "apple":
                metrics = self.numbers("impressions", "taps", "installs")
                total = self.json_object(
                    **metrics, localSpend=generate_amount(), avgCPT=generate_amount()
                )
                return self.json_object(
                    metadata=self.json_object(keywordText=name), total=total
                )
            if network == "google":
                cost = self.mostly(
                    self.randint(0, 999) * 5000,
                    -5000,
                    "4999.9",
                    10**14,
                    self.json_number(),
                )
                return self.json_object(
                    campaign=self.json_object(
                        name=name, status=self.mostly("ENABLED", "PAUSED", "enabled")
                    ),
                    segments=self.json_object(date=report_date),
                    metrics=self.json_object(
                        **self.numbers("impressions", "conversions"), cost_micros=cost
                    ),
                )
            metrics = self.numbers("impressions", "spend", "cpm", "ecpc")
            flat_record = {"date_start": report_date, "campaign_name": name, **metrics}
            if network == "reddit":
                flat_record |= {
                    "date": self.choice(["", date]),
                    "campaign_id": self.choice([1, "1", 10**20, None]),
                }
                nested_record = {
                    "attributes": self.json_object(**flat_record),
                    "date": date,
                    "clicks": 5,
                }
                return self.json_object(**self.choice([flat_record, nested_record]))
            return self.json_object(**flat_record)

        def generate_page():
            network = self.choice(["apple", "google", "meta", "reddit"])
            date = day(self.choice(DAYS))
            records = self.mostly(
                self.some(6, lambda: generate_record(network, str(date))),
                [],
                None,
                {"0": {}},
                "[]",
            )
            payload = {"results" if network == "google" else "data": records}
            if network == "apple":
                payload = {
                    "data": self.json_object(reportingDataResponse={"row": records})
                }
            context = {
                "parent_id": self.choice(["p1", "p1", "p2", "p3", "p4", ""]),
                "request_date": date,
            }
            return self.response(
                payload, network=self.mostly(network, network, "Meta"), **context
            )

        return [generate_page() for _ in range(700)]

    def video_reports(self):
        headers = {
            "channel": "day views estimatedMinutesWatched subscribersGained subscribersLost",
            "impressions": "day videoThumbnailImpressions videoThumbnailImpressionsClickRate",
            "top_videos": "video views",
            "video_window": "video views estimatedMinutesWatched averageViewDuration averageViewPercentage likes",
        }

        def generate_cell(column):
            if column == "day":
                return self.mostly(f"2025-{self.choice(DAYS)}", None, *EDGE_CASE_DATES)
            return (
                self.mostly(f"v{self.randint(0, 150)}", None, "")
                if column == "video"
                else self.number_text(0.3)
            )

        def generate_report():
            kind = self.choice(list(headers))
            columns = [
                name
                for name in [*headers[kind].split(), self.mostly(None, "views")]
                if self.random() < 0.9
            ]
            self.shuffle(columns)
            report_rows = self.some(
                120 if "video" in columns else 6,
                lambda: self.mostly(
                    [*map(generate_cell, columns), "extra"],
                    None,
                    [generate_cell(name) for name in columns[:2]],
                ),
            )
            report = builders.make_video_report(
                kind,
                "",
                channel=self.choice("ab"),
                until=self.choice(DAYS[:3]),
                fetched=self.choice(FETCH_TIMES),
            )
            header = [name and {"name": name} for name in columns]
            return report | {
                "column_headers": self.mostly(header, header, None),
                "report_rows": report_rows or None,
            }

        return [generate_report() for _ in range(120)]

    def video_snippets(self):
        publish_times = [
            "2025-03-09T23:30:00Z",
            "2025-03-09T00:00:00Z",
            "2025-03-09T24:00:00Z",
            *TIMES,
        ]

        def generate_snippet():
            details = {
                "title": self.choice([None, *NAMES]),
                "published_at": self.choice(publish_times[:12]),
            }
            record = builders.snippet(
                f"v{self.randint(0, 150)}", "", self.choice(FETCH_TIMES)
            )
            return record | {"snippet": self.mostly(details, None)}

        return self.with_copies([generate_snippet() for _ in range(250)])

    def video_playbacks(self):
        def generate_playback(view_id):
            flags = {
                name: self.choice([None, True, False])
                for name in ("liked", "commented", "led_to_install")
            }
            return flags | {
                "view_id": view_id,
                "video_id": self.choice(["popular", f"v{self.randint(0, 60)}"]),
                "viewed_at": utc_timestamp(self.choice([*DAYS, "04-01", "05-01"]))
                - timedelta(0, 0, self.randint(0, 1)),
                "seconds_watched": self.choice(
                    [None, -1, 0, 3, 29, 30, 60, 2**31 - 1, self.randint(0, 500)]
                ),
                "video_seconds": self.choice([None, -5, 0, 30, 200]),
                "viewer_age": self.choice([None, 0, 17, 18, 24, 25, 54, 65, 120]),
            }

        return self.with_copies([generate_playback(view_id) for view_id in range(600)])

    def studio_files(self):
        def generate_cell(column):
            match column:
                case "Date":
                    return self.mostly(
                        f"2025-0{self.randint(1, 9)}", "", " ", " 2025-01\n"
                    )
                case "Content":
                    return self.mostly(f"v{self.randint(0, 20)}", "", "Total", " v1 ")
                case "Video title" | "Video publish time":
                    return self.choice([*NAMES, '"', ",", "line\r\n\r\nbreak", '""x""'])
            return self.number_text(0.15)

        def generate_upload():
            name = self.choice(list(studio.HEADERS))
            header = [
                h
                for h in [*studio.HEADERS[name].values(), "Engaged views", "a,b"]
                if self.random() < 0.9
            ]
            self.shuffle(header)
            buffer = io.StringIO()
            csv_options = {
                "lineterminator": "\r\n",
                "quoting": self.mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
            }
            records = self.some(
                8,
                lambda: [*map(generate_cell, header), "extra"][
                    : self.mostly(99, 0, 1, 4)
                ],
            )
            csv.writer(buffer, **csv_options).writerows([header, *records])
            body = self.choice(["\ufeff", "", "\ufeff\n"]) + buffer.getvalue().replace(
                "\r", self.choice(["\r", ""])
            )
            body = self.mostly(body, "", body.removesuffix("\n").removesuffix("\r"))
            return builders.make_studio_file(
                name, body, self.choice("abcd"), self.choice(FETCH_TIMES)
            )

        return [generate_upload() for _ in range(90)]

    def social_posts(self):
        creation_times = [
            f"2025-{date}T23:30:00{offset}"
            for date in ("03-30", "03-31", "02-14", "02-20")
            for offset in _UTC_OFFSETS
        ]

        def generate_post():
            attachments = self.some(
                2, lambda: self.mostly({"type": self.choice(_ATTACHMENT_TYPES)}, None)
            )
            return builders.post(
                self.mostly(
                    self.choice(["facebook", "instagram"]), "instagram", "threads"
                ),
                self.mostly(f"p{self.randint(0, 12)}", "", f"q{self.randint(0, 999)}"),
                self.mostly(self.choice(creation_times), *TIMES),
                self.choice(["02-20", "04-29", "04-30"]),
                fetched_at=utc_timestamp(self.choice(FETCH_TIMES)),
                message=self.choice([None, "", "\U0001f33f" * 201, " hello "]),
                story=self.choice([None, "", "story"]),
                attachments=self.mostly({"data": attachments}, None, {}),
                media_type=self.choice([None, "", "IMAGE", "VIDEO", "Reels"]),
                like_count=self.choice([None, 3]),
                comments_count=self.choice([None, 2]),
            )

        return self.with_copies([generate_post() for _ in range(500)])

    def social_insights(self):
        metric_names = {
            "page": [*social.PAGE_METRICS.values()],
            "post": [
                *social.POST_METRICS.values(),
                *social.VIDEO_POST_METRICS.values(),
            ],
            "media": [*social.MEDIA_METRICS.values(), *social.REEL_METRICS.values()],
        }

        def generate_metric(kind):
            name = self.mostly(self.choice(metric_names[kind]), None, "Reach")
            reactions = (
                self.json_object(**self.numbers("like", "wow"))
                if "reactions" in str(name)
                else None
            )
            values = self.some(
                3, lambda: self.json_object(value=reactions or self.json_number())
            )
            top_level_value = (
                {"value": self.json_number()} if self.random() < 0.4 else {}
            )
            return self.json_object(
                name=name,
                values=self.mostly(values, values, None, 3),
                **top_level_value,
            )

        def generate_response():
            kind = self.choice(list(metric_names))
            payload = self.json_object(
                data=self.some(12, lambda: generate_metric(kind))
            )
            run_date = day(self.choice(["02-20", "04-29", "04-30"]))
            return self.response(
                payload,
                object_kind=kind,
                object_id=f"p{self.randint(0, 12)}",
                run_date=run_date,
            )

        return [generate_response() for _ in range(400)]

    def short_video_pages(self):
        counters = short_video.VIDEO_COUNTERS.values()

        def generate_video():
            return self.json_object(
                id=self.mostly(str(self.randint(0, 90)), "", 7, None),
                title=self.choice([None, "", " title "]),
                video_description=self.choice([None, "\U0001f33f" * 201]),
                create_time=self.mostly(
                    1_740_000_000 + self.randint(0, 30),
                    "1740000000",
                    "soon",
                    10**15,
                    -1,
                ),
                statistics=self.choice(
                    [None, self.json_object(**self.numbers(*counters))]
                ),
                **self.numbers(*counters),
            )

        def generate_page():
            user = self.json_object(
                **self.numbers(*short_video.ACCOUNT_COUNTERS.values())
            )
            return self.response(
                {
                    "data": self.json_object(
                        user=user, videos=self.some(12, generate_video)
                    )
                },
                account_id=self.mostly("a", "b", "c"),
                endpoint=self.choice(["profile", "videos"]),
                snapshot_date=day(self.choice(DAYS)),
            )

        return [generate_page() for _ in range(160)]


_UTC_OFFSETS = ("+0000", "-0730")
_ATTACHMENT_TYPES = (None, "video_inline", "photo", "Video", "photo_video", "share")
