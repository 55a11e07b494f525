"""Run configuration. Jobs receive a :class:`Run` and never read the system clock or the environment."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, time, timedelta

from tallyhouse.functions.sql import literal

ONE_DAY = timedelta(days=1)
NIGHTLY_START = time(2, 0, tzinfo=UTC)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. A missing bound leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def trailing(cls, end: date, days: int) -> DateRange:
        """Return a range of ``days`` days ending on ``end``."""
        return cls(end - timedelta(days=days - 1), end)

    def covers(self, date_col: str) -> str:
        """Build a SQL predicate that checks whether ``date_col`` is in the range."""
        return _range_predicate(date_col, self.start, self.end and self.end + ONE_DAY)

    def covers_time(self, timestamp_col: str) -> str:
        """Build a SQL range predicate on ``timestamp_col`` using UTC day boundaries. Supports Parquet pushdown."""
        return _range_predicate(timestamp_col, *self._midnights())

    def covers_micros(self, micros_col: str) -> str:
        """Like :meth:`covers_time`, for a column of epoch microseconds."""
        return _range_predicate(
            micros_col,
            *(
                bound and int(bound.timestamp()) * 1_000_000
                for bound in self._midnights()
            ),
        )

    def _midnights(self) -> tuple[datetime | None, datetime | None]:
        return (
            self.start and datetime.combine(self.start, time(), UTC),
            self.end and datetime.combine(self.end + ONE_DAY, time(), UTC),
        )


ALL_DAYS = DateRange()


def _range_predicate(
    column: str, lower_inclusive: object, upper_exclusive: object
) -> str:
    bounds = ((">=", lower_inclusive), ("<", upper_exclusive))
    predicates = [
        f"{column} {operator} {literal(bound)}"
        for operator, bound in bounds
        if bound is not None
    ]
    return f"({' AND '.join(predicates) or 'true'})"


@dataclass(frozen=True)
class Exclusions:
    """Cities, countries and devices whose events are test traffic."""

    cities: tuple[str, ...] = ()
    countries: tuple[str, ...] = ()
    users: tuple[str, ...] = ()


@dataclass(frozen=True)
class Run:
    """Settings for a single pipeline run.

    Attributes:
        target_date: The last day to load; yesterday by default.
        lookback_days: Number of days of events and posts to recompute. ``None`` recomputes the full history.
        report_days: The request, processing or snapshot dates of the reports to load; all by default.
        app_id: The app's ID in store reports. If unset, rows for all apps are included.
        exclusions: Test traffic to exclude from user profiles.
        event_pattern: Template for the app's milestone and feature event names, with ``{}`` for the base name.
        property_groups: Number of user property groups to store, largest first; 0 stores all. Defaults to
            1,000, or 500 for a one-day lookback.
        log_changes: Whether loads record each inserted or updated key in ``<table>_changes``.
        started_at: The timestamp written to rows inserted by this run.
        landed_before: Excludes events that landed at or after this time, to reproduce an earlier run.
    """

    target_date: date = field(
        default_factory=lambda: datetime.now(UTC).date() - ONE_DAY
    )
    lookback_days: int | None = 30
    report_days: DateRange = ALL_DAYS
    app_id: str | None = None
    exclusions: Exclusions = Exclusions()
    event_pattern: str = "{}"
    property_groups: int | None = None
    log_changes: bool = False
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    landed_before: datetime | None = None

    def __post_init__(self) -> None:
        if self.lookback_days is not None and self.lookback_days < 1:
            raise ValueError(
                f"lookback_days must be at least 1, not {self.lookback_days}"
            )
        if self.event_pattern.count("{}") != 1:
            raise ValueError(
                f"event_pattern needs {{}} once, for the plain name: {self.event_pattern!r}"
            )

    @property
    def run_date(self) -> date:
        """The day on which the target date is loaded."""
        return self.target_date + ONE_DAY

    @property
    def recent_days(self) -> DateRange:
        """The lookback window, ending on the target date."""
        if self.lookback_days is None:
            return ALL_DAYS
        return DateRange.trailing(self.target_date, self.lookback_days)

    @property
    def profile_days(self) -> DateRange:
        """The event date range used to build user profiles: the lookback window plus one day."""
        if self.lookback_days is None:
            return ALL_DAYS
        return DateRange.trailing(self.target_date, self.lookback_days + 1)

    def as_scheduled(self, target_date: date) -> Run:
        """Return a copy configured as the nightly run for ``target_date``, excluding events that landed later."""
        scheduled_start = datetime.combine(target_date + ONE_DAY, NIGHTLY_START)
        return replace(
            self,
            target_date=target_date,
            started_at=scheduled_start,
            landed_before=scheduled_start,
        )
