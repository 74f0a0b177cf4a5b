"""The as-of timestamp and time zone used for reporting."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta, tzinfo
from zoneinfo import ZoneInfo


def wall_time() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class Clock:
    """A fixed clock that replaces system time, making reports reproducible for any as-of time.

    ``zone`` is a region such as ``Europe/Helsinki`` or an offset such as ``+03:00``. It determines
    day and hour boundaries.
    """

    as_of: datetime
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.as_of.utcoffset() is None:
            raise ValueError("as_of must carry a time zone")
        # Fail fast on an unknown time zone, before any data is written.
        self.as_of.astimezone(_parse_timezone(self.zone))

    @property
    def today(self) -> date:
        return self.as_of.astimezone(_parse_timezone(self.zone)).date()

    def days_ago(self, days: int) -> date:
        return self.today - timedelta(days=days)

    def hours_ago(self, hours: int) -> datetime:
        return self.as_of.astimezone(UTC) - timedelta(hours=hours)

    def bounds(self, day: date) -> tuple[datetime, datetime]:
        """Return the inclusive start and exclusive end of a local day, in UTC."""
        return get_day_bounds(day, self.zone)


def get_day_bounds(day: date, zone: str) -> tuple[datetime, datetime]:
    """Return the inclusive start and exclusive end of a day in ``zone``, converted to UTC."""
    start = datetime.combine(day, time(), _parse_timezone(zone))
    return start.astimezone(UTC), (start + timedelta(days=1)).astimezone(UTC)


def _parse_timezone(zone: str) -> tzinfo:
    if re.fullmatch(r"[+-]\d\d:\d\d", zone):
        return datetime.strptime(zone, "%z").tzinfo
    return ZoneInfo(zone)
