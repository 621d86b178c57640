"""Collection periods for a run and the retention period for superseded table versions."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

# Number of years covered by the initial load, including the current year.
HISTORY_YEARS = 5
# Past years are requested through this week, even if they had only 52.
LAST_WEEK = 53
# Superseded versions stay readable for this long.
RETENTION = timedelta(hours=240)
# Late-arriving case reports keep increasing a week's count for about this long.
SETTLING_WEEKS = 5


@dataclass(frozen=True)
class Period:
    """The last year and week that a run collects."""

    year: int
    week: int

    @classmethod
    def by_calendar_year(cls, day: date) -> "Period":
        """Return the calendar year of `day` and its ISO week minus one.

        Around the year boundary this can return week 0 or a future week. A checkpoint set to a
        future week would block collection for most of the new year.
        """
        return cls(day.year, day.isocalendar().week - 1)

    @classmethod
    def last_complete(cls, day: date) -> "Period":
        """Return the ISO year and week seven days before `day`, always a valid, complete week."""
        year, week, _ = (day - timedelta(days=7)).isocalendar()
        return cls(year, week)

    @property
    def first_year(self) -> int:
        """The earliest year of the collected history."""
        return self.year - HISTORY_YEARS + 1


def latest_sunday(day: date) -> date:
    """Return the start date of the epidemiological week containing `day`."""
    return date.fromordinal(day.toordinal() - day.isoweekday() % 7)


def season_start(year: int) -> date:
    """Return the start date of the year's first epidemiological week, which contains 4 January."""
    return latest_sunday(date(year, 1, 4))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
