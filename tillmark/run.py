"""The logical time and time zone of a job run."""

import os
from dataclasses import dataclass
from datetime import date, datetime, tzinfo
from zoneinfo import ZoneInfo

RUN_TIME_VARIABLE = "TILLMARK_RUN_TIME"


def _parse_zone(zone: str) -> tzinfo:
    if zone.startswith(("+", "-")):
        return datetime.strptime(zone, "%z").tzinfo
    return ZoneInfo(zone)


@dataclass(frozen=True)
class Run:
    """A wall-clock time, by default now, in a zone such as ``Asia/Shanghai`` or ``+08:00``.

    Jobs take "today", event dates and load stamps from here and never from the Spark session,
    so that a rerun with the same value gives the same rows. A scheduler can set the environment variable
    ``TILLMARK_RUN_TIME``, in ISO format, to the time that stands for now.
    """

    time: datetime | None = None
    zone: str = "UTC"

    def __post_init__(self) -> None:
        zone = _parse_zone(self.zone)
        scheduled_time = os.environ.get(RUN_TIME_VARIABLE)
        run_time = self.time or (
            datetime.fromisoformat(scheduled_time)
            if scheduled_time
            else datetime.now(zone)
        )
        object.__setattr__(
            self,
            "time",
            (
                run_time.astimezone(zone).replace(tzinfo=None)
                if run_time.tzinfo
                else run_time
            ),
        )

    def __str__(self) -> str:
        return f"{self.time} {self.zone}"

    @property
    def day(self) -> date:
        return self.time.date()

    @property
    def day_start_epoch(self) -> int:
        """Start of the run date in the run's time zone, in epoch seconds."""
        return int(
            datetime.combine(
                self.day, datetime.min.time(), _parse_zone(self.zone)
            ).timestamp()
        )

    def month_start(self, months_back: int) -> date:
        """Return the first day of the month ``months_back`` months before the run date."""
        year, month = divmod(self.day.year * 12 + self.day.month - 1 - months_back, 12)
        return date(year, month + 1, 1)
