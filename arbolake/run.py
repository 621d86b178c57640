"""Parameters shared by all stages of a pipeline run."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from arbolake.functions.periods import Period
from arbolake.schema import DISEASES

# Code of the state to collect by default.
DEFAULT_STATE = 31


@dataclass(frozen=True)
class Run:
    """The logical time and scope of a pipeline run.

    Attributes:
        time: The logical run time, in UTC. Job logic never depends on the system clock.
        state: The state whose municipalities are collected, or None for all states.
        diseases: The diseases to collect and ingest.
        week_rule: Maps the run date to the last week to collect. The default handles year
            boundaries correctly; `Period.by_calendar_year` returns the same week at any other time.
    """

    time: datetime
    state: int | None = DEFAULT_STATE
    diseases: Sequence[str] = DISEASES
    week_rule: Callable[[date], Period] = Period.last_complete

    @property
    def period(self) -> Period:
        return self.week_rule(self.time)
