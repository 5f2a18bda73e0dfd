"""Fixed parameters of the tally system: topics, micro-batch clock and views."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# Topics that carry data records (exact, case-sensitive names).
DATA_TOPICS: tuple[str, ...] = ("word_tally", "page_hits", "sensor_ticks")

# Name of the batch view and the separator of the shared store key space.
BATCH_VIEW = "BView"
KEY_SEPARATOR = "::"
# Store entry '<view>::active' marks an active real-time view.
ACTIVE_MARKER_KEY = "active"

# A view rotation repeats every three signal micro-batches.
ROTATION_PERIOD = 3


@dataclass(frozen=True)
class RealTimeView:
    """One rotating real-time view.

    ``first_clear`` is the number of signal micro-batches after which the view
    is emptied for the first time; from then on it is emptied every
    ``ROTATION_PERIOD`` signals.  ``initially_active`` is its flag before that.
    """

    name: str
    first_clear: int
    initially_active: bool


# The two real-time views: RTView1 starts active and is first emptied after
# signal 4; RTView2 starts inactive and is first emptied after signal 2.
REAL_TIME_VIEWS: tuple[RealTimeView, ...] = (
    RealTimeView("RTView1", 4, True),
    RealTimeView("RTView2", 2, False),
)

VIEW_NAMES: tuple[str, ...] = (BATCH_VIEW,) + tuple(v.name for v in REAL_TIME_VIEWS)


@dataclass(frozen=True)
class MicroBatchClock:
    """Numbers arrival times into fixed micro-batches.

    Micro-batch ``b`` holds arrivals in ``[origin + b*interval, origin + (b+1)*interval)``.
    Numbering by arrival time rather than by the engine's trigger count makes
    the numbers stable across restarts and replays.
    """

    origin: datetime = datetime(2026, 3, 2, 0, 0, 0, tzinfo=timezone.utc)
    interval_seconds: int = 5

    @property
    def origin_micros(self) -> int:
        return int(self.origin.timestamp()) * 1_000_000 + self.origin.microsecond

    @property
    def interval_micros(self) -> int:
        return self.interval_seconds * 1_000_000

    def batch_of(self, ts: datetime) -> int:
        """Micro-batch of an instant (a naive value is taken as local time, as Spark returns it)."""
        instant = ts.astimezone(timezone.utc)
        micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
        return (micros - self.origin_micros) // self.interval_micros


DEFAULT_CLOCK = MicroBatchClock()
