"""Job settings, with production values as defaults."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

# The two process steps that measure a die: on the wafer, and after packaging.
PROBER = "Prober"
FINAL_TEST = "FinalTest"
# Width and height of a wafer image, in pixels.
IMAGE_SIZE = 256
# Allowed lateness for a run's rows, measured from the run's start time.
LATENESS_LIMIT = timedelta(days=30)
# A die is bad if its absolute deviation from the map's median exceeds this threshold.
BAD_DIE_DEVIATION = 2.0


@dataclass(frozen=True)
class Selection:
    """Filters that select the source rows for wafer maps. ``None`` disables a filter."""

    process: str | None = PROBER
    series_suffix: str | None = "L3"
    earliest_start: datetime | None = datetime(2026, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Bounds:
    """Median-centred values that scale to 0 and 1. Unset bounds use each map's min or max."""

    low: float | None = None
    high: float | None = None

    def __post_init__(self) -> None:
        # Bounds are stored as text with each image, so equal values (2 and 2.0, or 0.0 and -0.0)
        # must serialise identically.
        for name in ("low", "high"):
            if (bound := getattr(self, name)) is not None:
                object.__setattr__(self, name, float(bound) + 0.0)


# Fixed scale for comparing wafers with each other.
COMMON_SCALE = Bounds(-2.0, 2.0)


@dataclass(frozen=True)
class Scoring:
    """Scoring settings: a map passes if the spread of its values is below ``threshold``.

    ``as_of`` sets the prediction timestamp: a datetime, the name of a timestamp column, or
    ``None`` for the time the job runs.
    """

    threshold: float = 10.0
    model_version: str = "PLACEHOLDER_MODEL_V1"
    as_of: datetime | str | None = None
