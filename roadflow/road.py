"""Per-road configuration and agency-wide constants."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Mean free-flow speed of each vehicle class under the standard speed limit.
CLASS_SPEEDS_MPH = {
    "18_wheeler": 51,
    "car": 61,
    "service_vans": 53,
    "suv": 58,
    "truck": 55,
}

# Band risks are expressed as accidents per this many vehicles on a standard-length road.
BAND_RISK_DENOMINATOR = 200_000


@dataclass(frozen=True)
class RoadConfig:
    """Parameters of the road monitored by a sensor. Speeds are in mph.

    ``capacity`` is in vehicles per interval. ``band_cuts`` are the inclusive upper bounds of all
    speed bands but the last, and ``band_risks`` has one entry per band. Operators also accept a
    config whose values are columns, so that road parameters can vary by row.
    """

    miles: float = 5.0
    lanes: int = 3
    speed_limit: int = 55
    speeding_mph: float = 70.0
    capacity: int = 750
    band_cuts: tuple[float, ...] = (30.0, 45.0, 55.0, 65.0, 75.0)
    band_risks: tuple[float, ...] = (1.0, 1.25, 1.75, 2.75, 5.25, 15.0)
    class_speeds: Mapping[str, float] = field(default_factory=CLASS_SPEEDS_MPH.copy)


DEFAULT_ROAD_CONFIG = RoadConfig()

# Regimes are numbered by increasing speed: 0 congested, 1 normal, 2 fast. Without a fitted model,
# the thresholds are the lower bounds of regimes 1 and 2, and the speeds are typical of each regime.
REGIME_COUNT = 3
CONGESTED_REGIME = 0
REGIME_THRESHOLDS_MPH = (32.45435, 53.31816)
REGIME_SPEEDS_MPH = (22.0, 43.0, 63.0)

# Effective number of open lanes during a full closure, since some traffic still gets through.
CLOSURE_LANES = 0.25
