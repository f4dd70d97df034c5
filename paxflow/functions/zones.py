"""Zone parameters: how load is spread, what staff a zone uses, how fast it serves.

Zones are data, so each operator is written once and driven by these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKIN = "checkin"
SECURITY = "security"
GATE = "gate"
ARRIVALS = "arrivals"
BOARDING = "departures_gate"

ALL_ZONES = (CHECKIN, SECURITY, GATE, ARRIVALS, BOARDING)
MODELLED_ZONES = (CHECKIN, ARRIVALS, BOARDING)
SENSOR_ZONES = (CHECKIN, SECURITY, GATE)

# Derived zones: (zone, upstream zone). Each takes the upstream forecast shifted by the
# zone's policy offset and scaled by its flow factor.
DERIVED_ZONES = ((SECURITY, CHECKIN), (GATE, SECURITY))

ARRIVAL_SUFFIX = "_ARR"
WINDOW_MINUTES = 30

# Peak hours of the day used by the is_peak_hour feature.
PEAK_HOURS = (6, 7, 8, 17, 18, 19)


@dataclass(frozen=True)
class SpreadShape:
    """Gaussian spread of a flight's passengers: centre offset, sigma and cut, minutes."""

    offset_min: int
    sigma_min: float
    cut: float
    arrivals: bool

    @property
    def tail_min(self) -> float:
        return self.sigma_min * self.cut


# Passenger arrival profiles per modelled zone.
SPREADS = {
    CHECKIN: SpreadShape(offset_min=-120, sigma_min=30.0, cut=2.5, arrivals=False),
    ARRIVALS: SpreadShape(offset_min=20, sigma_min=12.0, cut=2.5, arrivals=True),
    BOARDING: SpreadShape(offset_min=-45, sigma_min=15.0, cut=2.0, arrivals=False),
}

# Unit names per zone, and the verbs used in alert messages.
UNIT_NAMES = {CHECKIN: "desks", SECURITY: "lanes", GATE: "agents", BOARDING: "agents", ARRIVALS: "staff"}
UNIT_SINGULAR = {CHECKIN: "desk", SECURITY: "lane", GATE: "agent", BOARDING: "agent", ARRIVALS: "staff"}
OPEN_VERB = {CHECKIN: "open", SECURITY: "open", GATE: "deploy", BOARDING: "deploy", ARRIVALS: "deploy"}
CLOSE_VERB = {CHECKIN: "close", SECURITY: "close", GATE: "release", BOARDING: "release", ARRIVALS: "release"}

# People served per unit per minute, for the queue-wait estimate.
SERVICE_RATE = {CHECKIN: 4.0, SECURITY: 8.0, GATE: 10.0, BOARDING: 10.0, ARRIVALS: 6.0}

# Cost model for staffing savings: desk-hour cost and days per year.
DESK_HOUR_COST = 18.0
DAYS_PER_YEAR = 365


def zone_lookup(zone_col: Column, mapping: dict, default=None) -> Column:
    """A CASE expression mapping zone names to constants."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(zone_col == k, F.lit(v)) if expr is None else expr.when(zone_col == k, F.lit(v))
    return expr.otherwise(F.lit(default))
