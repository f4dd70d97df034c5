"""Shared lazy plans over one directory of stored tables.

Each property builds a DataFrame once per context; Spark evaluates nothing until a
query's result is consumed, and Catalyst prunes whatever a query does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.operators import demand as dm
from paxflow.operators import flights as fl
from paxflow.operators import flow, staffing
from paxflow.sources.store import Store, write_new_version
from paxflow.sources.tables import Tables


class Context:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.t = Tables(spark, base)

    @cached_property
    def store(self) -> Store:
        """Tables that jobs change, on top of the given ones."""
        return Store(self.spark)

    @cached_property
    def policy(self) -> DataFrame:
        return self.t.zone_policy

    @cached_property
    def prepared(self) -> DataFrame:
        return fl.prepared_flights(self.t.flights)

    @cached_property
    def demand(self) -> DataFrame:
        return dm.window_demand(self.prepared)

    def store_demand(self) -> None:
        """Spread all flights once and store the result, for jobs that read it more than once."""
        self.demand = write_new_version(self.spark, self.demand, "window_demand")

    @cached_property
    def schedule_forecast(self) -> DataFrame:
        return flow.schedule_forecast(self.demand)

    @cached_property
    def forecast(self) -> DataFrame:
        """All five zones, with scheduled demand as the modelled zones' forecast."""
        return flow.five_zone_forecast(self.schedule_forecast, self.policy)

    @cached_property
    def required(self) -> DataFrame:
        return staffing.required_staff(self.forecast, self.policy)

    @cached_property
    def staffing(self) -> DataFrame:
        return staffing.current_staffing(self.policy, self.t.issued_alerts, self.t.alert_actions)

    def zone_forecast(self, zone: str) -> DataFrame:
        """One zone's forecast, built from only the demand that zone needs."""
        if zone in ("checkin", "arrivals", "departures_gate"):
            return self.schedule_forecast.filter(F.col("zone") == zone)
        sec = flow.security_forecast(self.schedule_forecast, self.policy)
        return sec if zone == "security" else flow.gate_forecast(sec, self.policy)

    def alerts(self, zone: str) -> DataFrame:
        req = staffing.required_staff(self.zone_forecast(zone), self.policy)
        return staffing.zone_alerts(req, self.staffing, self.policy, zone)


class SensorContext(Context):
    """Context with decoded readings and flight features for the sensor feedback loop."""

    @cached_property
    def decoded(self):
        from paxflow.operators.sensors import decode_payloads
        return decode_payloads(self.t.sensor_payloads, self.t.sites)

    def store_parsed(self) -> None:
        """Parse all messages once and store the result, for jobs that read it more than once."""
        from paxflow.operators.sensors import parse_payloads, split_parsed
        parsed = write_new_version(self.spark, parse_payloads(self.t.sensor_payloads), "parsed_messages")
        self.decoded = split_parsed(parsed, self.t.sites)

    @property
    def readings(self) -> DataFrame:
        return self.decoded[0]

    @property
    def rejects(self) -> DataFrame:
        return self.decoded[1]

    @cached_property
    def checkin_features(self) -> DataFrame:
        return dm.checkin_features(self.demand)

    def features(self, zone: str) -> DataFrame:
        return self.checkin_features if zone == "checkin" else dm.zone_features(self.demand, zone)
