"""Forecast tables: schedule-based loads and the zones derived from them.

A forecast is one long table keyed by (site_id, zone, window_start) with
``predicted_load`` and ``upstream_load`` (NULL for modelled zones). Security is
derived from check-in and gate from security: each shifts the upstream windows by
the zone's policy offset without re-bucketing and scales the *rounded* upstream load
by its flow factor, rounding half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions.numeric import round_to_long
from paxflow.functions.timecols import add_minutes
from paxflow.functions.zones import CHECKIN, GATE, MODELLED_ZONES, SECURITY

FORECAST_COLUMNS = ["site_id", "zone", "window_start", "predicted_load", "upstream_load"]


def schedule_forecast(demand: DataFrame, zones=MODELLED_ZONES) -> DataFrame:
    """Scheduled demand used as the forecast: predicted_load = total_pax of dataset 'schedule'."""
    return demand.filter((F.col("dataset") == "schedule") & F.col("zone").isin(*zones)).select(
        "site_id", "zone", "window_start",
        F.col("total_pax").alias("predicted_load"),
        F.lit(None).cast("bigint").alias("upstream_load"),
    )


def derive_zone(upstream: DataFrame, policy: DataFrame, zone: str) -> DataFrame:
    """Shift and scale an upstream forecast by ``zone``'s policy offset and flow factor."""
    p = policy.filter(F.col("zone") == zone).select("site_id", "offset_min", "flow_factor")
    return upstream.join(p, "site_id").select(
        "site_id",
        F.lit(zone).alias("zone"),
        add_minutes("window_start", F.col("offset_min")).alias("window_start"),
        round_to_long(F.col("predicted_load").cast("double") * F.col("flow_factor")).alias("predicted_load"),
        F.col("predicted_load").alias("upstream_load"),
    )


def security_forecast(checkin: DataFrame, policy: DataFrame) -> DataFrame:
    return derive_zone(checkin.filter(F.col("zone") == CHECKIN), policy, SECURITY)


def gate_forecast(security: DataFrame, policy: DataFrame) -> DataFrame:
    return derive_zone(security.filter(F.col("zone") == SECURITY), policy, GATE)


def five_zone_forecast(modelled: DataFrame, policy: DataFrame) -> DataFrame:
    """Modelled zones plus security and gate derived from the check-in forecast.

    One pass: each check-in row is joined to its site's security and gate parameters
    and emits itself plus its security and gate rows, so the modelled forecast is
    computed once rather than once per derived zone.
    """
    sec = policy.filter(F.col("zone") == SECURITY).select(
        "site_id", F.col("offset_min").alias("_sec_off"), F.col("flow_factor").alias("_sec_f"))
    gate = policy.filter(F.col("zone") == GATE).select(
        "site_id", F.col("offset_min").alias("_gate_off"), F.col("flow_factor").alias("_gate_f"))
    m = modelled.select(*FORECAST_COLUMNS).join(sec, "site_id", "left").join(gate, "site_id", "left")
    is_checkin = F.col("zone") == CHECKIN
    sec_start = add_minutes("window_start", F.col("_sec_off"))
    sec_load = round_to_long(F.col("predicted_load").cast("double") * F.col("_sec_f"))
    gate_start = add_minutes(sec_start, F.col("_gate_off"))
    gate_load = round_to_long(sec_load.cast("double") * F.col("_gate_f"))

    def row(zone, start, load, upstream):
        return F.struct(zone.alias("zone"), start.alias("window_start"), load.alias("predicted_load"),
                        upstream.cast("bigint").alias("upstream_load"))

    own = F.array(row(F.col("zone"), F.col("window_start"), F.col("predicted_load"), F.col("upstream_load")))
    empty = F.array().cast("array<struct<zone:string,window_start:timestamp_ntz,predicted_load:bigint,"
                           "upstream_load:bigint>>")
    has_sec = is_checkin & F.col("_sec_off").isNotNull()
    has_gate = has_sec & F.col("_gate_off").isNotNull()
    derived_sec = F.when(has_sec, F.array(row(F.lit(SECURITY), sec_start, sec_load, F.col("predicted_load")))) \
        .otherwise(empty)
    derived_gate = F.when(has_gate, F.array(row(F.lit(GATE), gate_start, gate_load, sec_load))).otherwise(empty)
    return m.select("site_id", F.inline(F.concat(own, derived_sec, derived_gate))).select(*FORECAST_COLUMNS)
