"""Staffing: units each window needs, and open/close alerts where the need changes.

The alert rule looks recursive (each window is compared with the staffing left by
the previous one) but after every window the running count equals that window's
requirement, so a single ``lag`` over (site, zone) reproduces it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxflow.functions.tiers import required_level, required_units
from paxflow.functions.timecols import (add_minutes, ceil_minutes, hhmm, instant_to_local_wall, wall_from_seconds,
                                        wall_seconds)
from paxflow.functions.zones import ARRIVALS, CLOSE_VERB, OPEN_VERB, UNIT_SINGULAR, zone_lookup

ALERT_COLUMNS = ["site_id", "zone", "window_start", "type", "predicted_load", "units_current",
                 "units_to_open", "units_to_add", "units_to_close", "message"]


def required_staff(forecast: DataFrame, policy: DataFrame, load_col: str = "predicted_load") -> DataFrame:
    """Units and tier level per forecast window under the site-zone policy.

    ``load_col`` may name another load, such as a sensor-corrected one.
    """
    p = policy.select("site_id", "zone", "tiers", "baseline")
    return forecast.join(p, ["site_id", "zone"]).select(
        "site_id", "zone", "window_start", F.col(load_col).alias("predicted_load"),
        required_units("tiers", F.col(load_col), "baseline").cast("bigint").alias("units"),
        required_level("tiers", F.col(load_col)).cast("bigint").alias("level"),
    )


def staffing_alerts(required: DataFrame, staffing: DataFrame, policy: DataFrame | None = None) -> DataFrame:
    """Open/close alerts wherever required units differ from the previous window.

    The first window of a site and zone compares with the units open now
    (``staffing``: site_id, zone, units_open). Rows are ordered by window_start and
    compared row to row, across gaps. Arrivals alerts are issued the policy's lead
    time earlier; ``load_window`` keeps the window they concern.
    """
    w = Window.partitionBy("site_id", "zone").orderBy("window_start")
    cur = staffing.select("site_id", "zone", "units_open")
    r = required.join(cur, ["site_id", "zone"], "left")
    prev = F.coalesce(F.lag("units").over(w), F.col("units_open"))
    a = r.withColumn("units_current", prev).filter(F.col("units") != F.col("units_current"))
    zone = F.col("zone")
    opening = F.col("units") > F.col("units_current")
    change = F.abs(F.col("units") - F.col("units_current"))
    verb = F.when(opening, zone_lookup(zone, OPEN_VERB)).otherwise(zone_lookup(zone, CLOSE_VERB))
    message = F.format_string(
        "%s load %d: %s %d %s(s), %d -> %d",
        hhmm("window_start"), F.col("predicted_load"), verb, change, zone_lookup(zone, UNIT_SINGULAR),
        F.col("units_current"), F.col("units"),
    )
    a = a.select(
        "site_id", "zone", "window_start",
        F.concat(zone, F.when(opening, F.lit("_open")).otherwise(F.lit("_close"))).alias("type"),
        "predicted_load",
        F.col("units_current").cast("bigint").alias("units_current"),
        F.col("units").alias("units_to_open"),
        F.greatest(F.col("units") - F.col("units_current"), F.lit(0)).cast("bigint").alias("units_to_add"),
        F.greatest(F.col("units_current") - F.col("units"), F.lit(0)).cast("bigint").alias("units_to_close"),
        message.alias("message"),
    )
    if policy is None:
        return a.withColumn("load_window", F.col("window_start"))
    lead = policy.select("site_id", "zone", F.coalesce("lead_min", F.lit(0)).alias("lead_min"))
    a = a.join(lead, ["site_id", "zone"], "left").withColumn("load_window", F.col("window_start"))
    shift = F.when(F.col("zone") == ARRIVALS, F.coalesce(F.col("lead_min"), F.lit(0))).otherwise(F.lit(0))
    return a.withColumn("window_start", add_minutes("window_start", -shift)).drop("lead_min")


def zone_alerts(required: DataFrame, staffing: DataFrame, policy: DataFrame, zone: str) -> DataFrame:
    a = staffing_alerts(required.filter(F.col("zone") == zone),
                        staffing.filter(F.col("zone") == zone), policy)
    if zone == ARRIVALS:
        return a.select("site_id", "zone", "window_start", "load_window", *ALERT_COLUMNS[3:])
    return a.select(*ALERT_COLUMNS)


def _settings(actions: DataFrame) -> DataFrame:
    """Manual settings; one without units says nothing."""
    return actions.filter((F.col("action") == "set_staffing") & F.col("units").isNotNull())


def current_staffing(policy: DataFrame, alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Units open now per site and zone.

    Events: manual settings (max(0, units)); acknowledge actions of stored alerts, at
    the alert's own site and zone, worth the alert's target; stored acknowledgements
    (acknowledged_at), worth the target. The latest event wins by time, then log
    events after stored ones, then log order. Without events, the policy baseline.
    Acknowledge actions are reduced to the latest per alert before the join, so
    alerts that collect most of the log cannot skew it.
    """
    alert_side = alerts.select(
        "alert_id", "site_id", F.coalesce("zone", F.lit("checkin")).alias("zone"), "units_to_open",
        "acknowledged_at",
    )
    manual = _settings(actions).select(
        "site_id", "zone",
        F.struct(
            F.col("action_ts").alias("ts"), F.lit(1).alias("log"), F.col("seq"), F.lit("").alias("alert_id"),
        ).alias("order"),
        F.greatest(F.col("units"), F.lit(0)).cast("bigint").alias("value"),
    )
    last_ack = (
        actions.filter((F.col("action") == "acknowledge") & F.col("alert_id").isNotNull())
        .groupBy("alert_id")
        .agg(F.max(F.struct("action_ts", "seq")).alias("o"))
    )
    acked = last_ack.join(alert_side, "alert_id").select(
        "site_id", "zone",
        F.struct(F.col("o.action_ts").alias("ts"), F.lit(1).alias("log"), F.col("o.seq").alias("seq"),
                 F.col("alert_id")).alias("order"),
        F.col("units_to_open").alias("value"),
    )
    stored = alert_side.filter(F.col("acknowledged_at").isNotNull()).select(
        "site_id", "zone",
        F.struct(F.col("acknowledged_at").alias("ts"), F.lit(0).alias("log"), F.lit(-1).cast("bigint").alias("seq"),
                 F.col("alert_id")).alias("order"),
        F.col("units_to_open").alias("value"),
    )
    latest = (
        manual.unionByName(acked).unionByName(stored)
        .groupBy("site_id", "zone")
        .agg(F.max_by(F.struct(F.col("value"), F.col("order.ts").alias("ts")), F.col("order")).alias("e"))
    )
    return policy.select("site_id", "zone", "baseline").join(latest, ["site_id", "zone"], "left").select(
        "site_id", "zone",
        F.coalesce(F.col("e.value"), F.col("baseline")).cast("bigint").alias("units_open"),
        F.col("e.ts").alias("last_change"),
    )


def staffing_events(alerts: DataFrame, actions: DataFrame, sites: DataFrame) -> DataFrame:
    """(site_id, zone, from_window, event): the latest staffing change before each half hour.

    ``event`` orders changes as ``current_staffing`` does and ends with the units. It is in
    force in windows from ``from_window`` on, the first half hour on the site's wall clock
    that doesn't start before it. Acknowledgements of one alert are first reduced to the
    last of each quarter of an hour, so an alert with most of the log is no hot key: time
    zones differ by whole quarters.
    """
    order = lambda ts, log, seq, alert: F.struct(ts.alias("ts"), F.lit(log).alias("log"), seq.alias("seq"), alert.alias("alert_id"))
    alert_side = alerts.select("alert_id", "site_id", F.coalesce("zone", F.lit("checkin")).alias("zone"),
                               F.col("units_to_open").alias("units"), "acknowledged_at")
    manual = _settings(actions).select(
        "site_id", "zone", order(F.col("action_ts"), 1, F.col("seq"), F.lit("")).alias("at"),
        F.greatest("units", F.lit(0)).cast("bigint").alias("units"))
    acks = actions.filter((F.col("action") == "acknowledge") & F.col("alert_id").isNotNull())
    acks = acks.groupBy("alert_id", F.ceil(F.unix_micros("action_ts") / 900_000_000)).agg(F.max(F.struct("action_ts", "seq")).alias("o"))
    logged = acks.join(alert_side, "alert_id").select(
        "site_id", "zone", order(F.col("o.action_ts"), 1, F.col("o.seq"), F.col("alert_id")).alias("at"), "units")
    stored = alert_side.filter(F.col("acknowledged_at").isNotNull()).select(
        "site_id", "zone", order(F.col("acknowledged_at"), 0, F.lit(-1).cast("bigint"), F.col("alert_id")).alias("at"), "units")
    events = manual.unionByName(logged).unionByName(stored).join(sites.select("site_id", "tz"), "site_id", "left")
    local = instant_to_local_wall("at.ts", F.col("tz"))
    whole = wall_seconds(local)  # leaves out parts of a second, which also make the next half hour the first
    late = F.when(wall_from_seconds(whole) < local, 1).otherwise(0)
    return events.groupBy("site_id", "zone", ceil_minutes(wall_from_seconds(whole + late)).alias("from_window")).agg(
        F.max(F.struct("at", "units")).alias("event"))


def staffing_audit(observed: DataFrame, policy: DataFrame, events: DataFrame) -> DataFrame:
    """Units open and units needed in every observed window (site_id, zone, window_start, observed).

    The units open are those of the latest event at or before the window, else the baseline.
    Events and windows of a site and zone are ordered together; both are at most 48 a day.
    """
    needed = required_staff(observed, policy, "observed").select(
        "site_id", "zone", F.col("window_start").alias("at"), F.col("predicted_load").alias("observed"), F.col("units").alias("units_needed"))
    timeline = needed.unionByName(events.withColumnRenamed("from_window", "at"), allowMissingColumns=True)
    so_far = Window.partitionBy("site_id", "zone").orderBy("at")  # takes in events of the same half hour
    audited = timeline.withColumn("event", F.max("event").over(so_far)).filter(F.col("units_needed").isNotNull())
    audited = audited.join(policy.select("site_id", "zone", "baseline"), ["site_id", "zone"])
    units_open = F.coalesce("event.units", "baseline").cast("bigint")
    return audited.select("site_id", "zone", F.col("at").alias("window_start"), "observed", "units_needed",
                          units_open.alias("units_open"), (units_open - F.col("units_needed")).alias("gap"))
