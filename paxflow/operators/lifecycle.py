"""Alert lifecycle as set-based folds over an append-only operator action log.

Actions apply in (action_ts, seq) order. Each fold is one ``groupBy(alert_id)`` with
``max_by`` aggregates, which combine partially before the shuffle, so alerts that
receive most of the log do not concentrate rows in one task. The reduced log (one
row per alert) is then joined to the stored alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions.numbering import numbered
from paxflow.functions.tiers import required_level
from paxflow.functions.timecols import hhmm
from paxflow.functions.zones import UNIT_NAMES, zone_lookup

DEFAULT_EMPLOYEE = "employee"
WHITESPACE_EDGES = r"^\s+|\s+$"

LIFECYCLE_COLUMNS = ["alert_id", "site_id", "zone", "type", "window_start", "units_to_open",
                     "units_to_add", "units_to_close", "status", "acknowledged_by", "acknowledged_at",
                     "note", "created_at"]


def fold_actions(actions: DataFrame) -> DataFrame:
    """Per alert id: the last acknowledgement, the last status action and the last note."""
    a = F.col("action")
    order = F.struct("action_ts", "seq")
    ack = a == "acknowledge"
    status = a.isin("acknowledge", "resolve")
    note = a == "note"
    return (
        actions.filter(F.col("alert_id").isNotNull() & (ack | status | note))
        .groupBy("alert_id")
        .agg(
            F.max_by(F.struct(F.coalesce("employee", F.lit(DEFAULT_EMPLOYEE)).alias("by"),
                              F.col("action_ts").alias("at")), F.when(ack, order)).alias("ack"),
            F.max_by(a, F.when(status, order)).alias("last_status_action"),
            F.max_by(F.struct(F.regexp_replace(F.col("note"), WHITESPACE_EDGES, "").alias("text")),
                     F.when(note, order)).alias("note_action"),
        )
    )


def apply_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Stored alerts after the action log: status, acknowledgement and note."""
    f = fold_actions(actions)
    j = alerts.join(f, "alert_id", "left")
    status = (
        F.when(F.col("last_status_action") == "acknowledge", F.lit("ACKNOWLEDGED"))
        .when(F.col("last_status_action") == "resolve", F.lit("RESOLVED"))
        .otherwise(F.col("status"))
    )
    return j.select(
        *[c for c in alerts.columns if c not in ("status", "acknowledged_by", "acknowledged_at", "note")],
        status.alias("status"),
        F.when(F.col("ack").isNotNull(), F.col("ack.by")).otherwise(F.col("acknowledged_by")).alias("acknowledged_by"),
        F.when(F.col("ack").isNotNull(), F.col("ack.at")).otherwise(F.col("acknowledged_at")).alias("acknowledged_at"),
        F.when(F.col("note_action").isNotNull(), F.col("note_action.text")).otherwise(F.col("note")).alias("note"),
    )


def acknowledge_alerts(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    s = apply_actions(alerts, actions)
    return s.select("alert_id", "site_id", F.coalesce("zone", F.lit("checkin")).alias("zone"),
                    "acknowledged_by", "acknowledged_at")


def resolve_alerts(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    return apply_actions(alerts, actions).select("alert_id", "status", "acknowledged_by", "acknowledged_at")


def annotate_alerts(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    return apply_actions(alerts, actions).select("alert_id", "note")


def lifecycle(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """The alert table after the log, with the stored zone kept (NULL stays NULL)."""
    return apply_actions(alerts, actions).select(*LIFECYCLE_COLUMNS)


def unmatched_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Actions naming an alert id that no stored alert has."""
    return actions.filter(F.col("alert_id").isNotNull()).join(
        alerts.select("alert_id"), "alert_id", "left_anti")


def list_alerts(current: DataFrame, zone: str = "checkin", status: str | None = "OPEN") -> DataFrame:
    """A zone's alerts (NULL zone counts as check-in), newest first, numbered per site."""
    z = F.coalesce("zone", F.lit("checkin"))
    d = current.filter(z == zone)
    if status is not None:
        d = d.filter(F.col("status") == status)
    days_back = F.coalesce(-F.unix_date(F.to_date("created_at")), F.lit(2**31 - 1))  # without a date: last
    order = [F.desc("created_at"), F.desc("window_start"), F.asc("alert_id")]
    return numbered(d, ["site_id"], days_back, order, "position").select(
        "site_id", "position", "alert_id", "window_start", "type", "units_to_open", "created_at")


def alert_feed(current: DataFrame) -> DataFrame:
    """All zones' alerts with the unit name and an operator action label."""
    z = F.coalesce("zone", F.lit("checkin"))
    label = (
        F.when(F.col("status") == "ACKNOWLEDGED", F.lit("acknowledged"))
        .when(F.col("units_to_add") > 0, F.concat(F.lit("open "), F.col("units_to_add").cast("string")))
        .otherwise(F.concat(F.lit("close "), F.col("units_to_close").cast("string")))
    )
    return current.select("alert_id", "site_id", z.alias("zone"), "window_start", "status",
                          zone_lookup(z, UNIT_NAMES).alias("unit"), label.alias("action_label"))


def zone_status(policy: DataFrame, staffing: DataFrame, current: DataFrame) -> DataFrame:
    """Per site and zone: units open and open alerts; plus a site total with zone NULL."""
    open_alerts = current.filter(F.col("status") == "OPEN").groupBy(
        "site_id", F.coalesce("zone", F.lit("checkin")).alias("zone")).agg(F.count(F.lit(1)).alias("open_alerts"))
    per_zone = (
        policy.select("site_id", "zone")
        .join(staffing.select("site_id", "zone", "units_open"), ["site_id", "zone"], "left")
        .join(open_alerts, ["site_id", "zone"], "left")
        .select("site_id", "zone", "units_open",
                F.coalesce("open_alerts", F.lit(0)).cast("bigint").alias("open_alerts"))
    )
    totals = per_zone.groupBy("site_id").agg(
        F.sum("units_open").cast("bigint").alias("units_open"),
        F.sum("open_alerts").cast("bigint").alias("open_alerts"),
    ).select("site_id", F.lit(None).cast("string").alias("zone"), "units_open", "open_alerts")
    return per_zone.unionByName(totals)


def notification_outbox(current: DataFrame, alerts: DataFrame, recipients: DataFrame, policy: DataFrame) -> DataFrame:
    """One prepared push message per open staffing-increase alert and reachable recipient.

    Recipients are the active staff of the alert's site with a non-empty device token.
    Severity follows the tier level the alert's load reaches. Nothing is delivered.
    """
    z = F.coalesce("zone", F.lit("checkin"))
    open_alerts = current.filter((F.col("status") == "OPEN") & F.col("type").endswith("_open")).select(
        "alert_id", "site_id", z.alias("zone"), "window_start", "units_to_open")
    loads = alerts.select("alert_id", "predicted_load")
    pol = policy.select("site_id", "zone", "tiers")
    a = open_alerts.join(loads, "alert_id").join(pol, ["site_id", "zone"], "left") \
        .withColumn("level", F.coalesce(required_level("tiers", F.col("predicted_load")), F.lit(0)).cast("bigint"))
    r = recipients.filter(F.col("active") & F.col("device_token").isNotNull() & (F.col("device_token") != "")) \
        .select("site_id", "employee_id", "device_token")
    severity = (F.when(F.col("level") == 1, F.lit("moderate"))
                .when(F.col("level") == 2, F.lit("high")).otherwise(F.lit("critical")))
    unit = zone_lookup(F.col("zone"), UNIT_NAMES)
    title = F.format_string("Staffing alert (%s): %s", severity, F.col("zone"))
    body = F.format_string("%s at %s: load %d needs %d %s", F.col("zone"), hhmm("window_start"),
                           F.col("predicted_load"), F.col("units_to_open"), unit)
    return a.join(r, "site_id").withColumn("severity", severity).select(
        "alert_id", "employee_id", "device_token", "level", "severity", title.alias("title"), body.alias("body"))
