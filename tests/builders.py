"""Small hand-built tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

FLIGHTS_SCHEMA = ("site_id bigint, dataset string, flight_id string, scheduled_time timestamp_ntz, "
                  "pax_count bigint, delay_min bigint, checkin_desks bigint, source_file string, row_no bigint, "
                  "loaded_at timestamp")
POLICY_SCHEMA = ("site_id bigint, zone string, baseline bigint, "
                 "tiers array<struct<threshold:bigint,units:bigint,level:bigint>>, upstream_zone string, "
                 "offset_min bigint, flow_factor double, lead_min bigint, updated_at timestamp")
UPLOADS_SCHEMA = ("file_name string, site_id bigint, upload_kind string, uploaded_at timestamp, line_no bigint, "
                  "line string")
PAYLOAD_SCHEMA = "msg_id bigint, site_id bigint, channel string, received_at timestamp, body string"
ALERTS_SCHEMA = ("alert_id string, site_id bigint, zone string, type string, window_start timestamp_ntz, "
                 "predicted_load bigint, units_to_open bigint, units_to_add bigint, units_to_close bigint, "
                 "message string, status string, created_at timestamp, acknowledged_by string, "
                 "acknowledged_at timestamp, note string, run_id string")
ACTIONS_SCHEMA = ("seq bigint, site_id bigint, action_ts timestamp, action string, alert_id string, zone string, "
                  "employee string, note string, units bigint")

UTC = timezone.utc
LOADED = datetime(2026, 4, 1, tzinfo=UTC)

# Default zone policy: (zone, tiers as (threshold, units, level), upstream, offset, factor, lead).
DEFAULT_POLICY = [
    ("checkin", [(70, 2, 1), (120, 3, 2), (165, 4, 3)], None, -120, None, 0),
    ("security", [(60, 2, 1), (100, 3, 2), (150, 4, 3)], "checkin", 20, 0.90, 0),
    ("gate", [(40, 2, 1), (80, 3, 2), (120, 4, 3)], "security", 30, 0.98, 0),
    ("arrivals", [(40, 2, 1), (80, 3, 2), (120, 4, 3)], None, 20, None, 30),
    ("departures_gate", [(40, 2, 1), (80, 3, 2), (120, 4, 3)], None, -45, None, 0),
]


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def flights(spark, rows, site_id=1, dataset="schedule"):
    """rows: (flight_id, 'YYYY-MM-DD HH:MM', pax, delay, desks)."""
    data = [(site_id, dataset, f, ts(t), p, d, k, "f.csv", i + 1, LOADED) for i, (f, t, p, d, k) in enumerate(rows)]
    return spark.createDataFrame(data, FLIGHTS_SCHEMA)


def policy(spark, site_ids=(1,), overrides=None):
    rows = []
    for s in site_ids:
        for zone, tiers, up, off, ff, lead in DEFAULT_POLICY:
            if overrides and zone in overrides:
                tiers = overrides[zone]
            rows.append((s, zone, 1, [{"threshold": a, "units": b, "level": c} for a, b, c in tiers], up, off, ff,
                         lead, LOADED))
    return spark.createDataFrame(rows, POLICY_SCHEMA)


def uploads(spark, files):
    """files: {(file_name, kind, uploaded_at): [lines]}; line 0 is the header."""
    rows = []
    for (name, kind, at), lines in files.items():
        for i, line in enumerate(lines):
            rows.append((name, 1, kind, at, i, line))
    return spark.createDataFrame(rows, UPLOADS_SCHEMA)
