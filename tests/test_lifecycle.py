"""Alert lifecycle folds over the action log, and current staffing."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from paxflow.operators import lifecycle as lc
from paxflow.operators import staffing
from tests.builders import ACTIONS_SCHEMA, ALERTS_SCHEMA, policy

T0 = datetime(2026, 4, 10, 6, 0, tzinfo=timezone.utc)


def _at(minutes):
    return T0.replace(minute=minutes)


def _alerts(spark, rows):
    data = [(aid, 1, zone, f"{zone or 'checkin'}_open", datetime(2026, 4, 10, 8), 100, target, 1, 0, "m", "OPEN",
             T0, None, None, "  old note ", "r1") for aid, zone, target in rows]
    return spark.createDataFrame(data, ALERTS_SCHEMA)


def _actions(spark, rows):
    data = [(i + 1, 1, _at(m), action, aid, zone, emp, note, units)
            for i, (m, action, aid, zone, emp, note, units) in enumerate(rows)]
    return spark.createDataFrame(data, ACTIONS_SCHEMA)


def test_acknowledge_resolve_acknowledge(spark):
    alerts = _alerts(spark, [("a1", "gate", 3), ("a2", None, 2)])
    acts = _actions(spark, [(1, "acknowledge", "a1", "checkin", "A", None, None),
                            (2, "resolve", "a1", "gate", None, None, None),
                            (3, "acknowledge", "a1", "gate", "B", None, None),
                            (4, "resolve", "a2", "checkin", None, None, None),
                            (5, "note", "a2", "gate", None, "\t kept note \n", None),
                            (6, "acknowledge", "zz", "gate", None, None, None)])
    cur = {r.alert_id: r for r in lc.lifecycle(alerts, acts).collect()}
    assert (cur["a1"].status, cur["a1"].acknowledged_by) == ("ACKNOWLEDGED", "B")
    assert cur["a1"].acknowledged_at == _at(3).replace(tzinfo=None)
    assert (cur["a2"].status, cur["a2"].acknowledged_by, cur["a2"].note) == ("RESOLVED", None, "kept note")
    assert cur["a1"].note == "  old note " and cur["a2"].zone is None
    assert [r.alert_id for r in lc.unmatched_actions(alerts, acts).collect()] == ["zz"]
    acked = {r.alert_id: r.zone for r in lc.acknowledge_alerts(alerts, acts).collect()}
    assert acked == {"a1": "gate", "a2": "checkin"}


def test_tied_timestamps_follow_log_order(spark):
    alerts = _alerts(spark, [("a1", "checkin", 3)])
    acts = _actions(spark, [(1, "resolve", "a1", "checkin", None, None, None),
                            (1, "acknowledge", "a1", "checkin", None, None, None)])
    row = lc.lifecycle(alerts, acts).first()
    assert (row.status, row.acknowledged_by) == ("ACKNOWLEDGED", "employee")


def test_current_staffing(spark):
    pol = policy(spark)
    alerts = _alerts(spark, [("a1", "checkin", 3)])
    acts = _actions(spark, [(1, "acknowledge", "a1", "gate", None, None, None)])
    st = {r.zone: r.units_open for r in staffing.current_staffing(pol, alerts, acts).collect()}
    assert st["checkin"] == 3 and st["gate"] == 1
    acts = _actions(spark, [(1, "acknowledge", "a1", "gate", None, None, None),
                            (2, "set_staffing", None, "checkin", None, None, -2)])
    st = {r.zone: r.units_open for r in staffing.current_staffing(pol, alerts, acts).collect()}
    assert st["checkin"] == 0


def test_feed_labels_and_status(spark):
    alerts = _alerts(spark, [("a1", "gate", 3), ("a2", None, 2), ("a3", "arrivals", 1)])
    acts = _actions(spark, [(1, "acknowledge", "a1", "gate", "A", None, None)])
    cur = lc.lifecycle(alerts, acts)
    feed = {r.alert_id: (r.zone, r.unit, r.action_label) for r in lc.alert_feed(cur).collect()}
    assert feed == {"a1": ("gate", "agents", "acknowledged"), "a2": ("checkin", "desks", "open 1"),
                    "a3": ("arrivals", "staff", "open 1")}
    pol = policy(spark)
    st = staffing.current_staffing(pol, alerts, acts)
    zs = {r.zone: (r.units_open, r.open_alerts) for r in lc.zone_status(pol, st, cur).collect()}
    assert zs["checkin"] == (1, 1) and zs["gate"] == (3, 0) and zs[None] == (7, 2)
    listed = lc.list_alerts(cur).collect()
    assert [r.alert_id for r in listed] == ["a2"]


def test_outbox_reaches_active_recipients(spark):
    alerts = _alerts(spark, [("a1", "checkin", 3)])
    cur = lc.lifecycle(alerts, _actions(spark, [(1, "note", "a1", "checkin", None, "x", None)]))
    # made-up staff and device tokens for the test
    rec = spark.createDataFrame([("E1", 1, "n", "agent", "tok1", True), ("E2", 1, "n", "agent", None, True),
                                 ("E3", 1, "n", "agent", "", True), ("E4", 1, "n", "agent", "tok4", False),
                                 ("E5", 2, "n", "agent", "tok5", True)],
                                "employee_id string, site_id bigint, name string, role string, device_token string, "
                                "active boolean")
    out = lc.notification_outbox(cur, alerts, rec, policy(spark)).collect()
    assert [(r.employee_id, r.level, r.severity) for r in out] == [("E1", 1, "moderate")]
