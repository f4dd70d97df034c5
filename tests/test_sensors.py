"""Payload decoding, reconciliation statuses and flow calibration."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from paxflow.operators import sensors as sn
from tests.builders import PAYLOAD_SCHEMA, policy

RECEIVED = datetime(2024, 1, 2, 12, 0, tzinfo=timezone.utc)


def _payloads(spark, bodies):
    return spark.createDataFrame([(i, 1, "http", RECEIVED, b) for i, b in enumerate(bodies)], PAYLOAD_SCHEMA)


def _sites(spark, tz=None):
    return spark.createDataFrame([(1, tz)], "site_id bigint, tz string")


def test_decode_counts_times_and_rejects(spark):
    # made-up device messages for the test, including broken ones
    bodies = [
        '{"device_eui": "D1", "timestamp": 1704067200, "people_count_in": 0, "people_count_out": 0,'
        ' "line1_in": 7, "line1_out": 2}',
        '{"device_eui": "D1", "timestamp": 1704067200000, "people_count_in": 3, "line1_in": 7}',
        '{"device_eui": "D1", "timestamp": "1704067200", "zone": "Gate ", "people_count_in": "4"}',
        '{"device_eui": "D1", "timestamp": 0, "people_count_in": 1}',
        '{"timestamp": 1704067200, "people_count_in": 1}',
        '{"device_eui": "D1", "timestamp": 1704067200, "people_count_in": "many"}',
        '{"device_eui": "D1", "timest',
        'ping',
        '{"device_eui": 42, "people_count_in": 1}',
    ]
    readings, rejects = sn.decode_payloads(_payloads(spark, bodies), _sites(spark))
    r = {x.msg_id: x for x in readings.collect()}
    assert (r[0].count_in, r[0].count_out) == (7, 2)
    assert (r[1].count_in, r[1].count_out) == (3, 0)
    assert r[2].count_in == 4 and r[2].zone == "Gate "
    assert r[0].zone == "checkin"
    for i in (0, 1, 2):
        assert r[i].ts == datetime(2024, 1, 1, 0, 0)
        assert r[i].window_start == datetime(2024, 1, 1, 0, 0)
    assert r[3].ts == datetime(2024, 1, 2, 12, 0)
    reasons = {x.msg_id: x.reject_reason for x in rejects.collect()}
    assert reasons == {4: "no_device_eui", 5: "bad_count", 6: "not_json", 7: "not_json", 8: "no_device_eui"}
    assert readings.count() + rejects.count() == len(bodies)


def test_local_wall_clock_buckets(spark):
    bodies = ['{"device_eui": "D1", "timestamp": 1704067200, "people_count_in": 1}']
    readings, _ = sn.decode_payloads(_payloads(spark, bodies), _sites(spark, "Asia/Kathmandu"))
    row = readings.first()
    assert row.local_ts == datetime(2024, 1, 1, 5, 45) and row.window_start == datetime(2024, 1, 1, 5, 30)


def test_reconcile_statuses(spark):
    cases = [(100, None), (100, 120), (100, 119), (100, 80), (100, 79), (100, 77), (100, 50), (100, 49), (0, 0)]
    df = spark.createDataFrame([(1, "checkin", datetime(2026, 4, 10, i), p, a) for i, (p, a) in enumerate(cases)],
                               "site_id bigint, zone string, window_start timestamp_ntz, predicted_load bigint, "
                               "actual_count bigint")
    out = [(r.status, r.corrected_load, r.ratio) for r in sn.classify(df).orderBy("window_start").collect()]
    assert out == [("no_sensor_data", 100, None), ("escalated", 120, 1.2), ("confirmed", 119, 1.19),
                   ("confirmed", 80, 0.8), ("within_range", 90, 0.79), ("within_range", 88, 0.77),
                   ("within_range", 75, 0.5), ("overestimated", 49, 0.49), ("escalated", 0, None)]


def test_match_uses_bucket_starting_inside_window(spark):
    fc = spark.createDataFrame([(1, "security", datetime(2026, 4, 10, 6, 20), 10)],
                               "site_id bigint, zone string, window_start timestamp_ntz, predicted_load bigint")
    rd = spark.createDataFrame([(1, 1, "security", datetime(2026, 4, 10, 6, 30), 5),
                                (2, 1, "security", datetime(2026, 4, 10, 6, 0), 7)],
                               "msg_id bigint, site_id bigint, zone string, window_start timestamp_ntz, "
                               "count_in bigint")
    m = sn.match_readings(fc, rd).collect()
    assert [(x.msg_id, x.bucket_start) for x in m] == [(1, datetime(2026, 4, 10, 6, 30))]


def _readings(spark, up, down):
    rows = []
    for i, (u, d) in enumerate(zip(up, down)):
        w = datetime(2026, 4, 9, 6 + i, 0)
        t = datetime(2026, 4, 9, 6 + i, 5, tzinfo=timezone.utc)
        rows.append((2 * i, 1, "checkin", t, w, u, 0))
        rows.append((2 * i + 1, 1, "security", t, w, d, 0))
    return spark.createDataFrame(rows, "msg_id bigint, site_id bigint, zone string, ts timestamp, "
                                       "window_start timestamp_ntz, count_in bigint, count_out bigint")


def test_calibrate_flow(spark):
    pol = policy(spark)
    cal = sn.calibrate_flow(_readings(spark, [100] * 5, [70, 75, 80, 85, 100]), pol, "2026-04-10 00:00:00", 48)
    sec = cal.filter(F.col("zone") == "security").first()
    assert (sec.matches, sec.flow_factor, sec.status, sec.old_factor) == (5, 0.8, "calibrated", 0.9)
    gate = cal.filter(F.col("zone") == "gate").first()
    assert (gate.matches, gate.status) == (0, "insufficient_data")
    four = sn.calibrate_flow(_readings(spark, [100] * 4, [70, 75, 80, 85]), pol, "2026-04-10 00:00:00", 48)
    assert four.filter(F.col("zone") == "security").first().status == "insufficient_data"
    zeros = sn.calibrate_flow(_readings(spark, [0] * 5, [1] * 5), pol, "2026-04-10 00:00:00", 48)
    z = zeros.filter(F.col("zone") == "security").first()
    assert (z.matches, z.status, z.flow_factor) == (5, "insufficient_data", None)


def test_calibrated_factors_written_to_policy(spark):
    pol = policy(spark)
    cal = spark.createDataFrame([(1, "security", 5, 0.8, 0.9, "calibrated"), (1, "gate", 0, None, 0.98,
                                                                              "insufficient_data")],
                                "site_id bigint, zone string, matches bigint, flow_factor double, old_factor double, "
                                "status string")
    out = {r.zone: r.flow_factor for r in sn.apply_calibration(pol, cal).collect()}
    assert out["security"] == 0.8 and out["gate"] == 0.98 and out["checkin"] is None
