"""Spread, window demand, features, derived forecasts and staffing on hand-worked cases."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from paxflow.operators import demand as dm
from paxflow.operators import flights as fl
from paxflow.operators import flow, reports, staffing
from tests.builders import flights, policy


def _shares(df, zone):
    rows = df.filter(F.col("zone") == zone).orderBy("window_start").collect()
    return [(r.window_start.strftime("%H:%M"), r.share) for r in rows]


def test_spread_shapes(spark):
    f = flights(spark, [("A1", "2026-04-10 08:00", 200, 0, 2), ("A2", "2026-04-10 08:15", 200, 0, 2),
                        ("A3", "2026-04-10 08:30", 300, 0, 2), ("A4", "2026-04-10 08:00", 1, 0, 2),
                        ("B1_ARR", "2026-04-10 08:00", 200, 0, 2)])
    frag = dm.spread_flights(fl.prepared_flights(f))

    def by(fid):
        return frag.filter(F.col("flight_id") == fid)

    assert _shares(by("A1"), "checkin") == [("04:30", 4), ("05:00", 26), ("05:30", 71), ("06:00", 71),
                                            ("06:30", 26), ("07:00", 4)]
    assert [s for _, s in _shares(by("A2"), "checkin")] == [11, 49, 80, 49, 11, 1]
    assert _shares(by("A2"), "checkin")[0][0] == "05:00"
    assert [s for _, s in _shares(by("A3"), "checkin")] == [5, 39, 106, 106, 39, 5]
    assert _shares(by("A4"), "checkin") == []
    assert _shares(by("B1_ARR"), "arrivals") == [("07:30", 3), ("08:00", 175), ("08:30", 22)]
    assert _shares(by("A1"), "departures_gate") == [("06:30", 21), ("07:00", 157), ("07:30", 21)]
    assert by("B1_ARR").filter(F.col("zone") != "arrivals").count() == 0


def _two_flights(spark):
    return flights(spark, [("D1", "2026-04-10 08:00", 200, 0, 2), ("D2", "2026-04-10 08:30", 300, 0, 2)])


def test_two_flights_features(spark):
    demand = dm.window_demand(fl.prepared_flights(_two_flights(spark)))
    feats = dm.checkin_features(demand).orderBy("window_start").collect()
    assert [r.total_pax for r in feats] == [4, 31, 110, 177, 132, 43, 5]
    assert [r.num_flights for r in feats] == [1, 2, 2, 2, 2, 2, 1]
    assert [r.pax_lag1 for r in feats] == [0, 4, 31, 110, 177, 132, 43]
    assert [round(r.pax_roll3, 3) for r in feats] == [0, 4, 17.5, 48.333, 106, 139.667, 117.333]
    assert [r.congestion_delay for r in feats] == [0, 0, 0, 1.5, 12.3, 11.0, 5.5]
    cong = dm.congestion_delay(demand).orderBy("window_start").collect()
    assert [r.ema for r in cong] == [0, 0, 0, 5, 41, 36.5, 18.25]
    # no delay anywhere, so the imputed delay is the congestion delay
    assert [r.avg_delay for r in feats] == [0, 0, 0, 1.5, 12.3, 11.0, 5.5]
    assert feats[0].hour == 4 and feats[0].minute == 30 and feats[0].day_of_week == 4
    assert feats[3].is_peak_hour == 1 and feats[0].is_peak_hour == 0


def test_two_flights_flow_and_alerts(spark):
    demand = dm.window_demand(fl.prepared_flights(_two_flights(spark)))
    pol = policy(spark)
    fc = flow.five_zone_forecast(flow.schedule_forecast(demand), pol)
    loads = {z: [(r.window_start.strftime("%H:%M"), r.predicted_load)
                 for r in fc.filter(F.col("zone") == z).orderBy("window_start").collect()]
             for z in ("security", "gate")}
    assert [v for _, v in loads["security"]] == [4, 28, 99, 159, 119, 39, 4]
    assert loads["security"][0][0] == "04:50"
    assert [v for _, v in loads["gate"]] == [4, 27, 97, 156, 117, 38, 4]
    assert loads["gate"][0][0] == "05:20"
    req = staffing.required_staff(fc, pol)
    desks = [r.units for r in req.filter(F.col("zone") == "checkin").orderBy("window_start").collect()]
    assert desks == [1, 1, 2, 4, 3, 1, 1]
    start = spark.createDataFrame([(1, "checkin", 1)], "site_id bigint, zone string, units_open bigint")
    alerts = staffing.zone_alerts(req, start, pol, "checkin").orderBy("window_start").collect()
    assert [(a.window_start.strftime("%H:%M"), a.type, a.units_to_add, a.units_to_close) for a in alerts] == [
        ("05:30", "checkin_open", 1, 0), ("06:00", "checkin_open", 2, 0),
        ("06:30", "checkin_close", 0, 1), ("07:00", "checkin_close", 0, 2)]
    # initial staffing plus all signed changes equals the last requirement
    assert 1 + sum(a.units_to_add - a.units_to_close for a in alerts) == desks[-1]
    kpi = reports.forecast_kpis(req).filter(F.col("zone") == "checkin").first()
    assert (kpi.total_load, kpi.peak_load, kpi.peak_window) == (502, 177, datetime(2026, 4, 10, 6, 0))
    sav = reports.staffing_savings(req, pol).first()
    assert (sav.planned_hours, sav.flat_hours, sav.daily_saving, sav.annual_saving) == (6.5, 14.0, 135.0, 49275.0)


def test_required_units_pick_highest_threshold(spark):
    pol = policy(spark)
    fc = spark.createDataFrame([(1, "checkin", datetime(2026, 4, 10, h), load) for h, load in
                                enumerate([69, 70, 119, 120, 164, 165])],
                               "site_id bigint, zone string, window_start timestamp_ntz, predicted_load bigint")
    units = [r.units for r in staffing.required_staff(fc, pol).orderBy("window_start").collect()]
    assert units == [1, 2, 2, 3, 3, 4]
    odd = policy(spark, overrides={"checkin": [(120, 2, 2), (70, 5, 1), (165, 3, 3)]})
    units = [(r.units, r.level) for r in staffing.required_staff(fc, odd).orderBy("window_start").collect()]
    assert units == [(1, 0), (5, 1), (5, 1), (2, 2), (2, 2), (3, 3)]


def test_arrivals_alert_lead(spark):
    pol = policy(spark)
    fc = spark.createDataFrame([(1, "arrivals", datetime(2026, 4, 10, 8), 175)],
                               "site_id bigint, zone string, window_start timestamp_ntz, predicted_load bigint")
    start = spark.createDataFrame([(1, "arrivals", 1)], "site_id bigint, zone string, units_open bigint")
    a = staffing.zone_alerts(staffing.required_staff(fc, pol), start, pol, "arrivals").first()
    assert a.units_to_add == 3 and a.window_start == datetime(2026, 4, 10, 7, 30)
    assert a.load_window == datetime(2026, 4, 10, 8, 0) and a.message.startswith("08:00")


def test_bands_and_queue_wait(spark):
    fc = spark.createDataFrame([(1, "checkin", datetime(2026, 4, 10, h), v) for h, v in
                                enumerate([100, 50, 51, 75, 76])],
                               "site_id bigint, zone string, window_start timestamp_ntz, predicted_load bigint")
    bands = [r.band for r in reports.load_bands(fc).orderBy("window_start").collect()]
    assert bands == ["HIGH", "LOW", "MED", "MED", "HIGH"]
    req = spark.createDataFrame([(1, "checkin", datetime(2026, 4, 10, h), v, 1, 0) for h, v in
                                 enumerate([0, 96, 119])],
                                "site_id bigint, zone string, window_start timestamp_ntz, predicted_load bigint, "
                                "units bigint, level bigint")
    waits = [r.wait_min for r in reports.queue_wait(req).orderBy("window_start").collect()]
    assert waits == [0.0, 1.0, 45.0]


def test_dedup_keeps_first_loaded(spark):
    f = flights(spark, [("X", "2026-04-10 08:00", 100, 0, 1), ("X", "2026-04-10 08:00", 120, 0, 1),
                        ("x", "2026-04-10 08:00", 130, None, 0), (None, "2026-04-10 09:00", 1, 0, 1)])
    rows = fl.prepared_flights(f).orderBy("flight_id").collect()
    assert [(r.flight_id, r.pax_count, r.delay_min, r.checkin_desks) for r in rows] == [
        ("X", 100, 0, 1), ("x", 130, 0, 1)]


def test_congestion_counts_every_earlier_row(spark):
    """One crowded window, then quiet ones: the average halves with each row and never jumps to zero."""
    start = datetime(2025, 9, 1)
    rows = [(1, "history", start + timedelta(minutes=30 * i), 1100 if i in (0, 70) else 10, 2) for i in range(200)]
    demand = spark.createDataFrame(rows, "site_id bigint, dataset string, window_start timestamp_ntz, total_pax bigint, checkin_desks bigint")
    expected = [0.0]
    for row in rows[:-1]:
        expected.append(expected[-1] / 2 + max(0, row[3] - 100) / 2)
    got = [r.ema for r in dm.with_congestion(demand).orderBy("window_start").collect()]
    assert got == pytest.approx(expected, rel=1e-12, abs=0)


def test_shares_are_looked_up_for_each_flight(spark, data_dir, capsys):
    dm.spread_flights(fl.prepared_flights(spark.read.parquet(f"{data_dir}/sf0.001/flights.parquet"))).explain()
    lines = capsys.readouterr().out.splitlines()
    assert any("EXP(" in line for line in lines) and not any("EXP(" in line and "pax_count" in line for line in lines)
