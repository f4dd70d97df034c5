"""Queries over a directory of stored tables: each takes (spark, base) and returns a DataFrame.

``base`` is a folder holding the tables as ``<name>.parquet``. Parameters that pin
a run to a moment (``as_of`` dates, look-back hours, the board cursor) are module
constants describing the stored period, and every operator also accepts them as
arguments.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.functions.zones import ARRIVALS, BOARDING, CHECKIN, GATE, SECURITY
from paxflow.operators import augment as aug
from paxflow.operators import demand as dm
from paxflow.operators import flights as fl
from paxflow.operators import flow
from paxflow.operators import lifecycle as lc
from paxflow.operators import reports as rp
from paxflow.operators import sensors as sn
from paxflow.operators import staffing as st
from paxflow.operators import thresholds as th
from paxflow.plans.context import Context, SensorContext

# The stored period: uploads are cleaned relative to this day, sensor look-backs end
# at its midnight (UTC), and the stored label set was exported one week earlier.
UPLOAD_AS_OF = date(2025, 11, 3)
SENSOR_AS_OF = "2025-11-03 00:00:00"
SENSOR_LOOKBACK_HOURS = 504
CALIBRATION_HOURS = 48
STORED_LABELS_AS_OF = "2025-10-27 00:00:00"
BOARD_CURSOR = "2025-10-27 06:10:00"


# --- stored flights and demand -------------------------------------------------

def coerce_measures(spark: SparkSession, base: str) -> DataFrame:
    return fl.coerce_measures(Context(spark, base).t.flights)


def dedup_flights(spark: SparkSession, base: str) -> DataFrame:
    return Context(spark, base).prepared


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    return rp.dataset_profile(Context(spark, base).prepared)


def spread_checkin(spark: SparkSession, base: str) -> DataFrame:
    return dm.spread_zone(Context(spark, base).prepared, CHECKIN)


def spread_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return dm.spread_zone(Context(spark, base).prepared, ARRIVALS)


def spread_boarding(spark: SparkSession, base: str) -> DataFrame:
    return dm.spread_zone(Context(spark, base).prepared, BOARDING)


def window_demand(spark: SparkSession, base: str) -> DataFrame:
    return Context(spark, base).demand


def congestion_delay(spark: SparkSession, base: str) -> DataFrame:
    return dm.congestion_delay(Context(spark, base).demand)


def checkin_features(spark: SparkSession, base: str) -> DataFrame:
    return dm.checkin_features(Context(spark, base).demand)


def arrivals_features(spark: SparkSession, base: str) -> DataFrame:
    return dm.arrivals_features(Context(spark, base).demand)


def boarding_features(spark: SparkSession, base: str) -> DataFrame:
    return dm.boarding_features(Context(spark, base).demand)


# --- forecasts, staffing and alerts ----------------------------------------------

def security_forecast(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return flow.security_forecast(c.schedule_forecast, c.policy)


def gate_forecast(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return flow.gate_forecast(flow.security_forecast(c.schedule_forecast, c.policy), c.policy)


def required_staff(spark: SparkSession, base: str) -> DataFrame:
    return Context(spark, base).required


def current_staffing(spark: SparkSession, base: str) -> DataFrame:
    return Context(spark, base).staffing


def checkin_alerts(spark: SparkSession, base: str) -> DataFrame:
    return Context(spark, base).alerts(CHECKIN)


def security_alerts(spark: SparkSession, base: str) -> DataFrame:
    return Context(spark, base).alerts(SECURITY)


def gate_alerts(spark: SparkSession, base: str) -> DataFrame:
    return Context(spark, base).alerts(GATE)


def arrivals_alerts(spark: SparkSession, base: str) -> DataFrame:
    return Context(spark, base).alerts(ARRIVALS)


def boarding_alerts(spark: SparkSession, base: str) -> DataFrame:
    return Context(spark, base).alerts(BOARDING)


def five_zone_alerts_plan(c: Context) -> DataFrame:
    """All five zones' alerts from one staffing plan; arrivals at their lead time."""
    a = st.staffing_alerts(c.required, c.staffing, c.policy)
    return a.select(*st.ALERT_COLUMNS[:-1])


def five_zone_alerts_preview(spark: SparkSession, base: str) -> DataFrame:
    return five_zone_alerts_plan(Context(spark, base))


# --- alert lifecycle ---------------------------------------------------------------

def acknowledge_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Context(spark, base).t
    return lc.acknowledge_alerts(t.issued_alerts, t.alert_actions)


def resolve_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Context(spark, base).t
    return lc.resolve_alerts(t.issued_alerts, t.alert_actions)


def annotate_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = Context(spark, base).t
    return lc.annotate_alerts(t.issued_alerts, t.alert_actions)


def _current_alerts(c: Context) -> DataFrame:
    return lc.lifecycle(c.t.issued_alerts, c.t.alert_actions)


def list_alerts(spark: SparkSession, base: str) -> DataFrame:
    return lc.list_alerts(_current_alerts(Context(spark, base)), CHECKIN, "OPEN")


def alert_feed(spark: SparkSession, base: str) -> DataFrame:
    return lc.alert_feed(_current_alerts(Context(spark, base)))


def zone_status(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return lc.zone_status(c.policy, c.staffing, _current_alerts(c))


def notification_outbox(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return lc.notification_outbox(_current_alerts(c), c.t.issued_alerts, c.t.recipients, c.policy)


# --- policy and thresholds -----------------------------------------------------------

def apply_policy(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return th.apply_policy_updates(c.policy, c.t.policy_updates)


def _history_checkin_features(c: Context) -> DataFrame:
    return dm.checkin_features(c.demand).filter(F.col("dataset") == "history")


def effective_load(spark: SparkSession, base: str) -> DataFrame:
    return th.effective_load(_history_checkin_features(Context(spark, base)))


def load_profile(spark: SparkSession, base: str) -> DataFrame:
    return th.load_profile(th.effective_load(_history_checkin_features(Context(spark, base))))


def recommend_thresholds(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return th.recommend_thresholds(th.load_profile(th.effective_load(_history_checkin_features(c))))


# --- reports ----------------------------------------------------------------------------

def forecast_kpis(spark: SparkSession, base: str) -> DataFrame:
    return rp.forecast_kpis(Context(spark, base).required)


def busiest_windows(spark: SparkSession, base: str) -> DataFrame:
    return rp.busiest_windows(Context(spark, base).required)


def _checkin_schedule_forecast(c: Context) -> DataFrame:
    return c.schedule_forecast.filter(F.col("zone") == CHECKIN)


def risk_windows(spark: SparkSession, base: str) -> DataFrame:
    return rp.risk_windows(_checkin_schedule_forecast(Context(spark, base)))


def operations_summary(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return rp.operations_summary(_checkin_schedule_forecast(c), c.alerts(CHECKIN))


def staffing_savings(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return rp.staffing_savings(c.required, c.policy)


def load_bands(spark: SparkSession, base: str) -> DataFrame:
    return rp.load_bands(Context(spark, base).required)


def queue_wait(spark: SparkSession, base: str) -> DataFrame:
    return rp.queue_wait(Context(spark, base).required)


def upcoming_board(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return rp.upcoming_board(c.required, c.t.sites, BOARD_CURSOR)


def augment_history(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return aug.augment_history(c.prepared.filter(F.col("dataset") == "schedule"))


# --- sensors --------------------------------------------------------------------------

def decode_sensor_payloads(spark: SparkSession, base: str) -> DataFrame:
    return SensorContext(spark, base).readings


def sensor_rejects(spark: SparkSession, base: str) -> DataFrame:
    return SensorContext(spark, base).rejects


def sensor_window_totals(spark: SparkSession, base: str) -> DataFrame:
    return sn.window_totals(SensorContext(spark, base).readings, SENSOR_AS_OF, SENSOR_LOOKBACK_HOURS)


def _sensor_forecast(c: Context) -> DataFrame:
    return c.forecast


def match_readings(spark: SparkSession, base: str) -> DataFrame:
    c = SensorContext(spark, base)
    return sn.match_readings(_sensor_forecast(c), c.readings)


def reconcile_forecast(spark: SparkSession, base: str) -> DataFrame:
    c = SensorContext(spark, base)
    return sn.reconcile(_sensor_forecast(c), sn.window_totals(c.readings))


def reconcile_summary(spark: SparkSession, base: str) -> DataFrame:
    c = SensorContext(spark, base)
    return sn.reconcile_summary(sn.reconcile(_sensor_forecast(c), sn.window_totals(c.readings)))


def calibrate_flow(spark: SparkSession, base: str) -> DataFrame:
    c = SensorContext(spark, base)
    return sn.calibrate_flow(c.readings, c.policy, SENSOR_AS_OF, CALIBRATION_HOURS)


def forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    from paxflow.operators.model import error_metrics
    c = SensorContext(spark, base)
    f = _checkin_schedule_forecast(c).select("site_id", "window_start", "predicted_load")
    t = sn.window_totals(c.readings, SENSOR_AS_OF, SENSOR_LOOKBACK_HOURS).filter(F.col("zone") == CHECKIN) \
        .select("site_id", "window_start", F.col("total_in").alias("actual"))
    return error_metrics(f.join(t, ["site_id", "window_start"]), "predicted_load", "actual", ["site_id"])


# --- sensor labels and training rows ---------------------------------------------------------


# --- uploads ------------------------------------------------------------------------------
