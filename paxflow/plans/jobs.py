"""End-to-end jobs: uploads, snapshots, alert runs, lifecycle, sensor feedback, thresholds.

Each job writes its tables under the session's shared checkpoint folder, every
write to a new location (never over a table the same plan reads), and returns the
stored result read back. Jobs take the folder of stored input tables as ``base``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.functions.zones import ALL_ZONES
from paxflow.operators import cleaning as cl
from paxflow.operators import lifecycle as lc
from paxflow.operators import sensors as sn
from paxflow.operators import staffing as st
from paxflow.operators import thresholds as th
from paxflow.plans import queries as q
from paxflow.plans.context import Context, SensorContext
from paxflow.sources import store
from paxflow.sources import uploads as up

FLIGHT_OUT = ["site_id", "flight_id", "scheduled_time", "pax_count", "delay_min", "checkin_desks"]


# --- uploads ------------------------------------------------------------------------

def _uploads(c: Context, kind: str) -> DataFrame:
    return c.t.schedule_uploads.filter(F.col("upload_kind") == kind)


def stored_movements(uploads: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """All movements with parsed times, and all headers. The uploads are read once for each."""
    spark = uploads.sparkSession
    hdr = store.write_new_version(spark, up.headers(uploads), "upload_headers")
    return store.write_new_version(spark, cl.parsed_movements(uploads, hdr, as_of), "upload_movements"), hdr


def clean_uploads(uploads: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(cleaned rows, uploads that cleaned, rejected names, layout errors)."""
    moves, hdr = stored_movements(uploads, as_of)
    ok = cl.resolve_roles(hdr).filter(F.col("layout") != "error").select(*up.UPLOAD_KEY, "site_id")
    return cl.clean_movements(cl.assign_times(moves, as_of)), ok, up.rejected_uploads(uploads), cl.upload_errors(hdr)


def new_history_rows(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Cleaned rows whose (site, id, time) is not stored; the earliest upload wins a shared key."""
    key = ["site_id", "flight_id", "scheduled_time"]
    first = cleaned.groupBy(*key).agg(F.min_by(
        F.struct("file_name", "pax_count", "delay_min", "checkin_desks", "effective_time"),
        F.struct("uploaded_at", "file_name")).alias("w"))
    first = first.select(*key, "w.file_name", "w.pax_count", "w.delay_min", "w.checkin_desks", "w.effective_time")
    return first.join(stored.select(*key), key, "left_anti")


def ingest_manifest(cleaned: DataFrame, ok_uploads: DataFrame) -> DataFrame:
    """Per file name, its latest upload that cleaned: flights and time range before any merge."""
    latest = ok_uploads.groupBy("file_name").agg(F.max_by(F.struct("uploaded_at", "site_id"), "uploaded_at").alias("u")) \
        .select("file_name", "u.uploaded_at", "u.site_id")
    stats = cleaned.groupBy(*up.UPLOAD_KEY).agg(
        F.count(F.lit(1)).alias("flights"), F.min("scheduled_time").alias("date_from"),
        F.max("scheduled_time").alias("date_to"))
    return latest.join(stats, up.UPLOAD_KEY, "left").select(
        F.col("file_name").alias("filename"), "site_id", "uploaded_at",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"), "date_from", "date_to")


def stored_flights(c: Context) -> store.StoredTable:
    """Flights of each site and kind, ``history`` or ``schedule``."""
    given = c.prepared.select("site_id", F.col("dataset").alias("kind"), *FLIGHT_OUT[1:], "effective_time")
    return c.store.table("flights", given, ["site_id", "kind"])


def add_to_history(c: Context, cleaned: DataFrame, times: tuple | None = None) -> DataFrame:
    """Append the cleaned flights that the stored history lacks, and return them.

    ``times`` holds their first and last scheduled time, if known: no other stored flights are compared then.
    """
    flights = stored_flights(c)
    history = flights.current().filter(F.col("kind") == "history")
    if times:
        history = history.filter(F.col("scheduled_time").between(*map(F.lit, times)))
    new = new_history_rows(history, cleaned)
    new = store.write_new_version(c.spark, new, "history_additions")
    flights.append(new.withColumn("kind", F.lit("history")))
    return new


def stored_manifest(c: Context) -> store.StoredTable:
    """The latest upload of every training file that cleaned."""
    schema = c.spark.createDataFrame([], "filename string, site_id bigint, uploaded_at timestamp, flights bigint, "
                                         "date_from timestamp_ntz, date_to timestamp_ntz").schema
    return c.store.new_table("manifest", schema, ["site_id"])


def update_manifest(c: Context, files: DataFrame) -> None:
    """Enter the files of a run; a file name keeps its latest upload."""
    manifest = stored_manifest(c)
    earlier = manifest.current()
    latest = earlier.unionByName(files).groupBy("filename").agg(F.max_by(F.struct(*files.columns), "uploaded_at").alias("f"))
    same = earlier.join(files.select("filename"), "filename", "left_semi")
    sites = store.write_new_version(c.spark, files.select("site_id").union(same.select("site_id")).distinct(), "manifest_sites")
    manifest.replace(latest.select("f.*").join(sites, "site_id", "left_semi"), also=sites)


def upload_training(c: Context, uploads: DataFrame, as_of) -> DataFrame:
    """Clean training uploads, append new flights to the stored history, update the manifest.

    Returns the history after the merge. Running it again on the same uploads appends nothing.
    """
    spark = c.spark
    cleaned, ok, rejected, errors = clean_uploads(uploads, as_of)
    cleaned = store.write_new_version(spark, cleaned, "cleaned_uploads")
    store.write_new_version(spark, rejected, "upload_rejects")
    store.write_new_version(spark, errors, "upload_errors")
    add_to_history(c, cleaned)
    update_manifest(c, ingest_manifest(cleaned, ok))
    return stored_flights(c).current().filter(F.col("kind") == "history").select(*FLIGHT_OUT, "effective_time")


def upload_training_job(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    return upload_training(c, _uploads(c, "training"), q.UPLOAD_AS_OF)


def harmonize_columns(spark: SparkSession, base: str) -> DataFrame:
    """The role of every header; files without a flight column are written to a table with their columns."""
    hdr = store.write_new_version(spark, up.headers(Context(spark, base).t.schedule_uploads), "upload_headers")
    store.write_new_version(spark, cl.upload_errors(hdr), "upload_errors")
    return q.harmonize_columns(spark, base)


def repair_times(spark: SparkSession, base: str) -> DataFrame:
    """Movements with a time: the parsed one, or an assigned one where none of an upload parsed."""
    moves, _ = stored_movements(Context(spark, base).t.schedule_uploads, q.UPLOAD_AS_OF)
    return cl.assign_times(moves, q.UPLOAD_AS_OF).select(
        "file_name", "uploaded_at", "line_no", "flight_id", "scheduled_time", "repaired")


def clean_flights(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned flights; files without a flight column are written to a table with their columns."""
    cleaned, _, _, errors = clean_uploads(Context(spark, base).t.schedule_uploads, q.UPLOAD_AS_OF)
    store.write_new_version(spark, errors, "upload_errors")
    return cleaned


def append_history(spark: SparkSession, base: str) -> DataFrame:
    """Append the new flights of training uploads to the stored history, and return them."""
    c = Context(spark, base)
    cleaned, _, _, _ = clean_uploads(_uploads(c, "training"), q.UPLOAD_AS_OF)
    return add_to_history(c, cleaned).select(
        "site_id", "file_name", "flight_id", "scheduled_time", "pax_count", "delay_min", "checkin_desks")


def ingest_manifest_query(spark: SparkSession, base: str) -> DataFrame:
    cleaned, ok, _, _ = clean_uploads(_uploads(Context(spark, base), "training"), q.UPLOAD_AS_OF)
    return store.write_new_version(spark, ingest_manifest(cleaned, ok), "ingest_manifest")


def latest_schedules(uploads: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Per site, the cleaned flights of its latest accepted schedule upload."""
    cleaned, ok, _, _ = clean_uploads(uploads, as_of)
    latest = ok.groupBy("site_id").agg(F.max(F.struct("uploaded_at", "file_name")).alias("u")) \
        .select("site_id", "u.uploaded_at", "u.file_name")
    return cleaned.join(latest, [*up.UPLOAD_KEY, "site_id"]).select(
        "site_id", "file_name", "flight_id", "scheduled_time", "pax_count", "delay_min", "checkin_desks",
        "effective_time"), latest


def refresh_schedules(c: Context) -> tuple[DataFrame, DataFrame]:
    """Replace each site's stored schedule with its latest accepted upload; returns its flights and the sites."""
    rows, latest = latest_schedules(_uploads(c, "schedule"), q.UPLOAD_AS_OF)
    rows = store.write_new_version(c.spark, rows, "new_schedules", ["site_id"])
    sites = latest.select("site_id", F.lit("schedule").alias("kind"))
    stored_flights(c).replace(rows.withColumn("kind", F.lit("schedule")), sites)
    return rows, sites.select("site_id")


def upload_schedule_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace each site's stored schedule with its latest accepted upload, cleaned."""
    rows, _ = refresh_schedules(Context(spark, base))
    return rows


# --- snapshots ---------------------------------------------------------------------------

def replace_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Store the given schedules and histories, each replacing its site's earlier one, and read them back."""
    c = Context(spark, base)
    rows = c.prepared.select("site_id", F.col("dataset").alias("kind"), *FLIGHT_OUT[1:])
    snapshots = c.store.new_table("snapshots", rows.schema, ["site_id", "kind"])
    snapshots.replace(rows)
    return snapshots.current()


# --- alert runs -------------------------------------------------------------------------

ALERT_ROW = ["alert_id", "site_id", "zone", "window_start", "type", "predicted_load", "units_to_open", "units_to_add",
             "units_to_close", "message", "status", "created_at", "acknowledged_by", "acknowledged_at", "note", "run_id"]


def stored_alert_rows(alerts: DataFrame, run_id: str) -> DataFrame:
    """New alert rows: OPEN, no acknowledgement or note, an id stable for the same run."""
    key = F.concat_ws("|", F.col("site_id").cast("string"), F.col("zone"),
                      F.col("window_start").cast("string"), F.lit(run_id))
    return alerts.select(
        F.sha2(key, 256).substr(1, 32).alias("alert_id"), "site_id", "zone", "window_start", "type",
        "predicted_load", "units_to_open", "units_to_add", "units_to_close", "message",
        F.lit("OPEN").alias("status"), F.current_timestamp().alias("created_at"),
        F.lit(None).cast("string").alias("acknowledged_by"), F.lit(None).cast("timestamp").alias("acknowledged_at"),
        F.lit(None).cast("string").alias("note"), F.lit(run_id).alias("run_id"),
    )


def stored_alerts(c: Context) -> store.StoredTable:
    given = c.t.issued_alerts.withColumn("zone", F.coalesce("zone", F.lit("checkin")))
    return c.store.table("alerts", given.select(*ALERT_ROW), ["site_id", "zone"])


def replace_alert_run(c: Context, alerts: DataFrame, covered: DataFrame, run_id: str) -> DataFrame:
    """Replace every covered (site, zone)'s stored alerts with the run's alerts, also when empty."""
    table = stored_alerts(c)
    table.replace(stored_alert_rows(alerts, run_id), covered)
    return table.current()


def mark_of(rows: DataFrame) -> str:
    """A short text that is equal for equal rows, whatever their order."""
    row = F.xxhash64(*[F.col(c).cast("string") for c in rows.columns])
    total = rows.agg(F.sum(row.cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).first()
    return f"{int(total.s or 0) % 2**64:016x}-{total.n}"


def stored_forecast(c: Context) -> store.StoredTable:
    schema = c.spark.createDataFrame([], "site_id bigint, zone string, window_start timestamp_ntz, "
                                         "predicted_load bigint, upstream_load bigint").schema
    return c.store.new_table("forecast", schema, ["site_id", "zone"])


def five_zone_alert_run(spark: SparkSession, c: Context, forecast: DataFrame, run_kind: str):
    """Alerts of all five zones on a forecast; stores forecasts and replaces stored alerts.

    The run's id follows from the forecast and its alerts: storing the same run again keeps
    the ids of its alerts. A new forecast, policy or staffing that changes them gives new
    ones, so that earlier acknowledgements don't apply.
    """
    covered = c.policy.select("site_id", "zone").filter(F.col("zone").isin(*ALL_ZONES))
    forecasts = stored_forecast(c)
    forecasts.replace(forecast, also=covered)
    fc = forecasts.current()
    req = st.required_staff(fc, c.policy)
    alerts = store.write_new_version(spark, st.staffing_alerts(req, c.staffing, c.policy), "run_alerts")
    stored = replace_alert_run(c, alerts, covered, f"{run_kind}-{mark_of(fc)}-{mark_of(alerts)}")
    return fc, alerts, stored


def _schedule_checkin_stored(spark: SparkSession, c: Context) -> DataFrame:
    """The check-in forecast is stored once; security, gate and alerts read the stored copy."""
    from paxflow.operators import flow
    modelled = store.write_new_version(spark, c.schedule_forecast, "schedule_forecast", ["zone"])
    return flow.five_zone_forecast(modelled, c.policy)


def five_zone_alerts(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    _, alerts, _ = five_zone_alert_run(spark, c, _schedule_checkin_stored(spark, c), "schedule-run")
    return alerts.select(*st.ALERT_COLUMNS[:-1])


def replace_alerts(spark: SparkSession, base: str) -> DataFrame:
    c = Context(spark, base)
    _, _, stored = five_zone_alert_run(spark, c, _schedule_checkin_stored(spark, c), "schedule-run")
    return stored.select("alert_id", "site_id", "zone", "window_start", "type", "predicted_load",
                         "units_to_open", "units_to_add", "units_to_close", "status", "created_at")


# --- lifecycle -------------------------------------------------------------------------------

def alert_lifecycle_job(spark: SparkSession, base: str) -> DataFrame:
    """Apply the action log: write the alert table, current staffing and unmatched actions."""
    c = Context(spark, base)
    alerts, actions = c.t.issued_alerts, c.t.alert_actions
    store.write_new_version(spark, c.staffing, "staffing")
    store.write_new_version(spark, lc.unmatched_actions(alerts, actions), "unmatched_actions")
    return store.write_new_version(spark, lc.lifecycle(alerts, actions), "alerts_current")


# --- sensors ------------------------------------------------------------------------------------

def append_readings_to(readings: DataFrame, path: str) -> None:
    rows = readings.withColumn("reading_date", F.to_date("local_ts")).drop("local_ts")
    store.append_rows(rows, path, ["reading_date"])


READINGS_SCHEMA = ("msg_id bigint, site_id bigint, device_eui string, zone string, ts timestamp, "
                   "window_start timestamp_ntz, count_in bigint, count_out bigint, reading_date date")


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings log, with partition values typed as written."""
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def append_readings(spark: SparkSession, base: str) -> DataFrame:
    c = SensorContext(spark, base)
    path = store.new_location(spark, "readings")
    append_readings_to(c.readings, path)
    return read_readings(spark, path).select(
        "msg_id", "site_id", "device_eui", "zone", "ts", "window_start", "count_in", "count_out", "reading_date")


def sensor_feedback_job(spark: SparkSession, base: str) -> DataFrame:
    """Decode and log readings, reconcile, calibrate flow factors and upsert sensor labels."""
    c = SensorContext(spark, base)
    c.store_parsed()
    c.store_demand()
    log = store.new_location(spark, "readings")
    append_readings_to(c.readings, log)
    store.write_new_version(spark, c.rejects, "quarantine")
    readings = read_readings(spark, log)
    c.decoded = readings, c.rejects  # labels are made from the log too
    rec = sn.reconcile(c.forecast, sn.window_totals(readings))
    out = store.write_new_version(spark, rec, "reconciliation", ["site_id", "zone"])
    cal = sn.calibrate_flow(readings, c.policy, q.SENSOR_AS_OF, q.CALIBRATION_HOURS)
    store.write_new_version(spark, sn.apply_calibration(c.policy, cal), "zone_policy")
    stored_labels = store.write_new_version(spark, q.labels_as_of(c, q.STORED_LABELS_AS_OF), "sensor_labels")
    store.write_new_version(spark, q.upsert_labels_plan(c, stored_labels), "sensor_labels")
    return out.select("site_id", "zone", "window_start", "predicted_load", "actual_count", "ratio", "status",
                      "corrected_load")


def upsert_labels(spark: SparkSession, base: str) -> DataFrame:
    c = SensorContext(spark, base)
    stored = store.write_new_version(spark, q.labels_as_of(c, q.STORED_LABELS_AS_OF), "sensor_labels")
    merged = store.write_new_version(spark, q.upsert_labels_plan(c, stored), "sensor_labels")
    return merged.select("site_id", "window_start", "batch", "total_pax", "num_flights")


# --- thresholds ----------------------------------------------------------------------------------

def threshold_autodetect_job(spark: SparkSession, base: str) -> DataFrame:
    """Profile history, recommend check-in thresholds and write them into a new policy version."""
    c = Context(spark, base)
    rec = q.recommend_thresholds(spark, base)
    checkin = th.apply_recommendation(c.policy, rec)
    others = c.policy.filter(F.col("zone") != "checkin")
    updated = checkin.join(c.policy.filter(F.col("zone") == "checkin").drop("baseline", "tiers"), "site_id")
    policy = others.unionByName(updated.drop("changed"))
    store.write_new_version(spark, policy, "zone_policy")
    return checkin


# --- decoding and scanning with their side tables ---------------------------------------

def decode_sensor_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Decoded readings; messages that cannot be decoded are written to a quarantine table."""
    c = SensorContext(spark, base)
    c.store_parsed()
    store.write_new_version(spark, c.rejects, "quarantine")
    return c.readings


def scan_schedules(spark: SparkSession, base: str) -> DataFrame:
    """Fields of accepted uploads; names of rejected uploads are written to a table."""
    uploads = Context(spark, base).t.schedule_uploads
    store.write_new_version(spark, up.rejected_uploads(uploads), "upload_rejects")
    return up.scan_schedules(uploads)
