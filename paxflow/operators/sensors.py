"""People-counter readings: decoding, window totals, reconciliation and calibration.

Messages are parsed with ``try_parse_json`` into VARIANT values, so decoding stays
in the JVM and a broken message yields a reject row instead of an error. Readings
are bucketed on the site's wall clock so they line up with flight windows.
Aggregates run before every join, so a device that sends a tenth of all messages
is combined map-side and never forms a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxflow.functions.numeric import round_half_even, round_to_long
from paxflow.functions.timecols import (
    ceil_minutes, floor_minutes, instant_lit, instant_to_local_wall, add_minutes,
)
from paxflow.functions.zones import CHECKIN, GATE, SECURITY

READING_COLUMNS = ["msg_id", "site_id", "device_eui", "zone", "ts", "local_ts", "window_start",
                   "count_in", "count_out"]
MILLIS_THRESHOLD = 10 ** 12
INTEGER_TEXT = r"^-?[0-9]+$"

# Thresholds on actual/predicted used to classify a reconciled window.
ESCALATE_RATIO = 1.2
CONFIRM_RATIO = 0.8
OVERESTIMATE_RATIO = 0.5
# Minimum number of paired windows before a flow factor is calibrated.
MIN_CALIBRATION_MATCHES = 5


PAYLOAD_FIELDS = ["device_eui", "timestamp", "zone", "people_count_in", "people_count_out", "line1_in",
                  "line1_out"]
# Count fields that may be JSON null (they are optional in the message format).
NULLABLE_FIELDS = {"timestamp", "line1_in", "line1_out"}


# Epoch seconds of the years 1 to 9999; a timestamp outside them is rejected, not converted.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)


def _int_field(name: str):
    """(value, problem) for an integer field that may be a number or integer text.

    The field was extracted once as VARIANT into column ``_f_<name>``.
    """
    f = F.col(f"_f_{name}")
    text = F.col(f"_t_{name}")
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    null = F.is_variant_null(f)
    bad = f.isNotNull() & value.isNull() & (F.lit(name in NULLABLE_FIELDS) & null).eqNullSafe(F.lit(False))
    return value, bad


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse message bodies; adds decoded columns and ``reject_reason`` (NULL for readings).

    A reading needs a JSON object body with a string ``device_eui``. Counts and the
    timestamp must be integers or integer text; ``line1_*`` and ``timestamp`` may be
    null, the ``people_count_*`` counts may not. ``zone``, when present, must be a string.
    The body is parsed once, each field is extracted once, and every check reads
    the extracted field.
    """
    p = payloads.withColumn("_v", F.try_parse_json(F.col("body")))
    p = p.withColumns({f"_f_{n}": F.variant_get(F.col("_v"), f"$.{n}", "variant") for n in PAYLOAD_FIELDS})
    p = p.withColumns({
        **{f"_t_{n}": F.variant_get(F.col(f"_f_{n}"), "$", "string") for n in PAYLOAD_FIELDS},
        "_obj": F.schema_of_variant(F.col("_v")).startswith("OBJECT"),
        "_dev_str": F.schema_of_variant(F.col("_f_device_eui")) == "STRING",
        "_zone_ok": F.col("_f_zone").isNull() | (F.schema_of_variant(F.col("_f_zone")) == "STRING"),
    })
    pc_in, bad_pc_in = _int_field("people_count_in")
    pc_out, bad_pc_out = _int_field("people_count_out")
    l1_in, bad_l1_in = _int_field("line1_in")
    l1_out, bad_l1_out = _int_field("line1_out")
    ts_raw, bad_ts = _int_field("timestamp")
    seconds = F.when(ts_raw > MILLIS_THRESHOLD, ts_raw / 1000).otherwise(ts_raw)
    bad_ts = bad_ts | F.coalesce(~seconds.between(*TIMESTAMP_SECONDS), F.lit(False))
    reason = (
        F.when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~F.col("_obj"), F.lit("not_object"))
        .when(~F.coalesce(F.col("_dev_str"), F.lit(False)), F.lit("no_device_eui"))
        .when(bad_pc_in | bad_pc_out | bad_l1_in | bad_l1_out, F.lit("bad_count"))
        .when(bad_ts, F.lit("bad_timestamp"))
        .when(~F.col("_zone_ok"), F.lit("bad_zone"))
    )
    received = F.col("received_at")
    ts = (
        F.when(ts_raw.isNull() | (ts_raw == 0) | bad_ts, received)
        .when(ts_raw > MILLIS_THRESHOLD, F.timestamp_millis(ts_raw))
        .otherwise(F.timestamp_seconds(ts_raw))
    )
    first_nonzero_in = F.coalesce(F.nullif(F.coalesce(pc_in, F.lit(0)), F.lit(0)), F.nullif(l1_in, F.lit(0)), F.lit(0))
    first_nonzero_out = F.coalesce(F.nullif(F.coalesce(pc_out, F.lit(0)), F.lit(0)), F.nullif(l1_out, F.lit(0)),
                                   F.lit(0))
    return p.select(
        "msg_id", "site_id", "channel", "received_at", "body",
        reason.alias("reject_reason"),
        F.col("_t_device_eui").alias("device_eui"),
        F.coalesce(F.col("_t_zone"), F.lit(CHECKIN)).alias("zone"),
        ts.alias("ts"),
        first_nonzero_in.cast("bigint").alias("count_in"),
        first_nonzero_out.cast("bigint").alias("count_out"),
    )


def _split_rows(parsed: DataFrame, rejected: bool, columns: list[str]) -> DataFrame:
    """Rows that were (or were not) rejected.

    Written as ``inline`` of a zero- or one-element array rather than a filter, so the
    decoded columns are generator outputs: neither this condition nor a later filter
    (such as a look-back on ``ts``) can be pushed below the projection that parses
    the body, which would inline the parse into the filter and parse every message again.
    """
    cond = F.col("reject_reason").isNotNull() if rejected else F.col("reject_reason").isNull()
    row = F.struct(*[F.col(c) for c in columns])
    empty = F.array().cast(f"array<{parsed.select(row.alias('r')).schema['r'].dataType.simpleString()}>")
    return parsed.select(F.inline(F.when(cond, F.array(row)).otherwise(empty)))


def decode_payloads(payloads: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, rejects). Readings plus rejects are exactly the input rows."""
    return split_parsed(parse_payloads(payloads), sites)


def split_parsed(parsed: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, rejects) of parsed messages.

    ``local_ts`` is the reading time on the site's wall clock (time zone NULL means
    UTC) and ``window_start`` its :00/:30 bucket. Nothing is deduplicated.
    """
    tz = sites.select("site_id", "tz")
    ok = _split_rows(parsed, False, ["msg_id", "site_id", "device_eui", "zone", "ts", "count_in", "count_out"]) \
        .join(tz, "site_id", "left")
    local = instant_to_local_wall(F.col("ts"), F.col("tz"))
    readings = ok.withColumn("local_ts", local).withColumn("window_start", floor_minutes("local_ts", 30)) \
        .select(*READING_COLUMNS)
    rejects = _split_rows(parsed, True, ["msg_id", "site_id", "channel", "received_at", "body", "reject_reason"])
    return readings, rejects


def window_totals(readings: DataFrame, as_of=None, hours: float | None = None) -> DataFrame:
    """People in and out per (site, zone, 30-minute window), across devices.

    With ``as_of`` and ``hours``, only readings with as_of - hours <= ts <= as_of count.
    Zones compare exactly ('Gate ' and 'gate' are separate).
    """
    r = readings
    if as_of is not None:
        end = instant_lit(as_of) if not isinstance(as_of, Column) else as_of
        start = end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))
        r = r.filter((F.col("ts") >= start) & (F.col("ts") <= end))
    return r.groupBy("site_id", "zone", "window_start").agg(
        F.sum("count_in").cast("bigint").alias("total_in"),
        F.sum("count_out").cast("bigint").alias("total_out"),
        F.count(F.lit(1)).alias("readings"),
    )


def sensor_forecast_windows(forecast: DataFrame) -> DataFrame:
    """Forecast windows of the zones that have people counters, with their bucket key."""
    return forecast.filter(F.col("zone").isin(CHECKIN, SECURITY, GATE)) \
        .withColumn("bucket_start", ceil_minutes("window_start", 30))


def match_readings(forecast: DataFrame, readings: DataFrame) -> DataFrame:
    """Pair forecast windows with readings whose bucket starts in [w, w + 30 min).

    Only one bucket can start in a 30-minute span, so the range condition is an
    equi-join on the window's 30-minute ceiling.
    """
    f = sensor_forecast_windows(forecast).select("site_id", "zone", "window_start", "bucket_start")
    r = readings.select("site_id", "zone", F.col("window_start").alias("bucket_start"), "msg_id", "count_in")
    return f.join(r, ["site_id", "zone", "bucket_start"]).select(
        "site_id", "zone", "window_start", "bucket_start", "msg_id", "count_in")


def reconcile(forecast: DataFrame, totals: DataFrame) -> DataFrame:
    """Classify each forecast window against observed entries and correct the load.

    ``totals`` holds (site_id, zone, window_start, total_in) per reading bucket.
    """
    f = sensor_forecast_windows(forecast).select("site_id", "zone", "window_start", "bucket_start",
                                                 "predicted_load")
    t = totals.select("site_id", "zone", F.col("window_start").alias("bucket_start"),
                      F.col("total_in").alias("actual_count"))
    j = f.join(t, ["site_id", "zone", "bucket_start"], "left")
    return classify(j)


def classify(j: DataFrame) -> DataFrame:
    pred = F.col("predicted_load")
    act = F.col("actual_count")
    r = F.try_divide(act.cast("double"), pred.cast("double"))
    status = (
        F.when(act.isNull(), F.lit("no_sensor_data"))
        .when((pred == 0) | (r >= ESCALATE_RATIO), F.lit("escalated"))
        .when(r >= CONFIRM_RATIO, F.lit("confirmed"))
        .when(r < OVERESTIMATE_RATIO, F.lit("overestimated"))
        .otherwise(F.lit("within_range"))
    )
    corrected = (
        F.when(act.isNull(), pred)
        .when(status == "within_range", round_to_long((pred + act) / 2.0))
        .otherwise(act)
    )
    ratio = F.when(act.isNotNull() & (pred != 0), round_half_even(r, 2))
    return j.withColumn("status", status).select(
        "site_id", "zone", "window_start", "predicted_load", "actual_count",
        ratio.alias("ratio"), "status", corrected.cast("bigint").alias("corrected_load"),
    )


def reconcile_summary(reconciled: DataFrame) -> DataFrame:
    s = F.col("status")
    return reconciled.groupBy("site_id", "zone").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(s == "confirmed").alias("confirmed"),
        F.count_if(s == "escalated").alias("escalated"),
        F.count_if(s == "within_range").alias("within_range"),
        F.count_if(s == "overestimated").alias("overestimated"),
        F.count_if(s == "no_sensor_data").alias("no_data"),
    )


def calibrate_flow(readings: DataFrame, policy: DataFrame, as_of, hours: float = 48) -> DataFrame:
    """Flow factors check-in -> security and security -> gate from recent sensor totals.

    Upstream bucket b pairs with downstream bucket floor30(b + offset) of the
    downstream zone's policy. With at least 5 pairs and a ratio over a non-zero
    upstream, the factor is the median downstream/upstream ratio to 3 decimals.
    Every policy row of the two zones reports, also without readings.

    Each total counts twice: for its own zone, and moved by the offset for the zone after
    it. Grouping by zone and bucket then pairs them, so the readings are read only once.
    """
    tot = window_totals(readings, as_of, hours).select("site_id", "zone", "window_start", "total_in")
    after = F.when(F.col("zone") == CHECKIN, F.lit(SECURITY)).when(F.col("zone") == SECURITY, F.lit(GATE))
    offsets = policy.filter(F.col("zone").isin(SECURITY, GATE)).groupBy("site_id", F.col("zone").alias("after")).agg(
        F.first("offset_min").alias("offset_min"))
    moved = floor_minutes(add_minutes("window_start", F.col("offset_min")), 30)
    none = F.lit(None).cast("bigint")
    roles = F.array(
        F.struct(F.col("zone"), F.col("window_start").alias("key"), none.alias("up"), F.col("total_in").alias("down")),
        F.struct(F.col("after").alias("zone"), moved.alias("key"), F.col("total_in").alias("up"), none.alias("down")))
    p = tot.withColumn("after", after).join(offsets, ["site_id", "after"], "left").select("site_id", F.inline(roles)) \
        .filter(F.col("zone").isin(SECURITY, GATE) & F.col("key").isNotNull()) \
        .groupBy("site_id", "zone", "key").agg(F.max("up").alias("up"), F.max("down").alias("down")) \
        .filter(F.col("up").isNotNull() & F.col("down").isNotNull())
    ratio = F.when(F.col("up") > 0, F.col("down").cast("double") / F.col("up").cast("double"))
    agg = p.groupBy("site_id", "zone").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(ratio).alias("n_ratios"),
        F.median(ratio).alias("median_ratio"),
    )
    pol = policy.filter(F.col("zone").isin(SECURITY, GATE)).select("site_id", "zone", "flow_factor")
    ok = (F.coalesce(F.col("matches"), F.lit(0)) >= MIN_CALIBRATION_MATCHES) & (F.col("n_ratios") > 0)
    return pol.join(agg, ["site_id", "zone"], "left").select(
        "site_id", "zone",
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
        F.when(ok, round_half_even(F.col("median_ratio"), 3)).alias("flow_factor"),
        F.col("flow_factor").alias("old_factor"),
        F.when(ok, F.lit("calibrated")).otherwise(F.lit("insufficient_data")).alias("status"),
    )


def apply_calibration(policy: DataFrame, calibration: DataFrame) -> DataFrame:
    """Policy with calibrated flow factors written into security and gate rows."""
    c = calibration.filter(F.col("status") == "calibrated").select(
        "site_id", "zone", F.col("flow_factor").alias("new_factor"))
    return policy.join(c, ["site_id", "zone"], "left").withColumn(
        "flow_factor", F.coalesce("new_factor", "flow_factor")).drop("new_factor")
