"""Operational reports over forecasts, staffing and schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxflow.functions.numeric import round_half_even
from paxflow.functions.tiers import top_tier_units
from paxflow.functions.timecols import add_minutes, floor_minutes, hhmm, wall_lit
from paxflow.functions.zones import (
    ALL_ZONES, CHECKIN, DAYS_PER_YEAR, DESK_HOUR_COST, SERVICE_RATE, zone_lookup,
)

# Report parameters: the load that marks a risky check-in window, how many busiest
# windows to list, band cut-offs in percent of the peak and the queue-wait model caps.
RISK_LOAD = 500
BUSIEST_K = 3
HIGH_BAND_PCT = 75
MED_BAND_PCT = 50
MAX_WAIT_MIN = 45.0
SATURATION = 0.99
BOARD_SLOTS = 6
HOURS_PER_WINDOW = 0.5


def dataset_profile(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("site_id", "dataset").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("scheduled_time").alias("first_time"),
        F.max("scheduled_time").alias("last_time"),
    )


def forecast_kpis(forecast: DataFrame) -> DataFrame:
    return forecast.groupBy("site_id", "zone").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("predicted_load").cast("bigint").alias("total_load"),
        F.max("predicted_load").alias("peak_load"),
        F.min_by("window_start", F.struct(-F.col("predicted_load"), F.col("window_start"))).alias("peak_window"),
    )


def busiest_windows(forecast: DataFrame, k: int = BUSIEST_K) -> DataFrame:
    """Top-k windows by load per site and zone; the earlier window wins a tie."""
    w = Window.partitionBy("site_id", "zone").orderBy(F.desc("predicted_load"), F.asc("window_start"))
    return forecast.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k) \
        .select("site_id", "zone", "rank", "window_start", "predicted_load")


def risk_windows(checkin_forecast: DataFrame, min_load: int = RISK_LOAD) -> DataFrame:
    return checkin_forecast.filter(F.col("predicted_load") >= min_load).select(
        "site_id", "window_start", "predicted_load", hhmm("window_start").alias("label"))


def operations_summary(checkin_forecast: DataFrame, checkin_alerts: DataFrame) -> DataFrame:
    """Per-site briefing: busiest check-in windows, risk count, alert count and desks."""
    top = busiest_windows(checkin_forecast).groupBy("site_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "window_start", "predicted_load"))).alias("_top"))
    risk = risk_windows(checkin_forecast).groupBy("site_id").agg(F.count(F.lit(1)).alias("risk_windows"))
    al = checkin_alerts.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum("units_to_open").cast("bigint").alias("target_units"),
        F.sum("units_to_add").cast("bigint").alias("added_units"),
    )
    sites = checkin_forecast.select("site_id").distinct()
    j = sites.join(top, "site_id", "left").join(risk, "site_id", "left").join(al, "site_id", "left")
    busiest = F.transform(F.col("_top"), lambda t: F.struct(t["window_start"].alias("window_start"),
                                                            t["predicted_load"].alias("predicted_load")))
    j = j.select(
        "site_id", busiest.alias("busiest"),
        F.coalesce("risk_windows", F.lit(0)).cast("bigint").alias("risk_windows"),
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce("target_units", F.lit(0)).cast("bigint").alias("target_units"),
        F.coalesce("added_units", F.lit(0)).cast("bigint").alias("added_units"),
    )
    peaks = F.array_join(F.transform(F.col("busiest"), lambda t: F.format_string(
        "%s (%d)", hhmm(t["window_start"]), t["predicted_load"])), ", ")
    summary = F.format_string(
        "Busiest check-in windows: %s. %d window(s) at or above %d passengers. "
        "%d check-in alert(s), target desks %d, additional desks %d.",
        peaks, F.col("risk_windows"), F.lit(RISK_LOAD), F.col("alerts"), F.col("target_units"),
        F.col("added_units"))
    return j.withColumn("summary", summary)


def staffing_savings(required: DataFrame, policy: DataFrame, zone: str = CHECKIN) -> DataFrame:
    """Desk-hours planned by tier versus always staffing the top tier, per site and day."""
    top = policy.filter(F.col("zone") == zone).select("site_id", top_tier_units("tiers").alias("top_units"))
    d = required.filter(F.col("zone") == zone).groupBy("site_id", F.to_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        (F.sum("units") * HOURS_PER_WINDOW).cast("double").alias("planned_hours"),
    )
    d = d.join(top, "site_id", "left").withColumn(
        "flat_hours", (F.col("top_units") * F.col("windows") * HOURS_PER_WINDOW).cast("double"))
    daily = F.greatest(F.col("flat_hours") - F.col("planned_hours"), F.lit(0.0)) * DESK_HOUR_COST
    return d.select("site_id", "day", "windows", "planned_hours", "flat_hours",
                    daily.alias("daily_saving"), (daily * DAYS_PER_YEAR).alias("annual_saving"))


def load_bands(forecast: DataFrame) -> DataFrame:
    peak = F.greatest(F.max("predicted_load").over(Window.partitionBy("site_id", "zone")), F.lit(1))
    pct = 100.0 * F.col("predicted_load") / peak
    band = (F.when(F.col("pct") > HIGH_BAND_PCT, F.lit("HIGH"))
            .when(F.col("pct") > MED_BAND_PCT, F.lit("MED")).otherwise(F.lit("LOW")))
    return forecast.withColumn("pct", pct).withColumn("band", band).select(
        "site_id", "zone", "window_start", "predicted_load", "pct", "band")


def queue_wait(required: DataFrame) -> DataFrame:
    """Estimated queue wait per window from load and planned units (M/M/1-style)."""
    rate = zone_lookup(F.col("zone"), SERVICE_RATE)
    s = F.col("units") * rate
    u = F.least(F.lit(1.0), F.col("predicted_load") / F.greatest(F.lit(1.0), 30.0 * s))
    d = required.withColumn("utilisation", u)
    u = F.col("utilisation")
    wait = (
        F.when((F.col("units") == 0) | (F.col("predicted_load") == 0), F.lit(0.0))
        .when(u >= SATURATION, F.lit(MAX_WAIT_MIN))
        .otherwise(round_half_even(F.least(F.lit(MAX_WAIT_MIN), (u / (1.0 - u)) / s), 1))
    )
    return d.select("site_id", "zone", "window_start", "units", "utilisation", wait.alias("wait_min"))


def upcoming_board(forecast: DataFrame, sites: DataFrame, as_of: str, slots: int = BOARD_SLOTS) -> DataFrame:
    """Next ``slots`` half-hour slots from a cursor, one load column per zone (0 when absent)."""
    start = floor_minutes(wall_lit(as_of), 30)
    grid = sites.select("site_id").distinct().withColumn(
        "slot", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(slots).cast("bigint"))))
    grid = grid.withColumn("slot_start", add_minutes(start, (F.col("slot") - 1).cast("int") * 30))
    end = add_minutes(start, slots * 30)
    f = forecast.withColumn("slot_start", floor_minutes("window_start", 30)).filter(
        (F.col("slot_start") >= start) & (F.col("slot_start") < end))
    piv = f.groupBy("site_id", "slot_start").pivot("zone", list(ALL_ZONES)).agg(F.sum("predicted_load"))
    j = grid.join(piv, ["site_id", "slot_start"], "left")
    return j.select("site_id", "slot", "slot_start",
                    *[F.coalesce(F.col(z), F.lit(0)).cast("bigint").alias(z) for z in ALL_ZONES])
