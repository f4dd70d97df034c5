"""Passenger demand per 30-minute window, and the feature matrices built on it.

Each flight's passengers are shared over windows on a Gaussian centred at a zone
offset from its scheduled time. The spread looks its parts up in a broadcast table, so
it runs inside the scan stage with no shuffle; the window aggregate then combines
map-side before its only shuffle.
Window functions over (site, dataset) run on aggregated windows, whose count per
site is bounded by the calendar (48 per day), not by traffic.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxflow.functions.numeric import round_half_even
from paxflow.functions.timecols import HALF_HOUR_S, wall_from_seconds, wall_seconds
from paxflow.functions.zones import (
    ARRIVALS, BOARDING, CHECKIN, MODELLED_ZONES, PEAK_HOURS, SPREADS,
)
from paxflow.operators.flights import is_arrival

DEMAND_KEY = ["site_id", "dataset", "zone", "window_start"]

# Over-capacity model for check-in queues: passengers one desk handles per window,
# the EMA smoothing factor (span 3), minutes of delay per excess passenger and caps.
DESK_CAPACITY = 50
EMA_ALPHA = 0.5
DELAY_PER_EXCESS = 0.3
MAX_CONGESTION_DELAY = 60.0
MAX_IMPUTED_DELAY = 90.0
# Rows whose average is folded at a time; the average of earlier blocks is carried over.
EMA_BLOCK = 64

FEATURES_15 = [
    "num_flights", "avg_delay", "max_delay", "hour", "minute", "day_of_week", "is_peak_hour",
    "time_of_day", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "pax_lag1", "pax_lag2",
    "pax_roll3",
]
CHECKIN_FEATURES = FEATURES_15[:3] + ["checkin_desks", "congestion_delay"] + FEATURES_15[3:]


def window_parts(spark: SparkSession, zones) -> DataFrame:
    """Which part of a flight's passengers each window gets, by the second of the half hour that the flight's time is in.

    ``after`` is the window's start in seconds from that half hour's. Window w weighs
    exp(-((w + 15 min - mu) / sigma)^2 / 2) over floor30(mu - tail) .. floor30(mu + tail).
    """
    shapes = F.array(*[F.struct(
        F.lit(z).alias("zone"), F.lit(SPREADS[z].arrivals).alias("arrives"), F.lit(SPREADS[z].offset_min * 60).alias("offset_s"),
        F.lit(SPREADS[z].sigma_min * 60.0).alias("sigma_s"), F.lit(SPREADS[z].tail_min * 60.0).alias("tail_s")) for z in zones])
    mu = F.col("second") + F.col("offset_s")
    first, last = (F.floor(edge / float(HALF_HOUR_S)) * HALF_HOUR_S for edge in (mu - F.col("tail_s"), mu + F.col("tail_s")))

    def weight(start):
        d = (start + HALF_HOUR_S / 2 - mu) / F.col("sigma_s")
        return F.exp(F.lit(-0.5) * (d * d))

    starts = F.sequence(first, last, F.lit(HALF_HOUR_S).cast("bigint"))
    total = F.aggregate(starts, F.lit(0.0), lambda acc, start: acc + weight(start))
    parts = spark.range(0, HALF_HOUR_S, 1, 1).select(F.col("id").alias("second"), F.inline(shapes))
    return parts.withColumn("total", total).withColumn("after", F.explode(starts)).select(
        "second", "arrives", "zone", "after", (weight(F.col("after")) / F.col("total")).alias("part"))


def spread_flights(flights: DataFrame, zones=MODELLED_ZONES, time_col: str = "scheduled_time") -> DataFrame:
    """Fragments: one row per flight, zone and window with its share of passengers.

    Departures feed check-in and boarding, arrivals feed the arrivals hall. Shares are
    pax x part (see ``window_parts``), rounded half to even, and shares below 1 are dropped
    (totals need not equal the flight's passengers). ``time_col`` chooses scheduled or
    effective time.

    The parts are the same for all flights at the same second of a half hour, so they are
    worked out once and looked up in a small table.
    """
    time = wall_seconds(time_col)
    parts = F.broadcast(window_parts(flights.sparkSession, zones))
    z = flights.withColumns({"second": F.pmod(time, F.lit(HALF_HOUR_S)), "arrives": is_arrival(), "_time": time})
    z = z.join(parts, ["second", "arrives"]).withColumn("share", F.rint(F.col("pax_count").cast("double") * F.col("part")))
    return z.filter(F.col("share") >= 1).select(
        "site_id", "dataset", "zone", "flight_id", "scheduled_time",
        wall_from_seconds(F.col("_time") - F.col("second") + F.col("after")).alias("window_start"),
        F.col("share").cast("bigint").alias("share"), "delay_min", "checkin_desks",
    )


def spread_zone(flights: DataFrame, zone: str) -> DataFrame:
    """Fragments of one zone with the columns that zone keeps."""
    frag = spread_flights(flights, zones=(zone,))
    cols = ["site_id", "dataset", "flight_id", "scheduled_time", "window_start", "share", "delay_min"]
    if zone == CHECKIN:
        cols.append("checkin_desks")
    return frag.select(*cols)


def window_demand(flights: DataFrame, zones=MODELLED_ZONES) -> DataFrame:
    """Per (site, dataset, zone, window): passengers, fragments and delays.

    Windows without fragments have no row (the series is sparse).
    """
    frag = spread_flights(flights, zones=zones)
    return frag.groupBy(*DEMAND_KEY).agg(
        F.sum("share").cast("bigint").alias("total_pax"),
        F.count(F.lit(1)).alias("num_flights"),
        F.avg("delay_min").alias("avg_delay"),
        F.max("delay_min").cast("double").alias("max_delay"),
        F.max(F.when(F.col("zone") == CHECKIN, F.col("checkin_desks"))).cast("bigint").alias("checkin_desks"),
    )


def _series_window(keys=("site_id", "dataset")):
    return Window.partitionBy(*keys).orderBy("window_start")


def with_congestion(demand: DataFrame, keys=("site_id", "dataset")) -> DataFrame:
    """Add ``ema`` and ``congestion_delay`` to check-in demand rows.

    excess_i = max(0, pax_i - 50 x desks_i); ema_0 = 0; ema_i = ema_(i-1)/2 + excess_(i-1)/2,
    stepping over rows (gaps are skipped). The recursion is folded within blocks of rows. What
    each block ends with is carried on to all later ones, halved for each row in between.
    """
    w, keep = _series_window(keys), 1.0 - EMA_ALPHA
    block = Window.partitionBy(*keys, "_block").orderBy("window_start")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    fold = lambda values, factor, share: F.aggregate(values, F.lit(0.0), lambda acc, x: factor * acc + share * x)
    place = F.row_number().over(w) - 1
    d = demand.withColumn("_place", place).withColumns({
        "_block": F.floor(F.col("_place") / EMA_BLOCK), "_place": F.col("_place") % EMA_BLOCK,
        "_excess": F.greatest(F.col("total_pax") - DESK_CAPACITY * F.col("checkin_desks"), F.lit(0)).cast("double")})
    d = d.withColumn("_own", fold(F.collect_list("_excess").over(earlier(block)), keep, EMA_ALPHA))
    ends = F.when(F.col("_place") == EMA_BLOCK - 1, keep * F.col("_own") + EMA_ALPHA * F.col("_excess"))
    carried = fold(F.collect_list(ends).over(earlier(w)), keep**EMA_BLOCK, 1.0)
    ema = F.col("_own") + carried * F.pow(F.lit(keep), F.col("_place"))
    demand = d.withColumn("ema", ema).drop("_place", "_block", "_excess", "_own")
    return demand.withColumn(
        "congestion_delay",
        F.least(F.lit(MAX_CONGESTION_DELAY), round_half_even(F.lit(DELAY_PER_EXCESS) * F.col("ema"), 1)),
    )


def congestion_delay(demand: DataFrame) -> DataFrame:
    checkin = demand.filter(F.col("zone") == CHECKIN)
    return with_congestion(checkin).select("site_id", "dataset", "window_start", "ema", "congestion_delay")


def calendar_features(df: DataFrame, col: str = "window_start") -> DataFrame:
    """hour, minute, day_of_week (Monday 0), is_peak_hour, time_of_day and cyclical encodings."""
    c = F.col(col)
    hour = F.hour(c).cast("bigint")
    minute = F.minute(c).cast("bigint")
    dow = F.weekday(c).cast("bigint")
    two_pi = 2 * math.pi
    return df.withColumns({
        "hour": hour,
        "minute": minute,
        "day_of_week": dow,
        "is_peak_hour": F.when(hour.isin(*PEAK_HOURS), 1).otherwise(0).cast("bigint"),
        "time_of_day": hour + minute / 60.0,
        "hour_sin": F.sin(F.lit(two_pi) * hour / 24.0),
        "hour_cos": F.cos(F.lit(two_pi) * hour / 24.0),
        "dow_sin": F.sin(F.lit(two_pi) * dow / 7.0),
        "dow_cos": F.cos(F.lit(two_pi) * dow / 7.0),
    })


def with_lags(df: DataFrame, keys=("site_id", "dataset")) -> DataFrame:
    """total_pax one and two rows back (else 0), and the mean of up to three previous rows."""
    w = _series_window(keys)
    return df.withColumns({
        "pax_lag1": F.lag("total_pax", 1, 0).over(w).cast("double"),
        "pax_lag2": F.lag("total_pax", 2, 0).over(w).cast("double"),
        "pax_roll3": F.coalesce(F.avg("total_pax").over(w.rowsBetween(-3, -1)), F.lit(0.0)),
    })


def checkin_features(demand: DataFrame) -> DataFrame:
    """Check-in feature matrix with target total_pax, per site, dataset and window."""
    d = with_congestion(demand.filter(F.col("zone") == CHECKIN))
    d = with_lags(d)
    zero = F.col("avg_delay") == 0
    d = d.withColumns({
        "avg_delay": F.when(zero, F.col("congestion_delay")).otherwise(F.col("avg_delay")),
        "max_delay": F.when(zero, F.least(F.lit(MAX_IMPUTED_DELAY), 1.5 * F.col("congestion_delay")))
        .otherwise(F.col("max_delay")),
    })
    d = calendar_features(d)
    return d.select("site_id", "dataset", "window_start", "total_pax", *CHECKIN_FEATURES)


def zone_features(demand: DataFrame, zone: str) -> DataFrame:
    """Feature matrix of arrivals or boarding: 15 features and target total_pax."""
    if zone == CHECKIN:
        return checkin_features(demand)
    d = with_lags(demand.filter(F.col("zone") == zone))
    d = calendar_features(d)
    return d.select("site_id", "dataset", "window_start", "total_pax", *FEATURES_15)


def arrivals_features(demand: DataFrame) -> DataFrame:
    return zone_features(demand, ARRIVALS)


def boarding_features(demand: DataFrame) -> DataFrame:
    return zone_features(demand, BOARDING)


def feature_columns(zone: str) -> list[str]:
    return list(CHECKIN_FEATURES) if zone == CHECKIN else list(FEATURES_15)
