"""Preparing stored flight rows: coercion of measures and first-loaded deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions.timecols import add_minutes
from paxflow.functions.zones import ARRIVAL_SUFFIX

FLIGHT_KEY = ["site_id", "dataset", "flight_id", "scheduled_time"]


def coerce_measures(flights: DataFrame) -> DataFrame:
    """Drop rows without id or time; clamp pax and delay at 0, desks at 1; add effective time.

    ``flight_id`` is kept exactly as stored (case and spaces matter).
    """
    pax = F.greatest(F.coalesce(F.col("pax_count"), F.lit(0)), F.lit(0)).cast("bigint")
    delay = F.greatest(F.coalesce(F.col("delay_min"), F.lit(0)), F.lit(0)).cast("bigint")
    desks = F.greatest(F.coalesce(F.col("checkin_desks"), F.lit(1)), F.lit(1)).cast("bigint")
    return (
        flights.filter(F.col("flight_id").isNotNull() & F.col("scheduled_time").isNotNull())
        .withColumns({"pax_count": pax, "delay_min": delay, "checkin_desks": desks})
        .withColumn("effective_time", add_minutes("scheduled_time", F.col("delay_min")))
        .select("site_id", "dataset", "flight_id", "scheduled_time", "pax_count", "delay_min",
                "checkin_desks", "effective_time", "source_file", "row_no", "loaded_at")
    )


def dedup_flights(coerced: DataFrame) -> DataFrame:
    """One flight per (site, dataset, flight id, time): the first in load order.

    Load order is (loaded_at, source_file, row_no). ``min_by`` aggregates partially
    before the shuffle, so restated and repeated rows collapse map-side.
    """
    keep = F.struct("pax_count", "delay_min", "checkin_desks", "effective_time", "source_file")
    order = F.struct("loaded_at", "source_file", "row_no")
    return (
        coerced.groupBy(*FLIGHT_KEY)
        .agg(F.min_by(keep, order).alias("k"))
        .select(*FLIGHT_KEY, "k.pax_count", "k.delay_min", "k.checkin_desks", "k.effective_time",
                "k.source_file")
    )


def prepared_flights(flights: DataFrame) -> DataFrame:
    """Stored flights coerced and deduplicated: the input of every demand operator."""
    return dedup_flights(coerce_measures(flights))


def is_arrival(flight_id="flight_id"):
    """Arrivals are ids ending in '_ARR' (case-sensitive); everything else departs."""
    c = F.col(flight_id) if isinstance(flight_id, str) else flight_id
    return c.endswith(ARRIVAL_SUFFIX)
