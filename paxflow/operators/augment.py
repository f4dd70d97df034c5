"""Training-set augmentation: copies of a schedule on earlier days with seeded jitter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions.zones import ARRIVAL_SUFFIX

# Jitter: passengers x U(0.82, 1.18) rounded, at least 10; delay + 0..14 minutes, at most 90.
PAX_LOW = 0.82
PAX_HIGH = 1.18
MIN_PAX = 10
MAX_EXTRA_DELAY = 14
MAX_DELAY = 90
HASH_BUCKETS = 1 << 30


def _unit_hash(*cols) -> F.Column:
    """A value in [0, 1) from a 64-bit hash of the columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(HASH_BUCKETS)).cast("double") / float(HASH_BUCKETS)


def augment_history(schedule: DataFrame, days: int = 14, seed: int = 42) -> DataFrame:
    """Copy each flight to each of the ``days`` previous days.

    Ids get '_d<k>' before a final '_ARR', so arrivals stay arrivals. Jitter depends
    only on (site, id, time, k, seed): reruns and repartitioning agree.
    """
    d = schedule.withColumn("day_offset", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(days).cast("bigint"))))
    fid = F.col("flight_id")
    arr = fid.endswith(ARRIVAL_SUFFIX)
    base = F.when(arr, F.expr(f"substring(flight_id, 1, length(flight_id) - {len(ARRIVAL_SUFFIX)})")).otherwise(fid)
    new_id = F.concat(base, F.lit("_d"), F.col("day_offset").cast("string"),
                      F.when(arr, F.lit(ARRIVAL_SUFFIX)).otherwise(F.lit("")))
    key = [F.col("site_id"), fid, F.col("scheduled_time").cast("string"), F.col("day_offset"), F.lit(seed)]
    u = F.lit(PAX_LOW) + (PAX_HIGH - PAX_LOW) * _unit_hash(*key, F.lit("pax"))
    j = F.pmod(F.xxhash64(*key, F.lit("delay")), F.lit(MAX_EXTRA_DELAY + 1))
    return d.select(
        "site_id",
        new_id.alias("flight_id"),
        F.timestamp_add("DAY", -F.col("day_offset").cast("int"), F.col("scheduled_time")).alias("scheduled_time"),
        "day_offset",
        F.greatest(F.lit(MIN_PAX), F.rint(F.col("pax_count") * u).cast("bigint")).alias("pax_count"),
        F.least(F.lit(MAX_DELAY), F.col("delay_min") + j).cast("bigint").alias("delay_min"),
        "checkin_desks",
    )
