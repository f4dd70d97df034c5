"""Threshold auto-detection from history, and policy updates.

Exact percentiles are per site over its history windows; a site has at most 48
windows a day, so each group is bounded by the calendar, not by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions.numeric import round_half_even

# Delay adjustment of load: load x (1 + 0.4 x delay / 30), on windows with >= 10 pax.
MIN_WINDOW_PAX = 10
DELAY_WEIGHT = 0.4
DELAY_SCALE = 30.0
MIN_PROFILE_WINDOWS = 10
# Recommendation rules: thresholds on a 25-passenger grid (at least 10), desk
# capacity at least 50, and 150 passengers per baseline desk.
THRESHOLD_STEP = 25
MIN_THRESHOLD = 10
MIN_CAPACITY = 50.0
BASELINE_LOAD = 150

TIER_TYPE = "array<struct<threshold:bigint,units:bigint,level:bigint>>"


def sort_tiers(tiers):
    """Tiers ordered by level."""
    return F.array_sort(tiers, lambda a, b: F.when(a["level"] < b["level"], -1)
                        .when(a["level"] > b["level"], 1).otherwise(0))


def effective_load(history_features: DataFrame) -> DataFrame:
    d = history_features.filter(F.col("total_pax") >= MIN_WINDOW_PAX)
    return d.select(
        "site_id", "window_start", "total_pax", "avg_delay",
        (F.col("total_pax") * (1 + DELAY_WEIGHT * (F.col("avg_delay") / DELAY_SCALE))).alias("effective_load"),
    )


def load_profile(effective: DataFrame) -> DataFrame:
    """Per site: distribution of effective load and delay, or insufficient_data below 10 windows."""
    agg = effective.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("total_pax").cast("bigint").alias("min_pax"),
        F.percentile("effective_load", F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75, 0.9)])).alias("q"),
        F.max("effective_load").alias("max_load"),
        F.avg("avg_delay").alias("mean_delay_raw"),
        F.avg(F.when(F.col("avg_delay") > 0, 1.0).otherwise(0.0)).alias("share_delayed"),
    )
    ok = F.col("windows") >= MIN_PROFILE_WINDOWS

    def g(c):
        return F.when(ok, c)

    return agg.select(
        "site_id", "windows",
        F.when(ok, F.lit("ok")).otherwise(F.lit("insufficient_data")).alias("status"),
        g(F.col("min_pax")).alias("min_pax"),
        g(F.col("q")[0]).alias("p25"), g(F.col("q")[1]).alias("p50"),
        g(F.col("q")[2]).alias("p75"), g(F.col("q")[3]).alias("p90"),
        g(F.col("max_load")).alias("max_load"),
        g(round_half_even(F.col("mean_delay_raw"), 1)).alias("mean_delay"),
        g(round_half_even(100.0 * F.col("share_delayed"), 1)).alias("pct_delayed"),
        g(F.col("mean_delay_raw") > 0).alias("any_delay"),
    )


def _r25(x):
    return F.greatest(F.lit(float(MIN_THRESHOLD)), THRESHOLD_STEP * F.rint(x / float(THRESHOLD_STEP)))


def recommend_thresholds(profile: DataFrame) -> DataFrame:
    """Baseline, three strictly increasing thresholds and desk counts per site."""
    ok = F.col("status") == "ok"
    t1 = _r25(F.col("p50"))
    t2 = F.greatest(_r25(F.col("p75")), t1 + THRESHOLD_STEP)
    t3 = F.greatest(_r25(F.col("p90")), t2 + THRESHOLD_STEP)
    cap = F.greatest(F.lit(MIN_CAPACITY), F.col("p75") / 2.0)

    def desks(t):
        return F.greatest(F.lit(1.0), F.ceil(t / F.col("capacity")).cast("double"))

    d = profile.select(
        "site_id", "status",
        F.greatest(F.lit(1.0), F.floor(_r25(F.col("p25")) / float(BASELINE_LOAD)).cast("double")).alias("baseline"),
        t1.alias("t1"), t2.alias("t2"), t3.alias("t3"), cap.alias("capacity"),
    )
    d = d.withColumn("d1", desks(F.col("t1")))
    d = d.withColumn("d2", F.greatest(desks(F.col("t2")), F.col("d1") + 1))
    d = d.withColumn("d3", F.greatest(desks(F.col("t3")), F.col("d2") + 1))

    def g(c, t="bigint"):
        return F.when(ok, F.col(c).cast(t)).alias(c)

    return d.select("site_id", "status", g("baseline"), g("t1"), g("t2"), g("t3"), g("d1"), g("d2"), g("d3"),
                    g("capacity", "double"))


def apply_recommendation(policy: DataFrame, recommendation: DataFrame, zone: str = "checkin") -> DataFrame:
    """Write recommended baselines and three tiers into the zone's policy rows."""
    r = recommendation.filter(F.col("status") == "ok").select(
        "site_id", F.col("baseline").alias("new_baseline"),
        F.array(
            F.struct(F.col("t1").alias("threshold"), F.col("d1").alias("units"), F.lit(1).cast("bigint").alias("level")),
            F.struct(F.col("t2").alias("threshold"), F.col("d2").alias("units"), F.lit(2).cast("bigint").alias("level")),
            F.struct(F.col("t3").alias("threshold"), F.col("d3").alias("units"), F.lit(3).cast("bigint").alias("level")),
        ).alias("new_tiers"),
    )
    p = policy.filter(F.col("zone") == zone).join(r, "site_id", "left")
    has = F.col("new_tiers").isNotNull()
    sort = sort_tiers
    changed = has & ((F.col("new_baseline") != F.col("baseline")) |
                     (F.to_json(sort(F.col("new_tiers"))) != F.to_json(sort(F.col("tiers")))))
    return p.select(
        "site_id",
        F.when(has, F.col("new_baseline")).otherwise(F.col("baseline")).alias("baseline"),
        F.when(has, F.col("new_tiers")).otherwise(F.col("tiers")).cast(TIER_TYPE).alias("tiers"),
        changed.alias("changed"),
    )


def apply_policy_updates(policy: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply requested policy changes in (requested_at, update_id) order.

    A NULL field leaves the value unchanged; the last non-NULL value of each field
    wins. threshold and units replace those of the tier with the same level; levels
    the policy lacks change nothing. Tiers come out sorted by level.
    """
    order = F.struct("requested_at", "update_id")

    def last(c):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    per_zone = updates.groupBy("site_id", "zone").agg(
        F.count(F.lit(1)).alias("updates_applied"),
        last("baseline").alias("u_baseline"),
        last("flow_factor").alias("u_flow_factor"),
    )
    per_level = (
        updates.filter(F.col("level").isNotNull())
        .groupBy("site_id", "zone", "level")
        .agg(last("threshold").alias("threshold"), last("units").alias("units"))
        .groupBy("site_id", "zone")
        .agg(F.map_from_entries(F.collect_list(F.struct("level", F.struct("threshold", "units")))).alias("by_level"))
    )
    p = policy.join(per_zone, ["site_id", "zone"], "left").join(per_level, ["site_id", "zone"], "left")
    tiers = F.transform(
        F.col("tiers"),
        lambda t: F.struct(
            F.coalesce(F.try_element_at(F.col("by_level"), t["level"])["threshold"], t["threshold"]).alias("threshold"),
            F.coalesce(F.try_element_at(F.col("by_level"), t["level"])["units"], t["units"]).alias("units"),
            t["level"].alias("level"),
        ),
    )
    tiers = sort_tiers(tiers)
    return p.select(
        "site_id", "zone",
        F.coalesce("u_baseline", "baseline").alias("baseline"),
        tiers.cast(TIER_TYPE).alias("tiers"),
        F.coalesce("u_flow_factor", "flow_factor").alias("flow_factor"),
        F.coalesce("updates_applied", F.lit(0)).cast("bigint").alias("updates_applied"),
    )
