"""Load profile, recommended thresholds, policy updates and forecast metrics."""

from datetime import datetime

from pyspark.sql import functions as F

from paxflow.operators import model as ml
from paxflow.operators import thresholds as th
from tests.builders import policy


def _effective(spark, loads):
    return spark.createDataFrame([(1, datetime(2026, 4, 10, i % 24), int(v), 0.0, float(v))
                                  for i, v in enumerate(loads)],
                                 "site_id bigint, window_start timestamp_ntz, total_pax bigint, avg_delay double, "
                                 "effective_load double")


def test_profile_and_recommendation(spark):
    prof = th.load_profile(_effective(spark, range(10, 101, 10)))
    p = prof.first()
    assert (p.status, p.p25, p.p50, p.p75, p.p90, p.any_delay) == ("ok", 32.5, 55.0, 77.5, 91.0, False)
    rec = th.recommend_thresholds(prof).first()
    assert (rec.t1, rec.t2, rec.t3, rec.d1, rec.d2, rec.d3, rec.baseline) == (50, 75, 100, 1, 2, 3, 1)
    short = th.load_profile(_effective(spark, range(10, 91, 10))).first()
    assert short.status == "insufficient_data" and short.p50 is None
    applied = th.apply_recommendation(policy(spark), th.recommend_thresholds(prof)).first()
    assert [(t.threshold, t.units, t.level) for t in applied.tiers] == [(50, 1, 1), (75, 2, 2), (100, 3, 3)]
    assert applied.changed


def test_policy_updates(spark):
    upd = spark.createDataFrame([
        (1, 1, "checkin", datetime(2026, 4, 1), "manual", 2, 2, 130, None, None),
        (2, 1, "checkin", datetime(2026, 4, 2), "manual", None, 2, None, 5, None),
        (3, 1, "checkin", datetime(2026, 4, 3), "manual", None, 9, 1, 1, None),
        (4, 1, "security", datetime(2026, 4, 1), "calibration", None, None, None, None, 0.8),
    ], "update_id bigint, site_id bigint, zone string, requested_at timestamp, source string, baseline bigint, "
       "level bigint, threshold bigint, units bigint, flow_factor double")
    out = {r.zone: r for r in th.apply_policy_updates(policy(spark), upd).collect()}
    c = out["checkin"]
    assert c.baseline == 2 and c.updates_applied == 3
    assert [(t.threshold, t.units, t.level) for t in c.tiers] == [(70, 2, 1), (130, 5, 2), (165, 4, 3)]
    assert out["security"].flow_factor == 0.8 and out["gate"].updates_applied == 0


def test_error_metrics(spark):
    pairs = spark.createDataFrame([(1, 8, 5), (1, 12, 10), (1, 15, 20)], "site_id bigint, p bigint, a bigint")
    m = ml.error_metrics(pairs, "p", "a", ["site_id"]).first()
    assert (m.pairs, m.mae, m.rmse, m.mape) == (3, 3.33, 3.56, 22.5)
    none = ml.error_metrics(pairs.filter(F.col("a") < 10), "p", "a", ["site_id"]).first()
    assert none.mape is None
