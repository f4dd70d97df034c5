"""Laws: results do not depend on partitioning, reruns change nothing, streams equal batch."""

import os

from pyspark.sql import functions as F

from paxflow.operators import augment, model
from paxflow.operators import demand as dm
from paxflow.operators import flights as fl
from paxflow.plans import jobs, queries
from paxflow.plans.context import Context
from tests.compare import rows_of_spark


def _base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_demand_independent_of_partitioning(spark, data_dir):
    flights = spark.read.parquet(os.path.join(_base(data_dir), "flights.parquet"))
    a = dm.checkin_features(dm.window_demand(fl.prepared_flights(flights)))
    b = dm.checkin_features(dm.window_demand(fl.prepared_flights(flights.repartition(7, "flight_id"))))
    assert rows_of_spark(a) == rows_of_spark(b)


def test_history_append_is_idempotent(spark, data_dir):
    c = Context(spark, _base(data_dir))
    stored = c.prepared.filter(F.col("dataset") == "history").select(*jobs.FLIGHT_OUT, "effective_time")
    cleaned, _, _, _ = jobs.clean_uploads(c.t.schedule_uploads.filter(F.col("upload_kind") == "training"),
                                          queries.UPLOAD_AS_OF)
    new = jobs.new_history_rows(stored, cleaned)
    after = stored.unionByName(new.select(*stored.columns))
    assert jobs.new_history_rows(after, cleaned).count() == 0


def test_augmentation_is_deterministic(spark, data_dir):
    sched = Context(spark, _base(data_dir)).prepared.filter(F.col("dataset") == "schedule")
    a = augment.augment_history(sched)
    b = augment.augment_history(sched.repartition(5))
    assert rows_of_spark(a) == rows_of_spark(b)
    stats = a.agg(F.min("day_offset"), F.max("day_offset"), F.min("pax_count"), F.max("delay_min")).first()
    assert (stats[0], stats[1]) == (1, 14) and stats[2] >= 10 and stats[3] <= 90
    # every copy keeps its flight's direction
    assert a.filter(fl.is_arrival()).count() == 14 * sched.filter(fl.is_arrival()).count()


def test_validation_split_fraction(spark):
    rows = spark.range(20000).select(F.lit(1).alias("site_id"),
                                     F.timestamp_add("MINUTE", (F.col("id") * 30).cast("int"),
                                                     F.expr("TIMESTAMP_NTZ'2025-01-01 00:00:00'")).alias("window_start"),
                                     F.lit(1).alias("total_pax"))
    share = model.training_split(rows, []).agg(F.avg(F.col("is_validation").cast("double"))).first()[0]
    assert 0.18 <= share <= 0.22


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, data_dir):
    plan = _physical(queries.sensor_window_totals(spark, _base(data_dir)))
    assert "ReadSchema: struct<msg_id:bigint,site_id:bigint,received_at:timestamp,body:string>" in plan
    plan = _physical(queries.window_demand(spark, _base(data_dir)))
    assert "upload" not in plan and "source_file" in plan


def test_dataset_filter_reaches_the_flights_scan(spark, data_dir):
    plan = _physical(queries.checkin_alerts(spark, _base(data_dir)))
    scan = next(line for line in plan.split("\n") if "flights.parquet" in line)
    assert "EqualTo(dataset,schedule)" in scan
    plan = _physical(queries.effective_load(spark, _base(data_dir)))
    scan = next(line for line in plan.split("\n") if "flights.parquet" in line)
    assert "EqualTo(dataset,history)" in scan


def test_spread_conserves_passengers_within_rounding(spark):
    import random
    from datetime import datetime, timedelta

    from tests.builders import flights as build
    rng = random.Random(7)
    rows = []
    for i in range(400):
        t = datetime(2026, 4, 10) + timedelta(minutes=5 * rng.randrange(0, 288))
        fid = f"R{i}" + ("_ARR" if i % 3 == 0 else "")
        rows.append((fid, t.strftime("%Y-%m-%d %H:%M"), rng.randrange(0, 600), 0, 2))
    frag = dm.spread_flights(fl.prepared_flights(build(spark, rows)))
    totals = frag.groupBy("flight_id", "zone").agg(F.sum("share").alias("s"), F.count("*").alias("n")).collect()
    pax = {r[0]: r[2] for r in rows}
    windows = {"checkin": 6, "arrivals": 3, "departures_gate": 3}
    assert totals
    for r in totals:
        assert abs(r.s - pax[r.flight_id]) <= 0.5 * windows[r.zone], r


def test_alert_changes_sum_to_last_requirement(spark, data_dir):
    c = Context(spark, _base(data_dir))
    alerts = queries.five_zone_alerts_preview(spark, _base(data_dir))
    change = alerts.groupBy("site_id", "zone").agg(F.sum(F.col("units_to_add") - F.col("units_to_close")).alias("d"))
    last = c.required.groupBy("site_id", "zone").agg(F.max_by("units", "window_start").alias("last"))
    j = last.join(c.staffing, ["site_id", "zone"]).join(change, ["site_id", "zone"], "left")
    bad = j.filter(F.col("units_open") + F.coalesce(F.col("d"), F.lit(0)) != F.col("last")).count()
    assert j.count() > 0 and bad == 0
