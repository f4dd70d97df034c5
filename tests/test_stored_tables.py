"""What jobs write beside their result, and how they write it."""

import glob
import os

from pyspark.sql import functions as F

from paxflow.plans import jobs, queries
from paxflow.plans.context import Context
from paxflow.sources import store


def _stored(spark, table):
    folder = f"{store.work_root(spark)}/paxflow/{table}".removeprefix("file:")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_folders_get_one_file_however_many_tasks_write(spark):
    rows = spark.range(0, 1000, 1, 20).select("id", (F.col("id") % 3).alias("site_id"))
    path = store.write_table(rows, store.new_location(spark, "few_files"), ["site_id"])
    for site in range(3):
        files = [f for f in os.listdir(f"{path.removeprefix('file:')}/site_id={site}") if f.endswith(".parquet")]
        assert len(files) == 1
    assert spark.read.parquet(path).count() == 1000


def test_flow_calibration_reads_messages_once(spark, data_dir):
    plan = queries.calibrate_flow(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [msg_id") == 1


def test_new_flights_are_appended_to_the_stored_history(spark, data_dir, tmp_path):
    """A second run finds what the first one stored and adds nothing; no file is written anew."""
    base, key = os.path.join(data_dir, "sf0.001"), ["site_id", "flight_id", "scheduled_time"]
    spark.conf.set(store.STORE_CONF, str(tmp_path))
    try:
        given = Context(spark, base).prepared.where("dataset = 'history'").count()
        new = jobs.append_history(spark, base)
        files = {f: os.path.getmtime(f) for f in glob.glob(f"{tmp_path}/**/*.parquet", recursive=True)}
        stored = sum(spark.read.parquet(f).count() for f in files if "/rows/" in f)
        history = jobs.stored_flights(Context(spark, base)).current().where("kind = 'history'")
        assert stored == new.count() > 0 and history.count() == given + stored
        assert new.join(history, key, "left_anti").count() == 0
        assert jobs.append_history(spark, base).count() == 0
        assert sorted(map(str, jobs.upload_training_job(spark, base).select(key).collect())) == sorted(map(str, history.select(key).collect()))
        assert all(os.path.getmtime(f) == at for f, at in files.items())
    finally:
        spark.conf.unset(store.STORE_CONF)


def test_snapshots_replace_earlier_ones(spark, data_dir, tmp_path):
    spark.conf.set(store.STORE_CONF, str(tmp_path))
    try:
        first, second = (sorted(map(str, jobs.replace_snapshot(spark, os.path.join(data_dir, "sf0.001")).collect())) for _ in range(2))
        assert first == second != []
    finally:
        spark.conf.unset(store.STORE_CONF)


def test_alerts_of_a_run_replace_the_stored_ones(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    run = jobs.five_zone_alerts(spark, base)
    stored = jobs.replace_alerts(spark, base)
    sites = Context(spark, base).policy.select("site_id", "zone")
    mine = stored.join(sites, ["site_id", "zone"], "left_semi")
    columns = ["site_id", "zone", "window_start", "type", "units_to_open"]
    assert sorted(map(str, mine.select(columns).collect())) == sorted(map(str, run.select(columns).collect())) != []
    assert {x.status for x in mine.select("status").distinct().collect()} == {"OPEN"}
