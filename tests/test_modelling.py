"""Boosted trees and the jobs that train, store and use them."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxflow.operators import boosting
from paxflow.plans import modelling
from paxflow.plans.context import SensorContext

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    a, b, c = rng.integers(0, 50, (3, 3000))
    target = 3 * a + np.where(b > 25, 100, 0) + rng.integers(0, 30, 3000)
    data = zip(range(3000), *(x.tolist() for x in (a, b, c, target)))
    return spark.createDataFrame(data, "id long, a long, b long, c long, target long").withColumn("validation", F.col("id") % 5 == 0).cache()


def fitted(rows, **settings):
    task_rows = settings.pop("task_rows", 10_000)
    return boosting.fit(rows, FEATURES, "target", "validation", F.xxhash64("id"), boosting.Settings(**settings), task_rows).collect()


def test_fitting_stops_after_the_lowest_validation_error(rows):
    trees = fitted(rows, learning_rate=0.3, patience=10)
    longer = fitted(rows, learning_rate=0.3, patience=10, most_trees=len(trees) + 9)
    errors = [t.validation_error for t in trees[1:]]
    assert 5 < len(trees) < 300 and min(errors) == errors[-1] and longer[: len(trees)] == trees
    scored = rows.where("validation").select(F.avg(F.abs(F.col("target") - boosting.predictor(trees, FEATURES)))).first()[0]
    assert scored == pytest.approx(errors[-1], abs=0.01) and scored < 12


def test_trees_do_not_depend_on_the_number_of_tasks(rows):
    one = fitted(rows, most_trees=2)
    assert one == fitted(rows.repartition(7), most_trees=2) == fitted(rows, most_trees=2, task_rows=1600)


def test_without_validation_or_training_rows(rows):
    assert len(fitted(rows.withColumn("validation", F.lit(False)), most_trees=5)) == 6
    assert fitted(rows.limit(0)) == fitted(rows.withColumn("validation", F.lit(True))) == []


def test_stored_models_are_found_by_their_rows(spark, data_dir, monkeypatch):
    fits = []
    fit = modelling.ml.fit_forecaster
    monkeypatch.setattr(modelling.ml, "fit_forecaster", lambda *args: fits.append(1) or fit(*args))
    given = modelling.history_features(SensorContext(spark, os.path.join(data_dir, "sf0.001")), "arrivals").where("site_id % 4 = 0").cache()
    features = lambda _: ["num_flights", "hour", "pax_lag1"]
    first = modelling.forecasters(spark, {"small": given}, features)["small"]
    second = modelling.forecasters(spark, {"small": given.repartition(3)}, features)["small"]
    assert first.trees == second.trees != [] and len(fits) == 1
    modelling.forecasters(spark, {"small": given.withColumn("total_pax", F.col("total_pax") + 1)}, features)
    assert len(fits) == 2


def test_jobs_beat_the_mean(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    report = {r.zone: r for r in modelling.train_forecaster(spark, base).collect()}
    assert set(report) == {"checkin", "arrivals", "departures_gate"}
    assert all(r.validation_mae < r.mean_mae and 0 < r.trees <= 1000 for r in report.values())
    for row in modelling.train_job(spark, base).collect():
        assert row.training_windows == report[row.zone].training_rows + report[row.zone].validation_rows
        assert row.holdout_mae == pytest.approx(report[row.zone].validation_mae, abs=0.01)
        assert (row.sensor_windows > 0) == (row.zone == "checkin")
    c = SensorContext(spark, base)
    forecast = modelling.predict_load(spark, base)
    for zone in report:
        actual = c.features(zone).where("dataset = 'schedule'").select("site_id", "window_start", "total_pax")
        both = forecast.where(F.col("zone") == zone).join(actual, ["site_id", "window_start"])
        off = both.agg(F.count("*"), F.avg(F.abs(F.col("predicted_load") - F.col("total_pax")))).first()
        assert off[0] == actual.count() and off[1] < report[zone].mean_mae
    jobs = [job(spark, base) for job in (modelling.forecast_job, modelling.demo_job)]
    assert all({r.zone for r in job.select("zone").distinct().collect()} == {*report, "security", "gate"} for job in jobs)


def test_later_counts_change_no_earlier_week(spark, data_dir):
    labels = modelling.q.sensor_labels(spark, os.path.join(data_dir, "sf0.001")).cache()
    whole = modelling.backtest(spark, labels, "2025-10-20").orderBy("week_start").collect()
    changed = labels.withColumn("total_pax", F.when(F.col("window_start") >= "2025-10-27", F.col("total_pax") * 9).otherwise(F.col("total_pax")))
    again = modelling.backtest(spark, changed, "2025-10-20").orderBy("week_start").collect()
    assert len(whole) >= 2 and whole[0] == again[0] and whole[1].training_rows == again[1].training_rows
    assert whole[1].mean_mae != again[1].mean_mae


@pytest.mark.parametrize("job", ["sensor_feedback_job", "train_forecaster"])
def test_flights_are_spread_once(spark, data_dir, monkeypatch, job):
    reads = []
    write = modelling.store.write_table
    monkeypatch.setattr(modelling.store, "write_table", lambda df, *args, **more: reads.append(
        any("flights.parquet" in file for file in df.inputFiles())) or write(df, *args, **more))
    monkeypatch.setattr(modelling.ml, "fit_forecaster", lambda *args: [])
    base = os.path.join(data_dir, "sf0.001")
    getattr(modelling if job == "train_forecaster" else modelling.jobs, job)(spark, base)
    assert sum(reads) == 1
