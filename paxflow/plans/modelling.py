"""Training, scoring and forecasting jobs built on the boosted-tree forecaster.

Training rows are stored first, as fitting reads them several times. Models are stored
under a mark of the rows and settings that they were fitted with: a job that comes to
the same rows takes the stored model, and new data give a new one.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paxflow.functions.zones import CHECKIN, MODELLED_ZONES
from paxflow.operators import boosting
from paxflow.operators import demand as dm
from paxflow.operators import flow
from paxflow.operators import model as ml
from paxflow.operators.augment import augment_history
from paxflow.plans import jobs
from paxflow.plans import queries as q
from paxflow.plans.context import SensorContext
from paxflow.sources import store

FIRST_TEST_WEEK = "2025-10-20"


@dataclass
class Forecaster:
    """A fitted model, and the rows that it was fitted and validated with."""

    name: str
    features: list[str]
    rows: DataFrame
    trees: list

    def predict(self, rows: DataFrame) -> DataFrame:
        return ml.predict(rows, self.trees, self.features)


def training_rows(c: SensorContext, zone: str) -> DataFrame:
    """Check-in: history features plus sensor labels; other zones: history features."""
    if zone == CHECKIN:
        return q.training_rows(c)
    return history_features(c, zone)


def history_features(c: SensorContext, zone: str) -> DataFrame:
    return c.features(zone).filter(F.col("dataset") == "history").drop("dataset").withColumn("source", F.lit("history"))


def _models(spark: SparkSession) -> store.StoredTable:
    schema = StructType().add("name", "string").add("mark", "string")
    for field in spark.createDataFrame([], boosting.MODEL_SCHEMA).schema:
        schema = schema.add(field)
    return store.Store(spark, f"{store.work_root(spark)}/paxflow/models").new_table("trees", schema, ["name", "mark"])


def _stored_trees(spark: SparkSession, name: str, mark: str) -> list:
    found = _models(spark).current().where((F.col("name") == name) & (F.col("mark") == mark))
    return found.drop("name", "mark").orderBy("tree").collect()


def mark_of(rows: DataFrame, features: list[str]) -> str:
    """A short text that is equal for equal rows, in whatever order, and equal settings."""
    row = F.xxhash64("site_id", F.col("window_start").cast("string"), "total_pax", "is_validation", *features)
    total = rows.agg(F.sum(row.cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).first()
    settings = "-".join(str(x) for x in vars(boosting.Settings()).values())
    return f"{int(total.s or 0) % 2**64:016x}-{total.n}-{settings}"


def forecasters(spark: SparkSession, rows: dict[str, DataFrame], features: Callable[[str], list[str]]) -> dict[str, Forecaster]:
    """A model for each name, stored earlier or fitted now; several are fitted at the same time."""
    out, marks = {}, {}
    for name, given in rows.items():
        split = store.write_new_version(spark, ml.training_split(given, features(name)), f"training_{name}")
        marks[name] = mark_of(split, features(name))
        out[name] = Forecaster(name, features(name), split, _stored_trees(spark, name, marks[name]))
    new = [m for m in out.values() if not m.trees]
    with ThreadPoolExecutor(len(new) or 1) as pool:
        fitted = list(pool.map(lambda m: ml.fit_forecaster(m.rows, m.features), new))
    for model, trees in zip(new, fitted):
        if not trees:  # there were no rows to learn from
            continue
        named = spark.createDataFrame(trees, boosting.MODEL_SCHEMA).withColumns(
            {"name": F.lit(model.name), "mark": F.lit(marks[model.name])})
        _models(spark).append(named)
        model.trees = _stored_trees(spark, model.name, marks[model.name])
        if model.trees != trees:
            raise RuntimeError(f"the stored {model.name} model differs from the fitted one")
    return out


def zone_forecasters(spark: SparkSession, c: SensorContext, rows_of=training_rows) -> dict[str, Forecaster]:
    c.store_demand()
    return forecasters(spark, {zone: rows_of(c, zone) for zone in MODELLED_ZONES}, dm.feature_columns)


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _mean_error(predicted, where=None):
    error = F.abs(predicted - F.col("total_pax"))
    return F.avg(error if where is None else F.when(where, error))


def _training_mean(rows: DataFrame) -> float | None:
    return rows.agg(F.avg(F.when(~F.col("is_validation"), F.col("total_pax")))).first()[0]


def train_forecaster(spark: SparkSession, base: str) -> DataFrame:
    """One row per modelled zone: rows, kept trees, validation MAE and the mean predictor's MAE."""
    validation = F.col("is_validation")
    parts = []
    for model in zone_forecasters(spark, SensorContext(spark, base)).values():
        mean = F.lit(_training_mean(model.rows)).cast("double")
        parts.append(model.predict(model.rows).agg(
            F.count_if(~validation).alias("training_rows"), F.count_if(validation).alias("validation_rows"),
            F.lit(max(len(model.trees) - 1, 0)).cast("bigint").alias("trees"),  # the first row holds the mean
            _mean_error(F.col("raw_prediction"), where=validation).alias("validation_mae"),
            _mean_error(mean, where=validation).alias("mean_mae"),
        ).select(F.lit(model.name).alias("zone"), "*"))
    return store.write_new_version(spark, _union(parts), "train_report")


def train_job(spark: SparkSession, base: str) -> DataFrame:
    """Fit metrics per zone: in-sample MAE, RMSE and MAPE over all training rows, and holdout MAE."""
    parts = []
    for model in zone_forecasters(spark, SensorContext(spark, base)).values():
        scored = model.predict(model.rows).withColumn("zone", F.lit(model.name))
        extra = scored.groupBy("zone").agg(
            _mean_error(F.col("raw_prediction"), where=F.col("is_validation")).alias("holdout_mae"),
            F.count_if(F.col("source") == "sensor").alias("sensor_windows"))
        parts.append(ml.error_metrics(scored, "raw_prediction", "total_pax", ["zone"]).join(extra, "zone").select(
            "zone", F.col("pairs").alias("training_windows"), "sensor_windows", "mae", "rmse", "mape", "holdout_mae"))
    return store.write_new_version(spark, _union(parts), "train_metrics")


def model_forecast(c: SensorContext, models: dict[str, Forecaster]) -> DataFrame:
    """Forecasts of the three modelled zones for the upcoming schedule."""
    return _union([
        model.predict(c.features(zone).filter(F.col("dataset") == "schedule"))
        .select("site_id", F.lit(zone).alias("zone"), "window_start", "predicted_load")
        for zone, model in models.items()]).withColumn("upstream_load", F.lit(None).cast("bigint"))


def predict_load(spark: SparkSession, base: str) -> DataFrame:
    c = SensorContext(spark, base)
    return model_forecast(c, zone_forecasters(spark, c)).drop("upstream_load")


def forecast_run(spark: SparkSession, c: SensorContext, models: dict[str, Forecaster], run_id: str) -> DataFrame:
    """Model forecasts for three zones, derived security and gate, alerts for all five zones."""
    modelled = store.write_new_version(spark, model_forecast(c, models), "model_forecast", ["zone"])
    five = flow.five_zone_forecast(modelled, c.policy)
    fc, _, _ = jobs.five_zone_alert_run(spark, c, five, run_id)
    return fc


def forecast_job(spark: SparkSession, base: str) -> DataFrame:
    c = SensorContext(spark, base)
    return forecast_run(spark, c, zone_forecasters(spark, c), "model-run")


def backtest(spark: SparkSession, labels: DataFrame, first_week: str) -> DataFrame:
    """How well a model trained on the weeks before each week foresees that week's counts.

    Each week has a model of its own, whose rows and tree count come from earlier weeks alone.
    """
    labels = labels.dropna(subset=["total_pax", *dm.CHECKIN_FEATURES])
    labels = store.write_new_version(
        spark, labels.withColumn("week_start", F.to_date(F.date_trunc("week", "window_start"))), "weekly_counts")
    tested = labels.where(F.col("week_start") >= F.lit(first_week).cast("date"))
    weeks = [row[0] for row in tested.select("week_start").distinct().orderBy("week_start").collect()]
    models = forecasters(spark, {f"counts_before_{week}": labels.where(F.col("week_start") < F.lit(week)).drop("week_start")
                                 for week in weeks}, lambda _: dm.CHECKIN_FEATURES)
    parts = [tested.limit(0).select("week_start", F.lit(0).cast("bigint").alias("training_rows"), F.lit(0).cast("bigint").alias("test_rows"),
                                    *[F.lit(0.0).alias(c) for c in ("mae", "bias", "mean_mae")])]
    for week, model in zip(weeks, models.values()):
        rows, mean = model.rows.agg(F.count("*"), F.avg("total_pax")).first()
        scored = model.predict(tested.where(F.col("week_start") == F.lit(week)))
        parts.append(scored.groupBy("week_start").agg(
            F.lit(rows).cast("bigint").alias("training_rows"), F.count("*").alias("test_rows"),
            _mean_error(F.col("predicted_load")).alias("mae"),
            F.avg(F.col("predicted_load") - F.col("total_pax")).alias("bias"),
            _mean_error(F.lit(mean).cast("double")).alias("mean_mae")))
    return store.write_new_version(spark, _union(parts), "backtest")


def count_backtest_job(spark: SparkSession, base: str) -> DataFrame:
    """The forecaster's error on people counts, week by week, when trained on the weeks before."""
    return backtest(spark, q.sensor_labels(spark, base), FIRST_TEST_WEEK)


class AugmentedContext(SensorContext):
    """A context whose history is the upcoming schedule copied onto the 14 previous days."""

    def __init__(self, spark: SparkSession, base: str):
        super().__init__(spark, base)
        sched = self.prepared.filter(F.col("dataset") == "schedule")
        hist = augment_history(sched).drop("day_offset").withColumn("dataset", F.lit("history"))
        self.__dict__["prepared"] = sched.select(*hist.columns).unionByName(hist)


def demo_job(spark: SparkSession, base: str) -> DataFrame:
    """Augment the schedule into two weeks of history, train on it, forecast with alerts."""
    c = AugmentedContext(spark, base)
    return forecast_run(spark, c, zone_forecasters(spark, c, history_features), "demo-run")
