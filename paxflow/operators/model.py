"""Load forecasting with boosted regression trees, one model for each zone across all sites.

The validation split is a hash of (site_id, window_start) and a seed, so it does not
depend on partitioning. ``boosting`` grows the trees and chooses how many to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions.numeric import round_half_even
from paxflow.functions.timecols import wall_seconds
from paxflow.operators import boosting

SEED = 42
VALIDATION_PERCENT = 20
HASH_BUCKETS = 1000
MAPE_MIN_ACTUAL = 10


def training_split(rows: DataFrame, features: list[str], target: str = "total_pax", seed: int = SEED) -> DataFrame:
    """Drop rows with a NULL feature or target; flag a reproducible 20 % validation subset."""
    d = rows.dropna(subset=[target, *features])
    h = F.pmod(F.xxhash64(F.col("site_id"), wall_seconds("window_start"), F.lit(seed)), F.lit(HASH_BUCKETS))
    return d.withColumn("is_validation", h < int(HASH_BUCKETS * VALIDATION_PERCENT / 100))


def fit_forecaster(split: DataFrame, features: list[str], target: str = "total_pax") -> list:
    """The trees of a forecaster, by the rows and the validation subset of ``training_split``."""
    row_id = F.xxhash64("site_id", wall_seconds("window_start"))
    return boosting.fit(split, features, target, "is_validation", row_id).collect()


def predict(rows: DataFrame, trees: list, features: list[str]) -> DataFrame:
    """Add ``raw_prediction``, and ``predicted_load``: the same clipped at 0 and rounded half to even."""
    return rows.withColumn("raw_prediction", boosting.predictor(trees, features)).withColumn(
        "predicted_load", F.rint(F.greatest(F.col("raw_prediction"), F.lit(0.0))).cast("bigint"))


def error_metrics(pairs: DataFrame, predicted: str, actual: str, keys: list[str]) -> DataFrame:
    """MAE, RMSE and MAPE (over actuals >= 10) per key, rounded to 2 decimals."""
    e = F.col(predicted).cast("double") - F.col(actual).cast("double")
    ape = F.when(F.col(actual) >= MAPE_MIN_ACTUAL, F.abs(e) / F.col(actual).cast("double"))
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"),
        round_half_even(F.avg(F.abs(e)), 2).alias("mae"),
        round_half_even(F.sqrt(F.avg(e * e)), 2).alias("rmse"),
        round_half_even(100.0 * F.avg(ape), 2).alias("mape"),
    )
