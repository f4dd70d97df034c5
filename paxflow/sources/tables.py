"""Stored tables of the passenger-flow system, read from a directory of Parquet files.

Each table is read lazily with ``spark.read.parquet``; Catalyst prunes columns and
pushes filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sites",
    "zone_policy",
    "policy_updates",
    "recipients",
    "flights",
    "schedule_uploads",
    "sensor_payloads",
    "issued_alerts",
    "alert_actions",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def zone_policy(spark: SparkSession, base: str) -> DataFrame:
    """One policy row per site and zone (stored copies of a row are identical)."""
    return read_table(spark, base, "zone_policy").dropDuplicates(["site_id", "zone"])


class Tables:
    """Lazy access to the stored tables under one directory."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            if name == "zone_policy":
                return zone_policy(self.spark, self.base)
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
