"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.store import write_new_version

#: Spark removes the shuffle files of a step as soon as it is written, so a job of many
#: steps needs no more disk than its largest one. Python tasks take in fewer texts at once
#: than usual, as each is held several times. Tables of texts and digests are packed tightly.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
            "spark.sql.parquet.compression.codec": "zstd"}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps don't compute it again."""
    spark = df.sparkSession
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return write_new_version(spark, df, f"llm/{name}")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
