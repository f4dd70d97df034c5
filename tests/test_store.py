"""Stored tables: what a run writes, a later one finds, and other keys stay as they are."""

import os

import pytest
from pyspark.sql import functions as F

from paxflow.sources.store import STORE_CONF, Store

SCHEMA = "site_id long, kind string, value string"


def frame(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(table):
    return sorted(map(tuple, table.current().collect()))


@pytest.fixture
def opened(spark, tmp_path):
    """The same table, opened anew as a later run would."""
    given = frame(spark, (1, "a", "given"), (2, "a", "given"), (2, "b", "given"))
    return lambda: Store(spark, str(tmp_path)).table("values", given, ["site_id", "kind"])


def files_of(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(path) for f in files if f.endswith("parquet")}


def test_later_runs_find_what_was_stored(spark, opened):
    opened().append(frame(spark, (1, "a", "more"), (3, "a", "new")))
    assert rows_of(opened()) == [(1, "a", "given"), (1, "a", "more"), (2, "a", "given"), (2, "b", "given"), (3, "a", "new")]
    before = files_of(opened().path)
    first = opened().current()
    opened().replace(frame(spark, (1, "a", "other")), also=frame(spark, (3, "a", None)))
    assert sorted(map(tuple, opened().stored_keys().collect())) == [(1, "a"), (3, "a")]
    assert rows_of(opened()) == [(1, "a", "other"), (2, "a", "given"), (2, "b", "given")]
    opened().append(frame(spark, (1, "a", "more")))
    opened().clear(frame(spark, (2, "b", None)))
    assert rows_of(opened()) == [(1, "a", "more"), (1, "a", "other"), (2, "a", "given")]
    assert before.items() <= files_of(opened().path).items()
    assert first.count() == 5  # a table that was read before stays as it was


def test_failed_write_leaves_no_trace(spark, opened):
    opened().append(frame(spark, (1, "a", "more")))
    stored = rows_of(opened())
    broken = frame(spark, (1, "a", "x"), (2, "a", "y")).withColumn("value", F.when(F.col("site_id") == 2, F.raise_error(F.lit("broken"))).otherwise("x"))
    with pytest.raises(Exception, match="broken"):
        opened().replace(broken)
    assert rows_of(opened()) == stored


def test_store_of_the_session(spark, tmp_path):
    assert Store(spark).path != Store(spark).path
    spark.conf.set(STORE_CONF, str(tmp_path))
    try:
        assert Store(spark).path == str(tmp_path)
    finally:
        spark.conf.unset(STORE_CONF)
