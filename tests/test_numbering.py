"""Rows of large groups are numbered in several tasks."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from paxflow.operators import lifecycle


@pytest.fixture
def fixed_partitions(spark):
    """Small partitions stay apart, and joins shuffle, as with large tables."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_alerts_of_one_site(spark, fixed_partitions):
    start = datetime(2026, 4, 1)
    rows = [(f"a{i:03}", 1, None, "OPEN", start + timedelta(hours=5 * (i // 2)), start, "desk_open", 1) for i in range(200)]
    rows += [("b1", 1, None, "OPEN", None, start, "desk_open", 1), ("b2", None, None, "OPEN", start, start, "desk_open", 1)]
    alerts = spark.createDataFrame(rows, "alert_id string, site_id bigint, zone string, status string, created_at timestamp_ntz, "
                                         "window_start timestamp_ntz, type string, units_to_open bigint")
    got = lifecycle.list_alerts(alerts).withColumn("task", F.spark_partition_id()).collect()
    order = sorted(rows[:200], key=lambda r: (-(r[4] - start).total_seconds(), r[0]))
    expected = {r[0]: i for i, r in enumerate(order, 1)} | {"b1": 201, "b2": 1}
    assert {r.alert_id: r.position for r in got} == expected
    assert len({r.task for r in got if r.site_id == 1}) > 1
