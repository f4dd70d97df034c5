"""Alert runs have ids that follow from their forecast."""

from paxflow.plans.jobs import mark_of


def test_equal_forecasts_have_equal_marks(spark):
    schema = "site_id bigint, zone string, window_start timestamp_ntz, predicted_load bigint"
    rows = spark.sql("select id as site_id, 'gate' as zone, timestamp_ntz'2025-10-20 06:00' as window_start, 5 * id as predicted_load from range(40)")
    assert mark_of(rows) == mark_of(rows.repartition(7))
    assert mark_of(rows) != mark_of(rows.where("site_id > 0"))
    assert mark_of(spark.createDataFrame([], schema)) == mark_of(rows.limit(0))
