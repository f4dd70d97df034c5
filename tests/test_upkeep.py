"""Jobs that keep stored tables up to date, and the audit of past staffing."""

import os
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pytest

from paxflow.operators import staffing
from paxflow.plans import jobs, queries
from paxflow.sources.store import STORE_CONF
from tests import builders as b


@pytest.fixture
def kept(spark, tmp_path):
    """Jobs of the test share one store, as runs of one installation do."""
    spark.conf.set(STORE_CONF, str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset(STORE_CONF)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_settings_count_from_the_next_window_on(spark):
    """Made-up settings at 07:50 and 08:10 local time, and one without units at 07:55."""
    sites = spark.createDataFrame([(1, "Europe/Bucharest")], "site_id bigint, tz string")
    at = lambda text: datetime.fromisoformat(text).replace(tzinfo=ZoneInfo("Europe/Bucharest")).astimezone(timezone.utc)
    settings = [("2025-10-20 07:50", 2), ("2025-10-20 07:55", None), ("2025-10-20 08:10", 4), ("2025-10-20 09:30", -1)]
    actions = spark.createDataFrame([(i, 1, at(t), "set_staffing", None, "checkin", None, None, units)
                                     for i, (t, units) in enumerate(settings)], b.ACTIONS_SCHEMA)
    windows = [f"2025-10-20 {t}" for t in ("07:30", "08:00", "08:30", "09:30")]
    observed = spark.createDataFrame([(1, "checkin", b.ts(t), 130) for t in windows],
                                     "site_id bigint, zone string, window_start timestamp_ntz, observed bigint")
    events = staffing.staffing_events(spark.createDataFrame([], b.ALERTS_SCHEMA), actions, sites)
    got = staffing.staffing_audit(observed, b.policy(spark), events).orderBy("window_start").collect()
    assert [(r.units_needed, r.units_open, r.gap) for r in got] == [(3, 1, -2), (3, 2, -1), (3, 4, 1), (3, 0, -3)]
