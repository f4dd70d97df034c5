"""Time arithmetic on wall-clock (TIMESTAMP_NTZ) and instant (TIMESTAMP) columns.

Everything here is independent of the session time zone: wall-clock values are
converted through whole seconds since 1970-01-01 00:00 with ``timestampdiff`` and
``timestampadd``, and instants through ``unix_micros``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
HALF_HOUR_S = 1800


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.expr(EPOCH_NTZ)


def wall_seconds(c) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock value."""
    return F.timestamp_diff("SECOND", epoch_ntz(), _col(c))


def wall_from_seconds(s) -> Column:
    """Wall-clock value ``s`` seconds after 1970-01-01 00:00."""
    return F.timestamp_add("SECOND", _col(s), epoch_ntz())


def floor_minutes(c, minutes: int = 30) -> Column:
    """Floor a wall-clock value to a multiple of ``minutes`` (e.g. :00/:30)."""
    step = minutes * 60
    s = wall_seconds(c)
    return wall_from_seconds(s - F.pmod(s, F.lit(step)))


def ceil_minutes(c, minutes: int = 30) -> Column:
    """Ceil a wall-clock value to a multiple of ``minutes``."""
    step = minutes * 60
    s = wall_seconds(c)
    return wall_from_seconds(s + F.pmod(-s, F.lit(step)))


def add_minutes(c, minutes) -> Column:
    m = F.lit(minutes) if isinstance(minutes, int) else _col(minutes)
    return F.timestamp_add("MINUTE", m, _col(c))


def hhmm(c) -> Column:
    """Clock time as zero-padded 24-hour ``HH:mm``."""
    return F.date_format(_col(c), "HH:mm")


def instant_to_utc_wall(c) -> Column:
    """An instant (TIMESTAMP) as its UTC wall clock (TIMESTAMP_NTZ)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch_ntz())


def instant_to_local_wall(c, tz) -> Column:
    """An instant as the wall clock of zone ``tz`` (a column; NULL means UTC)."""
    return F.convert_timezone(F.lit("UTC"), F.coalesce(_col(tz), F.lit("UTC")),
                              instant_to_utc_wall(c))


def wall_as_instant(c) -> Column:
    """A wall-clock value as the instant with the same UTC reading.

    Used where Spark needs TIMESTAMP (watermarks, ``window``) but the grid must
    follow the local wall clock.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(c)))


def instant_as_wall(c) -> Column:
    return instant_to_utc_wall(c)


def instant_lit(value: str | datetime) -> Column:
    """A TIMESTAMP literal for a UTC instant, e.g. ``'2025-11-03 00:00'``."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def wall_lit(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a wall-clock value."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif len(value) == 10:
        value = value + " 00:00:00"
    elif len(value) == 16:
        value = value + ":00"
    return F.expr(f"TIMESTAMP_NTZ'{value}'")
