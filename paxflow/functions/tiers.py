"""Staffing tiers: the units a load calls for under a zone policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reached_tier(tiers, load) -> Column:
    """The tier with the highest threshold <= load (most units on a threshold tie).

    Tiers need not be sorted. ``array_max`` compares the struct fields in order
    (threshold, units, level), which is exactly this rule. NULL when no tier is reached.
    """
    load = _col(load)
    return F.array_max(F.filter(_col(tiers), lambda t: t["threshold"] <= load))


def required_units(tiers, load, baseline) -> Column:
    return F.coalesce(reached_tier(tiers, load)["units"], _col(baseline))


def required_level(tiers, load) -> Column:
    return F.coalesce(reached_tier(tiers, load)["level"], F.lit(0).cast("bigint"))


def top_tier_units(tiers) -> Column:
    """Units of the tier with the highest threshold."""
    return F.array_max(_col(tiers))["units"]
