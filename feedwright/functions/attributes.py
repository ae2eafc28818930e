"""Derived member and transaction attributes used by the staging tables and marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.text import trim_spaces

# Tier codes and their display names.
TIER_NAMES = {"GLD": "Gold", "PLT": "Platinum", "SLV": "Silver", "BRZ": "Bronze"}
UNKNOWN_TIER = "Unknown"

STALE_AFTER_DAYS = 90


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def days_between(start: Column, end) -> Column:
    """Signed whole days from start to end."""
    return F.datediff(_date(end), start)


def calendar_age(dob: Column, as_of: dt.date | Column) -> Column:
    """Calendar years between birth and as_of (year difference, not completed years)."""
    return (F.year(_date(as_of)) - F.year(dob)).cast("int")


def stale_flag(last_flight: Column, as_of) -> Column:
    """'Y' when the last flight is more than 90 days before as_of, 'N' otherwise, NULL without one."""
    days = days_between(last_flight, as_of)
    return F.when(days > STALE_AFTER_DAYS, F.lit("Y")).when(days.isNotNull(), F.lit("N"))


def tier_name(tier_code: Column, default: str | None = UNKNOWN_TIER) -> Column:
    expr = None
    for code, name in TIER_NAMES.items():
        expr = (F.when if expr is None else expr.when)(tier_code == code, F.lit(name))
    return expr.otherwise(F.lit(default))


def age_group(age: Column) -> Column:
    return (
        F.when(age < 25, F.lit("Under 25"))
        .when(age.between(25, 39), F.lit("25-39"))
        .when(age.between(40, 59), F.lit("40-59"))
        .otherwise(F.lit("60+"))
    )


def partner_type(partner: Column, home_partner: str) -> Column:
    """'INTERNAL' for the programme's own partner (case- and space-insensitive), else 'ALLIANCE_PARTNER'."""
    is_home = F.coalesce(F.upper(trim_spaces(partner)) == F.lit(home_partner.upper()), F.lit(False))
    return F.when(is_home, F.lit("INTERNAL")).otherwise(F.lit("ALLIANCE_PARTNER"))
