"""Numeric and banding rules: quality score, contract status, engagement and tiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting day queries compare against; the tables' plays end on 2025-12-31.
AS_OF = dt.date(2026, 1, 1)
# The processing timestamp stamped on cleaned rows.
NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


def date_lit(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def timestamp_lit(t: dt.datetime | str) -> Column:
    text = t if isinstance(t, str) else t.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def artist_quality_score(artist_id: Column) -> Column:
    """``70 + id % 30 + (id * 7 % 100) / 100`` as decimal(5,2), computed in exact integers that no 64-bit id overflows."""
    hundredths = (F.lit(70) + artist_id % 30) * 100 + (artist_id % 100) * 7 % 100
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(end, start)


# Contract bands, first match wins, as (upper bound, inclusive?, label); d is days to expiry.
PERFORMANCE_BANDS = [(0, False, "Expired"), (30, False, "Expiring Soon"), (90, False, "Renewal Upcoming")]
PERFORMANCE_DEFAULT = "Active"
ALERT_BANDS = [(0, False, "EXPIRED"), (30, False, "CRITICAL"), (60, False, "WARNING"), (90, False, "ATTENTION")]
ALERT_DEFAULT = "OK"
CATALOG_BANDS = [(0, False, "Expired"), (30, True, "Critical"), (90, True, "Expiring Soon"), (180, True, "Renewal Upcoming")]
CATALOG_DEFAULT = "Active"

SCHEMES = {
    "performance": (PERFORMANCE_BANDS, PERFORMANCE_DEFAULT),
    "alert": (ALERT_BANDS, ALERT_DEFAULT),
    "catalog": (CATALOG_BANDS, CATALOG_DEFAULT),
}


def band(days: Column, bands, default: str) -> Column:
    expr = None
    for bound, inclusive, label in bands:
        cond = days <= bound if inclusive else days < bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def contract_status(end_date: Column, as_of: dt.date = AS_OF, scheme: str = "catalog") -> Column:
    """Band the days from ``as_of`` to the contract end; NULL dates get the scheme's default."""
    bands, default = SCHEMES[scheme]
    return band(days_between(date_lit(as_of), end_date), bands, default)


def engagement_score(streams: Column, skip: Column, save: Column, adds: Column) -> Column:
    """``streams * (1 - skip) * (1 + save) * ln(1 + adds)``; NULL when any part is NULL or ``1 + adds <= 0``."""
    one_plus = F.lit(1.0) + adds.cast("double")
    ln = F.when(one_plus > 0, F.log(one_plus))
    return streams.cast("double") * (F.lit(1.0) - skip) * (F.lit(1.0) + save) * ln


# Score bands for songs: above the bound gives the tier, first match wins.
TIERS = [(1000, "Hit"), (500, "Popular"), (100, "Growing")]
TIER_DEFAULT = "Emerging"


def performance_tier(score: Column) -> Column:
    expr = None
    for bound, label in TIERS:
        cond = score > bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(TIER_DEFAULT))


def round_half_up(x: Column, digits: int = 0) -> Column:
    """Round a double half away from zero at ``digits`` decimals, as decimal arithmetic would."""
    return F.round(x.cast("decimal(38,18)"), digits).cast("double")


def mean_of(total: Column, count: Column) -> Column:
    """Divide an exact sum by a count once, as a double; NULL when the count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))
