"""Observation-time parsing as Column expressions.

Stored ``scraped_at`` values are text in several ISO-8601 shapes (``T`` or
space, optional fraction, optional ``Z`` or ``+hh:mm`` offset) mixed with
junk.  Each value is parsed on its own: a regular expression validates
the shape, the wall-clock part is cast to ``timestamp_ntz`` and the
offset is subtracted as an interval.  The result is a UTC wall time
without zone, so it does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.cleaning import as_col, trimmed

ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
    r"(Z|[+-]\d{2}:\d{2})?$"
)

EPOCH_TEXT = "1970-01-01 00:00:00"


def parse_iso_utc(c: str | Column) -> Column:
    """ISO-8601 text -> UTC ``timestamp_ntz``; anything else -> NULL."""
    s = trimmed(as_col(c))
    ok = s.rlike(ISO_PATTERN)
    date_part = F.regexp_extract(s, ISO_PATTERN, 1)
    time_part = F.regexp_extract(s, ISO_PATTERN, 2)
    zone = F.regexp_extract(s, ISO_PATTERN, 3)
    local = F.concat(date_part, F.lit(" "), time_part).try_cast("timestamp_ntz")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    zone_minutes = F.when(
        F.length(zone) == 6,
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), zone_minutes, F.lit(0))
    return F.when(ok, utc)


def day_of(ts: Column) -> Column:
    """UTC calendar day of a UTC ``timestamp_ntz``."""
    return F.to_date(ts)


def newest_first_key(ts: Column) -> Column:
    """Ascending sort key that puts the latest time first and NULL last.

    Returns an interval (orderable) that grows as the time gets older, so
    a ``min`` over ``struct(ts.isNull(), newest_first_key(ts), ...)``
    picks the newest non-NULL time.
    """
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz") - ts
