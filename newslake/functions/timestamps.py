"""Parsing the mixed timestamp text of feeds and events into UTC instants.

A value is tried as RFC 2822 first and then as ISO 8601; text without a zone
is UTC and fractions of a second are dropped. Both parsers are regular
expressions over the trimmed text followed by ``try_make_timestamp``, so
impossible dates and unknown shapes give null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Zone names of RFC 2822 dates and their fixed offsets in hours.
ZONE_OFFSETS = {
    "GMT": 0, "UT": 0, "UTC": 0, "Z": 0,
    "EST": -5, "EDT": -4, "CST": -6, "CDT": -5, "MST": -7, "MDT": -6, "PST": -8, "PDT": -7,
}

RFC2822 = (
    r"^(?:[A-Za-z]{3},?\s*)?(\d{1,2})\s+([A-Za-z]{3})[a-z]*\s+(\d{2,4})\s+"
    r"(\d{1,2}):(\d{2})(?::(\d{2}))?(?:\s+([+-]\d{4}|[A-Za-z]{1,3}))?$"
)

ISO8601 = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,]\d+)?)?\s*(Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shift(ts: Column, offset_minutes: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts) - offset_minutes.cast("long") * 60)


def parse_rfc2822(c) -> Column:
    """RFC 2822 date-time text (optional weekday and seconds, optional zone) to a timestamp."""
    v = F.trim(_col(c))

    def g(i: int) -> Column:
        return F.regexp_extract(v, RFC2822, i)

    ok = v.rlike(RFC2822)
    month_idx = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(g(2)))
    year_raw = g(3).cast("int")
    year = (
        F.when(F.length(g(3)) == 4, year_raw)
        .when(year_raw < 50, year_raw + 2000)
        .otherwise(year_raw + 1900)
    )
    seconds = F.when(g(6) == "", F.lit(0)).otherwise(g(6).cast("int"))
    zone = g(7)
    zone_map = F.create_map(*[x for k, h in ZONE_OFFSETS.items() for x in (F.lit(k), F.lit(h * 60))])
    numeric = zone.rlike(r"^[+-]\d{4}$")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    num_minutes = sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int"))
    offset = (
        F.when(zone == "", F.lit(0))
        .when(numeric, num_minutes)
        .otherwise(F.try_element_at(zone_map, F.upper(zone)))
    )
    local = F.try_make_timestamp(
        year, month_idx.cast("int"), g(1).cast("int"), g(4).cast("int"), g(5).cast("int"),
        seconds.cast("decimal(16,6)"), F.lit("UTC"),
    )
    valid = ok & (month_idx > 0) & offset.isNotNull() & (g(4).cast("int") < 24) & (seconds < 60)
    return F.when(valid, _shift(local, offset))


def parse_iso8601(c) -> Column:
    """ISO 8601 date or date-time text (optional fraction and zone) to a timestamp."""
    v = F.trim(_col(c))

    def g(i: int) -> Column:
        return F.regexp_extract(v, ISO8601, i)

    ok = v.rlike(ISO8601)
    has_time = g(4) != ""
    hour = F.when(has_time, g(4).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, g(5).cast("int")).otherwise(F.lit(0))
    second = F.when(g(6) == "", F.lit(0)).otherwise(g(6).cast("int"))
    zone = g(7)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    zone_minutes = sign * (
        F.substring(digits, 1, 2).cast("int") * 60
        + F.when(F.length(digits) > 2, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
    )
    offset = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(zone_minutes)
    local = F.try_make_timestamp(
        g(1).cast("int"), g(2).cast("int"), g(3).cast("int"), hour, minute,
        second.cast("decimal(16,6)"), F.lit("UTC"),
    )
    valid = ok & (hour < 24) & (minute < 60) & (second < 60) & (F.abs(offset) < 24 * 60)
    return F.when(valid, _shift(local, offset))


def parse_timestamp(c) -> Column:
    """RFC 2822 first, then ISO 8601; null for empty or unparseable text."""
    return F.coalesce(parse_rfc2822(c), parse_iso8601(c))


def iso_z(c) -> Column:
    """A timestamp as UTC text ``yyyy-MM-dd'T'HH:mm:ss'Z'``."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")
