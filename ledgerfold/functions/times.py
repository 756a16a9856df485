"""Time helpers: epoch window bounds, RFC 3339 parsing and the update stamp."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_WINDOW_MS = 15_000

# RFC 3339 texts in whole seconds or with one to nine fraction digits; the offset may be Z, +hh:mm or -hh:mm.
RFC3339_PATTERNS = ["yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSSXXX"]

# Update stamp layout: ISO text in UTC with microseconds and a literal Z.
STAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_rfc3339(text: Column) -> Column:
    """An RFC 3339 text as a timestamp, any offset converted; null when it does not read."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in RFC3339_PATTERNS])


def window_start_ms(ts: Column, size_ms: int = DEFAULT_WINDOW_MS) -> Column:
    """Start, in epoch milliseconds, of the epoch-aligned tumbling window holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(size_ms * 1000)).cast("long") * F.lit(size_ms)


def epoch_bounds(start: Column, end: Column, unit: str = "ms") -> tuple[Column, Column]:
    """Window bounds as epoch integers, in milliseconds (``ms``) or seconds (``s``)."""
    if unit == "ms":
        return F.unix_millis(start), F.unix_millis(end)
    if unit == "s":
        return F.unix_seconds(start), F.unix_seconds(end)
    raise ValueError(f"unknown unit {unit!r}")


def utc_text(ts: Column, spark: SparkSession, pattern: str = STAMP_PATTERN) -> Column:
    """Render ``ts`` as UTC wall-clock text whatever the session time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    shown = ts if _is_utc(zone) else F.to_utc_timestamp(ts, zone)
    return F.date_format(shown, pattern)


def _session_zone() -> str:
    active = SparkSession.getActiveSession()
    return active.conf.get("spark.sql.session.timeZone", "UTC") if active is not None else "UTC"


def _is_utc(zone: str) -> bool:
    return zone in ("UTC", "Etc/UTC", "Z", "GMT", "+00:00")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    zone = _session_zone()
    return F.to_date(ts if _is_utc(zone) else F.to_utc_timestamp(ts, zone))


def utc_hour(ts: Column) -> Column:
    """The instant at which the UTC hour holding ``ts`` starts, whatever the session time zone."""
    zone = _session_zone()
    if _is_utc(zone):
        return F.date_trunc("hour", ts)
    return F.from_utc_timestamp(F.date_trunc("hour", F.to_utc_timestamp(ts, zone)), zone)


def stamp_text(now: Column, spark: SparkSession) -> Column:
    """The last-update stamp: ISO text in UTC ending in a literal Z."""
    return F.concat(utc_text(now, spark), F.lit("Z"))
