"""One UTC timestamp from the many date spellings found in news data.

Handled: RFC 822 feed dates with or without a weekday and with a numeric
offset or a zone name (GMT, UT, and the US zones); ISO 8601 with ``Z``, an
offset or no zone (read as UTC, or in a given zone), with ``T`` or a space, with or without
fractional seconds; and epoch seconds.  Anything else, impossible calendar
dates included, gives null.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone names allowed in RFC 822 dates and their UTC offsets.
RFC822_ZONE_OFFSETS = {
    "GMT": "+0000", "UT": "+0000",
    "EST": "-0500", "EDT": "-0400",
    "CST": "-0600", "CDT": "-0500",
    "MST": "-0700", "MDT": "-0600",
    "PST": "-0800", "PDT": "-0700",
}

_RFC822 = r"^(?:[A-Za-z]{3},\s*)?(\d{1,2}\s+[A-Za-z]{3}\s+\d{4}\s+\d{1,2}:\d{2}(?::\d{2})?)\s+([A-Za-z]+|[+-]\d{4})$"
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})?$"
_ISO_ZONE = r"(?:Z|[+-]\d{2}:?\d{2})$"
_EPOCH = r"^\d+(?:\.\d+)?$"


def _zone_offset(zone: Column) -> Column:
    expr = None
    for name, offset in RFC822_ZONE_OFFSETS.items():
        cond = zone == F.lit(name)
        expr = F.when(cond, F.lit(offset)) if expr is None else expr.when(cond, F.lit(offset))
    return F.when(zone.rlike(r"^[+-]\d{4}$"), zone).otherwise(expr)


def _parse_rfc822(s: Column) -> Column:
    body = F.regexp_extract(s, _RFC822, 1)
    offset = _zone_offset(F.upper(F.regexp_extract(s, _RFC822, 2)))
    norm = F.concat_ws(" ", F.regexp_replace(body, r"\s+", " "), offset)
    with_seconds = F.try_to_timestamp(norm, F.lit("d MMM yyyy H:mm:ss Z"))
    without_seconds = F.try_to_timestamp(norm, F.lit("d MMM yyyy H:mm Z"))
    return F.when(s.rlike(_RFC822) & offset.isNotNull(), F.coalesce(with_seconds, without_seconds))


def _parse_iso(s: Column, zone: str) -> Column:
    named = s.rlike(_ISO_ZONE)
    moment = F.when(named, s).otherwise(F.concat(s, F.lit("Z"))).try_cast("timestamp")
    return F.when(s.rlike(_ISO), moment if zone == "UTC" else
                  F.when(named, moment).otherwise(F.to_utc_timestamp(moment, zone)))


def _parse_epoch(s: Column) -> Column:
    seconds = s.try_cast("double")
    return F.when(s.rlike(_EPOCH) & (seconds < F.lit(253402300800.0)),
                  F.timestamp_micros((seconds * 1_000_000).cast("long")))


def parse_timestamp(col: Column | str, zone: str = "UTC") -> Column:
    """Parse a date string of any supported spelling to a UTC timestamp.

    An ISO date without an offset is local time in ``zone``.  Where clocks go
    back, a time that occurs twice means the first; one that is skipped where
    they go forward is read with the offset before the change.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.trim(c)
    return F.coalesce(_parse_iso(s, zone), _parse_rfc822(s), _parse_epoch(s))


def epoch_seconds_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds (integer or fractional) to a UTC timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros((c.cast("double") * 1_000_000).cast("long"))
