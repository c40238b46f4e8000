"""Pickup-time parsing and hour-of-day extraction.

All timestamps are wall-clock ``TIMESTAMP_NTZ``: the hour of ``2015-03-08 02:30``
is 2 whatever the session time zone. Parsing never raises on bad text, so the
jobs behave the same with ANSI mode on or off.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripclock.functions.cells import TIMESTAMP_FORM
from tripclock.schema import FIRST_HOUR, LAST_HOUR

# The one pattern the trip files use for pickup times: yyyy-MM-dd HH:mm:ss.
STRICT_PATTERN_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# An instant: the flexible form plus an optional offset (+HH:MM, -HH:MM or Z).
INSTANT_FORM = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
NEW_YORK = "America/New_York"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0 to 23 of a timestamp as INT; NULL stays NULL."""
    return F.hour(_col(ts)).cast("int")


def strict_timestamp(text: Column | str) -> Column:
    """Parse text written exactly as ``yyyy-MM-dd HH:mm:ss`` into TIMESTAMP_NTZ.

    Fractions, a ``T`` separator, offsets, bare dates, white space and invalid
    dates (such as ``2015-02-30`` or hour 24) all give NULL.
    """
    text = _col(text)
    return F.when(text.rlike(STRICT_PATTERN_FORM), text.try_cast("timestamp_ntz"))


def flexible_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional `` HH:mm:ss[.f]`` or ``THH:mm:ss[.f]``.

    A bare date is midnight; anything else, offsets included, is NULL.
    """
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_FORM), text.try_cast("timestamp_ntz"))


def new_york_hour(text: Column | str, zone: str = NEW_YORK) -> Column:
    """Hour of the instant written in ``text``, taken in ``zone`` local time.

    Text with an offset is the instant it states; text without one is read as
    ``zone`` local time (a bare date is local midnight). Other text is NULL.
    The arithmetic stays in TIMESTAMP_NTZ, so the session time zone is unused.
    """
    text = _col(text)
    local_part = F.regexp_extract(text, INSTANT_FORM, 1)
    offset = F.regexp_extract(text, INSTANT_FORM, 4)
    local = F.when(text.rlike(INSTANT_FORM), local_part.try_cast("timestamp_ntz"))
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = sign * (
        F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")
    )
    utc_from_offset = F.timestamp_add(
        "MINUTE", F.when(offset == "Z", F.lit(0)).otherwise(-offset_minutes), local
    )
    utc_from_local = F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    utc = F.when(offset == "", utc_from_local).otherwise(utc_from_offset)
    return hour_of_day(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))


def is_valid_hour(hour: Column | str) -> Column:
    """True for an hour between 0 and 23 inclusive; false for NULL or any other value."""
    hour = _col(hour)
    return F.coalesce(hour.between(FIRST_HOUR, LAST_HOUR), F.lit(False))


def wall_clock(at: _dt.datetime) -> Column:
    """``at`` as a TIMESTAMP_NTZ literal (a plain literal would depend on the session time zone)."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_hour(ts: Column | str) -> Column:
    """The wall-clock hour that a TIMESTAMP_NTZ lies in, whatever the session time zone."""
    ts = _col(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` as an exact DECIMAL, negative if ``end`` comes first."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
